import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import table, with_conflicting_columns
from tests.support import keyed, collect_records
from tickspark.llm import jobs
from tickspark.llm.html_extraction import extract_main_text, main_text
from tickspark.llm.tables import read_corpus_table

# A synthetic article and the boilerplate to surround it with.
PARAGRAPHS = [
    "The river rose in the night, and by morning the lower town stood in water up to its window sills.",
    "No one was hurt.",
    "Engineers, who had warned of it for years, want a second dam; the council will decide in May.",
]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = "\n".join(["Flood", *PARAGRAPHS])
LINKS = "".join(
    f'<li><a href="/{n}">Another story that you might like to read, number {n}.</a></li>'
    for n in range(9)
)
COMMENT_TEXT = (
    "I read this twice, and I have to say, at great length, that I disagree with all of it. "
    * 9
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Flood</h1>{BODY}</article><footer>{COMMENT_TEXT}",
        f"<div><ul>{LINKS}</ul></div><div><h1>Flood</h1>{BODY}</div><div><p>Copyright 2025, all rights reserved.</div>",
        f"<div class=a><h1>Flood</h1><div class=b>{BODY}</div><div class=c>Buy our shoes, now!</div></div>",
        f"<main><h1>Flood</h1>{BODY}<section id=readerComments><article><p>{COMMENT_TEXT}</article></section></main>",
        f"<article><header><h1>Flood</h1></header><div class=text>{BODY}<div class='ad-slot'>{COMMENT_TEXT}</div></div>"
        f"<aside>{COMMENT_TEXT}</aside><ul>{LINKS}</ul><form><p>{COMMENT_TEXT}<button>Send</button></form></article>",
        f"<form><div class=has-sidebar><article><h1>Flood</h1>{BODY}</article><div>{COMMENT_TEXT}</div></div></form>",
        f"<title>Site</title><script>x = '<p>{COMMENT_TEXT}</p>'</script><!-- <p>{COMMENT_TEXT} --><h1>Flood</h1>{BODY}"
        f"<p hidden>{COMMENT_TEXT}<div style='display: none'>{COMMENT_TEXT}</div><div>We use biscuits.</div>",
        f"<div><div>{LINKS}</div><div><h1>Flood</h1>{BODY}</div><div><p>{COMMENT_TEXT[:200]}<p>{COMMENT_TEXT[:200]}</div></div>",
        f"<form class=sidebar-left><h1>Flood</h1><div class=c1>{BODY}</div><div class=c2><p>Buy shoes!</div></form>",
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h2>{BODY.replace('</p>', '')}</table>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == ARTICLE


def test_preserves_short_blocks_within_article():
    blocks = "<h2>Costs</h2><ul><li>Dam<li>Pumps</ul><table><tr><td>1<td>2</table><blockquote><p>Wet</blockquote>"
    page = f"<div>Home</div><div>{BODY}{blocks}<p><a href=x>Source</a></div>"
    assert main_text(page).split("\n") == [
        *PARAGRAPHS,
        "Costs",
        "Dam",
        "Pumps",
        "1",
        "2",
        "Wet",
        "Source",
    ]


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> Fish&nbsp;&amp;\n\t<b>chi</b>ps<script>x</script> &#8364;5<br>&lt;b&gt; <br> <br>new<i hidden>no</i>"
    assert main_text(page) == "Fish & chips €5 <b>\nnew"


def test_very_long_and_deeply_nested_pages():
    assert main_text(f"<article>{BODY * 10_000}</article>") == "\n".join(
        PARAGRAPHS * 10_000
    )
    assert main_text("<div>" * 20_000 + BODY + "</section>" * 20_000) == "\n".join(
        PARAGRAPHS
    )
    assert main_text(f"<p>a&#{'0' * 5000}66;&#{'9' * 5000};") == "aB�"


@pytest.mark.parametrize("opening", ["<a ", "<!-- ", "<a b='", "<![", "</", "<script>"])
def test_skips_unterminated_markup_in_single_pass(opening):
    assert main_text("<p title='a > b'>1 < 2" + opening * 200_000) == "1 < 2"


FRAGMENTS = "<p> </p> <div> </div> <a href <![x <!-- --> <li> <h1> </h2> <svg> <br> <script> < > & &# ' = a .".split()


@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"])).map("".join))
def test_malformed_markup_yields_normalized_lines(page):
    text = main_text(page)
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<header><h1>Site</header>"),
        *[(3, "u", "<p>Hi 😀")] * 2,
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows)).withColumns(
        {"text": F.lit(1), "n_chars": F.lit("x")}
    )
    actual = [
        (row["page_id"], row["text"], row["n_chars"])
        for row in collect_records(extract_main_text(pages))
    ]
    assert actual == [
        (1, "", 0),
        (2, "", 0),
        (None, "", 0),
        (3, "Hi 😀", 4),
        (3, "Hi 😀", 4),
    ]
    assert extract_main_text(table(spark, "pages", [])).isEmpty()


def extract_expected_article(page: str) -> str:
    article_html = re.search("(?s)<article>(.*)</article>", page)[1]
    blocks = (
        html.unescape(re.sub("<.*?>", "", block))
        for block in re.split("<p>", article_html)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def test_extracts_all_sample_articles_and_most_without_semantic_markup(
    spark, data_root
):
    sf_dir = str(data_root / "sf0.01")
    pages = keyed(read_corpus_table(spark, sf_dir, "pages"), "page_id", "html")
    articles = {
        page_id: extract_expected_article(page) for page_id, page in pages.items()
    }
    assert keyed(jobs.page_texts(spark, sf_dir), "page_id", "text") == articles

    div_pages = (
        re.sub('<(/?)(article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages.values()
    )
    assert sum(
        main_text(page) == article
        for page, article in zip(div_pages, articles.values())
    ) > 0.9 * len(pages)
