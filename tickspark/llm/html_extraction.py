"""Main-text extraction using tag-path ratios (based on Wu et al., "Web News Extraction via Path Ratios", 2013).

An article's paragraphs share the same tag path from the root and are long and punctuated,
whereas menus and notices are short. For each page:

1. Count the blocks, non-link characters and punctuation marks per tag path.
2. Combine the character and punctuation totals and their per-block averages into one score per path.
3. Smooth the scores. Headings, lists and short lines score low on their own, so a path inherits the score
   of a higher-scoring path whose container encloses it, and a heading inherits that of the following text.
4. Keep the paths that score at least a given fraction of the maximum.

Markup serves as a prior: paths through navigation, sidebars, ads, comments and other boilerplate are
excluded, while those inside <article>, <main> or the title's region are boosted.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from tickspark.llm.tasks import map_texts

THRESHOLD = 0.5

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？]")
# Tags that define a page region. Lists, tables and quotations belong to their enclosing region.
_REGION_TAGS = frozenset("article body center div main section".split())
# Score multipliers for paths inside these elements and inside the title's region.
_TAG_PRIORS = {"article": 100, "main": 10}
_TITLE_PRIOR = 30
# A region with fewer blocks may contain only the site name and tagline.
_MIN_TITLED_BLOCKS = 3
# A path above this link density is treated as a menu, unless it ends in one of the prose tags.
_MAX_LINK_DENSITY = 0.7
_PROSE_TAGS = HEADINGS | {"p"}
# Number of blocks to look ahead from a title for its body text, e.g. to get past a byline.
_HEADING_LOOKAHEAD = 3


@dataclass(slots=True)
class _PathTotals:
    blocks: int = 0
    chars: int = 0
    linked_chars: int = 0
    marks: int = 0

    def is_menu(self) -> bool:
        return self.linked_chars > _MAX_LINK_DENSITY * self.chars

    def fused(self) -> float:
        """Score the path by the product of text length, punctuation count and their per-block averages.

        Taking the square root keeps the score proportional to the amount of text.
        """
        text_length = self.chars - self.linked_chars
        punct_count = self.marks + 1
        return (
            text_length
            * punct_count
            * (text_length / self.blocks)
            * (1 + punct_count / self.blocks)
        ) ** 0.5


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the `html` column with the extracted `text` and `n_chars`, overwriting any columns with those names.

    The text contains the article's blocks in document order, one per line. It is empty for null or empty
    HTML and for pages that contain only boilerplate. Rows are processed independently, regardless of id.
    """
    extracted = pages.withColumn(
        "text", map_texts(partial(main_text, threshold=threshold), "html", "string")
    )
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    blocks, elements = parse_blocks(html)
    boilerplate = _collect_subtrees(
        elements,
        {element for element in elements if element.is_furniture}
        - _find_content_wrappers(blocks, elements),
    )
    blocks = [block for block in blocks if block.element not in boilerplate]
    totals = _compute_path_totals(blocks, [block.element.path for block in blocks])
    blocks = [
        block
        for block, total in zip(blocks, totals)
        if not total.is_menu() or block.element.tag in _PROSE_TAGS
    ]

    priors = _compute_priors(blocks, elements)
    totals = _compute_path_totals(
        blocks, [(block.element.path, prior) for block, prior in zip(blocks, priors)]
    )
    scores = [total.fused() * prior for total, prior in zip(totals, priors)]
    min_score = threshold * max(scores, default=0)
    smoothed = _smooth_scores(blocks, scores, elements)
    return "\n".join(
        block.text
        for block, score in zip(blocks, smoothed)
        if score >= min_score and score > 0
    )


def _collect_subtrees(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    """Return `roots` and all of their descendants."""
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _sum_by_subtree(
    elements: Sequence[Element], values: Iterable[tuple[Element, int]]
) -> Counter[Element | None]:
    """Sum `values` over each element's subtree, omitting elements whose subtree has no entries."""
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(elements):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _find_content_wrappers(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return the elements that wrap the main content and are never boilerplate, regardless of their names.

    These contain either an <h1> inside <article> or <main>, or any <h1> along with most of the page's text.
    """
    content_elements = _collect_subtrees(
        elements, {element for element in elements if element.tag in _TAG_PRIORS}
    )
    content_title_counts = _sum_by_subtree(
        elements,
        ((title, title in content_elements) for title in elements if title.tag == "h1"),
    )
    char_counts = _sum_by_subtree(
        elements, ((block.element, len(block.text)) for block in blocks)
    )
    wrappers = {
        element
        for element in elements
        if element.tag != "header"
        and 2 * char_counts[element] > char_counts[elements[0]]
    }
    return {
        element
        for element, count in content_title_counts.items()
        if count or element in wrappers
    }


def _compute_priors(blocks: Sequence[Block], elements: Sequence[Element]) -> list[int]:
    tag_priors = [
        ({element for element in elements if element.tag == tag}, prior)
        for tag, prior in _TAG_PRIORS.items()
    ]
    title_region = next(
        (block.element for block in blocks if block.element.tag == "h1"), None
    )
    block_counts = _sum_by_subtree(elements, ((block.element, 1) for block in blocks))
    while title_region and block_counts[title_region] < _MIN_TITLED_BLOCKS:
        title_region = title_region.parent
    subtree_priors = [
        (_collect_subtrees(elements, roots), prior)
        for roots, prior in (*tag_priors, ({title_region}, _TITLE_PRIOR))
        if roots
    ]
    return [
        math.prod(
            prior for subtree, prior in subtree_priors if block.element in subtree
        )
        for block in blocks
    ]


def _compute_path_totals(
    blocks: Sequence[Block], paths: Sequence[Hashable]
) -> list[_PathTotals]:
    """Aggregate blocks by path and return the totals for each block's path."""
    totals: dict[Hashable, _PathTotals] = defaultdict(_PathTotals)
    for block, path in zip(blocks, paths):
        total = totals[path]
        total.blocks += 1
        total.chars += len(block.text)
        total.linked_chars += block.linked_chars
        total.marks += len(_PUNCTUATION.findall(block.text))
    return [totals[path] for path in paths]


def _smooth_scores(
    blocks: Sequence[Block], scores: Sequence[float], elements: Sequence[Element]
) -> list[float]:
    """Propagate each container's highest score to the blocks inside it, and to headings from the blocks after them.

    A path's container is its enclosing <article> or, outside articles, its nearest enclosing region.
    """
    containers: dict[Element | None, Element] = {None: elements[0]}
    for element in elements:
        parent_container = containers[element.parent]
        containers[element] = (
            element
            if element.tag in _REGION_TAGS and parent_container.tag != "article"
            else parent_container
        )

    max_scores: dict[Element | None, float] = defaultdict(float)
    for block, score in zip(blocks, scores):
        max_scores[containers[block.element]] = max(
            max_scores[containers[block.element]], score
        )
    for element in elements[1:]:
        # Text directly in <body> says nothing about sibling regions, so don't propagate its score to them.
        if (
            containers[element.parent] is not elements[0]
            or containers[element] is elements[0]
        ):
            max_scores[element] = max(max_scores[element], max_scores[element.parent])

    smoothed = [max_scores[block.element] for block in blocks]
    return [
        (
            max(
                smoothed[
                    index : index
                    + (_HEADING_LOOKAHEAD if block.element.tag == "h1" else 1)
                    + 1
                ]
            )
            if block.element.tag in HEADINGS
            else smoothed[index]
        )
        for index, block in enumerate(blocks)
    ]
