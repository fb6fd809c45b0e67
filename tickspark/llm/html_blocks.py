"""Lenient HTML parser that splits a page into text blocks with references to their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Unterminated markup extends to the end of the page, as in browsers. The standard library parser
# instead retries from each "<", which takes minutes on some small malformed pages.
_MARKUP = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ))
      | < (?P<is_end>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
      | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}

# Element categories based on the HTML standard: inline, void, and those that render no page text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea "
    "title video".split()
)
# These tags can be omitted or repeated without changing the page.
_IMPLIED_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert announcement aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_MODIFIER_PREFIX = re.compile(r"\b(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits, and eight digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Elements with the same sequence of tags and names from the root share a `path` id."""

    tag: str
    parent: "Element | None"
    path: int
    is_unseen: bool = False
    is_furniture: bool = False


@dataclass(slots=True)
class Block:
    text: str
    linked_chars: int
    element: Element


class _BlockBuilder:
    """Builds text blocks from tags and text in document order, inferring missing end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements = [Element("body", None, 0)]
        self._open = self.elements[:]
        self._open_tags: Counter[str] = Counter()
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = self._after_break = False
        self._skipped_inline: list[str] = []

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes
            if (
                tag in self._skipped_inline[:1]
                or not self._skipped_inline
                and _is_hidden(attributes)
            ):
                self._skipped_inline.append(tag)
        elif tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID_TAGS and tag not in _IMPLIED_TAGS:
            self._start_element(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            self._in_link &= tag != "a"
            if tag in self._skipped_inline[:1]:
                self._skipped_inline.pop()
        elif self._open_tags[tag]:
            while self._close_element() != tag:
                pass
        elif tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._close_element()

    def text(self, data: str) -> None:
        if self._open[-1].is_unseen or self._skipped_inline:
            return
        self._pieces.append(data)
        self._after_break &= data.isspace()
        if self._in_link:
            self._linked_chars += len(data.strip())

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close_element()
        self._end_block()

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in _NON_CONTENT_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, HEADINGS if tag == "p" else ())
            while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
                self._close_element()
        parent = self._open[-1]
        words = _tokenize_attributes(attributes)
        path_segment = (tag, attributes.get("class"), words)
        # Top-level divs with no class, id or role words can only be distinguished by position.
        position = (
            len(self.elements)
            if tag == "div" and parent.parent is None and not words
            else 0
        )
        element = Element(
            tag,
            parent,
            self._paths.setdefault(
                (parent.path, path_segment, position), len(self._paths) + 1
            ),
            parent.is_unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes),
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words),
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close_element(self) -> str:
        tag = self._open[-1].tag
        if tag not in _NON_CONTENT_TAGS and not self._open[-1].is_unseen:
            self._end_block()
            self._in_link = False
            self._skipped_inline.clear()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._open[-1].is_unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._linked_chars, len(text)), self._open[-1])
            )
        self._pieces.clear()
        self._linked_chars, self._after_break = 0, False


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Parse `html` into its visible text blocks and all block-level elements, both in document order.

    Character references are decoded and whitespace is collapsed. One <br> becomes a space; two in a row end a block.
    """
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
    builder, position = _BlockBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(unescape(html[position : markup.start()]))
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["is_end"]:
            builder.end_tag(tag)
        elif tag:
            attribute_pairs = _ATTRIBUTE.findall(markup["attributes"])
            builder.start_tag(
                tag,
                {name.lower(): value.strip("\"'") for name, value in attribute_pairs},
            )
            if markup["attributes"].endswith("/") and tag not in _INLINE_TAGS:
                builder.end_tag(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.text(unescape(html[position:]))
    builder.finish()
    return builder.blocks, builder.elements


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "style" in attributes
        and bool(_HIDDEN_STYLE.search(attributes["style"]))
    )


def _tokenize_attributes(attributes: dict[str, str]) -> tuple[str, ...]:
    """Split an element's class, id and role into lowercase words. Digits are dropped, so "p1" and "p2" match."""
    if not attributes:
        return ()
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    non_modifiers = (name for name in names if not _MODIFIER_PREFIX.search(name))
    return tuple(
        word.lower() for name in non_modifiers for word in _NAME_WORD.findall(name)
    )
