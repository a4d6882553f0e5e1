"""Parse an HTML page into blocks of visible text, annotated with features from the markup."""

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they are parsed or rendered.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)
_FORMATTING_TAGS = set("b big code em font i s small span strike strong tt u".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that a start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    _HEADING_TAGS, _HEADING_TAGS
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply respond"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class names that start with these words describe a state or a topic, as in `has-sidebar`.
_QUALIFIER_PREFIXES = set("category has is no tag with without".split())
_RELEVANT_ATTRIBUTES = {"class", "hidden", "id", "role", "style"}
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Region(IntEnum):
    """The type of page region, inferred from the markup. `FURNITURE` denotes boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block. `markup` hashes the tags since the previous block, `path` its enclosing tags.

    `kinship` is the depth of the lowest common ancestor of the block and the page's headline.
    """

    text: str
    markup: list[int]
    path: int
    region: int
    kinship: int
    is_headline: bool
    is_link: bool


BLOCK_SCHEMA = (
    "struct<text: string, markup: array<int>, path: int, region: int, kinship: int,"
    " is_headline: boolean, is_link: boolean>"
)


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", html))
    # Drop unterminated markup, as browsers do. Parsing it as text takes quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    _assign_regions(
        parser.elements, sum(len(run.text) for run in parser.runs if not run.is_link)
    )
    h1_runs = (
        run for run in parser.runs if run.element.tag == "h1" and run.element.region
    )
    headline = max(h1_runs, key=_headline_rank, default=None)
    headline_ancestors = set()
    ancestor = headline and headline.element
    while ancestor:
        headline_ancestors.add(ancestor)
        ancestor = ancestor.parent
    for element in parser.elements[1:]:
        element.kinship = element.parent.kinship + (element in headline_ancestors)
        element.in_story = element.parent.in_story or (
            element in headline_ancestors and element.is_article
        )
        if (
            headline
            and headline.element.region == Region.ARTICLE
            and not element.in_story
        ):
            # Articles other than the one containing the headline are teasers or comments.
            element.region = min(element.region, Region.MAIN)
    return [
        Block(
            run.text,
            run.markup,
            elem.path,
            elem.region,
            elem.kinship,
            run is headline,
            run.is_link,
        )
        for run in parser.runs
        for elem in [run.element]
    ]


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    path: int = 0
    unseen: bool = False
    in_link: bool = False
    set_off: bool = False
    is_main: bool = False
    is_article: bool = False
    is_header: bool = False
    holds_lead: bool = False
    holds_furniture: bool = False
    chars: int = 0
    region: int = Region.UNMARKED
    kinship: int = 0
    in_story: bool = False


class _TextRun(NamedTuple):
    text: str
    markup: list[int]
    element: _Element
    is_link: bool


class _PageParser(HTMLParser):
    """Collects elements in document order, and the text runs between block boundaries."""

    def __init__(self) -> None:
        super().__init__()
        self._open = root = _Element("")
        root.block = root
        self.elements, self.runs = [root], []
        self._open_by_tag: dict[str, list[_Element]] = defaultdict(list)
        self._parts = []
        self._markup = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        if tag in _BLOCK_TAGS:
            self._end_implied(_IMPLIED_END_TAGS.get(tag, set()))
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        attributes = {name: value or "" for name, value in attrs}
        signature = f"<{tag} ".encode() + attributes.get(
            "class", ""
        ).encode().translate(None, b"0123456789")
        self._markup.append(zlib.crc32(signature) >> 1)
        if tag not in _VOID_TAGS:
            self._open = _create_element(self._open, tag, attributes)
            self._open.path = zlib.crc32(signature, self._open.parent.block.path) >> 1
            self._open_by_tag[tag].append(self._open)
            self.elements.append(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._markup.append(zlib.crc32(tag.encode()) >> 1)
        open_elements = self._open_by_tag[tag]
        if open_elements and (
            tag not in _FORMATTING_TAGS or open_elements[-1].block is self._open.block
        ):
            while self._close().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._open.in_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class would reject an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            is_link = self._link_chars > 0.6 * len(text)
            self.runs.append(_TextRun(text, self._markup, self._open.block, is_link))
            self._open.block.chars += 0 if is_link else len(text)
            self._markup = []
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _close(self) -> _Element:
        element = self._open
        if element.block is element:
            self.end_block()
        self._open = element.parent
        self._open_by_tag[element.tag].pop()
        return element

    def _end_implied(self, tags: set[str]) -> None:
        while (block := self._open.block).tag == "p" or block.tag in tags:
            while self._close() is not block:
                pass


def _create_element(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    element = _Element(tag, parent)
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.unseen = parent.unseen or tag in _IGNORED_TAGS
    element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    element.set_off = tag in _BOILERPLATE_TAGS
    element.is_header = tag == "header"
    element.is_main, element.is_article = tag == "main", tag == "article"
    if not _RELEVANT_ATTRIBUTES.isdisjoint(attributes):
        _apply_attributes(element, attributes)
    element.holds_lead = element.is_main or tag == "h1"
    return element


def _apply_attributes(element: _Element, attributes: dict[str, str]) -> None:
    role = attributes.get("role", "").lower()
    words = set()
    if element.tag not in ("html", "body", *_HEADING_TAGS):
        words.update(
            *map(
                _tokenize_name,
                [*attributes.get("class", "").split(), attributes.get("id", "")],
            )
        )
    element.unseen |= "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    element.set_off |= (
        role in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    element.is_header |= "header" in words
    element.is_main |= role == "main"
    element.is_article |= role == "article"


def _tokenize_name(name: str) -> list[str]:
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
    return [] if words and words[0] in _QUALIFIER_PREFIXES else words


def _headline_rank(title: _TextRun) -> tuple[int, bool, int]:
    """Rank a headline candidate. The site name is often an `h1` too, but is a link or shorter."""
    return title.element.region, not title.is_link, len(title.text)


def _wraps_article(element: _Element, page_chars: int) -> bool:
    """Detect layout wrappers around the article, such as a form or a div named for its sidebar."""
    if element.holds_lead:
        return element.is_main or element.is_article or element.chars > 0.5 * page_chars
    is_container = element.tag in ("div", "form", "table")
    return is_container and element.holds_furniture and element.chars > 0.9 * page_chars


def _assign_regions(elements: list[_Element], page_chars: int) -> None:
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_lead |= element.holds_lead
        element.parent.holds_furniture |= (
            element.holds_furniture or element.tag in _BOILERPLATE_TAGS
        )
    for element in elements[1:]:
        parent_region = element.parent.region
        # A header belongs to the article if it is inside one, or contains a headline and no menu.
        is_article_header = element.holds_lead and not element.holds_furniture
        is_article_header &= element.parent.tag not in ("", "html", "body")
        is_page_header = (
            element.is_header
            and parent_region == Region.UNMARKED
            and not is_article_header
        )
        is_boilerplate = (element.set_off or is_page_header) and not _wraps_article(
            element, page_chars
        )
        is_nested_article = (
            element.is_article
            and parent_region == Region.ARTICLE
            and not element.holds_lead
        )
        if not parent_region or is_nested_article or is_boilerplate:
            element.region = Region.FURNITURE
        elif element.is_article:
            element.region = Region.ARTICLE
        else:
            element.region = (
                max(parent_region, Region.MAIN) if element.is_main else parent_region
            )
