"""Split a web page into blocks of visible text, annotated with features from the markup."""

import re
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories: block-level, void, non-content (not rendered as text), boilerplate and heading.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords within a class, id or role identify boilerplate and page headers. Articles require a full name match.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr login menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_KEYWORDS = frozenset("header masthead topbar".split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"main|article|story|(article|entry|main|post|story)[-_]?(body|content|text)"
)
# A class such as "has-sidebar" or "tag-cookies" describes an element's state or topic, not its role in the page.
_QUALIFIER_PATTERN = re.compile(r"(category|has|is|no|tag|with|without)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# HTMLParser raises on unknown marked sections and on numeric character references with thousands of digits.
_MARKED_SECTION_PATTERN = re.compile(r"<!\[")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Region(Enum):
    """The page region that contains an element."""

    UNMARKED = auto()
    ARTICLE = auto()
    FORM = auto()
    """Boilerplate, except for any article marked up inside it, since some sites wrap whole pages in a form."""
    FRAME = auto()
    UNSEEN = auto()


class TextBlock(NamedTuple):
    """Text with collapsed whitespace. ``link_density`` is the fraction of non-whitespace characters inside links."""

    text: str
    link_density: float
    region: Region
    is_heading: bool
    in_main: bool


class _Element(NamedTuple):
    tag: str
    region: Region
    block_tag: str
    in_main: bool


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's blocks in order, with character references decoded. Parsing malformed HTML is best-effort."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub("�", _MARKED_SECTION_PATTERN.sub("<! [", html))
    )
    # Skip close() if the page ends in a truncated tag or comment, which it would emit as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._open = [_Element("", Region.UNMARKED, "", False)]
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked: list[str] = []
        self._holder = self._open[0]
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self._close(self._open[-1].block_tag)
        elif tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
            in_code = parent.block_tag == "pre" or self._depth["code"] > 0
            attr_map = dict(attrs)
            in_main = parent.in_main or _is_main(tag, attr_map)
            self._open.append(
                _Element(
                    tag,
                    _classify_region(tag, attr_map, parent.region, in_code),
                    block_tag,
                    in_main,
                )
            )
            self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.region is Region.UNSEEN:
            return
        self._parts.append(data)
        if not data.isspace():
            self._holder, self._after_break = element, False
            if self._depth["a"]:
                self._linked.extend(data.split())

    def end_block(self) -> None:
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            link_density = sum(map(len, self._linked)) / (len(text) - len(words) + 1)
            is_heading = self._holder.block_tag in _HEADING_TAGS
            self.blocks.append(
                TextBlock(
                    text,
                    link_density,
                    self._holder.region,
                    is_heading,
                    self._holder.in_main,
                )
            )
        self._parts, self._linked = [], []

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._depth[self._open.pop().tag] -= 1


def _is_hidden(attrs: dict[str, str | None]) -> bool:
    return "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )


def _is_main(tag: str, attrs: dict[str, str | None]) -> bool:
    return tag == "main" or attrs.get("role") == "main"


def _classify_region(
    tag: str, attrs: dict[str, str | None], parent_region: Region, in_code: bool
) -> Region:
    # Some pages hide their whole body until a script has run.
    if tag in ("html", "body"):
        return parent_region
    if (
        parent_region is Region.UNSEEN
        or tag in _NON_CONTENT_TAGS
        or attrs
        and _is_hidden(attrs)
    ):
        return Region.UNSEEN
    if _is_main(tag, attrs):
        return Region.ARTICLE
    # In code blocks, classes such as "comment" are only used for syntax highlighting.
    if parent_region is Region.FRAME or in_code and tag not in _BLOCK_TAGS:
        return parent_region
    names, words = [], set()
    if attrs:
        if attrs.get("aria-hidden") == "true":
            return Region.UNSEEN
        # A heading's id is usually a slug of its text, so it may contain any keyword.
        keys = (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
        names = [
            name
            for key in keys
            for name in (attrs.get(key) or "").split()
            if not _QUALIFIER_PATTERN.match(name)
        ]
        words = {word.lower() for name in names for word in _WORD_PATTERN.findall(name)}
    is_page_header = parent_region is not Region.ARTICLE and (
        tag == "header" or not words.isdisjoint(_HEADER_KEYWORDS)
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
    ):
        return Region.FRAME if tag in _BLOCK_TAGS else Region.UNSEEN
    if tag == "article" or any(
        _ARTICLE_NAME_PATTERN.fullmatch(name.lower()) for name in names
    ):
        return Region.ARTICLE
    return Region.FORM if tag == "form" else parent_region
