"""Strip HTML markup from a page, producing one line per block of text."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from itertools import count

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        (?:[^>]*+(?<=/)> | .*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed every code point; thousands would hit Python's int conversion limit.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by how the parser handles them. All other tags are treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split(),
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_PAGE_LEVEL_TAGS = frozenset("body html main".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo promotion related replies reply respond share sharing side sidebar
    sidenav signup social sponsor sponsored submenu subscribe toolbar topbar trending
    widget""".split()
)
# Keywords that mark a class as a wrapper's modifier (e.g. "has-sidebar") rather than boilerplate.
_LAYOUT_NAMES = frozenset("category has layout no tag with without".split())


class Region(IntEnum):
    """The most specific page region that contains a line, according to the markup."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


_REGIONS = {"main": Region.MAIN, "article": Region.ARTICLE}


@dataclass(frozen=True)
class Line:
    text: str = ""
    length: int = 0  # length of non-link text; 0 if the line is mostly links
    region: Region = Region.PAGE
    heading: int = 0  # heading level; 0 if not a heading


def strip_markup(page: str, gap: int, keep_forms: bool = False) -> list[Line]:
    """Return the non-boilerplate text blocks, with `gap` blank lines at each container boundary.

    Names such as "content-sidebar-wrap" or "comments-open" can be false positives. Containers are
    therefore kept if they hold most of the text and a marked-up article with the page's only title.
    """
    boilerplate_tags = _BOILERPLATE_TAGS - {"form"} if keep_forms else _BOILERPLATE_TAGS
    parser = _LineParser(gap, boilerplate_tags)
    lines = parser.read(page)
    if not parser.around_title or any(
        line.heading == 1 and line.length for line in lines
    ):
        return lines
    reparsed_lines = _LineParser(gap, boilerplate_tags, parser.around_title).read(page)
    return (
        reparsed_lines
        if text_length(reparsed_lines) > 2 * text_length(lines)
        else lines
    )


def text_length(lines: list[Line]) -> int:
    return sum(line.length for line in lines)


@dataclass
class _Element:
    tag: str
    number: int = 0  # position in document order
    region: Region = Region.PAGE
    is_furniture: bool = False
    in_link: bool = False
    has_edges: bool = False
    holds_blocks: bool = False


class _LineParser:
    """Single-pass HTML parser that tolerates unclosed tags."""

    def __init__(
        self,
        gap: int,
        boilerplate_tags: frozenset[str],
        wrappers: frozenset[int] = frozenset(),
    ):
        self.around_title: frozenset[int] = (
            frozenset()
        )  # containers enclosing a stripped title
        self._wrappers = wrappers
        self._numbers = count(1)
        self._gap = [Line()] * gap
        self._furniture = boilerplate_tags
        self._lines: list[Line] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def read(self, page: str) -> list[Line]:
        pos = int(page.startswith("\ufeff"))
        for markup in _MARKUP.finditer(page):
            self._add_text(page[pos : markup.start()])
            pos = markup.end()
            if markup["slash"]:
                self._close(markup["tag"].lower())
            elif markup["tag"]:
                self._start(markup["tag"].lower(), markup["rest"])
        self._add_text(page[pos:])
        self._end_line()
        return self._lines

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            text = html.unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._open[-1].in_link:
                self._linked += len(" ".join(text.split()))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._add_break()
        if tag in _BLOCK_TAGS:
            self._begin_block()
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag in _HEADING_TAGS or self._open[-1].tag in _HEADING_TAGS:
            # A heading's id is a slug of its text (e.g. "side-effects"), not a page region name.
            attributes.pop("id", None)
        self._open.append(element := self._child(tag, attributes))
        self._open_tags[tag] += 1
        if (
            tag == "h1"
            and element.is_furniture
            and element.region
            and not self.around_title
        ):
            self.around_title = frozenset(
                e.number for e in self._open if e.tag in _CONTAINER_TAGS
            )

    def _begin_block(self) -> None:
        if self._open_tags["p"]:
            self._close("p")
        self._divide()

    def _divide(self) -> None:
        """End the current line and mark the open element as containing multiple blocks."""
        if not self._open[-1].holds_blocks:
            self._open[-1].holds_blocks = True
            self._mark_edge()
        self._end_line()

    def _add_break(self) -> None:
        """Treat a single <br> as whitespace and two in a row as the end of a block."""
        if self._after_break:
            self._divide()
        self._add_text(" ")
        self._after_break = True

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        number = next(self._numbers)
        in_article = parent.region == Region.ARTICLE
        region = _REGIONS.get(tag) or _REGIONS.get(attributes.get("role"), Region.PAGE)
        matches_boilerplate = tag in self._furniture or _has_boilerplate_name(
            tag, attributes, in_article
        )
        is_boilerplate = (
            parent.is_furniture
            or _is_hidden(tag, attributes)
            or (matches_boilerplate and number not in self._wrappers)
        )
        is_container = tag in _CONTAINER_TAGS and (tag != "section" or bool(attributes))
        return _Element(
            tag,
            number,
            max(region, parent.region),
            is_boilerplate,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            has_edges=is_container and not (is_boilerplate or in_article),
        )

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_line()
            if self._open[-1].holds_blocks:
                self._mark_edge()
            self._open_tags[self._open.pop().tag] -= 1

    def _mark_edge(self) -> None:
        if self._open[-1].has_edges and self._lines and self._lines[-1].text:
            self._lines += self._gap

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            length = 0 if 3 * self._linked > 2 * len(text) else len(text) - self._linked
            heading = min(
                (int(tag[1]) for tag in _HEADING_TAGS if self._open_tags[tag]),
                default=0,
            )
            self._lines.append(Line(text, length, self._open[-1].region, heading))
        self._pieces, self._linked = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in _PAGE_LEVEL_TAGS:
        return False
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style", ""))
    )


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str], in_article: bool
) -> bool:
    if tag == "header" and not in_article:
        return True
    if not attributes or tag in _PAGE_LEVEL_TAGS:
        return False
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = {part.lower() for part in _NAME_PART.findall(name)}
        is_page_header = not in_article and parts - {"page", "site", "top"} == {
            "header"
        }
        if is_page_header or (parts & _BOILERPLATE_NAMES and not parts & _LAYOUT_NAMES):
            return True
    return False
