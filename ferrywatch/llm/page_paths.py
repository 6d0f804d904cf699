"""Parse a web page into text blocks, each with its root-to-leaf path of block-level tags."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML element names, grouped by their effect on text structure.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("article center div form main section".split())
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header".split()
    )
    | set(
        "hgroup hr legend li menu nav ol p pre summary table tbody td tfoot th thead tr ul".split()
    )
)
_IMPLIED_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that indicate boilerplate, matched after stripping a trailing "s".
_BOILERPLATE_WORDS = re.compile(
    r"ad|advert\w*|alert|banner|breadcrumb|comment|commentlist|complementary|consent|contentinfo|cookie|copyright"
    r"|dialog|disclaimer|discussion|feedback|foot|footer|gdpr|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|pager|pagination|popular|popup|promo|recommended|related|repl(?:y|ie)|respond|response|search"
    r"|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe|talkback|teaser|toolbar|topbar|trending|widget"
)
# Keywords that indicate the article itself.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _PathSegment(NamedTuple):
    """One element of a tag path: its tag, its class, id and role names, and a boilerplate flag."""

    tag: str
    names: str
    furniture: bool


@dataclass(eq=False, slots=True)
class TagPath:
    """A sequence of tags and class names. Elements with the same sequence from the root share one path.

    Elements containing an ``h1`` get a separate path, to distinguish an article from teasers with the same markup.
    """

    parent: "TagPath | None"
    tag: str
    furniture: bool
    elements: int = 0


@dataclass(slots=True)
class TextBlock:
    """Text between two block boundaries, with character references decoded and whitespace collapsed."""

    path: TagPath
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    """An open tag, with the index of its nearest block-level element (itself or an ancestor)."""

    tag: str
    element: int
    linked: bool
    shown: bool


@lru_cache(maxsize=4096)
def _build_path_segment(tag: str, attributes: str) -> _PathSegment:
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Strip digits because ids are numbered per element. Ignore heading ids, which only repeat the heading text.
    normalised_id = (
        "" if tag in HEADING_TAGS else re.sub(r"\d+", "", attr_values.get("id", ""))
    )
    names = " ".join(
        [attr_values.get("class", ""), normalised_id, attr_values.get("role", "")]
    )
    words = {word.lower().removesuffix("s") for word in _NAME_WORD.findall(names)}
    is_hidden = "hidden" in attr_values or _HIDDEN_STYLE.search(
        attr_values.get("style", "")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or any(map(_BOILERPLATE_WORDS.fullmatch, words))
    )
    if tag == "header" or tag in CONTAINER_TAGS and "header" in words:
        tag = "hgroup" if words & _ARTICLE_WORDS else "header"
    return _PathSegment(tag, names, bool(is_boilerplate))


class _PageParser:
    """Single-pass HTML parser state. Unmatched end tags are ignored and missing ones are inferred."""

    def __init__(self) -> None:
        self.elements: list[tuple[int, _PathSegment]] = [
            (0, _build_path_segment("body", ""))
        ]
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [_OpenTag("body", 0, linked=False, shown=True)]
        self._open_by_tag: dict[str, list[_OpenTag]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, raw: str) -> None:
        if self._open[-1].shown:
            self._parts.append(
                text := html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw))
            )
            self._link_chars += len(text.strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    (self._open[-1].element, text, min(self._link_chars, len(text)))
                )
            self._parts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self.elements[self._open[-1].element][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(current_tag)
        if tag == "br":
            self._parts.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/'))
        ):
            return
        (_, parent_idx, in_link, is_visible), segment = self._open[
            -1
        ], _build_path_segment(tag, attributes)
        if tag in _BLOCK_TAGS:
            self.elements.append((parent_idx, segment))
            open_tag = _OpenTag(tag, len(self.elements) - 1, in_link, is_visible)
        else:
            is_link = tag == "a" and "href" in attributes.lower()
            open_tag = _OpenTag(
                tag,
                parent_idx,
                in_link or is_link,
                is_visible and not segment.furniture,
            )
        self._open.append(open_tag)
        self._open_by_tag[tag].append(open_tag)

    def end(self, tag: str) -> None:
        if not self._open_by_tag[tag]:
            return
        open_tag = self._open_by_tag[tag][-1]
        closed_tag = None
        # An inline formatting tag opened outside the current block must not close that block.
        if (
            tag not in _BLOCK_TAGS
            and open_tag.element != self._open[-1].element
            and open_tag.shown
            and not open_tag.linked
        ):
            return
        while closed_tag is not open_tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open_by_tag[self._open.pop().tag].pop()


def _build_tag_paths(elements: list[tuple[int, _PathSegment]]) -> list[TagPath]:
    """Build each element's tag path from its parent index and path segment."""
    contains_h1 = [segment.tag == "h1" for _, segment in elements]
    for i in reversed(range(len(elements))):
        contains_h1[elements[i][0]] |= contains_h1[i]
    paths = [TagPath(None, "body", furniture=False, elements=1)]
    path_cache = {}
    for (parent_idx, segment), has_h1 in zip(elements[1:], contains_h1[1:]):
        paths.append(
            path_cache.setdefault(
                (paths[parent_idx], segment, has_h1),
                TagPath(paths[parent_idx], segment.tag, segment.furniture),
            )
        )
        paths[-1].elements += 1
    return paths


def parse_page(markup: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths, parents first, and its visible text blocks in document order."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            parser.text(markup[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(markup[position:])
    parser.end_block()
    paths = _build_tag_paths(parser.elements)
    return list(dict.fromkeys(paths)), [
        TextBlock(paths[element_idx], *content)
        for element_idx, *content in parser.blocks
    ]
