"""Convert HTML to lines of text: one line per text block, with blank lines at container boundaries."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))"
    rf"|(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Tags grouped by their effect on text layout.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_ITEM_TAGS = {"li", "dt", "dd", "td", "th", "tr"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTROL_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_CONTAINER_TAGS = {
    "article",
    "body",
    "center",
    "div",
    "main",
    "section",
    "td",
    *_BOILERPLATE_TAGS,
}
_BLOCK_TAGS = {
    *(
        "address",
        "blockquote",
        "caption",
        "details",
        "dl",
        "figcaption",
        "figure",
        "hr",
        "ol",
        "pre",
        "summary",
    ),
    *("table", "ul", *_PARAGRAPH_TAGS, *_ITEM_TAGS, *_CONTAINER_TAGS),
}
# Boilerplate keywords in a class, id or role. Names that describe a wrapper's contents ("has-sidebar") are excluded.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!tag[-_])(?<!category[-_])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|disqus"
    r"|foot|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related"
    r"|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|topbar)(?![a-z])"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_RE = re.compile(r"&#([0-9]{9,})")
_BLANK_LINES_PER_CONTAINER = 2
_MENU_LINK_DENSITY = 0.7


class Line(NamedTuple):
    """A text block. ``place`` is a hash of its container path, shared by all lines within a marked-up article."""

    text: str = ""
    place: int = 0
    in_article: bool = False
    is_headline: bool = False


def strip_markup(markup: str, trust_names: bool = True) -> list[Line]:
    """Parse HTML into lines, dropping scripts, styles, menus and elements marked up as boilerplate."""
    parser, offset = _PageParser(trust_names), 0
    for match in _MARKUP_RE.finditer(markup):
        if match.start() > offset:
            parser.write(markup[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.write(markup[offset:])
    parser.end_line()
    return parser.lines


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    place: int = 0
    in_article: bool = False
    in_link: bool = False
    hidden_by: str = ""


class _PageParser:
    """Track the stack of open elements and collect their text into lines."""

    def __init__(self, trust_names: bool) -> None:
        self.lines: list[Line] = []
        self._trust_names = trust_names
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked, self._after_break = 0, False

    def write(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden_by:
            self._parts.append(text := _unescape_html(text))
            self._linked += len(text.strip()) * element.in_link
            self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self.end_line()
            self._parts.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_line()
            block = self._open[-1].block
            if block == "p" or (block == tag and tag in _ITEM_TAGS):
                self.close(block)
        elif tag == "a":
            self.close(tag)
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, attributes, self._trust_names
                )
            )
            self._open_tags[tag] += 1
            self._mark_edge(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            self._mark_edge(closed_tag)
            if closed_tag == tag:
                break

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._open[-1]
            is_prose = element.in_article and element.block in _PARAGRAPH_TAGS
            is_menu = self._linked > _MENU_LINK_DENSITY * len(text) and not is_prose
            self.lines.append(
                Line()
                if is_menu
                else Line(
                    text, element.place, element.in_article, element.block == "h1"
                )
            )
        self._parts, self._linked = [], 0

    def _mark_edge(self, tag: str) -> None:
        if tag in _CONTAINER_TAGS:
            self.lines += [Line()] * _BLANK_LINES_PER_CONTAINER


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated because Python rejects very long integer strings. Eight digits already
    exceed the Unicode range, so the result is unaffected.
    """
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF_RE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _create_child_element(
    parent: _Element, tag: str, attributes: str, trust_names: bool
) -> _Element:
    """Derive an element's parser state from its tag, attributes and parent."""
    block = tag if tag in _BLOCK_TAGS else parent.block
    if parent.hidden_by and tag not in _CONTAINER_TAGS:
        return _Element(tag, block, hidden_by=parent.hidden_by)
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }
    is_main = "main" in (tag, attrs.get("role"))
    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    # Keep the main content even inside a wrapper classified as boilerplate, such as a form around the whole page.
    force_visible = is_main or (is_article and parent.hidden_by == "form")
    is_boilerplate = _is_boilerplate(parent, tag, attrs) or (
        trust_names and _has_boilerplate_name(tag, attrs)
    )
    hidden_by = (
        "" if force_visible else parent.hidden_by or (tag if is_boilerplate else "")
    )
    path_hash = parent.place
    if tag in _CONTAINER_TAGS and not parent.in_article:
        path_hash = hash((path_hash, tag, attrs.get("class"), attrs.get("id")))
    return _Element(
        tag,
        block,
        path_hash,
        parent.in_article or is_article,
        parent.in_link or "href" in attrs,
        hidden_by,
    )


def _is_boilerplate(parent: _Element, tag: str, attrs: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS:
        return not (tag == "header" and parent.in_article)
    return "hidden" in attrs or (
        "style" in attrs and bool(_HIDDEN_STYLE_RE.search(attrs["style"]))
    )


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    if not attrs or tag == "body" or tag not in _BLOCK_TAGS:
        return False
    names = " ".join(attrs.get(attribute, "") for attribute in ("class", "id", "role"))
    return bool(
        _BOILERPLATE_NAME_RE.search(re.sub("(?<=[a-z])(?=[A-Z])", "-", names).lower())
    )
