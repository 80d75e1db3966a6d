"""Parse HTML into leaf blocks: runs of visible text between block-level tags, each with its chain of ancestors.

The parser is lenient and runs in linear time. Tags may be unclosed, unmatched or truncated, and may nest to any depth.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tag names, grouped by how they are rendered or closed.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"((?:[^<]++|<(?![a-z/!?]))++)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTES}>?(.*?)(?:</\2(?![\w-])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``names`` holds its class, id and role; heading ids are omitted as they only repeat the text."""

    tag: str
    parent: "Element | None" = None
    names: str = ""
    block_tag: str = ""
    is_hidden: bool = False
    is_link: bool = False
    depth: int = 0


@dataclass(slots=True)
class Block:
    """A leaf block: its normalised ``text``, link character count (``linked``) and enclosing ``element``."""

    text: str
    linked: int
    element: Element


class Page:
    """A parsed page: its ``title``, ``elements`` (parents first) and ``blocks``, in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("")]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._runs = []
        for (
            text,
            raw_tag,
            raw_text,
            closing_slash,
            tag,
            attribute_text,
        ) in _TOKEN.findall(html.removeprefix("\ufeff")):
            if text:
                if not self._current.is_hidden:
                    self._runs.append((_decode_entities(text), self._current))
            elif closing_slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attribute_text)
            elif raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(raw_text).split())
        self._end_block()

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._current.block_tag in (
                "p",
                *_IMPLICITLY_CLOSED_TAGS.get(tag, "").split(),
            ):
                self._close(self._current.block_tag)
        parent = self._current
        if tag == "br":
            self._runs.append((" ", parent))
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attribute_text.endswith("/")):
            return
        block_tag = tag if tag in BLOCK_TAGS else parent.block_tag
        is_hidden = parent.is_hidden or tag in _SKIPPED_TAGS
        element = Element(
            tag, parent, "", block_tag, is_hidden, parent.is_link, parent.depth + 1
        )
        if attribute_text:
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(attribute_text)
            }
            name_attributes = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            )
            element.names = " ".join(
                attributes[name] for name in name_attributes if name in attributes
            )
            element.is_hidden |= "hidden" in attributes or bool(
                _INVISIBLE_STYLE.search(attributes.get("style", ""))
            )
            element.is_link |= tag == "a" and "href" in attributes
        self._open[tag] += 1
        self._current = element
        self.elements.append(element)

    def _close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            closed_tag = self._current.tag
            if closed_tag in BLOCK_TAGS:
                self._end_block()
            self._open[closed_tag] -= 1
            self._current = self._current.parent
            if closed_tag == tag:
                break

    def _end_block(self) -> None:
        if not self._runs:
            return
        runs, self._runs = self._runs, []
        if text := " ".join("".join(text for text, _ in runs).split()):
            elements = [element for text, element in runs if not text.isspace()]
            link_chars = sum(
                len(text.strip()) for text, element in runs if element.is_link
            )
            self.blocks.append(
                Block(
                    text,
                    min(link_chars, len(text)),
                    lowest_common_ancestor(elements[0], elements[-1]),
                )
            )


def lowest_common_ancestor(first: Element, second: Element) -> Element:
    """Return the deepest element whose subtree includes both elements, which may be one of the two."""
    while first is not second:
        first, second = (
            (first.parent, second)
            if first.depth >= second.depth
            else (first, second.parent)
        )
    return first


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric references are truncated first, as integer conversion would fail."""
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text)) if "&" in text else text
