"""Parse an HTML page into leaf blocks of visible text, each with its tag path and layout features.

Like a browser, the parser tolerates malformed input: it closes unclosed elements and ignores unmatched end tags.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Inline elements continue the current text block. Any other element starts a new block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small"
    " source span strike strong sub sup svg time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
            | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References this long are not valid code points, and Python raises an error when parsing thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class LayoutFeatures(NamedTuple):
    """Features describing a block's size and position in the page, each scaled to roughly [0, 1]."""

    length: float
    link_share: float
    ends_sentence: bool
    parent_share: float  # fraction of the page's non-link text
    grandparent_share: float
    page_has_title: bool
    precedes_title: bool
    beside_title: bool  # inside the title's parent
    near_title: bool  # inside the title's grandparent
    levels_left: float  # nesting levels exited since the previous block
    levels_entered: float


class Block(NamedTuple):
    """A text block. ``path`` holds its ancestor tags, dot-prefixed class/id/role tokens, and leaf and parent tags."""

    text: str
    path: frozenset[str]
    shape: LayoutFeatures


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"  # nearest non-inline ancestor
    path: frozenset[str]
    depth: int
    is_hidden: bool
    is_link: bool
    first_block: int
    end_block: int = 0


class _Leaf(NamedTuple):
    text: str
    link_share: float
    element: _Element
    shallowest: int  # minimum depth reached since the previous leaf


def _parse_element(tag: str, attributes: str) -> tuple[set[str], bool]:
    """Return an element's path tokens and whether its content is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    # Ignore class/id/role on <html> and <body>: values like "has-sidebar" describe the whole page, not a block.
    names = (
        ""
        if tag in ("html", "body")
        else " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        tag in HIDDEN_TAGS
        or "hidden" in values
        or bool(_INVISIBLE_STYLE.search(values.get("style", "")))
    )
    return {tag, *(f".{word.lower()}" for word in _NAME_WORD.findall(names))}, is_hidden


class _BlockParser:
    """HTML parser that tracks the stack of open elements and collects leaf text blocks."""

    def __init__(self) -> None:
        self.leaves: list[_Leaf] = []
        self._open = [_Element("", None, frozenset(), 0, False, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shallowest = 0

    def read(self, html: str) -> list[_Leaf]:
        leading_text, *parts = _MARKUP.split(html)
        self._add_text(leading_text)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._pop()
        return self.leaves

    def _container(self) -> _Element:
        innermost = self._open[-1]
        return innermost.parent if innermost.tag in INLINE_TAGS else innermost

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_hidden:
            self._pieces.append(
                unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._open[-1].is_link:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._container()
            self.leaves.append(
                _Leaf(
                    text,
                    min(self._link_chars / len(text), 1.0),
                    element,
                    self._shallowest,
                )
            )
            self._shallowest = element.depth
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
            while (open_tag := self._container().tag) in IMPLICITLY_CLOSED_BY.get(
                tag, ()
            ) or (
                open_tag in ("p", "head")
                and tag not in VOID_TAGS
                and tag not in HIDDEN_TAGS
            ):
                self._pop()
        if tag in VOID_TAGS or (tag in HIDDEN_TAGS and attributes.endswith("/")):
            return
        enclosing = self._open[-1]
        parent = self._container()
        tokens, is_hidden = (
            _parse_element(tag, attributes)
            if attributes
            else ((tag,), tag in HIDDEN_TAGS)
        )
        is_link = enclosing.is_link or (tag == "a" and "href" in attributes.lower())
        path = (
            parent.path
            if tag in INLINE_TAGS or parent.path.issuperset(tokens)
            else parent.path.union(tokens)
        )
        self._open.append(
            _Element(
                tag,
                parent,
                path,
                parent.depth + 1,
                is_hidden or enclosing.is_hidden,
                is_link,
                len(self.leaves),
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        element = self._open[-1]
        if element.tag not in INLINE_TAGS:
            self._end_block()
            element.end_block = len(self.leaves)
            self._shallowest = min(self._shallowest, element.depth - 1)
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag


def parse_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in document order, with character references decoded and whitespace collapsed."""
    leaves = _BlockParser().read(html)
    cumulative_chars = [
        0.0,
        *accumulate(len(leaf.text) * (1 - leaf.link_share) for leaf in leaves),
    ]
    title_indices = [
        i
        for i, leaf in enumerate(leaves)
        if leaf.element.tag == "h1" and leaf.link_share < 1
    ]

    def get_ancestors(element: _Element) -> tuple[_Element, _Element]:
        parent = element.parent or element
        return parent, parent.parent or parent

    def get_text_share(element: _Element) -> float:
        return (
            cumulative_chars[element.end_block] - cumulative_chars[element.first_block]
        ) / (cumulative_chars[-1] or 1)

    title_index = max(
        title_indices,
        key=lambda i: get_text_share(get_ancestors(leaves[i].element)[0]),
        default=None,
    )
    beside_title = near_title = ()
    if title_indices:
        beside_title, near_title = (
            range(ancestor.first_block, ancestor.end_block)
            for ancestor in get_ancestors(leaves[title_index].element)
        )
    blocks, prev_depth = [], 0
    for i, (text, link_share, element, min_depth) in enumerate(leaves):
        parent, grandparent = get_ancestors(element)
        features = LayoutFeatures(
            length=math.log(len(text)) / 7,
            link_share=link_share,
            ends_sentence=text[-1] in ".!?。",
            parent_share=get_text_share(parent),
            grandparent_share=get_text_share(grandparent),
            page_has_title=bool(title_indices),
            precedes_title=i < (title_index or 0),
            beside_title=i in beside_title,
            near_title=i in near_title,
            levels_left=min(prev_depth - min_depth, 4) / 2,
            levels_entered=min(element.depth - min_depth, 4) / 2,
        )
        blocks.append(
            Block(
                text,
                element.path | {f"leaf:{element.tag}", f"parent:{parent.tag}"},
                features,
            )
        )
        prev_depth = element.depth
    return blocks
