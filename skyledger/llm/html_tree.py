"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum, IntFlag
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class ElementKind(IntEnum):
    """Structural category of an element."""

    TEXT = 0
    PAGE = 1
    BOX = 2
    ARTICLE = 3
    PARAGRAPH = 4
    TITLE = 5
    HEADING = 6
    LIST = 7
    ITEM = 8
    TABLE = 9
    HEADER = 10
    FORM = 11
    FURNITURE = 12


class Hint(IntFlag):
    """Content or boilerplate signal inferred from an element's class, id or role."""

    NONE = 0
    CONTENT = 1
    FURNITURE = 2


# HTML block elements by kind, followed by the elements that need special handling.
_TAGS_BY_KIND = {
    ElementKind.BOX: "address center details div fieldset figure hgroup section",
    ElementKind.ARTICLE: "article main",
    ElementKind.PARAGRAPH: "blockquote caption figcaption p pre summary",
    ElementKind.TITLE: "h1",
    ElementKind.HEADING: "h2 h3 h4 h5 h6 legend",
    ElementKind.LIST: "dl ol ul",
    ElementKind.ITEM: "dd dt li",
    ElementKind.TABLE: "table tbody td tfoot th thead tr",
    ElementKind.HEADER: "header",
    ElementKind.FORM: "form",
    ElementKind.FURNITURE: "aside dialog footer menu nav",
}
_KIND_BY_TAG = {
    tag: kind for kind, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"body", "head", "html"}
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words commonly found in the class, id or role of main content and of boilerplate.
_CONTENT_WORDS = set("article body content entry main post prose story text".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion foot
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply responses search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)

_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
       | <({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
       | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes like "has-sidebar" describe what an element contains or lacks, not what it is.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#(\d{9,})")


class Forest:
    """The nodes of multiple pages in document order. Node ``i``'s subtree spans ``[i, ends[i])``.

    Elements without text are omitted.
    """

    def __init__(self, pages: Iterable[str | None]) -> None:
        self.nodes: list[Node] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        for html in pages:
            _Parser(self).read((html or "").removeprefix("\ufeff"))


class Node(NamedTuple):
    """An element or a text run. Only text runs have nonzero character counts."""

    parent: int
    kind: int
    hint: int = 0
    chars: int = 0
    link_chars: int = 0
    ends_sentence: bool = False


class _OpenElement(NamedTuple):
    """An open element, with the stack and node indices of the nearest block enclosing its text."""

    tag: str
    block: int
    node: int
    unseen: bool


class _Parser:
    def __init__(self, forest: Forest) -> None:
        self._forest = forest
        self._stack = [
            _OpenElement("", 0, self._add(Node(-1, ElementKind.PAGE)), False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars, self._line_ended = 0, False

    def read(self, html: str) -> None:
        position = 0
        for match in _MARKUP.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if tag and closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._text(html[position:])
        self._close_from(1)
        self._end_run()
        self._forest.ends[self._stack[0].node] = len(self._forest.nodes)

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._run.append(_decode(text))
            self._line_ended &= text.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(self._run[-1].strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        if tag == "hr" or (tag == "br" and self._line_ended):
            self._end_run()
        elif tag == "br":
            self._text(" ")
            self._line_ended = True
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return
        if kind:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block].tag in tags_to_close:
                self._close_from(self._stack[-1].block)
        elif tag == "a" == self._stack[-1].tag:
            self._close_from(len(self._stack) - 1)
        _, block_index, node_index, skip_text = self._stack[-1]
        hint, is_hidden = _read_attributes(attributes) if attributes else (0, False)
        skip_text = skip_text or is_hidden or tag in _NON_TEXT_TAGS
        if kind:
            self._end_run()
            block_index = len(self._stack)
            node_index = self._add(Node(node_index, kind, hint))
        self._stack.append(_OpenElement(tag, block_index, node_index, skip_text))
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        """Close an open element and its descendants. An inline end tag cannot close a block."""
        if not self._open_tags[tag]:
            if tag == "p":
                self._end_run()
            return
        top = self._stack[-1]
        lower_bound = 0 if tag in _KIND_BY_TAG or top.unseen else top.block
        for stack_index in range(len(self._stack) - 1, lower_bound, -1):
            if self._stack[stack_index].tag == tag:
                return self._close_from(stack_index)

    def _close_from(self, stack_index: int) -> None:
        forest = self._forest
        while len(self._stack) > stack_index:
            tag, block_index, node_index, _ = self._stack[-1]
            if block_index == len(self._stack) - 1:
                self._end_run()
                forest.ends[node_index] = len(forest.nodes)
                if node_index == len(forest.nodes) - 1:
                    del (
                        forest.nodes[node_index],
                        forest.ends[node_index],
                        forest.texts[node_index],
                    )
            self._stack.pop()
            self._open_tags[tag] -= 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._stack[-1].node
            ends_sentence = text[-1] in '.!?"”。'
            self._add(
                Node(
                    parent,
                    ElementKind.TEXT,
                    0,
                    len(text),
                    self._link_chars,
                    ends_sentence,
                ),
                text,
            )
        self._run, self._link_chars = [], 0

    def _add(self, node: Node, text: str = "") -> int:
        self._forest.nodes.append(node)
        self._forest.texts.append(text)
        self._forest.ends.append(len(self._forest.nodes))
        return len(self._forest.nodes) - 1


def _decode(text: str) -> str:
    """Decode character references, first truncating numeric ones too long for Python to parse."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return (
        _infer_hint(" ".join(values.get(name, "") for name in ("class", "id", "role"))),
        is_hidden,
    )


@lru_cache(maxsize=1024)
def _infer_hint(names: str) -> int:
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    content_hint = Hint.CONTENT if words & _CONTENT_WORDS else Hint.NONE
    return int(
        content_hint | (Hint.FURNITURE if words & _BOILERPLATE_WORDS else Hint.NONE)
    )
