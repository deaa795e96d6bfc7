"""Split an HTML page into blocks of visible text in a single linear pass that tolerates malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from reeltone.llm.html_names import HEADINGS, BoilerplateSignal, marks_of

_BLOCK_TAGS = HEADINGS | {
    "address",
    "article",
    "aside",
    "blockquote",
    "body",
    "caption",
    "center",
    "dd",
    "details",
    "dialog",
    "div",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "footer",
    "form",
    "header",
    "hr",
    "legend",
    "li",
    "main",
    "menu",
    "nav",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "td",
    "th",
    "tr",
    "ul",
}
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
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_CODE_TAGS = {"code", "kbd", "pre", "samp"}

# Unterminated markup matches to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | (?P<closes>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# A decimal character reference with more digits than any code point needs. It may exceed Python's int conversion limit.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*+([0-9]*+)")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``number`` is its index in document order, and ``last`` is the index of its last descendant.

    ``holder`` is the nearest block-level ancestor. Among the element and its ancestors, ``area`` is the nearest
    article or main area, ``suspect`` the nearest with a ``REGION`` or ``TOPIC`` boilerplate signal, and ``hinted``
    the nearest with only a ``HINT``.
    """

    tag: str = ""
    number: int = 0
    last: int = 0
    parent: "Element | None" = None
    holder: "Element | None" = None
    area: "Element | None" = None
    suspect: "Element | None" = None
    hinted: "Element | None" = None
    n_suspects: int = 0
    is_article: bool = False
    holds_title: bool = False
    # Respectively: inside definite boilerplate, and inside an off-topic element that contains no <h1> or <main>.
    is_furniture: bool = False
    is_beside_the_point: bool = False

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.last


class Block(NamedTuple):
    text: str
    link_density: float
    element: Element

    @property
    def is_heading(self) -> bool:
        return self.element.tag in HEADINGS


class _OpenElement(NamedTuple):
    """A parser stack entry: an open element, the innermost open ``block``, and the flags that apply to its text."""

    element: Element
    block: Element
    in_link: bool = False
    in_code: bool = False
    is_cut_out: bool = False


def split_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser, offset = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.add_text(page[offset : match.start()])
        offset = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[offset:])
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._elements = [Element()]
        self._open = [_OpenElement(self._elements[0], self._elements[0])]
        self._n_open = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if self._open[-1].is_cut_out:
            return
        text = html.unescape(
            _LONG_REFERENCE.sub(lambda match: f"&#0{match[1][:8]}", raw_text)
        )
        self._parts.append(text)
        if self._open[-1].in_link:
            self._link_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append(
                Block(text, self._link_chars / len(text), self._open[-1].block)
            )
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._open[-1].block.tag
            if enclosing_tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag, ()
            ):
                self.close(enclosing_tag)
        elif tag == "a":
            self.close(tag)
        elif tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS and attributes[-2:] not in ("/", " /", '"/', "'/"):
            self._open.append(self._enter(tag, attributes))
            self._n_open[tag] += 1

    def _enter(self, tag: str, attributes: str) -> _OpenElement:
        parent, block, in_link, in_code, skip_text = self._open[-1]
        hints = marks_of(
            tag, "" if tag == "a" or in_code else attributes, parent.area is not None
        )
        index = len(self._elements)
        parent_block = None if block.tag in ("", "body") else block
        element = Element(
            tag,
            index,
            index,
            parent,
            parent_block,
            parent.area,
            parent.suspect,
            parent.hinted,
        )
        self._elements.append(element)
        element.is_article, element.holds_title = hints.is_article, tag == "h1"
        element.is_furniture = hints.doubt is BoilerplateSignal.CERTAIN or (
            parent.is_furniture and tag != "main"
        )
        element.is_beside_the_point, element.n_suspects = (
            hints.doubt is BoilerplateSignal.TOPIC,
            parent.n_suspects,
        )
        if hints.doubt is BoilerplateSignal.HINT:
            element.hinted = element
        elif hints.doubt in (BoilerplateSignal.REGION, BoilerplateSignal.TOPIC):
            element.suspect, element.n_suspects = element, parent.n_suspects + 1
        if tag == "article" or (
            (hints.is_article or hints.is_main)
            and not (parent.area and parent.area.is_article)
        ):
            element.area = element
        is_block = tag in _BLOCK_TAGS
        in_link = in_link or (tag == "a" and "href" in attributes.lower())
        skip_text = not is_block and (skip_text or hints.is_only_that)
        return _OpenElement(
            element,
            element if is_block else block,
            in_link,
            in_code or tag in _CODE_TAGS,
            skip_text,
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > max(target_depth, 0):
            if self._open[-1].element.tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._open.pop().element.tag] -= 1

    def finish(self) -> list[Block]:
        """Compute the element fields that depend on descendants and return the blocks."""
        self.end_block()
        main_ancestors = set()
        for element in reversed(self._elements[1:]):
            parent = element.parent
            parent.last, parent.holds_title = (
                max(parent.last, element.last),
                parent.holds_title or element.holds_title,
            )
            if element.tag == "main" or element in main_ancestors:
                main_ancestors.add(parent)
        for element in self._elements[1:]:
            is_wrapper = element.holds_title or element in main_ancestors
            element.is_beside_the_point &= not is_wrapper
            element.is_beside_the_point |= element.parent.is_beside_the_point
        return self._blocks
