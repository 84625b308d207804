"""Split HTML into blocks of visible text. Malformed markup is parsed on a best-effort basis."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Page zone types, inferred from the markup.
UNDECLARED, ARTICLE, FURNITURE, HIDDEN = range(4)

_MARKUP = re.compile(
    r"<(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_ATTRIBUTES = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_IS_HIDDEN = re.compile(r"""^(?:"[^"]*+"|[^"])*?\shidden(?![\w-])|display:\s*none""")
# Keywords that indicate boilerplate in class, id and role attributes.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|masthead"
    r"|menu|nav|navbar|navigation|newsletter|notice|promo|related|share|sidebar|social|sponsor[a-z]*)(?![a-z])"
)
# HTML tags, grouped by how the parser handles them.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_LIST_TAGS = frozenset("dl figure ol table tbody thead tr ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())


class Block(NamedTuple):
    """Text between two block-level tags.

    `kind` is the element's tag plus its class, id and role values. It is empty for prose tags such as `<p>`.
    """

    text: str
    zone: int
    container: int
    kind: str
    is_links: bool

    @property
    def run(self) -> tuple[int, str]:
        """Grouping key shared by blocks of the same kind in the same container."""
        return self.container, self.kind


class _Element(NamedTuple):
    tag: str
    zone: int
    run: tuple[int, str]
    container: int


def read_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if tag and closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower(), position)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", UNDECLARED, (0, ""), 0)]
        self._holder = self._stack[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if self._stack[-1].zone != HIDDEN:
            self._holder = self._holder if self._pieces else self._stack[-1]
            self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw)))
            self._linked += len(raw.strip()) if self._open["a"] else 0

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag == "br":
            self.text(" ")
        elif tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or (tag in _HIDDEN_TAGS and attributes.endswith("/"))
            or (tag in _INLINE_TAGS and not attributes)
        ):
            return
        parent = self._stack[-1]
        names = " ".join(_NAME_ATTRIBUTES.findall(attributes)) if attributes else ""
        group_key = (
            parent.run
            if tag in _INLINE_TAGS
            else (parent.container, "" if tag in _PROSE_TAGS else tag + names)
        )
        is_container = not (
            tag in _INLINE_TAGS or tag in _PROSE_TAGS or tag in _LIST_TAGS
        )
        zone = _classify_zone(tag, attributes, names, parent.zone)
        self._stack.append(
            _Element(
                tag, zone, group_key, position if is_container else parent.container
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS:
            self.end_block()
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            self._open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(
                    text,
                    self._holder.zone,
                    *self._holder.run,
                    2 * self._linked > len(text),
                )
            )
        self._pieces, self._linked = [], 0


def _classify_zone(tag: str, attributes: str, names: str, parent_zone: int) -> int:
    if (
        parent_zone == HIDDEN
        or tag in _HIDDEN_TAGS
        or (attributes and _IS_HIDDEN.search(attributes))
    ):
        return HIDDEN
    if tag in ("html", "body"):
        return parent_zone
    if tag == "main" or 'role="main"' in attributes:
        return ARTICLE
    if tag in _BOILERPLATE_TAGS or (names and _BOILERPLATE_NAME.search(names)):
        return HIDDEN if tag in _INLINE_TAGS else FURNITURE
    if parent_zone == UNDECLARED and tag in ("article", "header"):
        return ARTICLE if tag == "article" else FURNITURE
    return parent_zone
