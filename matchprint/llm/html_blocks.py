"""Parse HTML, including malformed markup, into a tree of text blocks in a single linear pass."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

TEXT = "#text"

# Tags grouped by their HTML semantics.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset(
    "div section article main center details summary address hgroup fieldset".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form menu dialog button select".split()
)
_BLOCK_TAGS = PROSE_TAGS | _TABLE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|svg|video|audio|canvas"
)
_CLOSED_BY_OPENING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus
    foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Class prefixes that indicate a state or topic rather than boilerplate, e.g. `has-sidebar`, `tag-cookies`.
_QUALIFIERS = frozenset("has no with without is tag category".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS_PATTERN})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|[!?][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# The parser handles any depth, but downstream code is recursive. Elements between the outermost
# `_MAX_DEPTH` and the innermost `_INNER_LEVELS` levels are therefore replaced by their children.
_MAX_DEPTH = 100
_INNER_LEVELS = 50


@dataclass(slots=True, eq=False)
class Block:
    """An element with its `children`, or a text node whose `text` has `linked` characters inside links.

    `label` identifies the block across pages that share a template: the tag plus the first class or the id.
    """

    tag: str
    label: str
    is_clutter: bool = False
    is_hidden: bool = False
    text: str = ""
    linked: int = 0
    children: list["Block"] = field(default_factory=list)

    def walk(self) -> Iterator["Block"]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack += reversed(block.children)


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label, whether it looks like boilerplate, and whether it is hidden."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    tokenized_names = [
        words
        for name in names
        if (words := [word.lower() for word in _NAME_WORD.findall(name)])
    ]
    tokenized_names.append([attrs.get("aria-label", "").lower()])
    is_boilerplate = any(
        _BOILERPLATE_WORDS.intersection(words) and _QUALIFIERS.isdisjoint(words)
        for words in tokenized_names
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    label = f"{tag}.{re.sub(r'[-_][0-9]+', '', names[0])[:40]}" if names else tag
    return (
        label,
        tag in _BOILERPLATE_TAGS or (is_boilerplate and tag not in HEADING_TAGS),
        is_hidden,
    )


class _BlockParser:
    def __init__(self) -> None:
        self.open = [Block("html", "html")]
        self.open_tags: Counter[str] = Counter()
        self.is_deep = False
        self.pieces: list[str] = []
        self.linked = 0
        self.in_link = False

    def add_text(self, raw: str) -> None:
        text = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self.pieces.append(text)
        self.linked += len(text.strip()) if self.in_link else 0

    def end_text(self) -> None:
        if self.pieces:
            if text := b" ".join("".join(self.pieces).encode().split()).decode():
                link_chars = min(self.linked, len(text))
                self.open[-1].children.append(
                    Block(TEXT, TEXT, text=text, linked=link_chars)
                )
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.pieces.append(" ")
        elif tag in _BLOCK_TAGS:
            self.end_text()
            while self.open[-1].tag == "p" or self.open[
                -1
            ].tag in _CLOSED_BY_OPENING.get(tag, ()):
                self.close()
            self.nest(Block(tag, *_classify_element(tag, attributes)))
        elif (
            attributes
            and tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and attributes[-1] != "/"
        ):
            block = Block(tag, *_classify_element(tag, attributes))
            if block.is_hidden or (block.is_clutter and self.open[-1].tag != "pre"):
                self.end_text()
                self.nest(block)

    def nest(self, block: Block) -> None:
        self.open.append(block)
        self.open_tags[block.tag] += 1
        self.is_deep |= len(self.open) > _MAX_DEPTH

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags.get(tag):
            self.end_text()
            while self.close().tag != tag:
                continue
        elif tag in _BLOCK_TAGS:
            self.pieces.append(" ")

    def close(self) -> Block:
        """Close the innermost element, disambiguating a bare `div` or `td` label by its first child's tag."""
        block = self.open.pop()
        self.open_tags[block.tag] -= 1
        self.in_link = False
        if block.children and not block.is_hidden:
            if block.label in ("div", "td"):
                block.label += f">{block.children[0].tag}"
            self.open[-1].children.append(block)
        return block


def _mark_as_boilerplate(block: Block) -> Block:
    marked = Block("div", "div", children=[block]) if block.tag == TEXT else block
    marked.is_clutter = True
    return marked


def _limit_nesting_depth(root: Block) -> None:
    """Flatten the middle levels of a deep tree, preserving all text, its order and boilerplate flags.

    Boilerplate, `article` and `main` elements are kept for `_INNER_LEVELS` extra levels. Deeper boilerplate
    propagates its flag to its children, unless it contains a `main` or `h1` element.
    """
    heights: Counter[Block] = Counter()
    content_containers: set[Block] = set()
    for block in reversed(list(root.walk())):
        heights[block] = max(
            (heights[child] + 1 for child in block.children), default=0
        )
        if block.tag in ("main", "h1") or not content_containers.isdisjoint(
            block.children
        ):
            content_containers.add(block)
    parents = [(root, 1)]
    for parent, depth in parents:
        stack, parent.children = parent.children[::-1], []
        while stack:
            block = stack.pop()
            allow_extra_depth = block.is_clutter or block.tag in ("article", "main")
            if (
                heights[block] <= _INNER_LEVELS
                or depth < _MAX_DEPTH + allow_extra_depth * _INNER_LEVELS
            ):
                parent.children.append(block)
                parents.append((block, depth + 1))
            elif block.is_clutter and block not in content_containers:
                stack += map(_mark_as_boilerplate, reversed(block.children))
            else:
                stack += reversed(block.children)


def parse_blocks(html: str | None) -> Block:
    """Parse a page into a tree of visible, non-empty blocks, decoding entities and collapsing whitespace."""
    parser, pos, html = _BlockParser(), 0, html or ""
    for markup in _MARKUP.finditer(html):
        if markup.start() > pos:
            parser.add_text(html[pos : markup.start()])
        pos = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.end_text()
    while len(parser.open) > 1:
        parser.close()
    if parser.is_deep:
        _limit_nesting_depth(parser.open[0])
    return parser.open[0]
