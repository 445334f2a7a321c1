"""Extract the main article from a page's blocks using slot statistics from the site's wrapper.

The wrapper identifies template text, slots that contain links or repeated records such as comments, and
the slots with most of the site's content. Tags, names and captions that mark menus, ads and other
boilerplate are also used, because boilerplate can vary between pages just as article content does.
"""

import re
from collections.abc import Iterable, Iterator

from matchprint.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, TEXT, Block
from matchprint.llm.wrappers import Match, Term, build_expression, match

# Minimum number of identical occurrences for text to count as part of the template.
_MIN_OCCURRENCES = 3
_MAX_LINK_DENSITY = 0.7

# Score multipliers for a container that is a repeated record, contains the title, or is in an <article>.
_RECORD_WEIGHT = 0.2
_TITLE_WEIGHT = 3
_ARTICLE_WEIGHT = 10

# Number of ancestor levels above the article body to search for its title.
_TITLE_LEVELS = 2
_SUBHEADINGS = HEADING_TAGS - {"h1"}

# Common captions for comment sections and ads in English, German, French and Spanish.
_COMMENTS_CAPTION = re.compile(
    r"(\d+ |no |readers?'? |user |leave a |add a )?"
    r"(?:comments?|reply|replies|responses|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)
_ADVERT_CAPTION = re.compile(
    r"(advertisement|sponsored|anzeige|werbung|publicité|publicidad):?", re.IGNORECASE
)
_MAX_ADVERT_CHARS = 500


def _contains_tag(block: Block, tag: str) -> bool:
    return any(node.tag == tag for node in block.walk())


def _text_length(block: Block) -> int:
    return sum(len(node.text) for node in block.walk())


def _get_text(block: Block) -> str:
    return " ".join(node.text for node in block.walk() if node.text)


def _is_container(block: Block) -> bool:
    return block.tag not in PROSE_TAGS and block.tag != TEXT


def _has_own_paragraph(block: Block) -> bool:
    """Return whether a block contains a paragraph outside any nested <article>."""
    children = (child for child in block.children if child.tag != "article")
    return any(child.tag == "p" or _has_own_paragraph(child) for child in children)


def _truncate_at_comments(blocks: list[Block]) -> list[Block]:
    """Return the sibling blocks before the comment section.

    A plain "Comments" heading followed by prose is treated as a regular article heading.
    """
    for i, block in enumerate(blocks):
        if block.tag in _SUBHEADINGS and (
            caption := _COMMENTS_CAPTION.fullmatch(_get_text(block))
        ):
            if (
                any(caption.groups())
                or i + 1 == len(blocks)
                or blocks[i + 1].tag not in ("p", "pre", TEXT)
            ):
                return blocks[:i]
    return blocks


def _is_captioned_advert(block: Block) -> bool:
    if (
        not _is_container(block)
        or _is_container(first := block.children[0])
        or first.tag == "h1"
    ):
        return False
    return (
        bool(_ADVERT_CAPTION.fullmatch(_get_text(first)))
        and _text_length(block) <= _MAX_ADVERT_CHARS
    )


def _is_variable_slot(slot: Term) -> bool:
    return slot.constant is None or slot.seen < _MIN_OCCURRENCES


class _ArticleExtractor:
    def __init__(self, root: Block, matches: Iterable[Match], pages: int) -> None:
        self.root = root
        self.length = _text_length(root)
        self.pages = pages
        self.terms: dict[Block, Term] = {}
        self.records: set[Block] = set()
        for block, term, is_repeated in matches:
            self.terms[block] = term
            if is_repeated and block.tag not in PROSE_TAGS and block.tag != "section":
                self.records.add(block)

    def slot(self, text_block: Block) -> Term:
        return self.terms.get(text_block) or build_expression(text_block)

    def drop_clutter(
        self, block: Block, in_article: bool = False, article_has_body: bool = False
    ) -> None:
        """Remove boilerplate blocks in place, unless they wrap the article or are its heading.

        `article_has_body` means an enclosing <article> has its own paragraphs, in which case nested
        articles are treated as comments or teasers.
        """
        retained = []
        for child in _truncate_at_comments(block.children):
            is_clutter = (
                child.is_clutter
                or (article_has_body and child.tag == "article")
                or _is_captioned_advert(child)
            )
            if child.tag == "header" and (in_article or self._has_page_title(child)):
                retained += [node for node in child.walk() if node.tag in HEADING_TAGS]
            elif child.tag == TEXT:
                retained.append(child)
            elif not is_clutter or self._is_frame(child):
                has_body = article_has_body or (
                    child.tag == "article" and _has_own_paragraph(child)
                )
                self.drop_clutter(
                    child, in_article or child.tag in ("article", "main"), has_body
                )
                retained += [child] if child.children else []
        block.children = retained

    def _has_page_title(self, header: Block) -> bool:
        """Return whether a header has no <main> and an <h1> that, unlike a site name, varies by page."""
        texts = (
            text
            for title in header.walk()
            if title.tag == "h1"
            for text in title.walk()
            if text.text
        )
        return any(
            self.slot(text).constant is None for text in texts
        ) and not _contains_tag(header, "main")

    def _is_frame(self, block: Block) -> bool:
        tags = {node.tag for node in block.walk()}
        if "main" in tags or {"article", "aside"} <= {
            child.tag for child in block.children
        }:
            return True
        if (
            block.tag == "form"
            and self.root.children == [block]
            and sum(map(_is_container, block.children)) > 1
        ):
            return "p" in tags
        return (
            block.tag != "header"
            and {"h1", "p"} <= tags
            and 2 * _text_length(block) > self.length
        )

    def is_template(self, block: Block) -> bool:
        """Return whether a block's slots are all constant or mostly links. Always false for plain prose."""
        if block.label in HEADING_TAGS or block.tag == "h1" or block.label == "p":
            return False
        slots = {self.slot(node) for node in block.walk() if node.tag == TEXT}
        if all(
            slot.constant is not None and slot.seen >= _MIN_OCCURRENCES
            for slot in slots
        ):
            return True
        return sum(slot.linked for slot in slots) > _MAX_LINK_DENSITY * sum(
            slot.chars for slot in slots
        )

    def layout_scales(self) -> dict[Block, float]:
        """Return the inverse page frequency of the title block and each of its ancestors.

        Without scaling, any small container shared by all layouts would outscore the article in a rare
        or new layout.
        """
        _, *blocks = self.root.walk()
        headings = (block for block in blocks if block.tag in HEADING_TAGS)
        titles = [
            h
            for h in headings
            if any(_is_variable_slot(self.slot(t)) for t in h.walk() if t.text)
        ]
        candidates = titles or [
            block for block in blocks if block.tag in ("article", "main")
        ]
        title = min(candidates, key=lambda block: block.tag, default=None)
        scales = {}
        for block in reversed(blocks):
            if block is title or not scales.keys().isdisjoint(block.children):
                scales[block] = self.pages / (
                    self.terms[block].seen if block in self.terms else 1
                )
        return scales

    def bodies(
        self, path: list[Block], weight: float = 1
    ) -> Iterator[tuple[tuple, list[Block]]]:
        """Yield (score, path) for each candidate body container.

        The score is a pair of weighted, site-wide counts of non-link characters: one for the container's
        variable prose slots and one for all its prose slots.
        """
        container = path[-1]
        weight *= (
            _ARTICLE_WEIGHT
            if container.tag in ("article", "main") and weight <= 1
            else 1
        )
        weight *= _RECORD_WEIGHT if container in self.records else 1
        prose = [child for child in container.children if not _is_container(child)]
        slots = {
            self.slot(node)
            for child in prose
            for node in child.walk()
            if node.tag == TEXT
        }
        variable_slots = list(filter(_is_variable_slot, slots))
        factor = weight * (
            _TITLE_WEIGHT if any(child.tag == "h1" for child in prose) else 1
        )
        yield tuple(
            factor * sum(slot.chars - slot.linked for slot in group)
            for group in (variable_slots, slots)
        ), path
        for child in filter(_is_container, container.children):
            yield from self.bodies([*path, child], weight)

    def article(self) -> list[Block]:
        """Return the highest-scoring body, extended to include its sibling sections and start at its title."""
        scales = self.layout_scales()

        def scale_score(score: tuple, path: list[Block]) -> list[float]:
            scale = max(scales.get(container, 1) for container in path)
            return [scale * value for value in score]

        _, path = max(
            self.bodies([self.root]), key=lambda candidate: scale_score(*candidate)
        )
        if outer_article := next(
            (block for block in path if block.tag == "article"), None
        ):
            return outer_article.children
        while len(path) > 2 and len(path[-2].children) == 1:
            path.pop()
        if not _contains_tag(path[-1], "h1"):
            for parent, body in list(zip(path, path[1:]))[: -_TITLE_LEVELS - 1 : -1]:
                siblings = parent.children
                title_indices = [
                    i
                    for i in range(siblings.index(body))
                    if _contains_tag(siblings[i], "h1")
                ]
                if title_indices and not self._is_site_name(
                    siblings[title_indices[-1]]
                ):
                    return siblings[title_indices[-1] : self._end(parent, body)]
        siblings = path[-2].children if len(path) > 1 else path
        body_indices = [
            i for i, block in enumerate(siblings) if self._is_like(block, path[-1])
        ]
        heading = [
            block
            for block in siblings[: body_indices[0]][-1:]
            if block.tag in HEADING_TAGS and len(path) > 2
        ]
        return heading + [child for i in body_indices for child in siblings[i].children]

    def _end(self, parent: Block, body: Block) -> int:
        """Return the exclusive end index of the siblings that continue `body`.

        Within a non-root container, consecutive unnamed siblings are treated as paragraphs.
        """
        siblings = parent.children
        end = (
            max(i for i, block in enumerate(siblings) if self._continues(block, body))
            + 1
        )
        while (
            parent is not self.root
            and end < len(siblings)
            and siblings[end].label == body.label
        ):
            end += 1
        return end

    def _is_like(self, block: Block, body: Block) -> bool:
        is_same_term = self.terms.get(block) is self.terms.get(body)
        return block.label == body.label and (is_same_term or ">" not in body.label)

    def _continues(self, block: Block, body: Block) -> bool:
        return block.label == "p" or self._is_like(block, body)

    def _is_site_name(self, block: Block) -> bool:
        title = next(node for node in block.walk() if node.tag == "h1")
        return (
            all(self.is_template(child) for child in title.children)
            and block.tag != "h1"
        )

    def texts(self, blocks: list[Block]) -> Iterator[str]:
        """Yield the text of each block in document order, skipping template blocks."""
        for block in blocks:
            if block.tag == TEXT:
                yield block.text
            elif not self.is_template(block):
                keep_subtree = block.tag in PROSE_TAGS or block.tag == "table"
                yield from (
                    (node.text for node in block.walk())
                    if keep_subtree
                    else self.texts(block.children)
                )


def extract_main_text(root: Block, wrapper: Term) -> str:
    """Return the page's article text, with blocks joined by spaces. Modifies `root` in place."""
    return extract_matched_text(root, match(wrapper, root), wrapper.seen)


def extract_matched_text(root: Block, matches: Iterable[Match], pages: int) -> str:
    """Like `extract_main_text`, but takes precomputed matches and the wrapper's page count."""
    extractor = _ArticleExtractor(root, matches, pages)
    extractor.drop_clutter(root)
    return " ".join(filter(None, extractor.texts(extractor.article())))
