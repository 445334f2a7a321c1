"""Key wrapper terms by path, so that a wrapper of any size can be stored as one row per term.

Siblings with the same label are aligned by rank. Each rank up to the host's minimum sibling count gets its
own term, and the last term repeats to match any extras. The order of siblings with different labels is ignored.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

from matchprint.llm.html_blocks import TEXT, Block
from matchprint.llm.wrappers import (
    Match,
    Term,
    build_expression,
    generalize,
    group_child_runs,
)


def _child_path(parent_path: str, segment: str) -> str:
    return blake2b(f"{parent_path}/{segment}".encode(), digest_size=16).hexdigest()


class PagePaths:
    """A page's blocks classified by kind: a digest of the host and the labels from the root to the block."""

    def __init__(self, root: Block, host: str) -> None:
        self.root = root
        self.ranked: list[tuple[Block, Block, str, int]] = []
        self.fewest: dict[str, int] = {}
        queue = [(root, host)]
        for parent, parent_kind in queue:
            ranks: Counter[str] = Counter()
            for run in group_child_runs(parent):
                kinds = {
                    label: _child_path(parent_kind, label)
                    for label in {child.label for child in run}
                }
                ranks.update(kinds.values())
                for child in run:
                    kind = kinds[child.label]
                    self.ranked.append((child, parent, kind, ranks[kind]))
                    queue += [(child, kind)] if child.children else []
            for kind, count in ranks.items():
                self.fewest[kind] = min(count, self.fewest.get(kind, count))

    def recurring(self) -> set[str]:
        """Return the kinds that repeat among siblings. Only their paths depend on other pages."""
        return {kind for _, _, kind, rank in self.ranked if rank > 1}

    def paths(self, min_counts: dict[str, int]) -> Iterator[tuple[Block, str, bool]]:
        """Yield `(block, path, is_repeated)`, given the host's minimum sibling count for each kind."""
        paths = {self.root: ""}
        for block, parent, kind, rank in self.ranked:
            capped_rank = min(rank, min_counts.get(kind, self.fewest[kind]))
            paths[block] = _child_path(paths[parent], f"{kind}/{capped_rank}")
            yield block, paths[block], rank > capped_rank

    def terms(self, min_counts: dict[str, int]) -> dict[str, Term]:
        """Aggregate this page's statistics by path, as terms without children."""
        terms: dict[str, Term] = {}
        for block, path, is_repeated in self.paths(min_counts):
            term = build_expression(block) if block.tag == TEXT else Term(block.label)
            term.repeated = is_repeated
            if (existing := terms.setdefault(path, term)) is not term:
                generalize(existing, term)
        return terms

    def match(
        self, min_counts: dict[str, int], terms: dict[str, Term]
    ) -> Iterator[Match]:
        """Yield `(block, term, is_repeated)` for each block whose path is in `terms`."""
        for block, path, _ in self.paths(min_counts):
            if term := terms.get(path):
                yield block, term, term.repeated
