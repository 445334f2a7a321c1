"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo, VLDB 2001).

Each page starts as an expression that matches only itself. Aligning two expressions resolves each mismatch:
differing texts become a slot, a recurring tag closes a repeated group, and any other tag becomes optional.
The result matches the pages of both inputs, so a site's partial wrappers can be merged in any grouping.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

from matchprint.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, TEXT, Block

GROUP = "()"

# A boilerplate block containing one of these tags may still wrap the article or hold its title.
_ARTICLE_SIGNS = HEADING_TAGS | {"main", "article"}


@dataclass(slots=True, eq=False)
class Term:
    """An element, text or group node of a wrapper, with statistics on the texts it has matched.

    `constant` is the text's checksum if it has never varied, or None for a variable slot.
    """

    label: str
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    linked: int = 0
    constant: int | None = None
    parts: list["Term"] = field(default_factory=list)

    def members(self) -> list["Term"]:
        """Return the group's terms, or just this term if it is not a group."""
        return self.parts if self.label == GROUP else [self]

    def member(self, label: str) -> "Term | None":
        """Return the member with the given label, or None if there is none."""
        if self.label != GROUP:
            return self if self.label == label else None
        return next((part for part in self.parts if part.label == label), None)

    def __str__(self) -> str:
        inner = "".join(map(str, self.parts))
        if self.label == TEXT:
            inner = "#slot" if self.constant is None else "#fixed"
        elif self.label != GROUP:
            inner = f"<{self.label}>{inner}</>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


Match = tuple[Block, Term, bool]


def _find_nearest_term(terms: list[Term], cursor: int, label: str) -> int | None:
    """Return the index of a term matching `label`, searching at `cursor`, then backwards, then forwards."""
    for index in chain(
        range(min(cursor, len(terms) - 1), -1, -1), range(cursor + 1, len(terms))
    ):
        if terms[index].member(label):
            return index
    return None


def _merge_into_repeated_term(terms: list[Term]) -> Term:
    """Merge `terms` into one repeated term that matches any sequence of their matches."""
    by_label: dict[str, Term] = {}
    for member in (member for term in terms for member in term.members()):
        if (existing := by_label.setdefault(member.label, member)) is not member:
            generalize(existing, member)
    members = list(by_label.values())
    optional = all(term.optional for term in terms)
    for member in members:
        member.optional, member.repeated = True, False
    merged = members[0] if len(members) == 1 else Term(GROUP, parts=members)
    merged.optional, merged.repeated = optional, True
    return merged


def _align(terms: list[Term], other_terms: list[Term]) -> None:
    """Generalise the sequence `terms` in place to also match everything that `other_terms` matches."""
    cursor = 0
    for other in other_terms:
        indices = [
            _find_nearest_term(terms, cursor, member.label)
            for member in other.members()
        ]
        index = min((index for index in indices if index is not None), default=None)
        if index is None:
            other.optional = True
            terms.insert(cursor, other)
            cursor += 1
            continue
        for skipped in terms[cursor:index]:
            skipped.optional = True
        if index >= cursor and GROUP not in (terms[index].label, other.label):
            generalize(terms[index], other)
        else:
            end = max(cursor, index + 1)
            optional = terms[index].optional or (other.optional and index >= cursor)
            terms[index:end] = [_merge_into_repeated_term([*terms[index:end], other])]
            terms[index].optional = optional
        cursor = index + 1
    for index in range(len(terms) - 1, cursor - 1, -1):
        terms[index].optional = True
        if index and terms[index].label == terms[index - 1].label != GROUP:
            terms[index - 1 : index + 1] = [
                _merge_into_repeated_term(terms[index - 1 : index + 1])
            ]


def generalize(term: Term, other: Term) -> None:
    """Merge `other` into `term` in place. Both must have the same label, and `other` must not be reused."""
    term.optional |= other.optional
    term.repeated |= other.repeated
    term.seen += other.seen
    term.chars += other.chars
    term.linked += other.linked
    if term.constant != other.constant:
        term.constant = None
    if term.parts or other.parts:
        _align(term.parts, other.parts)


def group_child_runs(block: Block) -> list[list[Block]]:
    """Group children for alignment into prose runs and singletons. Pure boilerplate yields no groups."""
    if block.is_clutter and block.tag != "form":
        if _ARTICLE_SIGNS.isdisjoint(descendant.tag for descendant in block.walk()):
            return []
    runs: list[list[Block]] = []
    for child in block.children:
        if (
            runs
            and child.label in PROSE_TAGS
            and runs[-1][0].label in PROSE_TAGS
            and runs[-1][0].label != "h1"
        ):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


def build_expression(block: Block) -> Term:
    """Build the expression for a single page. Consecutive prose blocks collapse into one repeated term."""
    if block.tag == TEXT:
        checksum = zlib.crc32(block.text.encode())
        return Term(TEXT, chars=len(block.text), linked=block.linked, constant=checksum)
    runs = [
        [build_expression(child) for child in run] for run in group_child_runs(block)
    ]
    return Term(
        block.label,
        parts=[
            run[0] if len(run) == 1 else _merge_into_repeated_term(run) for run in runs
        ],
    )


def size(wrapper: Term) -> int:
    """Return the total number of terms in the wrapper."""
    return 1 + sum(map(size, wrapper.parts))


def match(term: Term, block: Block) -> Iterator[Match]:
    """Yield `(block, term, is_repeated)` for each descendant of `block` that the wrapper matches."""
    cursor = 0
    for child in block.children:
        if (index := _find_nearest_term(term.parts, cursor, child.label)) is not None:
            cursor = index + 1
            member = term.parts[index].member(child.label)
            yield child, member, term.parts[index].repeated
            yield from match(member, child)


def dumps(wrapper: Term) -> str:
    """Serialise a wrapper to JSON."""

    def encode_term(term: Term) -> list:
        stats = [term.seen, term.chars, term.linked, term.constant]
        return [
            term.label,
            term.optional,
            term.repeated,
            *stats,
            list(map(encode_term, term.parts)),
        ]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def loads(text: str) -> Term:
    """Deserialise a wrapper from the JSON produced by `dumps`."""

    def decode_term(values: list) -> Term:
        return Term(*values[:-1], list(map(decode_term, values[-1])))

    return decode_term(json.loads(text))
