"""Text statistics for quality filtering, computed over the full text."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from matchprint.llm.tasks import Batches, extend_schema, map_batches, slice_text_batches
from matchprint.llm.words import (
    WHITESPACE_DELIMITED,
    Words,
    mix64,
    segment_sums,
    utf8_texts,
)

REPEAT_WINDOW = 5

# The ASCII characters that each count covers.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:!?",
}
COUNTS = [
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]

_CLASSES = [characters.encode() for characters in CHARACTER_CLASSES.values()]
_UNCLASSIFIED_BYTES = bytes(set(range(256)).difference(*_CLASSES))
_NON_WORD_CHAR_BYTES = WHITESPACE_DELIMITED.separators + bytes(range(0x80, 0xC0))


def _count_characters_and_lines(text: bytes) -> tuple[int, ...]:
    classified = text.translate(None, _UNCLASSIFIED_BYTES)
    class_counts = (
        len(classified) - len(classified.translate(None, char_class))
        for char_class in _CLASSES
    )
    lines = list(filter(bytes.strip, text.split(b"\n")))
    word_chars = len(text.translate(None, _NON_WORD_CHAR_BYTES))
    return word_chars, *class_counts, len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_salts = mix64(np.arange(len(words.counts), dtype=np.uint64))[
        words.text_no[starts]
    ]
    hashes = words.run_hashes(starts, REPEAT_WINDOW) + text_salts
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[duplicate_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNTS` columns, which are all 0 for a null text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Lines are split on
    line feeds, ignoring blank ones; `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in any five-word window that occurs more than once in the text.
    """
    passthrough = texts.drop("text")
    passthrough_columns = passthrough.columns

    def compute_counts(batches: Batches) -> Iterator[Iterable]:
        for batch in slice_text_batches(batches):
            raw_texts = utf8_texts(batch["text"])
            words = Words(raw_texts)
            char_and_line_counts = zip(*map(_count_characters_and_lines, raw_texts))
            yield *batch.select(
                passthrough_columns
            ).columns, words.counts, *char_and_line_counts, _count_repeated_words(words)

    return map_batches(
        texts,
        compute_counts,
        extend_schema(passthrough, ", ".join(f"{name} long" for name in COUNTS)),
    )
