"""Find the matching passages and source lines of near-duplicate files within a folder.

A character is *matched* if it lies in a substring that both texts share and that is at least the
fingerprinting scheme's guaranteed match length. Texts are joined only for suspect pairs, and each
pair is then compared in time linear in the length of its two texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, posexplode

from matchprint.functions.overlaps import common_passages, matched_chars_per_line
from matchprint.functions.text import kept_chars_per_line, normalize_source
from matchprint.functions.winnowing import STANDARD, Winnowing
from matchprint.operators.copies.containment import (
    NEAR_COPY_THRESHOLD,
    containment_self_join,
)
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.pairs import PAIR_PATHS, pair_paths, with_pair_columns
from matchprint.sources.scratch import materialize


def _get_suspect_pair_texts(
    files: DataFrame, threshold: float, scheme: Winnowing, **extra_cols: Column
) -> DataFrame:
    pairs = containment_self_join(
        signatures(to_source_documents(files), scheme), threshold, ["folder"]
    )
    pairs = materialize(pairs.select(*pair_paths()))
    texts = with_pair_columns(
        pairs, files, text=normalize_source("content"), **extra_cols
    )
    return texts.sortWithinPartitions(*PAIR_PATHS)


def find_matched_passages(
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Return the maximal spans of matched characters in each suspect pair's inspected text."""
    passages = common_passages(
        "inspected_text", "instance_text", scheme.guaranteed_match
    )
    return _get_suspect_pair_texts(files, threshold, scheme).select(
        *PAIR_PATHS, inline(passages)
    )


def find_matched_lines(
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Return the raw lines containing a match, with counts of their normalised and matched characters."""
    matched_counts = matched_chars_per_line(
        "inspected_text", "instance_text", "inspected_kept", scheme.guaranteed_match
    )
    return (
        _get_suspect_pair_texts(
            files, threshold, scheme, kept=kept_chars_per_line("content")
        )
        .select(
            *PAIR_PATHS,
            "inspected_kept",
            posexplode(matched_counts).alias("index", "matched_chars")
        )
        .where("matched_chars > 0")
        .selectExpr(
            *PAIR_PATHS,
            "index + 1 AS line_no",
            "inspected_kept[index] AS kept_chars",
            "matched_chars"
        )
    )
