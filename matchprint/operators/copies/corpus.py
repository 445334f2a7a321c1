"""Convert files to normalised texts, k-grams, fingerprints and signatures.

These operators take *documents*: rows with a `text` column. Any other columns are labels, such as
a path or an id, and are passed through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    substr,
)

from matchprint.functions.paths import parent_folder
from matchprint.functions.text import normalize_source
from matchprint.functions.winnowing import STANDARD, Winnowing
from matchprint.session import task_count_for_rows
from matchprint.sources.scratch import materialize

_GRAMS_PER_BLOCK = 4096
_GRAMS_PER_PIECE = 32


def to_source_documents(files: DataFrame, *label_cols: str) -> DataFrame:
    """Convert source files to normalised documents labelled with `path`, `folder` and `label_cols`."""
    return files.select(
        "path",
        parent_folder("path").alias("folder"),
        *label_cols,
        normalize_source("content").alias("text"),
    )


def estimate_content_tasks(files: DataFrame, rows_per_byte: float) -> int:
    """Estimate the task count for a stage that emits `rows_per_byte` rows per byte of `content`."""
    total_bytes = files.agg(F.sum(octet_length("content"))).first()[0] or 0
    return task_count_for_rows(files.sparkSession, int(total_bytes * rows_per_byte))


def repartition_by_content_size(files: DataFrame, rows_per_byte: float) -> DataFrame:
    """Repartition files so that each partition produces a bounded number of rows."""
    return files.repartition(estimate_content_tasks(files, rows_per_byte), "path")


def _substrings(text: str, length: int, every: int) -> Column:
    """Extract substrings at a fixed stride in one scan; `substr` would rescan the UTF-8 for each one."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{1,{length}}})).{{1,{every}}}"), 1)


def explode_kgrams(documents: DataFrame, k: int) -> DataFrame:
    """Return one row per `position` with its `k_gram`, which is truncated near the end of the text.

    `is_kept` flags the k-grams used for fingerprinting: those of full length, and the first of a short
    text. Texts are exploded block by block, so that a long text never becomes one huge array, and
    k-grams are extracted from short chunks to limit rescanning by `substr`.
    """
    label_cols = documents.drop("text").columns
    blocks = _substrings("text", _GRAMS_PER_BLOCK + k - 1, every=_GRAMS_PER_BLOCK)
    chunks = _substrings("block", _GRAMS_PER_PIECE + k - 1, every=_GRAMS_PER_PIECE)
    chunks = F.slice(chunks, 1, _GRAMS_PER_BLOCK // _GRAMS_PER_PIECE)
    offset = col("offset")
    length = col("piece_length")
    position = (
        col("block_no") * _GRAMS_PER_BLOCK + col("piece_no") * _GRAMS_PER_PIECE + offset
    )
    return (
        documents.select(*label_cols, posexplode(blocks).alias("block_no", "block"))
        .select("*", posexplode(chunks).alias("piece_no", "piece"))
        .withColumn("piece_length", F.length("piece"))
        .withColumn(
            "offset",
            explode(sequence(lit(0), least(length, lit(_GRAMS_PER_PIECE)) - 1)),
        )
        .select(
            *label_cols,
            position.alias("position"),
            substr("piece", offset + 1, lit(k)).alias("k_gram"),
            ((offset + k <= length) | (position == 0)).alias("is_kept"),
        )
    )


def explode_fingerprints(
    documents: DataFrame, scheme: Winnowing = STANDARD, with_grams: bool = False
) -> DataFrame:
    """Return one row per fingerprint, with the fields of `Winnowing.fingerprints`."""
    label_cols = documents.drop("text").columns
    return documents.select(
        *label_cols, inline(scheme.fingerprints("text", with_grams))
    )


def materialize_with_ids(df: DataFrame) -> DataFrame:
    """Materialise rows with a surrogate key, `id`, which is cheaper to shuffle than their labels."""
    return materialize(df.withColumn("id", monotonically_increasing_id()))


def signatures(documents: DataFrame, scheme: Winnowing = STANDARD) -> DataFrame:
    """Materialise one row per document with its labels, an `id` and its fingerprints as `tokens`."""
    return materialize_with_ids(
        documents.withColumn("tokens", scheme.tokens("text")).drop("text")
    )
