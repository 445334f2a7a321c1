"""Jobs for each stage of the source file fingerprinting pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length

from matchprint.functions import text
from matchprint.functions.paths import solution_name
from matchprint.functions.winnowing import STANDARD
from matchprint.operators.copies.corpus import (
    explode_fingerprints,
    explode_kgrams,
    to_source_documents,
)
from matchprint.plans.definitions import (
    FILES,
    NORMALIZED,
    collapsed,
    solution,
    stripped,
    build_substrings_query,
)
from matchprint.sources.tables import read_table, read_texts


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_source_documents(read_texts(spark, data_dir)).drop("folder")


def document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the solution name used for each file in reports."""
    files = read_table(spark, data_dir, "source_files")
    return files.select("path", solution_name("path").alias("solution"))


DOCUMENT_NAMES_SQL = f"SELECT path, {solution('path')} AS solution FROM source_files"


def strip_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip comments and certain quoted spans from each file, and count the characters removed."""
    files = read_texts(spark, data_dir).withColumn(
        "stripped", text.strip_comments("content")
    )
    removed_chars = length("content") - length("stripped")
    return files.select("path", "stripped", removed_chars.alias("removed_chars"))


STRIP_COMMENTS_SQL = f"""
SELECT path, {stripped("content")} AS stripped,
       (length(content) - length(stripped))::INT AS removed_chars
FROM source_files
"""


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive whitespace in each file's raw content into a single space."""
    files = read_texts(spark, data_dir).withColumn(
        "collapsed", text.collapse_whitespace("content")
    )
    return files.select("path", "collapsed", length("collapsed").alias("n_chars"))


COLLAPSE_WHITESPACE_SQL = f"""
SELECT path, {collapsed("content")} AS collapsed, length(collapsed)::INT AS n_chars
FROM source_files
"""


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each file for comparison using the SQL function `normalize_source`."""
    text.register_sql_functions(spark)
    files = read_texts(spark, data_dir).selectExpr(
        "path", "normalize_source(content) AS normalized"
    )
    return files.withColumn("n_chars", length("normalized"))


NORMALIZE_CORPUS_SQL = f"""
SELECT path, {NORMALIZED} AS normalized, length(normalized)::INT AS n_chars FROM source_files
"""


def char_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the normalized corpus into one row per code point, with its offset."""
    return explode_kgrams(_documents(spark, data_dir), 1).selectExpr(
        "path", "position", "k_gram AS ch"
    )


CHAR_POSITIONS_SQL = f"""
WITH texts AS (SELECT path AS doc, {NORMALIZED} AS text FROM source_files)
SELECT doc AS path, position, string AS ch FROM ({build_substrings_query("texts", 1)})
"""


def kgrams_with_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-gram at each offset of the normalized corpus, including partial trailing k-grams."""
    return explode_kgrams(_documents(spark, data_dir), STANDARD.k).drop("is_kept")


KGRAMS_WITH_TAIL_SQL = f"""
WITH texts AS (SELECT path AS doc, {NORMALIZED} AS text FROM source_files)
SELECT doc AS path, position, string AS k_gram FROM ({build_substrings_query("texts", 10)})
"""


def kgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each k-gram with its hash and whether it is retained for fingerprinting."""
    kgram_rows = explode_kgrams(_documents(spark, data_dir), STANDARD.k)
    return kgram_rows.withColumn("gram_hash", F.hash("k_gram"))


KGRAMS_SQL = f"WITH {FILES} SELECT * RENAME (doc AS path) FROM file_grams"


def window_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum hash and its position in the window starting at each retained k-gram."""
    return _documents(spark, data_dir).select(
        "path", inline(STANDARD.window_minima("text"))
    )


WINDOW_MINIMA_SQL = f"""
WITH {FILES}
SELECT w.doc AS path, window_position, gram_hash AS min_hash, min_position
FROM file_windows w JOIN file_grams g ON g.doc = w.doc AND g.position = min_position
"""


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's winnowing fingerprints, using a k-gram length and window size of 10."""
    return explode_fingerprints(_documents(spark, data_dir)).select(
        "path", "position", "gram_hash"
    )


FINGERPRINTS_SQL = (
    f"WITH {FILES} SELECT doc AS path, position, gram_hash FROM file_prints"
)
