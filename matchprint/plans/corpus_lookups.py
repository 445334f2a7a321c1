"""Simple line-level and file-level queries over the source files."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_instr,
    sha2,
    split,
    struct,
    when,
)

from matchprint.functions.paths import solution_name
from matchprint.functions.text import normalize_source
from matchprint.functions.winnowing import STANDARD
from matchprint.operators.changes import get_latest_per_key
from matchprint.operators.copies.corpus import estimate_content_tasks
from matchprint.plans.copy_reports import export_tree
from matchprint.plans.definitions import (
    FILES,
    NORMALIZED,
    build_murmur3_query,
    solution,
    build_winnowing_ctes,
)
from matchprint.sources.file_tree import read_tree
from matchprint.sources.tables import read_table, read_texts

LINE_END = r"\r\n?|\n"
EXCERPT_LINES = 10

_LINES_CTE = f"""
lines AS (
    SELECT path, (generate_subscripts(texts, 1) - 1)::INT AS line_index, unnest(texts) AS line
    FROM (SELECT path, regexp_split_to_array(content, '{LINE_END}') AS texts FROM source_files))"""

_EXCERPT_WINDOW = f"""(
    PARTITION BY path ORDER BY line_index ROWS BETWEEN 0 PRECEDING AND {EXCERPT_LINES - 1} FOLLOWING)"""


def _excerpt_window() -> WindowSpec:
    """Return the excerpt window starting at each line. A partition holds only one file (one input row)."""
    return (
        Window.partitionBy("path")
        .orderBy("line_index")
        .rowsBetween(0, EXCERPT_LINES - 1)
    )


def exported_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as a file tree, read each file back in full and return its SHA-256."""
    files = read_tree(spark, export_tree(spark, data_dir))
    return files.select("path", sha2("content", 256).alias("sha256"))


EXPORTED_CHECKSUMS_SQL = "SELECT path, sha256(content) AS sha256 FROM source_files"


def submission_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List submissions by solution name instead of path."""
    return (
        read_table(spark, data_dir, "source_files")
        .withColumnsRenamed({"content": "source_code", "modified_at": "handed_in_at"})
        .withColumn("solution", solution_name("path"))
        .drop("path")
    )


SUBMISSION_LIST_SQL = f"""
SELECT content AS source_code, modified_at AT TIME ZONE 'UTC' AS handed_in_at,
       {solution("path")} AS solution
FROM source_files
"""


def change_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per change. Redeliveries are identical, so the path can come from any row."""
    grouped_changes = read_table(spark, data_dir, "source_changes").groupBy("change_id")
    return grouped_changes.agg(
        first("path").alias("path"), count("*").alias("deliveries")
    )


CHANGE_DELIVERIES_SQL = """
SELECT change_id, path, count(*) AS deliveries FROM source_changes GROUP BY ALL
"""


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each file into one row per line, with a zero-based line index."""
    lines = posexplode(split("content", LINE_END)).alias("line_index", "line")
    return read_texts(spark, data_dir).select("path", lines)


SOURCE_LINES_SQL = f"WITH {_LINES_CTE} SELECT * FROM lines"


def with_line_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each file's line endings to LF."""
    content = concat_ws("\n", split("content", LINE_END))
    return read_table(spark, data_dir, "source_files").select(
        "path", content.alias("content")
    )


WITH_LINE_FEEDS_SQL = f"""
SELECT path, regexp_replace(content, '{LINE_END}', chr(10), 'g') AS content FROM source_files
"""


def line_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-line excerpt starting at each line, for showing findings in context."""
    excerpt = concat_ws("\n", collect_list("line").over(_excerpt_window()))
    return source_lines(spark, data_dir).select(
        "path", "line_index", excerpt.alias("excerpt")
    )


LINE_EXCERPTS_SQL = f"""
WITH {_LINES_CTE} SELECT path, line_index, string_agg(line, chr(10)) OVER {_EXCERPT_WINDOW} AS excerpt FROM lines
"""

_INDENT_EXPR = (
    r"if(line SIMILAR TO '[ \t]*', NULL, length(regexp_extract(line, '^[ \t]*')))::INT"
)


def _read_lines_with_indent(spark: SparkSession, data_dir: str) -> DataFrame:
    indent = nullif(regexp_instr("line", lit(r"[^ \t]")), lit(0)) - 1
    return source_lines(spark, data_dir).withColumn("indent", indent)


def excerpt_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum indent of each excerpt's non-blank lines, so it can be dedented for display."""
    margin = F.min("indent").over(_excerpt_window())
    return _read_lines_with_indent(spark, data_dir).select(
        "path", "line_index", margin.alias("margin")
    )


EXCERPT_MARGINS_SQL = f"""
WITH {_LINES_CTE} SELECT path, line_index, min({_INDENT_EXPR}) OVER {_EXCERPT_WINDOW} AS margin FROM lines
"""


def excerpt_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best truncation point for each excerpt: the last line with the minimum indent."""
    sort_key = when(col("indent").isNotNull(), struct("indent", -col("line_index")))
    break_index = (
        min_by("line_index", sort_key).over(_excerpt_window()).alias("break_index")
    )
    return _read_lines_with_indent(spark, data_dir).select(
        "path", "line_index", break_index
    )


EXCERPT_BREAKS_SQL = f"""
WITH {_LINES_CTE}
SELECT path, line_index,
       arg_min(line_index, {_INDENT_EXPR} * 4294967296 - line_index) OVER {_EXCERPT_WINDOW} AS break_index
FROM lines
"""


def text_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 32-bit hash of each file's normalised text, as a quick check for non-comment changes."""
    text_hash = F.hash(normalize_source("content")).alias("text_hash")
    return read_texts(spark, data_dir).select("path", text_hash)


TEXT_HASHES_SQL = f"""
WITH texts AS (SELECT path, {NORMALIZED} AS string FROM source_files)
SELECT path, hash AS text_hash FROM texts JOIN ({build_murmur3_query("texts")}) USING (string)
"""


def retained_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint hashes shared by each file and its latest resubmission, keeping duplicates."""
    resubmissions = read_table(spark, data_dir, "source_changes").where(
        ~col("is_deleted")
    )
    latest = get_latest_per_key(resubmissions, ["path"], ["modified_at", "change_id"])
    originals = read_table(spark, data_dir, "source_files").join(
        resubmissions, "path", "left_semi"
    )
    num_partitions = estimate_content_tasks(
        originals.select("content").union(latest.select("content")), STANDARD.density
    )
    gram_hash = explode(
        STANDARD.fingerprints(normalize_source("content"))["gram_hash"]
    ).alias("gram_hash")
    before, after = (
        df.repartition(num_partitions, "path") for df in (originals, latest)
    )
    return before.select("path", gram_hash).intersectAll(
        after.select("path", gram_hash)
    )


_LATEST_TEXTS = f"""
    SELECT path AS doc, last({NORMALIZED} ORDER BY modified_at, change_id) AS text
    FROM source_changes WHERE NOT is_deleted GROUP BY path"""

RETAINED_FINGERPRINTS_SQL = f"""
WITH {FILES}, {build_winnowing_ctes("latest", _LATEST_TEXTS)}
SELECT doc AS path, gram_hash FROM file_prints INTERSECT ALL SELECT doc, gram_hash FROM latest_prints
"""
