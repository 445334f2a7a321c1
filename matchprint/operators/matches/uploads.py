"""Validate and load raw CSV uploads, given as rows of (path, content, modified_at).

The format has no quoting: lines end at LF or CRLF, fields are split on every comma, and an empty
field is null. The first non-empty line is the header. A byte-order mark, empty lines and repeated
headers are skipped. Invalid lines are quarantined with a rejection reason and never fail a load.
"""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
)

from matchprint.functions.csv_values import TYPE_PATTERNS, is_valid_field, parse_field
from matchprint.functions.paths import file_name, parent_folder
from matchprint.operators.matches.league import OUTCOME_COLUMNS
from matchprint.sources.schemas import (
    COLUMNS_BY_FILE,
    MATCH_FILE,
    PLAYER_FILE,
    RESULT_FILE,
)
from matchprint.sources.scratch import materialize
from matchprint.sources.stored import StoredTable


def _explode_lines(uploads: DataFrame, **header_exprs: Column) -> DataFrame:
    """Explode uploads into one row per non-empty line, including the header line.

    Each row has a 1-based line number, its file's header and metadata, and the `header_exprs` columns.
    """
    lines = split(regexp_replace("content", r"\A\x{FEFF}", ""), r"\r?\n")
    header = get(F.filter("lines", lambda line: line != ""), 0)
    return (
        uploads.select(*uploads.drop("content").columns, lines.alias("lines"))
        .withColumn("header", header)
        .withColumns({"kind": file_name("path")} | header_exprs)
        .select("*", posexplode_outer("lines").alias("line_no", "line"))
        .drop("lines")
        .where(col("line") != "")
        .withColumns({"line_no": col("line_no") + 1, "fields": split("line", ",")})
    )


def _rejection_reason(file_type: str) -> Column:
    columns = COLUMNS_BY_FILE[file_type]
    field_checks = (
        is_valid_field(get("fields", i), type_name)
        for i, type_name in enumerate(columns.values())
    )
    return (
        when(col("header") != ",".join(columns), "bad_header")
        .when(size("fields") != len(columns), "field_count")
        .when(~reduce(operator.and_, field_checks), "bad_value")
    )


def validate_lines(
    uploads: DataFrame, file_types: Sequence[str] = tuple(COLUMNS_BY_FILE)
) -> DataFrame:
    """Return the data lines of the files named in `file_types`, with a `reason` on rejected lines."""
    reasons = (
        when(col("kind") == file_type, _rejection_reason(file_type))
        for file_type in file_types
    )
    return (
        _explode_lines(uploads.where(file_name("path").isin(*file_types)))
        .where(col("line") != col("header"))
        .withColumn("reason", coalesce(*reasons))
        .drop("header", "fields")
    )


def parse_valid_rows(
    validated_lines: DataFrame, file_type: str, *keep: Column | str
) -> DataFrame:
    """Parse the valid lines of one file type into typed columns, passing through the `keep` columns."""
    parsed_cols = [
        parse_field(get("fields", i), type_name).alias(name)
        for i, (name, type_name) in enumerate(COLUMNS_BY_FILE[file_type].items())
    ]
    accepted = validated_lines.where(
        (col("kind") == file_type) & col("reason").isNull()
    )
    return accepted.withColumn("fields", split("line", ",")).select(*keep, *parsed_cols)


def parse_rows_by_header(
    uploads: DataFrame, file_type: str, column_names: Sequence[str]
) -> DataFrame:
    """Parse the data lines of one file type into `folder` and the requested columns.

    Files missing any requested column are skipped. Parsing is otherwise permissive: each name resolves
    to the first matching header field (ASCII case-insensitive), extra fields are ignored, and empty,
    missing or invalid values become null.
    """
    header = split(
        translate("header", string.ascii_uppercase, string.ascii_lowercase), ","
    )
    column_indices = array(
        *(array_position(header, name).cast("int") - 1 for name in column_names)
    )
    lines = _explode_lines(
        uploads.where(file_name("path") == file_type), places=column_indices
    )
    parsed_cols = (
        parse_field(
            get("fields", col("places")[i]), COLUMNS_BY_FILE[file_type][name]
        ).alias(name)
        for i, name in enumerate(column_names)
    )
    data_lines = lines.where("line != header AND array_min(places) >= 0")
    return data_lines.select(parent_folder("path").alias("folder"), *parsed_cols)


def quarantine_lines(
    uploads: DataFrame, validated_lines: DataFrame, quarantine: StoredTable
) -> None:
    """Quarantine rejected lines, keyed by `path`, replacing earlier rows from the same files."""
    rejected = validated_lines.dropna(subset="reason").select(
        "path", "line_no", "line", "reason"
    )
    quarantine.upsert(rejected, clear=uploads)


def load_matches(
    uploads: DataFrame, matches: StoredTable, quarantine: StoredTable
) -> None:
    """Load the match files into a table keyed by `path`; reloading a file replaces its rows."""
    uploads = uploads.where(file_name("path") == MATCH_FILE)
    validated_lines = materialize(validate_lines(uploads, [MATCH_FILE]))
    quarantine_lines(uploads, validated_lines, quarantine)
    matches.upsert(parse_valid_rows(validated_lines, MATCH_FILE, "path"), clear=uploads)


def load_outcomes(
    uploads: DataFrame, outcomes: StoredTable, quarantine: StoredTable
) -> None:
    """Join each folder's result, player and match files and overwrite the outcomes for that `folder`."""
    validated_lines = materialize(validate_lines(uploads))
    quarantine_lines(uploads, validated_lines, quarantine)
    folder = parent_folder("path").alias("folder")
    joined = (
        parse_valid_rows(validated_lines, RESULT_FILE, folder)
        .join(
            parse_valid_rows(validated_lines, PLAYER_FILE, folder),
            ["folder", "player_id"],
        )
        .join(
            parse_valid_rows(validated_lines, MATCH_FILE, folder),
            ["folder", "match_id"],
        )
        .withColumnRenamed("name", "player_name")
        .withColumn("is_winner", col("is_radiant") == col("radiant_won"))
    )
    outcomes.upsert(
        joined.select("folder", *OUTCOME_COLUMNS), clear=uploads.select(folder)
    )


def upsert_players(uploads: DataFrame, players: StoredTable) -> DataFrame:
    """Upsert each player's latest uploaded name into a table keyed by `player_id`.

    Returns the `player_id` and `status` (`inserted` or `updated`) of the rows that changed.
    """
    order_cols = ["modified_at", "path", "line_no"]
    incoming = parse_valid_rows(
        validate_lines(uploads, [PLAYER_FILE]), PLAYER_FILE, *order_cols
    )
    latest = incoming.dropna(subset=["player_id", "name"]).groupBy("player_id")
    latest = latest.agg(max_by("name", struct(*order_cols)).alias("name"))
    existing = players.read().selectExpr(
        "player_id", "name AS stored_name", "'updated' AS status"
    )
    changed = materialize(
        latest.join(existing, "player_id", "left")
        .where(~col("name").eqNullSafe(col("stored_name")))
        .fillna("inserted", ["status"])
    )
    players.upsert(changed.select("player_id", "name"))
    return changed.select("player_id", "status")


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-empty values."""
    value = col("value")
    column_names = split("header", ",")
    # Include the header as a row of empty values so that files without data still report their columns.
    field_values = (
        _explode_lines(uploads)
        .where(size("fields") == size(column_names))
        .select(
            "path",
            "header",
            (col("line") == col("header")).alias("is_header"),
            posexplode("fields").alias("index", "value"),
        )
        .withColumn("value", when(col("is_header"), "").otherwise(value))
    )
    candidate_types = [
        when(bool_and(is_valid_field(value, name)), name) for name in TYPE_PATTERNS
    ]
    n_values = count_if(value != "")
    column_stats = field_values.groupBy("path", "header", "index").agg(
        when(n_values > 0, coalesce(*candidate_types)).alias("fitting"),
        n_values.alias("n_values"),
    )
    return column_stats.select(
        "path",
        (col("index") + 1).alias("column_no"),
        get(column_names, "index").alias("column_name"),
        coalesce("fitting", lit("string")).alias("inferred_type"),
        "n_values",
    )
