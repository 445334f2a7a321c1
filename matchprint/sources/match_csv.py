"""Read and write a league losslessly as three CSV datasets with headers."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches.league import League
from matchprint.session import run_concurrently
from matchprint.sources.schemas import (
    COLUMNS_BY_FILE,
    MATCH_FILE,
    PLAYER_FILE,
    RESULT_FILE,
    build_schema_ddl,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A null is written as an empty field and an empty string as "". Spark reads both as null unless
# `nullValue` is overridden, so use a sequence of Unicode non-characters as the marker.
_NULL_MARKER = chr(0xFDD0) + chr(0xFDEF) + chr(0xFDD0)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder with RFC 4180 quoting, preserving whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of CSV files, with a header row.

    Without a schema, types are inferred at the cost of a second pass; with one, the header must
    match it. `multi_line` allows newlines in quoted fields, but prevents Spark from splitting a
    file across tasks. Timestamps are ISO 8601 instants such as 2025-03-09T21:05:00.000+03:00.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue=_NULL_MARKER,
        multiLine=multi_line,
        mode="FAILFAST",
    )


def write_league(league: League, folder: str) -> None:
    """Lay a league out as `player.csv`, `match.csv` and `player_result.csv` in `folder`."""
    tables = {
        PLAYER_FILE: league.players,
        MATCH_FILE: league.matches,
        RESULT_FILE: league.results,
    }

    def write_file(file_name: str) -> None:
        write_csv(
            tables[file_name].select(*COLUMNS_BY_FILE[file_name]),
            f"{folder}/{file_name}",
        )

    _for_each_file(league.players.sparkSession, write_file)


def _for_each_file[Result](
    spark: SparkSession, action: Callable[[str], Result]
) -> list[Result]:
    """Run `action` concurrently on the player, match and result files, returning results in that order."""
    return run_concurrently(
        spark,
        *(partial(action, name) for name in (PLAYER_FILE, MATCH_FILE, RESULT_FILE)),
    )


def read_league_csv(
    spark: SparkSession, folder: str, infer_types: bool = False
) -> League:
    """Read the three match files in `folder`, using their declared types unless `infer_types` is set.

    Columns are resolved by header name, ignoring order and case. Extra columns are kept, as strings
    unless types are inferred.
    """

    def read_file(file_name: str) -> DataFrame:
        path = f"{folder}/{file_name}"
        multi_line = file_name == PLAYER_FILE
        schema = None
        if not infer_types:
            header = (
                spark.read.csv(path, header=True, escape='"').columns
                or COLUMNS_BY_FILE[file_name]
            )
            schema = build_schema_ddl(file_name, header)
        return read_csv(spark, path, schema, multi_line)

    return League(*_for_each_file(spark, read_file))
