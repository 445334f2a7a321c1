"""Head-to-head and mean win streak reports, computed independently for each folder of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from matchprint.operators.matches.league import HISTORY_ORDER, SEAT_COLUMNS
from matchprint.operators.matches.meetings import MIN_MEETINGS
from matchprint.operators.matches.streaks import count_wins_and_streaks
from matchprint.operators.matches.uploads import parse_rows_by_header
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds
from matchprint.sources.file_tree import read_tree
from matchprint.sources.schemas import MATCH_FILE, PLAYER_FILE, RESULT_FILE
from matchprint.sources.scratch import materialize

_MATCH = ["folder", "match_id"]
_PLAYER = ["folder", "player_id"]


def _join_participations(files: DataFrame) -> DataFrame:
    """Join results to players and matches within each folder. Duplicate rows fan out in the joins."""
    results = materialize(parse_rows_by_header(files, RESULT_FILE, SEAT_COLUMNS))
    players = parse_rows_by_header(files, PLAYER_FILE, ["player_id", "name"])
    matches = parse_rows_by_header(
        files, MATCH_FILE, ["match_id", "radiant_won", "finished_at"]
    )
    results_with_names = Crowds.hot_keys(results, _PLAYER).lookup(
        results, players, "match_id"
    )
    joined = Crowds.hot_keys(results, _MATCH).lookup(
        results_with_names, matches, "player_id"
    )
    return joined.selectExpr(
        *_MATCH,
        "player_id",
        "name AS player_name",
        "finished_at",
        "is_radiant = radiant_won AS is_winner"
    )


def _compute_head_to_head(participations: DataFrame, min_meetings: int) -> DataFrame:
    outcome_counts = materialize(
        participations.groupBy(*_MATCH, "is_winner", "player_name").count()
    )
    winners = outcome_counts.where("is_winner").selectExpr(
        *_MATCH, "player_name AS winner", "count AS won"
    )
    losers = outcome_counts.where("NOT is_winner").selectExpr(
        *_MATCH, "player_name AS loser", "count AS lost"
    )
    return (
        Crowds.for_pairing(outcome_counts, _MATCH)
        .join(winners, losers, "winner", "loser")
        .selectExpr(
            "folder",
            "won * lost AS meetings",
            "stack(2, winner, loser, 1, loser, winner, 0) AS (player_name, nemesis_name, is_win)",
        )
        .groupBy(
            "folder", lit("nemesis").alias("report"), "player_name", "nemesis_name"
        )
        .agg(
            expr("sum(meetings) AS total_matches"),
            expr("sum(meetings * is_win) AS winning_matches"),
        )
        .where(col("total_matches") >= min_meetings)
        .withColumn("measure", col("winning_matches") / col("total_matches"))
    )


def _compute_mean_streaks(participations: DataFrame) -> DataFrame:
    totals = count_wins_and_streaks(
        Sequences.of(participations, [*_PLAYER, "player_name"], HISTORY_ORDER)
    )
    grouped_by_name = totals.groupBy(
        "folder", lit("avg_winstreak_len").alias("report"), "player_name"
    )
    return grouped_by_name.agg((F.sum("wins") / F.sum("streaks")).alias("measure"))


def build_reports_by_folder(
    spark: SparkSession, root: str, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Build both full reports for each folder under `root` that has match, player and result files.

    The `report` column identifies each row's report. Input columns are resolved by header name, so
    column order and extra columns are ignored. A folder missing a required file or column produces no
    rows, and malformed files do not fail the job.
    """
    participations = materialize(
        _join_participations(materialize(read_tree(spark, root)))
    )
    head_to_head = _compute_head_to_head(participations, min_meetings)
    return head_to_head.unionByName(
        _compute_mean_streaks(participations), allowMissingColumns=True
    )
