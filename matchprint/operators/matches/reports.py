"""The head-to-head and win streak reports, with intermediate results exposed as SQL views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from matchprint.operators.matches.league import OUTCOME_COLUMNS, SEAT_COLUMNS, League
from matchprint.operators.matches.meetings import MIN_MEETINGS, compute_records_by_name
from matchprint.operators.matches.streaks import (
    compute_mean_win_streak_by_name,
    number_streak_groups,
)
from matchprint.sources.match_csv import read_league_csv
from matchprint.sources.scratch import materialize
from matchprint.sources.views import publish, create_sql_view


def load_league(
    spark: SparkSession, csv_folder: str, infer_types: bool = False
) -> League:
    """Read the three CSV files in `csv_folder` and register them and their outcomes as SQL views.

    The reports scan the results several times, so the required columns are materialized to avoid reparsing.
    """
    league = read_league_csv(spark, csv_folder, infer_types)
    publish("player", league.players)
    publish("match", league.matches)
    publish("player_result", league.results)
    league = league.with_results(materialize(league.results.select(*SEAT_COLUMNS)))
    publish(
        "participations",
        league.outcomes().join(league.names(), "player_id").select(*OUTCOME_COLUMNS),
    )
    return league


def build_head_to_head_report(
    league: League, min_meetings: int = MIN_MEETINGS
) -> DataFrame:
    """Return records by name, highest win rate first, and register the `head_to_head_report` view."""
    records = compute_records_by_name(league, min_meetings)
    report = records.orderBy(desc("win_rate"), "player_name", "nemesis_name")
    return publish("head_to_head_report", report)


def build_win_streak_report(league: League) -> DataFrame:
    """Return the mean win streak per name, longest first, and register the `win_streak_report` view.

    The `streak_groups` and `winning_runs` views expose the intermediate results.
    """
    histories = league.histories()
    publish("streak_groups", number_streak_groups(league, histories))
    create_sql_view(
        league.players.sparkSession,
        "winning_runs",
        """
        SELECT player_id, player_name, streak_group, count(*) AS winstreak_len
        FROM streak_groups WHERE is_winner GROUP BY ALL
        """,
    )
    report = compute_mean_win_streak_by_name(league, histories).orderBy(
        desc("avg_winstreak_len"), "player_name"
    )
    return publish("win_streak_report", report)


def build_match_reports(
    spark: SparkSession, csv_folder: str, infer_types: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Load a folder of match CSV files once and return the head-to-head and win streak reports."""
    league = load_league(spark, csv_folder, infer_types)
    return build_head_to_head_report(league), build_win_streak_report(league)


def union_top_rows(
    head_to_head: DataFrame,
    win_streaks: DataFrame,
    max_pairs: int = 50,
    max_players: int = 40,
) -> DataFrame:
    """Union the top rows of both reports, labelling each with its `report` and rank (`place`)."""

    def rank_top_rows(
        df: DataFrame, report_name: str, metric: Column, limit: int
    ) -> DataFrame:
        scored = df.withColumn("measure", metric)
        sort_key = struct((-col("measure")).alias("descending"), *scored.columns)
        top_rows = (
            scored.orderBy(sort_key)
            .limit(limit)
            .agg(sort_array(collect_list(sort_key)).alias("all"))
        )
        return top_rows.select(posexplode("all").alias("index", "entry")).select(
            lit(report_name).alias("report"),
            (col("index") + 1).alias("place"),
            "entry.*",
        )

    combined = rank_top_rows(
        head_to_head, "nemesis", col("win_rate"), max_pairs
    ).unionByName(
        rank_top_rows(
            win_streaks, "avg_winstreak_len", col("avg_winstreak_len"), max_players
        ),
        allowMissingColumns=True,
    )
    return combined.select(
        "report",
        "place",
        "player_name",
        "nemesis_name",
        "total_matches",
        "winning_matches",
        "measure",
    )
