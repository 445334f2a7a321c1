"""Standard match reports, built from CSV files or directly from the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from matchprint.operators.matches import reports, streaks
from matchprint.operators.matches.league import OUTCOME_COLUMNS
from matchprint.plans.definitions import PARTICIPATIONS, RUNS
from matchprint.sources.match_csv import read_csv, write_csv, write_league
from matchprint.sources.schemas import MATCH_FILE
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.stored import StoredTable
from matchprint.sources.tables import read_league, read_table


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the three match tables as CSV to a new scratch directory and return its path."""
    export_dir = create_scratch_folder(spark, "match-csv")
    write_league(read_league(spark, data_dir), export_dir)
    return export_dir


def head_to_head_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report head-to-head records by name from a CSV export, for pairs that met at least five times."""
    return reports.build_head_to_head_report(
        reports.load_league(spark, _export_csv(spark, data_dir))
    )


HEAD_TO_HEAD_REPORT_SQL = f"""
WITH {PARTICIPATIONS},
sides AS (SELECT match_id, is_winner, player_name, count(*) AS seats FROM participations GROUP BY ALL)
SELECT own.player_name, other.player_name AS nemesis_name,
       sum(own.seats * other.seats)::BIGINT AS total_matches,
       sum(own.seats * other.seats * own.is_winner::INT)::BIGINT AS winning_matches,
       winning_matches / total_matches AS win_rate
FROM sides own JOIN sides other USING (match_id)
WHERE own.is_winner = NOT other.is_winner
GROUP BY 1, 2 HAVING sum(own.seats * other.seats) >= 5
"""


def win_streak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean win streak length by player name from a CSV export, longest first."""
    return reports.build_win_streak_report(
        reports.load_league(spark, _export_csv(spark, data_dir))
    )


WIN_STREAK_REPORT_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS}
SELECT player_name, sum(length) / count(*) AS avg_winstreak_len
FROM runs WHERE is_winner GROUP BY ALL
"""


def match_reports_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 head-to-head rows and top 40 win streak rows from a single CSV load."""
    return reports.union_top_rows(
        *reports.build_match_reports(spark, _export_csv(spark, data_dir))
    )


MATCH_REPORTS_ENTRY_SQL = f"""
WITH entries AS (
    SELECT 'nemesis' AS report, 50 AS places, * RENAME (win_rate AS measure)
    FROM ({HEAD_TO_HEAD_REPORT_SQL})
    UNION ALL BY NAME
    SELECT 'avg_winstreak_len' AS report, 40 AS places, * RENAME (avg_winstreak_len AS measure)
    FROM ({WIN_STREAK_REPORT_SQL}))
SELECT report,
       (row_number() OVER (PARTITION BY report
           ORDER BY measure DESC, player_name NULLS FIRST, nemesis_name NULLS FIRST))::INT AS place,
       player_name, nemesis_name, total_matches, winning_matches, measure
FROM entries QUALIFY place <= places
"""


def avg_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the win streak report directly from the tables, for data not stored as CSV."""
    mean_streaks = streaks.compute_mean_win_streak_by_name(read_league(spark, data_dir))
    return mean_streaks.orderBy(desc("avg_winstreak_len"), "player_name")


AVG_WIN_STREAK_SQL = WIN_STREAK_REPORT_SQL


def participant_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write win/loss outcomes to the catalog table `participant_outcomes`, overwriting existing data.

    Files are stored under `work_dir` (default: the warehouse directory) and outlive the application.
    """
    table_name = "participant_outcomes"
    table = StoredTable(
        spark, f"{work_dir or spark.conf.get('spark.sql.warehouse.dir')}/{table_name}"
    )
    table.replace(
        read_league(spark, data_dir).participations().select(*OUTCOME_COLUMNS)
    )
    table.register(table_name)
    return table.read()


PARTICIPANT_OUTCOMES_SQL = f"""
WITH {PARTICIPATIONS}
SELECT player_id, player_name, match_id, finished_at, is_winner FROM participations
"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches to CSV and read them back with schema inference."""
    matches = read_table(spark, data_dir, "game_matches")
    path = f"{create_scratch_folder(spark, 'match-csv')}/{MATCH_FILE}"
    write_csv(matches, path)
    return read_csv(spark, path).withColumn("match_id", col("match_id").cast("long"))


CSV_SCAN_SQL = (
    "SELECT * REPLACE (finished_at AT TIME ZONE 'UTC' AS finished_at) FROM game_matches"
)
