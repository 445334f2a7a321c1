"""Jobs that apply match corrections to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchprint.operators.matches.upkeep import (
    StoredMatches,
    StoredPairCounts,
    StoredStreaks,
)
from matchprint.plans.definitions import (
    CHANGED_MATCHES,
    RECORDS,
    RUNS,
    build_participations_cte,
)
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.tables import read_league, read_table


def _stored_matches(spark: SparkSession, data_dir: str, work_dir: str) -> StoredMatches:
    matches = StoredMatches(spark, f"{work_dir}/matches")
    matches.initialize(read_table(spark, data_dir, "game_matches"))
    return matches


def match_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge updates, late-arriving inserts and deletes into the stored matches in batches."""
    matches = _stored_matches(
        spark, data_dir, work_dir or create_scratch_folder(spark, "matches")
    )
    changes = read_table(spark, data_dir, "match_changes")
    min_id, max_id = changes.agg(F.min("change_id"), F.max("change_id")).first()
    if min_id is not None:
        step = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, step):
            matches.merge(
                changes.where(
                    col("change_id").between(start, min(start + step - 1, max_id))
                )
            )
    return matches.read()


MATCH_UPSERT_SQL = f"""
WITH {CHANGED_MATCHES}
SELECT match_id, duration_sec, radiant_kills, dire_kills, radiant_won,
       finished_at AT TIME ZONE 'UTC' AS finished_at, change_id AS last_change_id
FROM changed_matches
"""


def head_to_head_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store head-to-head counts, then incrementally refresh them for changed matches only."""
    work_dir = work_dir or create_scratch_folder(spark, "matches")
    league = read_league(spark, data_dir)
    matches = _stored_matches(spark, data_dir, work_dir)
    pair_counts = StoredPairCounts(spark, f"{work_dir}/pair_counts")
    pair_counts.refresh(league, matches)
    matches.merge(read_table(spark, data_dir, "match_changes"))
    pair_counts.refresh(league, matches)
    return pair_counts.records()


HEAD_TO_HEAD_REFRESH_SQL = f"""
WITH {CHANGED_MATCHES}, {build_participations_cte("changed_matches")}, {RECORDS} SELECT * FROM records
"""


def win_streaks_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store streak statistics, then incrementally refresh them for players whose history changed."""
    work_dir = work_dir or create_scratch_folder(spark, "matches")
    league = read_league(spark, data_dir)
    matches = _stored_matches(spark, data_dir, work_dir)
    streaks = StoredStreaks(spark, f"{work_dir}/streaks")
    streaks.refresh(league, matches)
    matches.merge(read_table(spark, data_dir, "match_changes"))
    streaks.refresh(league, matches)
    return streaks.table.read().where("streaks > 0").drop("current_streak")


WIN_STREAKS_REFRESH_SQL = f"""
WITH {CHANGED_MATCHES}, {build_participations_cte("changed_matches")}, {RUNS}
SELECT player_id, count(*) AS streaks, max(length) AS longest_streak,
       sum(length) / count(*) AS avg_winstreak_len
FROM runs WHERE is_winner GROUP BY ALL
"""
