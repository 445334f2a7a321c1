"""Backfills of the streaming jobs.

Each backfill replays a table through its job in several batches, restarting the job from its
checkpoint for every batch, and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from matchprint.plans.definitions import CURRENT, FILE_PAIRS, PARTICIPATIONS, RUNS
from matchprint.plans.match_reports import PARTICIPANT_OUTCOMES_SQL
from matchprint.plans.rivalries import HEAD_TO_HEAD_SQL
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.tables import read_league, read_table, read_texts
from matchprint.streaming.copies import StreamingAlerts, StreamingCorpus
from matchprint.streaming.matches import (
    StreamingDailyMatches,
    StreamingHeadToHead,
    StreamingOutcomes,
    StreamingSessions,
    StreamingStreaks,
)
from matchprint.streaming.replay import replay


def stream_participant_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Label participations as wins or losses as results and matches arrive on separate streams."""
    league = read_league(spark, data_dir)
    job = StreamingOutcomes(
        league.players, work_dir or create_scratch_folder(spark, "stream")
    )
    replay(job.work_dir, job.follow, league.results, league.matches)
    return job.read()


STREAM_PARTICIPANT_OUTCOMES_SQL = PARTICIPANT_OUTCOMES_SQL


def stream_head_to_head(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update head-to-head records as result rows arrive."""
    league = read_league(spark, data_dir)
    job = StreamingHeadToHead(
        league, work_dir or create_scratch_folder(spark, "stream")
    )
    replay(job.work_dir, job.follow, league.results)
    return job.read()


STREAM_HEAD_TO_HEAD_SQL = HEAD_TO_HEAD_SQL


def stream_win_streaks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each player's current, longest and mean win streak as matches arrive."""
    league = read_league(spark, data_dir)
    job = StreamingStreaks(league, work_dir or create_scratch_folder(spark, "stream"))
    replay(job.work_dir, job.follow, league.matches)
    return job.read()


STREAM_WIN_STREAKS_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS}
SELECT player_id, count(*) FILTER (is_winner) AS streaks,
       max(if(is_winner, length, 0)) AS longest_streak,
       sum(length) FILTER (is_winner) / streaks AS avg_winstreak_len,
       arg_max(if(is_winner, length, 0), first_game) AS current_streak
FROM runs GROUP BY player_id
"""


def stream_daily_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily match counts, side balance and mean match duration."""
    job = StreamingDailyMatches(
        spark, work_dir or create_scratch_folder(spark, "stream")
    )
    replay(job.work_dir, job.follow, read_table(spark, data_dir, "game_matches"))
    return job.read()


STREAM_DAILY_MATCHES_SQL = """
SELECT (finished_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS games,
       count(radiant_won) AS decided_games, count(*) FILTER (radiant_won) AS radiant_wins,
       sum(duration_sec) FILTER (duration_sec > 0) / count(*) FILTER (duration_sec > 0)
           AS avg_duration_sec
FROM game_matches WHERE finished_at IS NOT NULL GROUP BY 1
"""


def stream_play_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group each player's incoming matches into sessions; a gap of over two hours ends a session."""
    league = read_league(spark, data_dir)
    job = StreamingSessions(league, work_dir or create_scratch_folder(spark, "stream"))
    replay(job.work_dir, job.follow, league.results)
    return job.read()


STREAM_PLAY_SESSIONS_SQL = f"""
WITH {PARTICIPATIONS},
paused AS (
    SELECT *, finished_at > lag(finished_at) OVER (PARTITION BY player_id ORDER BY finished_at)
        + INTERVAL 2 HOUR AS after_pause
    FROM participations WHERE finished_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY player_id ORDER BY finished_at)
        AS session_no
    FROM paused)
SELECT player_id, min(finished_at) AS started_at, max(finished_at) AS ended_at, count(*) AS games,
       count(*) FILTER (is_winner) AS wins
FROM numbered GROUP BY player_id, session_no
"""


def stream_source_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume source file changes and maintain fingerprints for the latest version of each file."""
    job = StreamingCorpus(
        read_texts(spark, data_dir), work_dir or create_scratch_folder(spark, "stream")
    )
    replay(job.work_dir, job.follow, read_table(spark, data_dir, "source_changes"))
    return job.read()


STREAM_SOURCE_VERSIONS_SQL = f"""
WITH {CURRENT}
SELECT f.path, f.change_id, f.modified_at AT TIME ZONE 'UTC' AS modified_at, size AS n_fingerprints,
       count(DISTINCT c.change_id) AS changes_seen
FROM current_files f
JOIN current_sizes ON doc = f.path
LEFT JOIN source_changes c ON c.path = f.path
GROUP BY ALL
"""


def stream_plagiarism_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming file is a near-duplicate of another file in the same folder."""
    job = StreamingAlerts(spark, work_dir or create_scratch_folder(spark, "stream"))
    replay(job.work_dir, job.follow, read_texts(spark, data_dir))
    return job.read()


STREAM_PLAGIARISM_ALERTS_SQL = f"""
WITH {FILE_PAIRS}
SELECT inspected_path, instance_path, shared, containment,
       greatest(a.modified_at, b.modified_at) AT TIME ZONE 'UTC' AS alert_at
FROM file_pairs
JOIN source_files a ON a.path = inspected_path
JOIN source_files b ON b.path = instance_path
WHERE in_one_folder AND containment >= 0.8
"""
