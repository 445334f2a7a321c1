"""Jobs that run data quality checks on the match tables."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches import audits
from matchprint.sources.tables import read_league, read_table


def match_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each match against the 5v5 integrity rules and return one row per violated rule."""
    return audits.find_rule_violations(
        read_table(spark, data_dir, "game_matches"),
        read_table(spark, data_dir, "player_results"),
    )


MATCH_INTEGRITY_AUDIT_SQL = """
WITH seats AS (SELECT * FROM player_results JOIN game_matches USING (match_id))
SELECT match_id, 'no_winner' AS rule FROM game_matches WHERE radiant_won IS NULL
UNION SELECT match_id, 'no_time' FROM game_matches WHERE finished_at IS NULL
UNION SELECT match_id, 'bad_duration' FROM game_matches WHERE (duration_sec > 0) IS NOT TRUE
UNION SELECT match_id, 'team_size' FROM game_matches ANTI JOIN (
    SELECT match_id FROM seats GROUP BY match_id
    HAVING count(*) = 10 AND count_if(is_radiant) = 5 AND count_if(NOT is_radiant) = 5)
    USING (match_id)
UNION SELECT match_id, 'repeated_player' FROM seats
    GROUP BY match_id, player_id HAVING count(player_id) > 1
UNION SELECT match_id, 'bad_position' FROM seats
    GROUP BY match_id, is_radiant, pos
    HAVING count(is_radiant) > 1 OR (pos BETWEEN 1 AND 5) IS NOT TRUE
UNION SELECT match_id, 'kill_mismatch' FROM seats WHERE is_radiant IS NOT NULL
    GROUP BY match_id, is_radiant
    HAVING sum(kill) <> max(if(is_radiant, radiant_kills, dire_kills))
"""


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result rows that reports drop because their player or match ID is null or unknown."""
    return audits.find_orphan_results(read_league(spark, data_dir))


ORPHAN_RESULTS_SQL = """
SELECT r.player_id, r.match_id,
       CASE WHEN r.player_id IS NULL THEN 'missing' WHEN p.player_id IS NULL THEN 'unknown'
            ELSE 'ok' END AS player_status,
       CASE WHEN r.match_id IS NULL THEN 'missing' WHEN m.match_id IS NULL THEN 'unknown'
            ELSE 'ok' END AS match_status,
       count(*) AS n_rows
FROM player_results r
LEFT JOIN players p ON p.player_id = r.player_id
LEFT JOIN game_matches m ON m.match_id = r.match_id
WHERE p.player_id IS NULL OR m.match_id IS NULL GROUP BY ALL
"""


def double_entered_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches recorded under a new ID, which inflate win-loss records and streaks."""
    return audits.find_duplicate_matches(
        read_table(spark, data_dir, "game_matches"),
        read_table(spark, data_dir, "player_results"),
    )


DOUBLE_ENTERED_MATCHES_SQL = """
WITH lineups AS (
    SELECT match_id, list_sort(list(DISTINCT player_id || ' ' || is_radiant)) AS lineup
    FROM player_results WHERE player_id IS NOT NULL AND is_radiant IS NOT NULL GROUP BY ALL)
SELECT match_id, min(match_id) OVER same AS original_match_id, count(*) OVER same AS entries
FROM game_matches JOIN lineups USING (match_id)
WINDOW same AS (
    PARTITION BY lineup, duration_sec, radiant_kills, dire_kills, radiant_won, finished_at)
QUALIFY match_id > original_match_id
"""
