"""Jobs that analyse win and loss streaks."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches import streaks
from matchprint.plans.definitions import (
    HISTORY_ORDER_BY,
    MEETINGS,
    PARTICIPATIONS,
    RUNS,
)
from matchprint.sources.tables import read_league


def streak_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each participation a streak number shared by the player's consecutive equal outcomes."""
    return streaks.number_streak_groups(read_league(spark, data_dir))


STREAK_GROUPS_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS},
opened AS (
    SELECT *, min(game_no) OVER (PARTITION BY player_id, is_winner, island) AS first_game
    FROM islands)
SELECT player_id, player_name, match_id, finished_at AS match_finished_at, is_winner,
       dense_rank() OVER (PARTITION BY player_id ORDER BY first_game) AS streak_group
FROM opened
"""


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every win streak with its length, start time and end time."""
    return streaks.winning_runs(read_league(spark, data_dir))


WIN_STREAKS_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS}
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY first_game) AS streak_no,
       player_name, length AS winstreak_len, started_at, ended_at
FROM runs WHERE is_winner
"""


def streak_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest win streak, longest loss streak and current streak."""
    return streaks.find_longest_streaks(read_league(spark, data_dir))


STREAK_RECORDS_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS}
SELECT player_id,
       coalesce(max(length) FILTER (is_winner), 0) AS longest_win_streak,
       coalesce(max(length) FILTER (NOT is_winner), 0) AS longest_loss_streak,
       first(first_match_id ORDER BY length DESC, first_game) FILTER (is_winner) AS record_match_id,
       last(CASE is_winner WHEN true THEN length WHEN false THEN -length ELSE 0 END
           ORDER BY first_game) AS current_streak
FROM runs GROUP BY player_id
"""


def streak_breakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who ended an opponent's streak of three or more wins."""
    return streaks.find_streak_breakers(read_league(spark, data_dir))


STREAK_BREAKERS_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS},
winners AS (SELECT DISTINCT match_id, player_id FROM participations WHERE is_winner)
SELECT w.player_id, count(*) AS streaks_broken, max(r.length) AS longest_broken,
       count(DISTINCT r.player_id) AS victims
FROM runs r
JOIN games loss ON loss.player_id = r.player_id AND loss.game_no = r.last_game + 1
JOIN winners w ON w.match_id = loss.match_id AND w.player_id <> r.player_id
WHERE r.is_winner AND r.length >= 3 AND NOT loss.is_winner
GROUP BY ALL
"""


def win_rate_after_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate by length of the preceding win or loss streak, to test for momentum."""
    return streaks.compute_win_rate_by_prior_streak(read_league(spark, data_dir))


WIN_RATE_AFTER_STREAK_SQL = f"""
WITH {PARTICIPATIONS}, {RUNS},
so_far AS (
    SELECT player_id, game_no + 1 AS game_no, (2 * is_winner::INT - 1) * row_number() OVER (
        PARTITION BY player_id, is_winner, island ORDER BY game_no) AS streak
    FROM islands)
SELECT coalesce(streak, 0) AS prior_streak, count(*) AS games,
       sum(is_winner::INT)::BIGINT AS wins, wins / count(*) AS win_rate
FROM games LEFT JOIN so_far USING (player_id, game_no)
WHERE is_winner IS NOT NULL GROUP BY 1
"""


def rivalry_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest win streak and current streak against every frequent opponent."""
    return streaks.compute_head_to_head_streaks(read_league(spark, data_dir))


RIVALRY_STREAKS_SQL = f"""
WITH {PARTICIPATIONS}, {MEETINGS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, opponent_id {HISTORY_ORDER_BY}) AS meeting_no
    FROM meetings),
islands AS (
    SELECT *, meeting_no - row_number() OVER (
        PARTITION BY player_id, opponent_id, is_winner ORDER BY meeting_no) AS island
    FROM numbered),
runs AS (
    SELECT player_id, opponent_id, is_winner, island, count(*) AS length, min(meeting_no) AS opened
    FROM islands GROUP BY ALL)
SELECT player_id, opponent_id, sum(length)::BIGINT AS total_matches,
       max(if(is_winner, length, 0)) AS longest_win_streak,
       arg_max(if(is_winner, length, -length), opened) AS current_streak
FROM runs GROUP BY ALL HAVING sum(length) >= 5
"""


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling ten-game win rate and cumulative wins after every game."""
    return streaks.compute_rolling_win_rate(read_league(spark, data_dir))


ROLLING_FORM_SQL = f"""
WITH {PARTICIPATIONS},
games AS (
    SELECT *, row_number() OVER (PARTITION BY player_id {HISTORY_ORDER_BY}) AS game_no
    FROM participations WHERE is_winner IS NOT NULL AND finished_at IS NOT NULL)
SELECT player_id, game_no, match_id, finished_at, is_winner,
       sum(is_winner::INT) OVER (PARTITION BY player_id ORDER BY game_no ROWS 9 PRECEDING)
           / least(game_no, 10) AS form,
       (sum(is_winner::INT) OVER (PARTITION BY player_id ORDER BY finished_at))::BIGINT
           AS wins_to_date
FROM games
"""
