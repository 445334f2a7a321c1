"""Jobs that profile, rank and rate players, and measure game balance."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches import balance, profiles, ratings
from matchprint.plans.definitions import PARTICIPATIONS
from matchprint.sources.tables import read_league, read_table


def player_career_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per player: win/loss record, combat totals, gold per minute and main role."""
    return profiles.build_career_profiles(read_league(spark, data_dir))


PLAYER_CAREER_STATS_SQL = f"""
WITH {PARTICIPATIONS},
roles AS (
    SELECT player_id, first(pos ORDER BY seats DESC, pos) AS main_pos
    FROM (SELECT player_id, pos, count(*) AS seats FROM participations GROUP BY ALL)
    WHERE pos BETWEEN 1 AND 5 GROUP BY ALL),
incomes AS (
    SELECT player_id, 60 * sum(gold) / sum(duration_sec) AS gold_per_min
    FROM participations WHERE gold IS NOT NULL AND duration_sec > 0 GROUP BY ALL)
SELECT player_id, count(match_id) AS games, count(*) FILTER (is_winner) AS wins,
       count(*) FILTER (NOT is_winner) AS losses, coalesce(sum(kill), 0)::BIGINT AS kills,
       coalesce(sum(death), 0)::BIGINT AS deaths, coalesce(sum(assist), 0)::BIGINT AS assists,
       (kills + assists) / greatest(deaths, 1) AS kda, gold_per_min, main_pos,
       max(finished_at) AS last_played_at
FROM players
LEFT JOIN participations USING (player_id)
LEFT JOIN roles USING (player_id)
LEFT JOIN incomes USING (player_id)
GROUP BY player_id, gold_per_min, main_pos
"""


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 40 players by win rate, with their rank in the previous month."""
    return profiles.build_monthly_leaderboard(read_league(spark, data_dir))


MONTHLY_LEADERBOARD_SQL = f"""
WITH {PARTICIPATIONS},
standings AS (
    SELECT date_trunc('month', finished_at)::DATE AS month, player_id, count(*) AS games,
           sum(is_winner::INT)::BIGINT AS wins, wins / games AS win_rate
    FROM participations WHERE is_winner IS NOT NULL AND finished_at IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 5),
places AS (
    SELECT month, row_number() OVER (
        PARTITION BY month ORDER BY win_rate DESC, games DESC, player_id) AS place, * EXCLUDE (month)
    FROM standings)
SELECT p.*, earlier.place AS previous_place
FROM places p LEFT JOIN places earlier
    ON earlier.player_id = p.player_id AND earlier.month + INTERVAL 1 MONTH = p.month
WHERE p.place <= 40
"""


def side_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radiant side's win rate by month and match duration, with subtotals."""
    return profiles.compute_side_balance(read_table(spark, data_dir, "game_matches"))


SIDE_ADVANTAGE_SQL = """
WITH labelled AS (
    SELECT *, coalesce(strftime(finished_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS period,
           CASE WHEN coalesce(duration_sec, 0) <= 0 THEN 'unknown'
                WHEN duration_sec < 1800 THEN 'short'
                WHEN duration_sec < 2700 THEN 'medium' ELSE 'long' END AS band
    FROM game_matches WHERE radiant_won IS NOT NULL)
SELECT coalesce(period, 'all') AS month, coalesce(band, 'all') AS length_band, count(*) AS games,
       count(*) FILTER (radiant_won) AS radiant_wins, radiant_wins / games AS radiant_win_rate,
       count(*) FILTER (if(radiant_won, radiant_kills < dire_kills, dire_kills < radiant_kills))
           AS wins_with_fewer_kills
FROM labelled GROUP BY CUBE (period, band) HAVING count(*) > 0
"""


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of gold, kills, deaths and assists for each role."""
    return profiles.compute_role_percentiles(
        read_table(spark, data_dir, "player_results")
    )


def player_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score players with PageRank, so that wins over strong players carry more weight."""
    return ratings.pagerank(read_league(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Bradley-Terry strengths from all matchups, using 20 iterations."""
    return ratings.bradley_terry(read_league(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating at the end of every month in which they played."""
    return ratings.monthly_elo(read_league(spark, data_dir))


def balanced_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ten-player match's actual sides with the most balanced split by prior records."""
    return balance.find_balanced_splits(read_league(spark, data_dir))


BALANCED_SIDES_SQL = f"""
WITH {PARTICIPATIONS},
rated AS (
    SELECT *, 1000 * (count(*) FILTER (is_winner) OVER earlier + 5) // (count(is_winner) OVER earlier + 10)
        AS rating
    FROM participations WHERE finished_at IS NOT NULL
    WINDOW earlier AS (PARTITION BY player_id ORDER BY finished_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)),
seats AS (
    SELECT match_id, player_id, is_radiant, rating, row_number() OVER game - 1 AS seat
    FROM rated WINDOW game AS (PARTITION BY match_id)
    QUALIFY count(*) OVER game = 10 AND count(is_radiant) OVER game = 10
        AND sum(is_radiant::INT) OVER game = 5),
splits AS (
    SELECT match_id, abs(sum(if(is_radiant, rating, -rating)))::BIGINT AS actual_gap,
           abs(sum(if(in_a, rating, -rating)))::BIGINT AS best_gap,
           list_sort(list(player_id) FILTER (in_a)) AS side_a,
           list_sort(list(player_id) FILTER (NOT in_a)) AS side_b
    FROM (
        SELECT *, mask >> seat & 1 = 1 AS in_a FROM seats, range(1024) masks(mask) WHERE bit_count(mask) = 5
    )
    GROUP BY match_id, mask)
FROM splits QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY best_gap, side_a) = 1
"""
