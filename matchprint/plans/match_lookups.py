"""Simple ad hoc queries on the match tables, using the DataFrame API or Spark SQL over views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, try_divide, when

from matchprint.functions.dates import utc_day, utc_month
from matchprint.functions.shares import rounded_ratio
from matchprint.operators.matches.league import ROLES
from matchprint.operators.matches.meetings import exclude_self_meetings, meetings
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds
from matchprint.plans.definitions import (
    HISTORY_ORDER_BY,
    MEETINGS,
    PARTICIPATIONS,
    percent,
)
from matchprint.sources.tables import read_league, read_table
from matchprint.sources.views import publish, create_sql_view

ROUT_MARGIN = 20


def _read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_matches")


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_results")


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names shared by multiple accounts. Reports grouped by name merge these accounts."""
    publish("player", read_table(spark, data_dir, "players"))
    return spark.sql(
        "SELECT name, count(*) AS accounts FROM player GROUP BY name HAVING accounts > 1"
    )


NAMESAKES_SQL = (
    "SELECT name, count(*) AS accounts FROM players GROUP BY name HAVING count(*) > 1"
)


def wins_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per player, registering the `wins_per_player` view on top of `participations`."""
    publish("participations", read_league(spark, data_dir).participations())
    query = "SELECT player_id, count_if(is_winner) AS wins FROM participations GROUP BY player_id"
    create_sql_view(spark, "wins_per_player", query)
    return spark.table("wins_per_player")


WINS_PER_PLAYER_SQL = f"""
WITH {PARTICIPATIONS}
SELECT player_id, count(*) FILTER (is_winner) AS wins FROM participations GROUP BY ALL
"""


def scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player results with columns renamed for display."""
    return _read_results(spark, data_dir).selectExpr(
        "match_id",
        "player_id",
        "pos AS role",
        "kill AS kills",
        "death AS deaths",
        "assist AS assists",
    )


SCOREBOARD_SQL = """
SELECT match_id, player_id, pos AS role, kill AS kills, death AS deaths, assist AS assists
FROM player_results
"""


def kill_leader_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the side with more kills won; null if kills are tied or any input is null."""
    radiant_kills = col("radiant_kills")
    dire_kills = col("dire_kills")
    leader_won = when(radiant_kills != dire_kills, radiant_kills > dire_kills) == col(
        "radiant_won"
    )
    return _read_matches(spark, data_dir).select(
        "match_id", leader_won.alias("leader_won")
    )


KILL_LEADER_OUTCOMES_SQL = """
SELECT match_id, (nullif(radiant_kills, dire_kills) > dire_kills) = radiant_won AS leader_won
FROM game_matches
"""


def seat_duties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each result row `core` for roles 1 to 3 and `other` otherwise, including null roles."""
    role_category = when(col("pos").between(1, 3), "core").otherwise("other")
    return _read_results(spark, data_dir).select(
        "match_id", "player_id", role_category.alias("duty")
    )


SEAT_DUTIES_SQL = """
SELECT match_id, player_id, if(pos IN (1, 2, 3), 'core', 'other') AS duty FROM player_results
"""


def radiant_victories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches won by the radiant side, excluding those with an unknown outcome."""
    radiant_wins = _read_matches(spark, data_dir).where(col("radiant_won"))
    return radiant_wins.select("match_id", "radiant_kills", "dire_kills")


RADIANT_VICTORIES_SQL = """
SELECT match_id, radiant_kills, dire_kills FROM game_matches WHERE radiant_won
"""


def radiant_routs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches where the radiant side had no kills or trailed by at least `ROUT_MARGIN` kills."""
    radiant = col("radiant_kills")
    dire = col("dire_kills").cast("long")
    routs = _read_matches(spark, data_dir).where(
        (radiant == 0) | (radiant <= dire - ROUT_MARGIN)
    )
    return routs.select("match_id", "radiant_kills", "dire_kills")


RADIANT_ROUTS_SQL = f"""
SELECT match_id, radiant_kills, dire_kills FROM game_matches
WHERE radiant_kills = 0 OR dire_kills::BIGINT - radiant_kills >= {ROUT_MARGIN}
"""


def seat_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of result row counts per match ID."""
    return spark.sql(
        """
        WITH sizes(match_id, seats) AS (
            SELECT match_id, count(*) FROM {results} WHERE match_id IS NOT NULL GROUP BY match_id)
        SELECT seats, count(*) AS matches FROM sizes GROUP BY seats
        """,
        results=_read_results(spark, data_dir),
    )


SEAT_COUNT_HISTOGRAM_SQL = """
SELECT seats, count(match_id) AS matches
FROM (SELECT match_id, count(*) AS seats FROM player_results GROUP BY ALL)
GROUP BY ALL HAVING count(match_id) > 0
"""


def richest_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result rows with the most gold in each match, including ties."""
    # The equality predicate makes gold part of the join key, spreading a skewed match across partitions.
    return spark.sql(
        """
        SELECT match_id, player_id, gold FROM {results} seat
        WHERE gold = (SELECT max(gold) FROM {results} other WHERE other.match_id = seat.match_id)
        """,
        results=_read_results(spark, data_dir),
    )


RICHEST_SEATS_SQL = """
SELECT match_id, player_id, gold FROM player_results WHERE match_id IS NOT NULL
QUALIFY gold = max(gold) OVER (PARTITION BY match_id)
"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows per account, returning 0 for accounts that never played."""
    return spark.sql(
        """
        SELECT player_id, name,
               (SELECT count(*) FROM {results} seat WHERE seat.player_id = account.player_id) AS seats
        FROM {players} account
        """,
        players=read_table(spark, data_dir, "players"),
        results=_read_results(spark, data_dir),
    )


ACCOUNT_ACTIVITY_SQL = """
SELECT p.player_id, name, count(r.player_id) AS seats
FROM players p LEFT JOIN player_results r ON r.player_id = p.player_id GROUP BY ALL
"""


def seat_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participation with the player name and match duration."""
    participations = read_league(spark, data_dir).participations()
    return participations.select(
        "match_id", "player_id", "player_name", "pos", "gold", "duration_sec"
    )


SEAT_DETAILS_SQL = f"""
WITH {PARTICIPATIONS}
SELECT match_id, player_id, player_name, pos, gold, duration_sec FROM participations
"""


def match_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct player-opponent pairs in each match, in both directions."""
    league = read_league(spark, data_dir)
    filtered_league = league.with_results(league.of_known_seats(league.results))
    pairs = exclude_self_meetings(
        meetings(filtered_league, seat_count=league.results.count())
    )
    distinct_pairs = pairs.selectExpr(
        "match_id", "winner.id AS winner", "loser.id AS loser"
    ).distinct()
    return distinct_pairs.selectExpr(
        "match_id",
        "stack(2, winner, loser, true, loser, winner, false) AS (player_id, opponent_id, is_winner)",
    )


MATCH_OPPONENTS_SQL = f"""
WITH {PARTICIPATIONS}, {MEETINGS}
SELECT DISTINCT match_id, player_id, opponent_id, is_winner FROM meetings
"""


def role_income_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean gold differences between roles by self-joining aggregates (up to 20 pairs a month)."""
    league = read_league(spark, data_dir)
    outcomes = (
        league.outcomes()
        .where(col("pos").isin(*ROLES))
        .dropna(subset=["gold", "finished_at"])
    )
    means = outcomes.groupBy(utc_month("finished_at").alias("month"), "pos").agg(
        avg("gold").alias("gold")
    )
    other_means = means.toDF("month", "other_pos", "other_gold")
    pairs = means.join(other_means, "month").where("pos != other_pos")
    return pairs.selectExpr(
        "month", "pos", "other_pos", "gold - other_gold AS gold_gap"
    )


ROLE_INCOME_GAPS_SQL = """
WITH incomes AS (
    SELECT date_trunc('month', finished_at AT TIME ZONE 'UTC')::DATE AS month, pos,
           sum(gold) / count(gold) AS gold
    FROM player_results JOIN game_matches USING (match_id)
    WHERE pos BETWEEN 1 AND 5 AND gold IS NOT NULL GROUP BY 1, 2)
SELECT month, a.pos, b.pos AS other_pos, a.gold - b.gold AS gold_gap
FROM incomes a JOIN incomes b USING (month) WHERE a.pos <> b.pos
"""


def seats_by_side_and_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows by account, side and role."""
    grouped = _read_results(spark, data_dir).groupBy("player_id", "is_radiant", "pos")
    return grouped.agg(count("*").alias("seats"))


SEATS_BY_SIDE_AND_ROLE_SQL = """
SELECT player_id, is_radiant, pos, count(*) AS seats FROM player_results GROUP BY ALL
"""


def deathless_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's total result rows and those with zero deaths."""
    by_account = _read_results(spark, data_dir).groupBy("player_id")
    return by_account.agg(
        count("*").alias("seats"), count_if(col("death") == 0).alias("deathless")
    )


DEATHLESS_GAMES_SQL = """
SELECT player_id, count(*) AS seats, count(*) FILTER (death = 0) AS deathless
FROM player_results GROUP BY ALL
"""


def games_per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's mean number of games per active UTC day."""
    dated_outcomes = (
        read_league(spark, data_dir).outcomes().dropna(subset="finished_at")
    )
    daily_counts = dated_outcomes.groupBy("player_id", utc_day("finished_at")).count()
    return daily_counts.groupBy("player_id").agg(avg("count").alias("games_per_day"))


GAMES_PER_ACTIVE_DAY_SQL = """
SELECT player_id, count(*) / count(DISTINCT (finished_at AT TIME ZONE 'UTC')::DATE) AS games_per_day
FROM player_results JOIN game_matches USING (match_id) WHERE finished_at IS NOT NULL GROUP BY 1
"""


def regular_accounts(
    spark: SparkSession, data_dir: str, min_results: int = 50
) -> DataFrame:
    """Return accounts with at least `min_results` result rows."""
    by_account = _read_results(spark, data_dir).groupBy("player_id")
    return by_account.agg(count("player_id").alias("seats")).where(
        col("seats") >= min_results
    )


REGULAR_ACCOUNTS_SQL = """
SELECT player_id, count(*) AS seats FROM player_results WHERE player_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 50
"""


def roles_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct roles recorded for each account."""
    return _read_results(spark, data_dir).select("player_id", "pos").distinct()


ROLES_PLAYED_SQL = "SELECT DISTINCT player_id, pos FROM player_results"


def previous_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participation with the player's previous outcome."""
    league = read_league(spark, data_dir)
    lagged = (
        league.histories()
        .lag("previous_outcome", "is_winner")
        .lookup(league.names())
        .rows()
    )
    return lagged.select("player_id", "match_id", "is_winner", "previous_outcome")


PREVIOUS_OUTCOMES_SQL = f"""
WITH {PARTICIPATIONS}
SELECT player_id, match_id, is_winner,
       lag(is_winner) OVER (PARTITION BY player_id {HISTORY_ORDER_BY}) AS previous_outcome
FROM participations
"""


def kills_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running kill total; matches with the same finish time share a total."""
    league = read_league(spark, data_dir)
    match_kills = league.outcomes().select(
        "player_id", "match_id", "finished_at", "kill"
    )
    hot_keys = Crowds.hot_keys(league.results, ["player_id"])
    totals = Sequences.of(
        match_kills, ["player_id"], ["finished_at"], hot_keys
    ).sum_to_date("kills", "kill")
    return totals.rows().select("player_id", "match_id", "kills")


KILLS_TO_DATE_SQL = """
SELECT player_id, match_id, (sum(coalesce(kill, 0)) OVER (
    PARTITION BY player_id ORDER BY finished_at NULLS FIRST))::BIGINT AS kills
FROM player_results JOIN game_matches USING (match_id)
"""


def matches_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches sorted by descending duration, with nulls last."""
    matches = _read_matches(spark, data_dir).select("match_id", "duration_sec")
    return matches.orderBy(desc("duration_sec"), "match_id")


MATCHES_BY_LENGTH_SQL = """
SELECT match_id, duration_sec FROM game_matches ORDER BY duration_sec DESC NULLS LAST, match_id
"""


def longest_matches(spark: SparkSession, data_dir: str, top_n: int = 50) -> DataFrame:
    """Return the `top_n` longest matches."""
    return matches_by_length(spark, data_dir).limit(top_n)


LONGEST_MATCHES_SQL = f"{MATCHES_BY_LENGTH_SQL} LIMIT 50"


def kills_per_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's kill/death ratio; null if the account has no deaths."""
    ratio = try_divide(F.sum("kill"), F.sum("death")).alias("kills_per_death")
    return _read_results(spark, data_dir).groupBy("player_id").agg(ratio)


KILLS_PER_DEATH_SQL = """
SELECT player_id, sum(kill) / nullif(sum(death), 0) AS kills_per_death
FROM player_results GROUP BY ALL
"""


def radiant_seat_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of radiant-side results to two decimals, ignoring null sides."""
    share = rounded_ratio(count_if("is_radiant"), count("is_radiant")).alias(
        "radiant_share"
    )
    return _read_results(spark, data_dir).groupBy("player_id").agg(share)


RADIANT_SEAT_SHARES_SQL = f"""
SELECT player_id, {percent("count(*) FILTER (is_radiant)", "count(is_radiant)")} / 100 AS radiant_share
FROM player_results GROUP BY player_id
"""
