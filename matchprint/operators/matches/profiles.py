"""Summary statistics by player, month, side and role."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    substring_index,
    when,
)

from matchprint.functions.dates import utc_month
from matchprint.operators.matches.league import ROLES, STATISTICS, League
from matchprint.operators.sequences import Sequences
from matchprint.sources.scratch import materialize

SHORT_MATCH_SEC = 1800
MEDIUM_MATCH_SEC = 2700


def build_career_profiles(league: League) -> DataFrame:
    """Build one career profile per player, including players with no matches."""
    has_gold_rate = col("gold").isNotNull() & (col("duration_sec") > 0)
    gold_per_min = (
        60
        * F.sum(when(has_gold_rate, col("gold")))
        / F.sum(when(has_gold_rate, col("duration_sec")))
    )
    totals = {
        "games": count("*"),
        "wins": count_if("is_winner"),
        "losses": count_if(~col("is_winner")),
        "kills": F.sum("kill"),
        "deaths": F.sum("death"),
        "assists": F.sum("assist"),
    }
    player_stats = (
        league.outcomes()
        .groupBy("player_id")
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            gold_per_min.alias("gold_per_min"),
            array(*(count_if(col("pos") == role) for role in ROLES)).alias("by_role"),
            F.max("finished_at").alias("last_played_at"),
        )
    )
    max_role_count = array_max("by_role")
    profiles = league.players.join(player_stats, "player_id", "left").fillna(
        0, list(totals)
    )
    return profiles.select(
        "player_id",
        *totals,
        ((col("kills") + col("assists")) / greatest("deaths", lit(1))).alias("kda"),
        "gold_per_min",
        when(
            max_role_count > 0, array_position("by_role", max_role_count).cast("int")
        ).alias("main_pos"),
        "last_played_at",
    )


def build_monthly_leaderboard(
    league: League, top_n: int = 40, min_games: int = 5
) -> DataFrame:
    """Return the `top_n` players for each UTC month, with their rank in the previous month."""
    standings = (
        league.outcomes()
        .dropna(subset=["is_winner", "finished_at"])
        .groupBy(utc_month("finished_at").alias("month"), "player_id")
        .agg(count("*").alias("games"), count_if("is_winner").alias("wins"))
        .where(col("games") >= min_games)
        .withColumn("win_rate", col("wins") / col("games"))
        .withColumns({"by_rate": -col("win_rate"), "by_games": -col("games")})
    )
    standings = materialize(league.of_known_players(standings))
    ranked = Sequences.of(standings, ["month"], ["by_rate", "by_games", "player_id"])
    ranked = ranked.row_number("place").rows()
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "player_id",
        col("place").alias("previous_place"),
    )
    return (
        ranked.where(col("place") <= top_n)
        .join(previous_ranks, ["month", "player_id"], "left")
        .select(
            "month", "place", "player_id", "games", "wins", "win_rate", "previous_place"
        )
    )


def compute_side_balance(matches: DataFrame) -> DataFrame:
    """Compute the radiant side's record by UTC month and match length, with subtotals labelled `all`."""
    duration = col("duration_sec")
    radiant_won = col("radiant_won")
    month = substring_index(utc_month("finished_at").cast("string"), "-", 2)
    length_band = (
        when(duration >= MEDIUM_MATCH_SEC, "long")
        .when(duration >= SHORT_MATCH_SEC, "medium")
        .when(duration > 0, "short")
    )
    radiant_kills = col("radiant_kills")
    dire_kills = col("dire_kills")
    won_with_fewer_kills = when(radiant_won, radiant_kills < dire_kills).otherwise(
        dire_kills < radiant_kills
    )

    def fill_unknown(label: Column) -> Column:
        return coalesce(label, lit("unknown"))

    # The cube expands each input row into four, so pre-aggregate the matches first.
    pre_aggregated = (
        matches.where(radiant_won.isNotNull())
        .groupBy(
            fill_unknown(month).alias("month"),
            fill_unknown(length_band).alias("length_band"),
        )
        .agg(
            count("*").alias("games"),
            count_if(radiant_won).alias("radiant_wins"),
            count_if(won_with_fewer_kills).alias("outkilled"),
        )
    )
    return (
        pre_aggregated.cube("month", "length_band")
        .agg(
            F.sum("games").alias("games"),
            F.sum("radiant_wins").alias("radiant_wins"),
            (F.sum("radiant_wins") / F.sum("games")).alias("radiant_win_rate"),
            F.sum("outkilled").alias("wins_with_fewer_kills"),
        )
        .fillna("all", ["month", "length_band"])
    )


def compute_role_percentiles(results: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each statistic per role, with a relative rank error of 1/`accuracy`."""
    summaries = [
        struct(
            lit(stat).alias("stat"),
            count(stat).alias("n_values"),
            percentile_approx(stat, [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        for stat in STATISTICS
    ]
    by_role = results.where(col("pos").isin(*ROLES)).groupBy("pos")
    return (
        by_role.agg(array(*summaries).alias("summaries"))
        .select("pos", inline("summaries"))
        .where("n_values > 0")
        .selectExpr(
            "pos", "stat", "n_values", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
