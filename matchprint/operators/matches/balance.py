"""Find the most balanced split of each match's ten players, based on their pre-match ratings."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    expr,
    sort_array,
    struct,
    transform,
)

from matchprint.operators.matches.league import League
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds
from matchprint.session import task_count
from matchprint.sources.scratch import materialize

TEAM_SIZE = 5


def _compute_prior_ratings(participants: DataFrame, prior_games: int) -> DataFrame:
    """Compute each player's `rating` as of each of their match times, using strictly earlier games."""
    outcome_counts = participants.groupBy("player_id", "finished_at").agg(
        count_if("is_winner").alias("won"), count("is_winner").alias("decided")
    )
    histories = Sequences.of(
        outcome_counts,
        ["player_id"],
        ["finished_at"],
        Crowds.hot_keys(participants, ["player_id"]),
    )
    running_totals = (
        histories.running_sum("wins", "won").running_sum("games", "decided").rows()
    )
    rating_expr = f"500 * (2 * (wins - won) + {prior_games}) div (games - decided + {prior_games}) AS rating"
    return running_totals.selectExpr("player_id", "finished_at", rating_expr)


def find_balanced_splits(league: League, prior_games: int = 10) -> DataFrame:
    """Return the actual rating gap, minimum gap and optimal teams for each timestamped 5v5 match.

    A rating is the pre-match win rate in thousandths, rounded down and smoothed with `prior_games`
    pseudo-games at 50%. A player listed twice counts twice. Ties go to the lexicographically smallest
    `side_a`: the lineup is sorted by player, and the 126 splits are tried in order with the first fixed.
    """
    timestamped_league = league.with_matches(
        league.matches.dropna(subset="finished_at")
    )
    participants = timestamped_league.participations().select(
        "match_id", "player_id", "finished_at", "is_radiant", "is_winner"
    )
    participants = materialize(participants)
    # An oversized match cannot be 5v5, so filter it out before collecting its lineup.
    oversized_matches = Crowds.find(participants, ["match_id"], 2 * TEAM_SIZE)
    lineups = (
        oversized_matches.ordinary(participants)
        .join(
            _compute_prior_ratings(participants, prior_games),
            ["player_id", "finished_at"],
        )
        .repartition(task_count(participants.sparkSession), "match_id")
        .groupBy("match_id")
        .agg(
            sort_array(collect_list(struct("player_id", "rating"))).alias("lineup"),
            expr(
                "least(count_if(is_radiant), count_if(NOT is_radiant)) AS smaller_side"
            ),
            expr("sum(rating) AS total"),
            expr("abs(sum(if(is_radiant, rating, -rating))) AS actual_gap"),
        )
        .where(col("smaller_side") == TEAM_SIZE)
    )

    teammate_combinations = combinations(range(1, 2 * TEAM_SIZE), TEAM_SIZE - 1)
    splits = expr(
        f"array({', '.join(f'array{(0, *teammates)}' for teammates in teammate_combinations)})"
    )

    def compute_rating_gap(side: Column) -> Column:
        return F.abs(
            col("total")
            - 2 * sum(col("lineup")[side[i]]["rating"] for i in range(TEAM_SIZE))
        )

    def get_side_players(is_side_a: bool) -> Column:
        return F.filter(
            "lineup.player_id",
            lambda _, index: array_contains("best", index) == is_side_a,
        )

    return (
        lineups.withColumn("gaps", transform(splits, compute_rating_gap))
        .withColumn("best_gap", array_min("gaps"))
        .withColumn(
            "best",
            element_at(splits, array_position("gaps", col("best_gap")).cast("int")),
        )
        .withColumns(
            {"side_a": get_side_players(True), "side_b": get_side_players(False)}
        )
        .select("match_id", "actual_gap", "best_gap", "side_a", "side_b")
    )
