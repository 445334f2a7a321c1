"""Iterative player ratings that account for opponent strength.

Each algorithm tracks one value per player. PageRank and Bradley-Terry propagate the values through a
`Network` without reshuffling its edges. Elo broadcasts them when the player count is small enough
and uses a shuffle join otherwise. Iteration state is materialized to shared storage.
"""

from functools import reduce
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from matchprint.functions.dates import utc_month
from matchprint.functions.packed import Arrays
from matchprint.operators.matches.league import League
from matchprint.operators.matches.meetings import (
    count_outcomes_per_match,
    pair_counts,
    build_records_from_counts,
)
from matchprint.operators.networks import Network, VertexProgram
from matchprint.operators.skew import (
    Crowds,
    broadcast_if_small,
    force_shuffle_join,
    unite,
    with_group_totals,
)
from matchprint.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_iteration,
)

_STEPS_PER_CHECK = 5
_NODE_COLUMNS = ("layer", "id", "degree", "losses")
_EDGE_COLUMNS = ("layer", "source", "target", "weight")


def _compute_records_and_totals(league: League) -> tuple[DataFrame, DataFrame]:
    """Return all head-to-head records and their per-player `meetings`, `wins` and `opponents` totals."""
    records = build_records_from_counts(
        materialize(pair_counts(league)), min_meetings=1
    )
    players = records.groupBy("player_id").agg(
        expr("sum(total_matches) AS meetings"),
        expr("sum(winning_matches) AS wins"),
        expr("count(*) AS opponents"),
    )
    return records, materialize(players)


def _build_direct_network(league: League) -> tuple[DataFrame, Network]:
    """Return the players with at least one meeting and a graph of direct loser-to-winner edges."""
    records, players = _compute_records_and_totals(league)
    players = players.withColumn("losses", expr("meetings - wins"))
    nodes = players.selectExpr("0", "player_id", "opponents", "losses").toDF(
        *_NODE_COLUMNS
    )
    edges = records.selectExpr("0", "opponent_id", "player_id", "winning_matches").toDF(
        *_EDGE_COLUMNS
    )
    return players, Network.of(nodes, edges.where("weight > 0"))


def _build_bipartite_network(league: League) -> tuple[DataFrame, Network]:
    """Build the bipartite equivalent of the direct network, with loser-to-match and match-to-winner edges.

    The edge count stays linear in the players per match. An account on both sides gets a correction
    node that cancels its self-contribution. Intermediate (match and correction) nodes have `losses` = -1.
    """
    outcomes = materialize(
        count_outcomes_per_match(league).withColumn(
            "seat", monotonically_increasing_id()
        )
    )
    totals = {"winners": F.sum("won"), "losers": F.sum("lost"), "stop": F.min("seat")}
    with_totals = with_group_totals(outcomes, ["match_id"], "player_id", **totals)
    players = with_totals.groupBy("player_id").agg(
        expr("sum(won * (losers - lost)) AS wins"),
        expr("sum(lost * (winners - won)) AS losses"),
        expr("sum(won * lost) AS self_meetings"),
        expr("count(*) AS matches"),
        expr("-1 - min(seat) AS own_stop"),
    )
    players = materialize(players.where("wins + losses > 0"))

    match_links = with_totals.join(
        broadcast_if_small(players.select("player_id"), players.count()), "player_id"
    )
    corrections = players.selectExpr(
        "player_id", "own_stop AS stop", "1L AS won", "-self_meetings AS lost"
    )
    links = materialize(
        unite(match_links.select(*corrections.columns), corrections.where("lost != 0"))
    )
    intermediate_nodes = (
        links.groupBy("stop").count().selectExpr("1", "stop", "count", "-1L")
    )
    nodes = players.selectExpr("0", "player_id", "matches + 1", "losses").union(
        materialize(intermediate_nodes)
    )
    out_edges = links.where("lost != 0").selectExpr("1", "player_id", "stop", "lost")
    in_edges = links.where("won != 0").selectExpr("0", "stop", "player_id", "won")
    return players, Network.of(
        nodes.toDF(*_NODE_COLUMNS),
        out_edges.union(in_edges).toDF(*_EDGE_COLUMNS),
        layers=2,
    )


def _pagerank_rule(damping: float) -> VertexProgram:
    """Build the PageRank vertex program. `flow` is a player's score per loss, or an intermediate node's inflow."""

    def initialize(nodes: Arrays) -> Arrays:
        return {"flow": 1 / np.maximum(nodes["losses"], 1)}

    def gather(edges: Arrays, values: Arrays) -> Arrays:
        inflow = np.bincount(
            edges["target"], edges["weight"] * values["flow"][edges["source"]]
        )
        return {"target": np.arange(len(inflow)), "inflow": inflow}

    def update(nodes: Arrays, messages: Arrays) -> Arrays:
        inflow = np.bincount(messages["target"], messages["inflow"], len(nodes["id"]))
        score = np.where(nodes["losses"] < 0, inflow, 1 - damping + damping * inflow)
        return {"flow": score / np.maximum(nodes["losses"], 1)}

    return VertexProgram(initialize, gather, update)


def pagerank(
    league: League, damping: float = 0.85, tolerance: float = 4e-4, max_steps: int = 200
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, weighted by meetings and normalised to a mean of 1.

    Scores of dangling nodes (unbeaten players) are redistributed uniformly, which only rescales the solution
    and is deferred to the end. Converges when no score's relative change over five steps exceeds
    `tolerance`; at the default damping, the remaining error is then below `tolerance` too.
    """
    has_hot_matches = bool(Crowds.for_pairing(league.results, ["match_id"]))
    players, network = (
        _build_bipartite_network(league)
        if has_hot_matches
        else _build_direct_network(league)
    )
    program, messages = _pagerank_rule(damping), None
    flows = players.selectExpr("player_id AS id", "1 / greatest(losses, 1) AS flow")
    for _ in range(0, max_steps, _STEPS_PER_CHECK):
        messages = network.advance(program, messages, _STEPS_PER_CHECK)
        previous_flows = force_shuffle_join(flows.toDF("id", "earlier"))
        flows = materialize(network.values(program, messages, "flow double"))
        (max_change,) = (
            flows.join(previous_flows, "id")
            .selectExpr("max(abs(earlier / flow - 1))")
            .first()
        )
        if max_change is None or max_change <= tolerance:
            scores = players.join(
                force_shuffle_join(flows.toDF("player_id", "flow")), "player_id"
            )
            scores = materialize(
                scores.selectExpr("player_id", "flow * greatest(losses, 1) AS score")
            )
            return scores.withColumn(
                "score", col("score") / (scores.agg(avg("score")).first()[0] or 1.0)
            )
    raise ArithmeticError(f"PageRank has not converged in {max_steps} steps")


def bradley_terry(league: League, iterations: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths by minorisation-maximisation (Hunter, Annals of Statistics, 2004).

    A prior of one win and one loss against an opponent of strength 1 keeps every strength positive.
    """

    def initialize(nodes: Arrays) -> Arrays:
        return {"strength": np.ones(len(nodes["id"]))}

    def gather(edges: Arrays, values: Arrays) -> Arrays:
        player_idx = edges["own"][edges["target"]]
        opponent_idx = edges["source"]
        strength = values["strength"]
        strength_sum = strength[player_idx] + np.where(
            player_idx == opponent_idx, 1, strength[opponent_idx]
        )
        exposure = np.bincount(edges["target"], edges["weight"] / strength_sum)
        return {"target": np.arange(len(exposure)), "exposure": exposure}

    def update(nodes: Arrays, messages: Arrays) -> Arrays:
        return {
            "strength": (nodes["wins"] + 1)
            / np.bincount(messages["target"], messages["exposure"])
        }

    records, players = _compute_records_and_totals(league)
    # A self-loop represents the prior's two pseudo-meetings.
    prior_edges = players.selectExpr("0", "player_id AS opponent_id", "player_id", "2L")
    edges = records.selectExpr("0", "opponent_id", "player_id", "total_matches").union(
        prior_edges
    )
    nodes = players.selectExpr(
        "0 AS layer", "player_id AS id", "opponents + 1 AS degree", "wins"
    )
    network, program, messages = (
        Network.of(nodes, edges.toDF(*_EDGE_COLUMNS)),
        VertexProgram(initialize, gather, update),
        None,
    )
    for steps in batched(range(max(iterations, 1)), _STEPS_PER_CHECK):
        messages = network.advance(program, messages, len(steps))
    strengths = network.values(program, messages, "strength double").toDF(
        "player_id", "strength"
    )
    return players.drop("opponents").join(force_shuffle_join(strengths), "player_id")


def monthly_elo(
    league: League,
    initial_rating: float = 1500.0,
    max_k_factor: float = 32.0,
    monthly_k_cap: float = 700.0,
) -> DataFrame:
    """Compute each player's Elo rating at the end of every UTC month in which they played.

    A side's rating is its players' mean rating at the start of the month. With n games, a player's rating
    changes by min(`max_k_factor`, `monthly_k_cap` / n) * (actual wins - expected wins). Each month depends
    on the previous one, so months run sequentially, each reading only its own partition of the outcomes.
    """
    dated_matches = league.matches.withColumn("month", utc_month("finished_at")).dropna(
        subset="month"
    )
    outcomes = count_outcomes_per_match(
        league.with_matches(dated_matches), "month"
    ).hint("rebalance", "month")
    outcomes = materialize_as_table(outcomes, "month")
    monthly_row_counts = sorted(outcomes.groupBy("month").count().collect())
    player_count = league.players.count()
    hot_players = Crowds.for_lookups(outcomes, ["player_id"], player_count)

    def side_rating(side: str) -> Column:
        return try_divide(
            F.sum(col(side) * coalesce("rating", lit(initial_rating))), F.sum(side)
        )

    loser_expected_score = (
        1 / (1 + F.pow(10.0, (side_rating("won") - side_rating("lost")) / 400))
    ).alias("upset")
    rating_delta = least(lit(max_k_factor), monthly_k_cap / F.sum("games")) * F.sum(
        "gain"
    )
    month_end_aggs = [
        F.max("month").alias("month"),
        F.sum("games").alias("games"),
        (
            coalesce(F.max("rating"), lit(initial_rating))
            + coalesce(rating_delta, lit(0.0))
        ).alias("rating"),
    ]

    ratings = outcomes.selectExpr(
        "player_id", "month", "won AS games", "0D AS rating"
    ).where("false")
    history = [ratings]
    for iteration, (month, row_count) in enumerate(monthly_row_counts):
        month_df = outcomes.where(col("month") == month)
        previous_ratings = ratings.select("player_id", "rating")
        rated = hot_players.lookup(
            month_df,
            broadcast_if_small(previous_ratings, player_count),
            "match_id",
            "left",
        )
        expected_scores = broadcast_if_small(
            rated.groupBy("match_id").agg(loser_expected_score).dropna(), row_count
        )
        gains = month_df.join(expected_scores, "match_id").selectExpr(
            "player_id", "month", "won + lost AS games", "(won - lost) * upset AS gain"
        )
        by_player = gains.unionByName(
            previous_ratings, allowMissingColumns=True
        ).groupBy("player_id")
        ratings = materialize_iteration(by_player.agg(*month_end_aggs), iteration)
        history.append(ratings.dropna(subset="games"))
    return reduce(DataFrame.unionByName, history)
