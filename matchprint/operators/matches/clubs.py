"""Detect communities (clubs) by label propagation on the bipartite player-match graph.

A match takes the most common label among its players, and a player takes the label with the most
votes across their matches, so occasional cross-community appearances are outvoted in both steps.
No player pairs are generated, so each iteration is linear in the number of player-match edges.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, count_if, struct, xxhash64

from matchprint.functions.packed import Arrays
from matchprint.operators.matches.league import League
from matchprint.operators.networks import Network, VertexProgram
from matchprint.operators.skew import broadcast_if_small, unite, with_group_totals
from matchprint.sources.scratch import materialize


def _majority_vote_rule() -> VertexProgram:
    """Build a vertex program that assigns each node its top-voted label (`founder`), the largest on ties.

    A player casts one vote per match, and a match casts as many votes as its winning label received.
    """

    def sum_votes(targets: np.ndarray, labels: np.ndarray, votes: np.ndarray) -> Arrays:
        unique_labels, label_codes = np.unique(labels, return_inverse=True)
        keys, group_ids = np.unique(
            targets.astype(np.int64) << 32 | label_codes, return_inverse=True
        )
        support = np.bincount(group_ids, votes).astype(np.int64)
        return {
            "target": keys >> 32,
            "founder": unique_labels[keys.astype(np.int32)],
            "support": support,
        }

    def initialize(nodes: Arrays) -> Arrays:
        return {
            "founder": nodes["founder"],
            "votes": np.ones(len(nodes["id"]), np.int32),
        }

    def gather(edges: Arrays, values: Arrays) -> Arrays:
        return sum_votes(
            edges["target"],
            values["founder"][edges["source"]],
            values["votes"][edges["source"]],
        )

    def update(nodes: Arrays, messages: Arrays) -> Arrays:
        targets, labels, support = sum_votes(
            *map(messages.get, ("target", "founder", "support"))
        ).values()
        offsets = np.flatnonzero(np.diff(targets, prepend=-1))
        max_support = np.maximum.reduceat(support, offsets)
        return {
            "founder": np.maximum.reduceat(
                np.where(support == max_support[targets], labels, -1), offsets
            ),
            "votes": np.where(nodes["founder"] < 0, max_support, 1).astype(np.int32),
            "affinity": max_support / np.add.reduceat(support, offsets),
        }

    return VertexProgram(initialize, gather, update, kept=("affinity",))


def _build_player_match_network(participants: DataFrame, players: DataFrame) -> Network:
    """Build the bipartite graph. Initial player labels increase by match count, then id; matches get -1."""
    player_nodes = players.orderBy("matches", "player_id").selectExpr(
        "0 AS layer",
        "player_id AS id",
        "matches AS degree",
        "monotonically_increasing_id() AS founder",
    )
    match_nodes = (
        participants.groupBy("match_id")
        .count()
        .selectExpr("1", "match_id", "count", "-1L")
    )
    edges_expr = "stack(2, 1, player_id, match_id, 0, match_id, player_id) AS (layer, source, target)"
    ids = participants.select(
        *(col(name).cast("long") for name in ("match_id", "player_id"))
    )
    return Network.of(
        materialize(player_nodes).union(materialize(match_nodes)),
        ids.selectExpr(edges_expr),
        layers=2,
    )


def _propagate_labels(network: Network, max_passes: int) -> DataFrame:
    """Run label propagation until the labels converge or cycle, as detected by a repeated checksum."""
    program, messages = _majority_vote_rule(), None
    history: dict[int | None, DataFrame] = {}
    for _ in range(max_passes):
        messages = network.advance(program, messages)
        labels = network.values(
            program, messages, "founder long, votes int, affinity double"
        )
        labels = labels.selectExpr("id AS player_id", "founder", "affinity")
        checksum = labels.agg(bit_xor(xxhash64("player_id", "founder"))).first()[0]
        if checksum in history:
            cycle = list(history.values())[list(history).index(checksum) + 1 :]
            best_label = F.max(struct("affinity", "founder")).alias("best")
            return (
                reduce(unite, cycle, labels)
                .groupBy("player_id")
                .agg(best_label)
                .select("player_id", "best.*")
            )
        history[checksum] = labels
    raise ArithmeticError(f"the clubs have not settled in {max_passes} passes")


def detect_communities(
    league: League, shared_threshold: float = 0.02, max_passes: int = 100
) -> DataFrame:
    """Return the community of each known player with at least one match.

    An account that appears on both sides in at least three matches, and in more than a
    `shared_threshold` fraction of its matches, is assumed to be shared. It would link unrelated
    communities, so it is flagged as `is_shared_account` and left unassigned. `community_id` is the
    community's smallest player id, and `affinity` is the weighted fraction of the player's matches
    that belong to it. Propagation runs until convergence; if labels cycle, each player takes the one
    with the highest affinity. Raises `ArithmeticError` if neither happens within `max_passes`.
    """
    on_both_sides = "radiant > 0 AND dire > 0 AS on_both_sides"
    participants = materialize(
        league.seats().selectExpr("match_id", "player_id", on_both_sides)
    )
    both_sides_count = count_if("on_both_sides")
    accounts = materialize(
        participants.groupBy("player_id").agg(
            count("*").alias("matches"),
            (
                (both_sides_count >= 3)
                & (both_sides_count > count("*") * shared_threshold)
            ).alias("is_shared_account"),
        )
    )
    shared_accounts = accounts.where("is_shared_account").select("player_id")
    eligible_participants = participants.join(
        broadcast_if_small(shared_accounts, shared_accounts.count()),
        "player_id",
        "left_anti",
    )
    labels = materialize(
        _propagate_labels(
            _build_player_match_network(
                eligible_participants, accounts.where("NOT is_shared_account")
            ),
            max_passes,
        )
    )
    community_aggs = {"community_id": F.min("player_id"), "community_size": count("*")}
    members = with_group_totals(labels, ["founder"], "player_id", **community_aggs)
    return accounts.join(members, "player_id", "left").select(
        "player_id",
        "community_id",
        "community_size",
        "matches",
        "affinity",
        "is_shared_account",
    )
