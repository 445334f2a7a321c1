"""Values that travel over stored edges, on made-up graphs and matches."""

import numpy as np
import pytest

from matchprint.operators.matches.clubs import (
    _propagate_labels,
    _build_player_match_network,
)
from matchprint.operators.matches.ratings import _pagerank_rule
from matchprint.operators.networks import Network, VertexProgram
from tests.comparing import collect_sorted_rows


def create_star_graph(session):
    """Node 0 and 40 others, with an edge each way between it and each of them."""
    nodes = session.range(41).selectExpr(
        "0 AS layer", "id", "if(id = 0, 40, 1) AS degree"
    )
    edges = session.range(1, 41).selectExpr(
        "0 AS layer", "stack(2, id, 0L, 0L, id) AS (source, target)"
    )
    return Network.of(
        nodes.selectExpr("*", "degree AS losses"), edges.selectExpr("*", "1 AS weight")
    )


def test_edges_stay_in_place_and_those_of_a_hub_are_spread(cramped, capsys):
    rule = VertexProgram(
        start=lambda nodes: {"total": nodes["id"]},
        gather=lambda edges, values: {
            "target": edges["target"],
            "total": values["total"][edges["source"]],
        },
        update=lambda nodes, arrivals: {
            "total": np.bincount(arrivals["target"], arrivals["total"])
        },
    )
    network = create_star_graph(cramped)
    network._hop(rule, None, 0).explain("formatted")
    assert capsys.readouterr().out.count("Bucketed: true") == 2
    arrivals = network.advance(rule, laps=2)
    assert arrivals.where("block != sender").count() == network.parts.count() - 1
    totals = collect_sorted_rows(network.values(rule, arrivals, "total double"))
    assert totals == [(0, 0), *((leaf, 820) for leaf in range(1, 41))]


def test_scores_reach_a_hub_from_all_parts(cramped):
    network = create_star_graph(cramped)
    rule = _pagerank_rule(0.85)
    flows = dict(
        collect_sorted_rows(network.values(rule, network.advance(rule), "flow double"))
    )
    assert flows.pop(0) == pytest.approx((0.15 + 0.85 * 40) / 40)
    assert list(flows.values()) == pytest.approx([0.15 + 0.85 / 40] * 40)


def test_a_visitor_is_outvoted_over_stored_seats(cramped):
    lineups = [(1, 2, 3)] * 30 + [(4, 5, 6)] * 3 + [(1, 4, 5)]
    rows = [
        (match, player) for match, lineup in enumerate(lineups) for player in lineup
    ]
    seats = cramped.createDataFrame(rows, "match_id long, player_id long")
    players = seats.groupBy("player_id").count().toDF("player_id", "matches")
    labels = _propagate_labels(
        _build_player_match_network(seats, players), max_passes=10
    )
    founders = [
        founder
        for _, founder in collect_sorted_rows(labels.select("player_id", "founder"))
    ]
    assert (
        founders == [founders[0]] * 3 + [founders[3]] * 3 and founders[0] != founders[3]
    )
