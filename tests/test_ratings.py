"""Tests that compare the iterative rating algorithms with reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby
from statistics import mean

import numpy as np
import pytest

from matchprint.plans.definitions import MEETINGS, PARTICIPATIONS
from matchprint.plans.standings import elo_ratings, player_pagerank, player_strength
from tests.comparing import parametrize_jobs, fetch_sql_rows


def count_pairwise_wins(data_dir):
    """Return (winner, loser, win count) for each ordered pair of players with at least one win."""
    return fetch_sql_rows(
        f"""
        WITH {PARTICIPATIONS}, {MEETINGS}
        SELECT player_id, opponent_id, count(*) FROM meetings WHERE is_winner GROUP BY ALL
        """,
        data_dir,
    )


@parametrize_jobs([player_pagerank], "awkward", "small")
def test_pagerank_matches_linear_system_solution(outcome):
    edges = count_pairwise_wins(outcome.data_dir)
    index = {
        player: i
        for i, player in enumerate({player for edge in edges for player in edge[:2]})
    }
    transition_matrix = np.zeros((len(index), len(index)))
    for winner, loser, win_count in edges:
        transition_matrix[index[winner], index[loser]] = win_count
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix, np.full(len(index), 0.15)
    )

    actual = {row["player_id"]: row["score"] for row in outcome.table.to_pylist()}
    assert actual == pytest.approx(dict(zip(index, scores)), rel=5e-4)


@parametrize_jobs([player_strength], "awkward", "small")
def test_strengths_match_bradley_terry_after_twenty_iterations(outcome):
    edges = count_pairwise_wins(outcome.data_dir)
    wins, matchup_counts = Counter(), Counter()
    for winner, loser, win_count in edges:
        wins[winner] += win_count
        matchup_counts.update({winner: win_count, loser: win_count})
    strengths = dict.fromkeys(matchup_counts, 1.0)
    for _ in range(20):
        denominators = {
            player: 2 / (strength + 1) for player, strength in strengths.items()
        }
        for *pair, win_count in edges:
            for player in pair:
                denominators[player] += win_count / (
                    strengths[pair[0]] + strengths[pair[1]]
                )
        strengths = {
            player: (wins[player] + 1) / denominators[player]
            for player in matchup_counts
        }

    rows = outcome.table.to_pylist()
    assert {row["player_id"]: row["strength"] for row in rows} == pytest.approx(
        strengths, rel=1e-10
    )
    for row in rows:
        assert (row["meetings"], row["wins"]) == (
            matchup_counts[row["player_id"]],
            wins[row["player_id"]],
        )


@parametrize_jobs([elo_ratings], "awkward", "small")
def test_monthly_elo_ratings_match_reference(outcome):
    matches = fetch_sql_rows(
        f"""
        WITH {PARTICIPATIONS}
        SELECT date_trunc('month', finished_at)::DATE AS month,
               list(player_id) FILTER (is_winner), list(player_id) FILTER (NOT is_winner)
        FROM participations WHERE finished_at IS NOT NULL
        GROUP BY month, match_id HAVING count(DISTINCT is_winner) = 2 ORDER BY month
        """,
        outcome.data_dir,
    )
    ratings = defaultdict(lambda: 1500.0)
    expected_ratings = {}
    expected_games = {}
    for month, monthly_matches in groupby(matches, key=lambda match: match[0]):
        residuals_by_player = defaultdict(list)
        for _, winners, losers in monthly_matches:
            for team, opponents, score in ((winners, losers, 1), (losers, winners, 0)):
                rating_diff = mean(ratings[player] for player in opponents) - mean(
                    ratings[player] for player in team
                )
                for player in team:
                    residuals_by_player[player].append(
                        score - 1 / (1 + 10 ** (rating_diff / 400))
                    )
        for player, residuals in residuals_by_player.items():
            ratings[player] += min(32, 700 / len(residuals)) * sum(residuals)
            expected_ratings[player, month], expected_games[player, month] = ratings[
                player
            ], len(residuals)

    rows = {(row["player_id"], row["month"]): row for row in outcome.table.to_pylist()}
    assert {key: row["games"] for key, row in rows.items()} == expected_games
    assert {key: row["rating"] for key, row in rows.items()} == pytest.approx(
        expected_ratings, rel=1e-10
    )
