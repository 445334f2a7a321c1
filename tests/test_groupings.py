"""Tests for player and file grouping jobs that have no reference SQL.

Results are checked against synthetic data with known clusters or against reference implementations.
"""

import random
from itertools import permutations

import pytest
from pyspark.sql.functions import collect_list, sort_array, translate

from matchprint.operators.copies.approaches import cluster_by_approach
from matchprint.operators.matches.clubs import detect_communities
from matchprint.plans.copy_reports import solution_approach_clusters
from matchprint.plans.copy_search import patchwork_sources, wide_hash_containment_pairs
from matchprint.plans.rivalries import player_communities
from matchprint.sources.tables import read_league, read_table
from tests import by_hand
from tests.awkward_tables import GUEST_PLAYER_ID, START, write_tables
from tests.comparing import parametrize_jobs, collect_sorted_rows, fetch_sql_rows

# Synthetic templates for three approaches to a task. The letters A-D are identifier placeholders.
APPROACHES = {
    "loop": "int A(int[] B) { int C = 0; for (int D = 0; D < B.Length; D++) "
    "{ if (B[D] % 2 == 0) { C += B[D] * B[D]; } else { continue; } } return C; }",
    "query": "int A(List<int> B) => B.Where(C => C % 2 == 0).Select(D => D * D)"
    ".OrderBy(D => -D).Aggregate(0, (C, D) => C + D);",
    "recursion": "int A(int[] B, int C) { switch (B.Length - C) { case 0: return 0; "
    "case 1: return B[C] ^ 2; } try { return A(B, C + 1) + (B[C] & 1); } finally { D(); } }",
}


def collect_group_members(df, group_col, member_col):
    return sorted(
        row[1]
        for row in df.groupBy(group_col)
        .agg(sort_array(collect_list(member_col)))
        .collect()
    )


def test_detects_communities_despite_cross_community_matches_and_shared_account(
    cramped, tmp_path
):
    rng = random.Random(4)
    communities = [list(range(100 * i, 100 * i + 12 + 5 * i)) for i in range(1, 6)]
    results = []
    for match in range(400):
        lineup = rng.sample(communities[match % 5], 9) + [
            rng.choice(rng.choice(communities))
        ]
        rng.shuffle(lineup)
        for slot, player in enumerate(dict.fromkeys(lineup)):
            results.append(
                (
                    GUEST_PLAYER_ID if rng.random() < 1 / 3 else player,
                    0,
                    0,
                    0,
                    0,
                    match,
                    slot < 5,
                    1,
                )
            )
    tables = {
        "players": [(player, "name") for player in sum(communities, [GUEST_PLAYER_ID])],
        "game_matches": [(match, 1, 0, 0, True, START) for match in range(400)],
        "player_results": results,
    }
    actual = player_communities(cramped, write_tables(tmp_path, tables))
    assert actual.where("is_shared_account").select(
        "player_id", "community_id"
    ).collect() == [(GUEST_PLAYER_ID, None)]
    assert (
        collect_group_members(
            actual.where("NOT is_shared_account"), "community_id", "player_id"
        )
        == communities
    )


def test_community_detection_raises_when_not_converged(spark, data_dirs):
    with pytest.raises(ArithmeticError, match="not settled"):
        detect_communities(read_league(spark, data_dirs["small"]), max_passes=1)


@parametrize_jobs([player_communities], "medium")
def test_most_match_participants_share_a_community(outcome):
    community_by_player = {
        row["player_id"]: row["community_id"] for row in outcome.table.to_pylist()
    }
    lineups = fetch_sql_rows(
        "SELECT list(player_id) FROM player_results GROUP BY match_id", outcome.data_dir
    )
    labels = [
        [
            community_by_player[player]
            for player in lineup
            if community_by_player.get(player)
        ]
        for (lineup,) in lineups
    ]
    dominant_label_count = sum(
        max(map(match_labels.count, match_labels), default=0) for match_labels in labels
    )
    assert dominant_label_count / sum(map(len, labels)) > 0.95
    assert (
        max(filter(None, outcome.table["community_size"].to_pylist()))
        < len(community_by_player) / 10
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_solutions_are_clustered_by_approach_regardless_of_identifiers(
    request, session, tmp_path
):
    rng = random.Random(6)
    files = [("task/blank_a.cs", "", START), ("task/blank_b.cs", "// to do", START)]
    for approach, template in APPROACHES.items():
        for student in range(8):
            identifiers = {
                ord(letter): "".join(rng.choices("klmnop", k=5)) for letter in "ABCD"
            }
            suffix = f" Log({', '.join('1' * student)});" if student else ""
            files.append(
                (
                    f"task/{approach}_{student}.cs",
                    template.translate(identifiers) + suffix,
                    START,
                )
            )
    files.append(("other/loop_0.cs", APPROACHES["loop"], START))

    data_dir = write_tables(tmp_path, {"source_files": files})
    actual = solution_approach_clusters(request.getfixturevalue(session), data_dir)
    clusters = collect_group_members(actual, "batch_path", "path")
    prefixes = sorted({path.partition("_")[0] for path, _, _ in files})
    assert clusters == [
        [path for path, _, _ in files if path.startswith(prefix)] for prefix in prefixes
    ]


def test_clusters_do_not_depend_on_folder_search_strategy(spark, cramped, data_dirs):
    def collect_clusters(session):
        files = read_table(session, data_dirs["medium"], "source_files")
        return collect_sorted_rows(
            cluster_by_approach(files.withColumn("path", translate("path", "/", "_")))
        )

    assert collect_clusters(cramped) == collect_clusters(spark)


@parametrize_jobs([solution_approach_clusters], "awkward")
def test_each_file_belongs_to_one_cluster_in_its_own_folder(outcome):
    rows = outcome.table.to_pylist()
    paths = fetch_sql_rows("SELECT path FROM source_files", outcome.data_dir)
    assert sorted((row["path"],) for row in rows) == sorted(paths)
    assert all(row["batch_path"].rpartition("/")[0] == row["folder"] for row in rows)


@parametrize_jobs([patchwork_sources], "awkward", "small")
def test_patchwork_sources_match_reference_greedy_set_cover(outcome):
    hashes = {
        path: set(counts)
        for path, counts in by_hand.count_fingerprints_by_file(outcome.data_dir).items()
    }
    modified_at = dict(
        fetch_sql_rows(
            "SELECT path, epoch(modified_at) FROM source_files", outcome.data_dir
        )
    )
    expected = []
    for path, file_hashes in hashes.items():
        folder = path.rpartition("/")[0]
        earlier_paths = sorted(
            p
            for p in hashes
            if p.rpartition("/")[0] == folder and modified_at[p] < modified_at[path]
        )
        uncovered, pick_no = set(file_hashes), 0
        while earlier_paths:
            source = max(
                earlier_paths, key=lambda candidate: len(uncovered & hashes[candidate])
            )
            gain = len(uncovered & hashes[source])
            if gain == 0 or gain * 10 < len(file_hashes):
                break
            uncovered -= hashes[source]
            pick_no += 1
            expected.append(
                (
                    path,
                    pick_no,
                    source,
                    gain,
                    (len(file_hashes) - len(uncovered)) / len(file_hashes),
                )
            )
    assert sorted(tuple(row.values()) for row in outcome.table.to_pylist()) == sorted(
        expected
    )


@parametrize_jobs([wide_hash_containment_pairs], "awkward")
def test_wide_hash_pairs_match_brute_force_comparison(outcome):
    hashes = by_hand.count_fingerprints_by_file(outcome.data_dir, by_hand.wide_hash)
    expected = [
        (a, b, shared, hashes[a].total())
        for a, b in permutations(sorted(hashes), 2)
        if (shared := (hashes[a] & hashes[b]).total())
        and 5 * shared >= 4 * hashes[a].total()
    ]
    assert (
        sorted(tuple(row.values())[:4] for row in outcome.table.to_pylist()) == expected
    )
