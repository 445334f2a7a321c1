"""Tests that per-task data volume stays bounded as the input grows. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from matchprint.functions import overlaps, winnowing
from matchprint.operators.graphs import find_directed_triangles
from matchprint.operators.matches import meetings
from matchprint.operators.matches.league import League
from matchprint.plans import (
    copy_reports,
    corpus_audits,
    corpus_lookups,
    match_lookups,
    rivalries,
)
from matchprint.plans.catalog import get_job_sql
from matchprint.session import MAX_BROADCAST_ROWS, ROWS_PER_TASK, task_count
from matchprint.sources.stored import semi_join_batch
from tests.awkward_tables import START, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

TEXTS = pa.array([random.Random(seed).randbytes(500).hex() for seed in range(2000)])


class StubSparkFunctions:
    """Stub of `pyspark.sql.functions` whose Arrow UDFs return the raw function when applied to `texts`."""

    def __getattr__(self, name):
        return getattr(F, name)

    def arrow_udf(self, func, return_type):
        def apply_udf(*columns):
            return (
                func
                if str(columns[0]) == "texts"
                else F.arrow_udf(func, return_type)(*columns)
            )

        return apply_udf


def assert_small_slices(slices):
    slices = list(slices)
    assert sum(map(len, slices)) == len(TEXTS) and max(map(len, slices)) < 300


@pytest.mark.parametrize(
    "column",
    [
        pytest.param(
            lambda scheme: scheme.counts_by_window("texts", [10, 20]),
            id="counts by window",
        ),
        pytest.param(
            lambda scheme: scheme.fingerprints("texts", with_grams=True), id="grams"
        ),
        pytest.param(lambda scheme: scheme.hash_counts("texts"), id="hash counts"),
        pytest.param(lambda scheme: scheme.window_minima("texts"), id="window minima"),
        pytest.param(lambda scheme: scheme.tokens("texts"), id="tokens"),
    ],
)
def test_winnowing_udfs_split_large_batches(monkeypatch, column):
    monkeypatch.setattr(winnowing, "F", StubSparkFunctions())
    assert_small_slices(column(winnowing.STANDARD)(iter([TEXTS])))


def test_matched_chars_per_line_splits_large_batches(monkeypatch):
    monkeypatch.setattr(overlaps, "F", StubSparkFunctions())
    udf_func = overlaps.matched_chars_per_line("texts", "others", "kept", 19)
    slices = list(udf_func(iter([(TEXTS, TEXTS, pa.array([[400, 600]] * len(TEXTS)))])))
    assert_small_slices(slices)
    assert pa.concat_arrays(slices).to_pylist() == [[400, 600]] * len(TEXTS)


@pytest.mark.parametrize("own", [None, "32m"])
def test_containment_matrix_sets_arrow_batch_limit_unless_configured(
    cramped, data_dirs, own
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    cramped.conf.unset(config_key)
    if own:
        cramped.conf.set(config_key, own)
    copy_reports.containment_matrix(cramped, data_dirs["small"])
    assert cramped.conf.get(config_key) == (own or "16m")


def test_stage_counts_are_computed_per_file(spark, tmp_path, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    files = [("t/long.cs", "aя🧩" * 3000, START), ("t/short.cs", "a" * 25, START)]
    counts_df = copy_reports.fingerprint_stage_views(
        session, write_tables(tmp_path, {"source_files": files})
    )
    counts_df.explain()
    assert not any(
        "Aggregate" in line and "k_gram" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert collect_sorted_rows(counts_df.where("stage LIKE '%grams'")) == [
        ("t/long.cs", "grams", 9000, 12),
        ("t/long.cs", "kept_grams", 8991, 3),
        ("t/short.cs", "grams", 25, 10),
        ("t/short.cs", "kept_grams", 16, 1),
    ]


@pytest.mark.parametrize(
    ("job", "key", "rows"),
    [
        (corpus_lookups.retained_fingerprints, "path", 200),
        (match_lookups.match_opponents, "match_id", 500),
        (corpus_audits.boilerplate_fingerprints, "path", 500),
        (rivalries.head_to_head, "match_id", 500),
        (rivalries.player_nemesis, "match_id", 500),
    ],
)
def test_partition_count_scales_with_output_rows(
    spark, data_dirs, capsys, job, key, rows
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, str(rows * 8 // task_count(session)))
    result_df = job(session, data_dirs["small"])
    result_df.explain()
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert max(map(int, partition_counts)) > task_count(session)
    assert_matches_sql(result_df.toArrow(), get_job_sql(job), data_dirs["small"])


@pytest.fixture
def small_tasks(cramped):
    """Return a session that targets 100 output rows per task."""
    cramped.conf.set(ROWS_PER_TASK, "100")
    return cramped


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def create_two_player_league(spark, num_matches, winner_expr, loser_expr):
    """Build a league of two-player matches, with player IDs given as SQL expressions over `match_id`."""
    matches_df = spark.range(num_matches).selectExpr(
        "id AS match_id", "true AS radiant_won"
    )
    participants_expr = f"stack(2, bigint({winner_expr}), true, bigint({loser_expr}), false) AS (player_id, is_radiant)"
    players_df = spark.range(2 * num_matches).selectExpr(
        "id AS player_id", "string(id) AS name"
    )
    return League(
        players_df, matches_df, matches_df.selectExpr("match_id", participants_expr)
    )


def get_shuffle_partition_counts(df, capsys, *keys):
    """Return the partition count of each shuffle that is hash-partitioned on exactly `keys`."""
    df.explain()
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({keys_pattern}(\d+)\)", capsys.readouterr().out
        )
    ]


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_pair_counts_bounds_rows_per_partition(small_tasks, broadcast_rows):
    small_tasks.conf.set(MAX_BROADCAST_ROWS, str(broadcast_rows))
    counts_df = meetings.pair_counts(
        create_two_player_league(small_tasks, 1000, "2 * match_id", "2 * match_id + 1")
    )
    assert collect_sorted_rows(counts_df) == [
        (low_id, low_id + 1, 1, 0) for low_id in range(0, 2000, 2)
    ]
    assert max_partition_rows(counts_df) <= 100


def test_pair_counts_uses_salted_aggregation_for_hot_pair(small_tasks, capsys):
    league = create_two_player_league(
        small_tasks,
        300,
        "int(match_id % 3 = 0)",
        "if(match_id = 1, 7, int(match_id % 3 > 0))",
    )
    counts_df = meetings.pair_counts(league)
    assert get_shuffle_partition_counts(counts_df, capsys, "low", "high", "_salt")
    assert collect_sorted_rows(counts_df) == [(0, 1, 199, 100), (0, 7, 1, 0)]


def test_records_by_name_uses_salted_aggregation_for_hot_self_pair(small_tasks, capsys):
    records_df = meetings.compute_records_by_name(
        create_two_player_league(small_tasks, 300, "4", "4")
    )
    assert get_shuffle_partition_counts(records_df, capsys, "low", "high", "_salt")
    assert collect_sorted_rows(records_df) == [("4", "4", 600, 300, 0.5)]


def test_opponent_pairing_preserves_parallelism_across_shuffles(small_tasks, capsys):
    league = create_two_player_league(
        small_tasks, 1000, "2 * match_id", "2 * match_id + 1"
    )
    mixed_outcomes_df = league.matches.withColumn(
        "radiant_won", expr("match_id % 2 = 0")
    )
    meetings.meetings(league.with_matches(mixed_outcomes_df)).explain()
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    )
    assert min(map(int, partition_counts)) >= 50


def test_outcome_is_null_when_side_or_winner_is_null(spark):
    values = [None, False, True]
    matches_df = spark.createDataFrame(
        list(enumerate(values)), "match_id long, radiant_won boolean"
    )
    results_df = matches_df.selectExpr(
        "match_id", "explode(array(NULL, false, true)) AS is_radiant"
    )
    outcomes_df = League(spark.range(0), matches_df, results_df).outcomes()
    assert collect_sorted_rows(
        outcomes_df.select("is_radiant", "radiant_won", "is_winner")
    ) == [
        (side, won, None if None in (side, won) else side == won)
        for side in values
        for won in values
    ]


def test_triangle_search_bounds_paths_per_partition(small_tasks, capsys):
    nodes = range(31)
    edges = {(node, (node + step) % 31) for node in nodes for step in range(1, 16)}
    edges_df = small_tasks.createDataFrame(
        [(*edge, 1) for edge in edges], "source int, target int, weight int"
    )
    paths = [
        (a, b, c) for a, b in edges for c in nodes if (c, a) in edges and a < min(b, c)
    ]
    triangles_df = find_directed_triangles(edges_df)
    assert (
        min(get_shuffle_partition_counts(triangles_df, capsys, "b", "c"))
        >= len(paths) / 100
    )
    assert collect_sorted_rows(
        triangles_df.selectExpr("nodes[0]", "nodes[1]", "nodes[2]")
    ) == sorted((a, b, c) for a, b, c in paths if (b, c) in edges)


@pytest.mark.parametrize("changed", [5, 1500])
def test_semi_join_batch_finds_changed_matches_without_sorting(
    small_tasks, capsys, changed
):
    participants_df = small_tasks.range(6000).selectExpr(
        "nullif(id div 2, 1) AS match_id", "id AS player_id"
    )
    batch_df = small_tasks.range(2 * changed).selectExpr(
        "nullif(id div 2 * 2, 0) AS match_id"
    )
    affected_df = semi_join_batch(participants_df, batch_df, "match_id")
    affected_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert all(
        num_partitions >= changed / 100
        for num_partitions in get_shuffle_partition_counts(
            affected_df, capsys, "match_id"
        )
    )
    assert collect_sorted_rows(affected_df) == [
        (n, 2 * n + offset) for n in range(2, 2 * changed, 2) for offset in (0, 1)
    ]


def test_find_toughest_opponents_bounds_rows_per_partition(small_tasks, capsys):
    small_tasks.conf.set(MAX_BROADCAST_ROWS, "10000")
    result_df = meetings.find_toughest_opponents(
        create_two_player_league(small_tasks, 600, "0", "match_id + 1"), min_meetings=1
    )
    assert min(get_shuffle_partition_counts(result_df, capsys, "player_id")) >= 12
    assert get_shuffle_partition_counts(result_df, capsys, "player_id", "_salt")
    loser_rows = [(player_id, 0, "0", 1, 0, 0.0, 1) for player_id in range(1, 601)]
    assert collect_sorted_rows(result_df) == [(0, 1, "1", 1, 1, 1.0, 600), *loser_rows]
