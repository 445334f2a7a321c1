"""Tests that skew handling spreads hot keys across partitions without changing results."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from matchprint.operators.graphs import (
    connected_components,
    find_directed_triangles,
    find_roots,
)
from matchprint.operators.matches.league import League
from matchprint.operators.matches.meetings import pair_counts
from matchprint.operators.runs import number_runs
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import Crowds, unite, with_group_totals
from tests.comparing import collect_sorted_rows


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_segmented_windows_match_native_windows(cramped):
    rng = random.Random(1)
    keys = ["hot"] * 120 + [None] * 40 + ["warm"] * 27 + list("abc") * 4
    timestamps = [None, 1, 2, 2, 2, 2, 3]
    values = [None, -3, 1, 8]
    df = cramped.createDataFrame(
        [
            (key, rng.choice(timestamps), i, rng.choice(values))
            for i, key in enumerate(keys)
        ],
        "key string, moment int, id int, value int",
    )
    sequences = Sequences.of(df, ["key"], ["moment", "id"])
    assert sequences.segmented.count() == 187
    result = (
        sequences.lag("near", "value")
        .lag("far", "value", 40)
        .row_number("number")
        .running_sum("total", "value")
        .max_before("greatest", "value")
        .min_before("least", "id")
        .sum_to_date("to_date", "value")
    )

    window = Window.partitionBy("key").orderBy("moment", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    value_or_zero = coalesce("value", lit(0))
    expected_df = df.select(
        "*",
        lag("value").over(window),
        lag("value", 40).over(window),
        row_number().over(window),
        F.sum(value_or_zero).over(window),
        F.max("value").over(preceding_window),
        F.min("id").over(preceding_window),
        F.sum(value_or_zero).over(Window.partitionBy("key").orderBy("moment")),
    )
    assert collect_sorted_rows(result.rows()) == collect_sorted_rows(expected_df)


def test_rows_with_identical_sort_keys_are_spread_across_partitions(cramped):
    df = cramped.range(4000).select(lit("key").alias("key"), lit(0).alias("moment"))
    sequences = Sequences.of(df, ["key"], ["moment"])
    assert max_partition_rows(sequences.segmented) < 1000
    row_numbers_df = sequences.row_number("number").rows().select("number")
    assert collect_sorted_rows(row_numbers_df) == [
        (number,) for number in range(1, 4001)
    ]


@pytest.mark.parametrize(
    "outcomes, expected",
    [("WWLWLLWWW", "112344555"), ("W??W", "1234"), ("W" * 60 + "L", "1" * 60 + "2")],
)
def test_run_numbers(cramped, outcomes, expected):
    rows = [
        (1, position, {"W": True, "L": False}.get(outcome))
        for position, outcome in enumerate(outcomes)
    ]
    df = cramped.createDataFrame(rows, "key int, at int, won boolean")
    numbered_df = number_runs(Sequences.of(df, ["key"], ["at"]), "won").rows()
    assert (
        "".join(
            str(run_no)
            for _, run_no in collect_sorted_rows(numbered_df.select("at", "run_no"))
        )
        == expected
    )


def test_tiled_join_matches_native_join_and_balances_partitions(cramped):
    left_df = cramped.range(400).selectExpr(
        "if(id < 300, 0, id div 4) AS key", "id AS a"
    )
    right_df = left_df.toDF("key", "b")
    joined_df = Crowds.for_pairing(left_df, ["key"]).join(left_df, right_df, "a", "b")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_rows(joined_df) < 300 * 300 / 3


def test_salted_lookup_spreads_hot_key_across_partitions(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    df = cramped.range(3000).selectExpr("if(id < 2000, 0, id % 50) AS key", "id")
    lookup_df = cramped.range(40).selectExpr("id AS key", "-id AS value")
    joined_df = Crowds.hot_keys(df, ["key"]).lookup(df, lookup_df, salt_by="id")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )
    assert max_partition_rows(joined_df) < 1000


@pytest.mark.parametrize("having", ["holders > 1", "holders <= 10"])
def test_group_totals_salt_hot_keys_and_match_window_aggregate(cramped, having):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    df = cramped.range(6000).selectExpr("if(id < 2000, -1, id div 2) AS key", "id")
    result_df = with_group_totals(df, ["key"], "id", having, holders=count("*"))
    expected_df = df.withColumn(
        "holders", count("*").over(Window.partitionBy("key"))
    ).where(having)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert (
        max_partition_rows(result_df) < 1200
        and "_salt" in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_union_is_reshuffled_without_changing_session_config(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    df = cramped.range(300).selectExpr("id % 3 AS key")
    assert Crowds.hot_keys(df, ["key"])
    union_df = unite(df.repartition("key"), df.where("key > 0").repartition("key"))
    counts_df = union_df.where("key >= 0").groupBy("key").count()
    assert (
        "ENSURE_REQUIREMENTS"
        in counts_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(counts_df) == [(0, 100), (1, 200), (2, 200)]
    assert cramped.conf.get("spark.sql.unionOutputPartitioning") == "true"


def test_skew_detection_handles_many_hot_keys(spark):
    df = spark.range(45_001).selectExpr("id div 3 AS key")
    skewed_groups = Crowds.find(df, ["key"], limit=2)
    assert (skewed_groups.crowded(df).count(), skewed_groups.ordinary(df).count()) == (
        45_000,
        1,
    )


def test_connected_components_of_long_chain_and_star(spark):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(1000, i) for i in range(1001, 1200)]
        + [(-1, -1)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert collect_sorted_rows(summary_df.drop("component")) == [
        (-1, -1, 1),
        (0, 300, 301),
        (1000, 1199, 200),
    ]


def test_roots_and_depths_of_a_deep_forest(spark):
    forest = [(node, node - 1 if node % 100 else None) for node in range(150)]
    roots_df = find_roots(spark.createDataFrame(forest, "node long, parent long"))
    assert collect_sorted_rows(roots_df) == [
        (node, node // 100 * 100, node % 100) for node in range(150)
    ]


def test_directed_triangles_with_hub_node_match_brute_force(spark):
    rng = random.Random(2)
    pairs = [
        (a, b) for a in range(25) for b in range(a) if b == 0 or rng.random() < 0.3
    ]
    edges = {tuple(rng.sample(pair, 2)) for pair in pairs}
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "source int, target int, weight int"
    )
    expected = [
        sorted((a, b, c))
        for a, b, c in permutations(range(25), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    assert sorted(
        sorted(row.nodes) for row in find_directed_triangles(edges_df).collect()
    ) == sorted(expected)


def test_pair_counts_for_hot_player_are_spread_across_partitions(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    hot_player_id = 2000
    matches_df = cramped.range(2000).selectExpr("id AS match_id", "true AS radiant_won")
    participants_expr = (
        f"stack(2, match_id, true, {hot_player_id}L, false) AS (player_id, is_radiant)"
    )
    players_df = cramped.range(10, hot_player_id + 1).toDF("player_id")
    counts_df = pair_counts(
        League(
            players_df, matches_df, matches_df.selectExpr("match_id", participants_expr)
        )
    )
    assert collect_sorted_rows(counts_df) == [
        (player_id, hot_player_id, 1, 0) for player_id in range(10, hot_player_id)
    ]
    assert max_partition_rows(counts_df) < 1000


def test_connected_components_spreads_hub_neighbors_across_partitions(cramped):
    cramped.conf.set("spark.sql.adaptive.enabled", "false")
    star_df = cramped.range(10, 4010).selectExpr("id AS source", "5L AS target")
    chain_df = cramped.range(5).selectExpr("id AS source", "id + 1 AS target")
    rows = (
        connected_components(star_df.union(chain_df))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.node for row in rows) == [*range(6), *range(10, 4010)]
    assert len({row.component for row in rows}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_find_roots_handles_high_fan_out(cramped):
    forest_df = cramped.range(3000).selectExpr(
        "id AS node", "if(id = 0, NULL, least(id - 1, 2)) AS parent"
    )
    assert collect_sorted_rows(find_roots(forest_df)) == [
        (node, 0, min(node, 3)) for node in range(3000)
    ]
