"""Tests for consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter

from pyspark.sql.functions import xxhash64

from matchprint.llm.sharding import assign_shards, build_hash_ring, write_shards


def _get_shard_assignments(df, num_shards, **options):
    return dict(
        assign_shards(df, num_shards, key="id", **options)
        .select("id", "shard")
        .collect()
    )


def test_clockwise_probing_skips_only_full_shards(spark):
    df = spark.range(2000)
    ring = build_hash_ring(spark, 6, 4)
    assignments = _get_shard_assignments(df, 6, slack=0.05, virtual_nodes=4)
    loads = Counter(assignments.values())
    overflow_count = 0
    assert max(loads.values()) == 350
    for key, position in df.select("id", xxhash64("id")).collect():
        start = bisect_left(ring, (position,))
        probe_order = [shard for _, shard in ring[start:] + ring[:start]]
        skipped_shards = probe_order[: probe_order.index(assignments[key])]
        assert all(loads[shard] == 350 for shard in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    before, after = (
        _get_shard_assignments(spark.range(5000), num_shards) for num_shards in (24, 25)
    )
    assert sum(before[key] != after[key] for key in before) < 3 * 5000 / 25
    assert _get_shard_assignments(spark.range(5000).repartition(3), 24) == before


def test_balances_null_and_hot_keys_and_preserves_other_columns(spark, tmp_path):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 7 ELSE id END AS doc_id",
        "id div 6 AS rank",
        "'old' AS SHARD",
        "map(1, 2) AS `a.b`",
    )
    sharded_df = assign_shards(df, 7)
    assert sharded_df.columns == ["doc_id", "rank", "a.b", "shard", "slot"]
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "ExistingRDD"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted((row.shard, row.slot) for row in written_rows) == [
        (shard, slot) for shard in range(7) for slot in range(128 + (shard < 4))
    ]
    assert Counter(row[:2] for row in written_rows) == Counter(
        row[:2] for row in df.collect()
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert len(set(_get_shard_assignments(spark.range(3), 24).values())) == 3
    assert _get_shard_assignments(spark.range(0), 24) == {}
