"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a ring of 64-bit hashes. A row is assigned to the first node at
or after its key's hash. If that node's shard is full, the row overflows clockwise to the next node
whose shard has capacity. Overflow is computed from the row count of each arc between adjacent nodes,
so its cost depends only on the ring. The rows themselves are shuffled once, in the JVM.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from itertools import count, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from matchprint.llm.frames import select_with_passthrough, literal_table, with_ranks


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> list[tuple[int, int]]:
    """Return the ring's sorted (position, shard) nodes. Adding a shard does not move existing nodes."""
    nodes_df = spark.range(shards, numPartitions=1).select(
        col("id").alias("shard"),
        explode(sequence(lit(1), lit(virtual_nodes))).alias("node"),
    )
    return sorted(
        map(tuple, nodes_df.select(xxhash64("shard", "node"), "shard").collect())
    )


def compute_shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row limit. Without slack, the limits sum to `num_rows`, so every shard fills."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _iter_placements(
    arc_sizes: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield (arc, first rank, end rank, shard, first slot), filling shards from the nearest arcs first."""
    loads = [0] * len(capacities)
    unassigned = dict(sorted(arc_sizes.items()))
    for hop in count():
        if not unassigned:
            return
        for arc, remaining in unassigned.items():
            shard = node_shards[(arc + hop) % len(node_shards)]
            if num_assigned := min(remaining, capacities[shard] - loads[shard]):
                first_rank = arc_sizes[arc] - remaining
                yield arc, first_rank, first_rank + num_assigned, shard, loads[shard]
                loads[shard] += num_assigned
                unassigned[arc] -= num_assigned
        unassigned = {
            arc: remaining for arc, remaining in unassigned.items() if remaining
        }


def _with_arc(df: DataFrame, node_positions: Sequence[int]) -> DataFrame:
    """Add `arc`, the number of nodes before `position`, using a lookup table of equal-width ring sectors."""
    sector_bits = max(1, len(node_positions).bit_length() - 2)
    sectors = range(-(1 << sector_bits - 1), (1 << sector_bits - 1) + 1)
    bounds = pairwise(
        bisect_left(node_positions, sector << 64 - sector_bits) for sector in sectors
    )
    sector_lookup = [
        (sector, start, node_positions[start:end])
        for sector, (start, end) in zip(sectors, bounds)
    ]
    sector_lookup = literal_table(
        df.sparkSession, sector_lookup, "sector long, earlier long, points array<long>"
    )
    num_preceding = size(
        F.filter("points", lambda node_position: node_position < col("position"))
    )
    return df.join(
        sector_lookup, shiftright("position", 64 - sector_bits) == col("sector")
    ).select(*df.columns, (col("earlier") + num_preceding).alias("arc"))


def assign_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a contiguous zero-based row index within each shard.

    No shard gets more than `1 + slack` times the mean row count, rounded up; without slack, the
    counts differ by at most one. More slack means less overflow, and fewer rows that move when a
    shard is added.

    Null keys are hashed like any other value. Rows with the same key start at the same node and overflow
    as usual, so the bound holds even with duplicate keys or rows. Empty input gives empty output.
    Existing `shard` and `slot` columns are replaced, and all other columns are preserved. The input
    is read more than once, so it must be deterministic.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    spark = df.sparkSession
    node_positions, node_shards = zip(*build_hash_ring(spark, shards, virtual_nodes))
    hashable_types = (NumericType, StringType, BinaryType)
    hashable_columns = [
        df[i]
        for i, field in enumerate(df.schema)
        if isinstance(field.dataType, hashable_types)
    ]
    hashed_df = select_with_passthrough(
        df,
        ["shard", "slot"],
        position=xxhash64(key),
        tie=xxhash64(key, *hashable_columns),
    )
    with_arc_df = _with_arc(hashed_df, node_positions)

    arc_sizes = dict(with_arc_df.groupBy("arc").count().collect())
    placements_df = literal_table(
        spark,
        _iter_placements(
            arc_sizes,
            node_shards,
            compute_shard_capacities(sum(arc_sizes.values()), shards, slack),
        ),
        "arc long, first_rank long, end_rank long, shard int, first_slot long",
    )
    return (
        with_ranks(with_arc_df, "arc", arc_sizes, ["position", "tie"])
        .join(placements_df, "arc")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr("carried.*", "shard", "first_slot + rank - first_rank AS slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
