"""Detect skewed keys and distribute their rows across tasks."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from matchprint.session import (
    max_broadcast_rows,
    max_group_rows,
    max_pair_block,
    rows_per_task,
    task_count,
)
from matchprint.sources.scratch import materialize

_SIZE = "_size"
_BLOCKS = "_blocks"
_TILE = ["_tile_row", "_tile_column"]
_TILES_PER_TASK = 16
_SALTS_PER_TASK = 4
_FEW_GROUPS = 10_000

# An aggregated row may hold names or short arrays, so it counts as this many narrow rows when broadcast.
_TOTALS_WEIGHT = 10


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if `row_count` is within the limit; otherwise force a shuffle join."""
    if row_count <= max_broadcast_rows(df.sparkSession):
        return broadcast(df)
    return force_shuffle_join(df)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates exploded data from its source and may underestimate its size."""
    return df.hint("merge")


def unite(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by name and discard the output partitioning, so Spark shuffles even co-partitioned inputs.

    Spark 4.1 skips that shuffle by default, but adaptive execution can then leave the inputs' partitions
    misaligned, which fails the next join. Regenerated columns carry no partitioning.
    """
    spark = first.sparkSession
    union_df = first.unionByName(second)
    if spark.conf.get("spark.sql.unionOutputPartitioning") == "false":
        return union_df
    return union_df.select(inline(array(struct("*"))))


@dataclass(frozen=True)
class Crowds:
    """The skewed groups of a table: those whose row count exceeds a limit.

    Detection takes one pre-aggregated pass over the key columns. Usually there is no skew: the
    object is then falsy, every group is known to be bounded, and operators use their regular plan.
    """

    keys: list[str]
    groups: DataFrame | None = None
    count: int = 0
    largest: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], limit: int) -> "Crowds":
        """Find groups with more than `limit` rows. Null is treated as a regular key."""
        return cls.among(df.groupBy(*keys).count(), keys, "count", limit)

    @classmethod
    def among(
        cls, totals_df: DataFrame, keys: Sequence[str], size_col: str, limit: int
    ) -> "Crowds":
        """Like `find`, for pre-aggregated input with one row per group and its row count in `size_col`."""
        groups = totals_df.where(f"{size_col} > {limit}").selectExpr(
            *(f"{key} AS _crowd_{key}" for key in keys),
            f"{size_col} AS {_SIZE}",
            f"ceil({size_col} / {limit}) AS {_BLOCKS}",
        )
        return cls._of(list(keys), groups)

    @classmethod
    def _of(cls, keys: list[str], groups: DataFrame) -> "Crowds":
        collected = groups.limit(_FEW_GROUPS + 1).toArrow()
        if len(collected) == 0:
            return cls(keys)
        if len(collected) <= _FEW_GROUPS:
            group_count = len(collected)
            max_size = max(collected[_SIZE].to_pylist())
            groups = groups.sparkSession.createDataFrame(collected, groups.schema)
        else:
            groups = materialize(groups)
            group_count, max_size = groups.agg(F.count("*"), F.max(_SIZE)).first()
        return cls(keys, groups, group_count, max_size)

    @classmethod
    def hot_keys(cls, df: DataFrame, keys: Sequence[str]) -> "Crowds":
        """Find groups that exceed both the group size limit and the average row count per task."""
        spark = df.sparkSession
        large_groups = cls.find(df, keys, max_group_rows(spark))
        return (
            large_groups.beyond(df.count() // task_count(spark))
            if large_groups
            else large_groups
        )

    @classmethod
    def for_pairing(cls, df: DataFrame, keys: Sequence[str]) -> "Crowds":
        """Find groups too large to self-join in one task. Null keys never match and are ignored."""
        return cls.find(
            df.dropna(subset=list(keys)), keys, max_pair_block(df.sparkSession)
        )

    @classmethod
    def for_lookups(
        cls, df: DataFrame, keys: Sequence[str], lookup_row_count: int
    ) -> "Crowds":
        """Find hot keys, unless the lookup table is small enough to broadcast."""
        can_broadcast = lookup_row_count <= max_broadcast_rows(df.sparkSession)
        return cls(list(keys)) if can_broadcast else cls.hot_keys(df, keys)

    @classmethod
    def for_merging(
        cls, df: DataFrame, keys: Sequence[str], max_row_count: int
    ) -> "Crowds":
        """Find non-null keys over the per-task row limit, given that `df` has at most `max_row_count` rows."""
        limit = rows_per_task(df.sparkSession)
        return (
            cls.find(df.dropna(subset=list(keys)), keys, limit)
            if max_row_count > limit
            else cls(list(keys))
        )

    def __bool__(self) -> bool:
        return self.count > 0

    def beyond(self, threshold: int) -> "Crowds":
        """Keep only the groups with more than `threshold` rows."""
        if self.largest <= threshold:
            return Crowds(self.keys)
        return Crowds._of(self.keys, self.groups.where(col(_SIZE) > threshold))

    def ordinary(self, df: DataFrame) -> DataFrame:
        """Return the rows with non-skewed keys."""
        return self._join(df, "left_anti") if self else df

    def crowded(self, df: DataFrame) -> DataFrame:
        """Return the rows with skewed keys."""
        return self._join(df, "left_semi") if self else df.where(lit(False))

    def compress(self, df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
        """Pre-aggregate rows with skewed keys by summing `sum_cols`, grouped by all other columns."""
        if not self:
            return df
        group_cols = [name for name in df.columns if name not in sum_cols]
        aggregated_df = (
            self.crowded(df)
            .groupBy(*group_cols)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        return unite(self.ordinary(df), aggregated_df)

    def with_block(self, df: DataFrame, row_id: Column | str) -> DataFrame:
        """Add a `block` column that hashes each group's rows into blocks of up to roughly the size limit."""
        if not self:
            return df.withColumn("block", lit(0))
        block = pmod(xxhash64(row_id), coalesce(_BLOCKS, lit(1)))
        return self._join(df, "left").select(*df.columns, block.alias("block"))

    def lookup(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join a lookup table with one row per key, salting skewed keys across all tasks.

        Pass `tasks` to set the partition count when the join is too large for Spark's default.
        """

        def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
            if tasks:
                left = left.repartition(tasks, *keys)
                right = right.repartition(tasks, *keys)
            return left.join(right, keys, how)

        if not self:
            return join(df, lookup_df, self.keys)
        num_salts = when(col(_SIZE).isNull(), 1).otherwise(
            task_count(df.sparkSession) * _SALTS_PER_TASK
        )
        row_salt = pmod(xxhash64(salt_by), num_salts).alias("_salt")
        exploded_salts = explode(sequence(lit(0).cast("long"), num_salts - 1)).alias(
            "_salt"
        )
        salted_df = self._join(df, "left").select(*df.columns, row_salt)
        replicated_df = self._join(lookup_df, "left").select(
            *lookup_df.columns, exploded_salts
        )
        return join(salted_df, replicated_df, [*self.keys, "_salt"]).drop("_salt")

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        left_id: Column | str,
        right_id: Column | str,
    ) -> DataFrame:
        """Run a many-to-many inner join on the keys, splitting skewed groups into tiles.

        Each side of a skewed group is hashed into blocks by its id, and every pair of blocks (a tile)
        is joined separately. Each matching pair of rows is still produced exactly once.
        """
        if not self:
            return left.join(force_shuffle_join(right), self.keys)
        left = self._deal(left, left_id, *_TILE)
        right = self._deal(right, right_id, *reversed(_TILE))
        return left.join(force_shuffle_join(right), self.keys + _TILE).drop(*_TILE)

    def _deal(
        self, df: DataFrame, row_id: Column | str, hash_col: str, replica_col: str
    ) -> DataFrame:
        tasks = task_count(df.sparkSession)
        max_blocks = math.isqrt(tasks * _TILES_PER_TASK)
        num_blocks = least(coalesce(_BLOCKS, lit(1)), lit(max_blocks))
        tiled_df = self._join(df, "left").select(
            *df.columns,
            pmod(xxhash64(row_id), num_blocks).alias(hash_col),
            explode(sequence(lit(0), num_blocks - 1)).alias(replica_col),
        )
        return tiled_df.repartition(tasks, *self.keys, *_TILE)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            col(key).eqNullSafe(col(f"_crowd_{key}")) for key in self.keys
        ]
        return df.join(broadcast_if_small(self.groups, self.count), join_condition, how)


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    tasks: int,
    agg_funcs: dict[str, Callable[[str], Column]],
    salt: Column | None = None,
) -> DataFrame:
    """Return one row per group, reducing each column in `agg_funcs` with its function, such as `F.sum`.

    Unlike a plain aggregation, this uses `tasks` partitions regardless of the session's shuffle partitions.
    There is no map-side combine, so large groups need a `salt` for two-stage aggregation.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    if salt is not None:
        df = reduce_by_key(
            df.withColumn("_salt", salt), [*keys, "_salt"], tasks, agg_funcs
        )
    return df.repartition(tasks, *keys).groupBy(*keys).agg(*agg_exprs)


def join_group_totals(
    df: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    salt_by: Column | str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join `df` to a materialized `totals_df` with one row per group and its row count in `size_col`.

    A small `totals_df` is broadcast. Otherwise groups that are too large for one task are salted, and
    `tasks` is passed to `Crowds.lookup`.
    """
    spark = df.sparkSession
    group_count, max_size = totals_df.agg(F.count("*"), F.max(size_col)).first()
    if group_count * _TOTALS_WEIGHT <= max_broadcast_rows(spark):
        return df.join(broadcast(totals_df), list(keys), how)
    limit = max_group_rows(spark)
    skewed_groups = (
        Crowds.among(totals_df, keys, size_col, limit)
        if max_size > limit
        else Crowds(list(keys))
    )
    return skewed_groups.lookup(df, force_shuffle_join(totals_df), salt_by, how, tasks)


def with_group_totals(
    input_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Add per-group `aggregates` to each row, keeping groups that satisfy `having` and have no null key.

    Unlike a window, or a join with an aggregate in the same plan, this never shuffles a large group's
    rows to a single task. `input_df` is scanned twice.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    totals_df = input_df.groupBy(*keys).agg(F.count("*").alias("_rows"), *agg_exprs)
    totals_df = totals_df.where(
        f"({having}) OR _rows > {max_group_rows(input_df.sparkSession)}"
    )
    return (
        join_group_totals(input_df, materialize(totals_df), keys, "_rows", salt_by)
        .where(having)
        .drop("_rows")
    )
