"""Skew-tolerant window functions over ordered sequences of any length.

A window sends each entity to one task, which fails when one account holds a large share of all
rows. Here non-skewed keys use a plain window, while skewed keys are range-partitioned into ordered
segments. Windows run within each segment, and a few values per segment are carried over to the
next. The result is identical to a single window over the whole sequence.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from matchprint.operators.skew import Crowds, broadcast_if_small, unite
from matchprint.session import task_count
from matchprint.sources.scratch import materialize

_SEGMENT = "_segment"
_ROW_ID = "_row_id"
_CARRY = "_carry"


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by `order`, ascending with nulls first.

    Ties on all `order` columns are broken in an arbitrary but fixed order.
    """

    keys: list[str]
    order: list[str]
    crowds: Crowds
    whole: DataFrame
    segmented: DataFrame | None = None
    is_materialized: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        crowds: Crowds | None = None,
    ) -> "Sequences":
        """Build sequences from `df`. Pass `crowds` if a cheaper table can identify the skewed keys."""
        if crowds is None:
            crowds = Crowds.hot_keys(df, keys)
        if not crowds:
            return cls(list(keys), list(order), crowds, df)
        # The row id is a tiebreaker that lets large sets of tied rows be split. It and the sampled range
        # bounds can change between retries, so both are materialized to shared storage before use.
        skewed_df = materialize(
            crowds.crowded(df).withColumn(_ROW_ID, monotonically_increasing_id())
        )
        skewed_df = skewed_df.repartitionByRange(
            task_count(df.sparkSession), *keys, *order, _ROW_ID
        )
        skewed_df = materialize(skewed_df.withColumn(_SEGMENT, spark_partition_id()))
        return cls(list(keys), list(order), crowds, crowds.ordinary(df), skewed_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return self.reduce(lambda df: df)

    def reduce(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a per-entity transformation, such as an aggregation, reusing the window's partitioning."""
        result = transform(self.whole)
        if self.segmented is None:
            return result
        return unite(result, transform(self.segmented.drop(_SEGMENT, _ROW_ID)))

    def lookup(self, lookup_df: DataFrame) -> "Sequences":
        """Inner-join a table with one row per entity, without shuffling a skewed key to a single task."""
        segmented = self.segmented
        if segmented is not None:
            skewed_lookup_df = broadcast_if_small(
                self.crowds.crowded(lookup_df), self.crowds.count
            )
            segmented = segmented.join(skewed_lookup_df, self.keys)
        return replace(
            self, whole=self.whole.join(lookup_df, self.keys), segmented=segmented
        )

    def lag(self, output_col: str, value: Column | str, offset: int = 1) -> "Sequences":
        """Add `output_col` with the value `offset` rows earlier, or null if there is no such row."""

        def apply_segmented(df: DataFrame) -> DataFrame:
            segment_window = self._segment_window()
            df = df.withColumns(
                {
                    output_col: F.lag(value, offset).over(segment_window),
                    "_is_head": F.lag(_ROW_ID, offset).over(segment_window).isNull(),
                    "_is_tail": lead(_ROW_ID, offset).over(segment_window).isNull(),
                }
            )
            # A segment's first rows only look back to other boundary rows, which are few enough for one window.
            boundary_df = df.where("_is_head OR _is_tail").withColumn(
                output_col,
                F.lag(value, offset).over(self._entity_window(*self.order, _ROW_ID)),
            )
            result = unite(df.where("NOT _is_head"), boundary_df.where("_is_head"))
            return result.drop("_is_head", "_is_tail")

        lagged = F.lag(value, offset).over(self._entity_window(*self.order))
        return self._with(output_col, lagged, apply_segmented)

    def row_number(self, output_col: str) -> "Sequences":
        """Add `output_col` with the 1-based row number within each sequence."""
        return self.running_sum(output_col, lit(1))

    def running_sum(self, output_col: str, value: Column | str) -> "Sequences":
        """Add `output_col` with the cumulative sum of `value` through the current row, treating nulls as 0."""
        value = coalesce(value, lit(0))
        return self._running(
            output_col,
            value,
            F.sum,
            Window.currentRow,
            lambda local_sum, carry: local_sum + coalesce(carry, lit(0)),
        )

    def max_before(self, output_col: str, value: Column | str) -> "Sequences":
        """Add `output_col` with the maximum of `value` over all preceding rows."""
        return self._running(output_col, value, F.max, -1, greatest)

    def min_before(self, output_col: str, value: Column | str) -> "Sequences":
        """Add `output_col` with the minimum of `value` over all preceding rows."""
        return self._running(output_col, value, F.min, -1, least)

    def sum_to_date(
        self, output_col: str, value: Column | str, num_order_cols: int = 1
    ) -> "Sequences":
        """Like `running_sum`, but peer rows (tied on the first `num_order_cols` order columns) share one sum."""
        order_cols = self.order[:num_order_cols]
        value = coalesce(value, lit(0))

        def apply_segmented(df: DataFrame) -> DataFrame:
            segment_window = Window.partitionBy(*self.keys, _SEGMENT).orderBy(
                *order_cols
            )
            df = self._with_carry(df, value, F.sum).withColumns(
                {
                    output_col: F.sum(value).over(segment_window)
                    + coalesce(_CARRY, lit(0)),
                    "_is_head": F.row_number().over(segment_window) == 1,
                }
            )
            # When peer rows span segments, the first row of the last such segment has their full sum.
            boundary_sums = (
                df.where(col("_is_head") & col(_CARRY).isNotNull())
                .groupBy(*self.keys, *order_cols)
                .agg(max_by(output_col, _SEGMENT).alias(_CARRY))
            )
            df = _join_carries(df.drop(_CARRY, "_is_head"), boundary_sums)
            return df.withColumn(output_col, coalesce(_CARRY, output_col)).drop(_CARRY)

        return self._with(
            output_col,
            F.sum(value).over(self._entity_window(*order_cols)),
            apply_segmented,
        )

    def _running(
        self,
        output_col: str,
        value: Column | str,
        agg_func: Callable[[Column | str], Column],
        frame_end: int,
        merge_func: Callable[[Column, Column], Column],
    ) -> "Sequences":
        def aggregate_over(window: WindowSpec) -> Column:
            return agg_func(value).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        def apply_segmented(df: DataFrame) -> DataFrame:
            merged = merge_func(aggregate_over(self._segment_window()), col(_CARRY))
            return (
                self._with_carry(df, value, agg_func)
                .withColumn(output_col, merged)
                .drop(_CARRY)
            )

        return self._with(
            output_col,
            aggregate_over(self._entity_window(*self.order)),
            apply_segmented,
        )

    def _with_carry(
        self,
        df: DataFrame,
        value: Column | str,
        agg_func: Callable[[Column | str], Column],
    ) -> DataFrame:
        """Add a carry column with the aggregate of the entity's preceding segments."""
        preceding_window = self._entity_window(_SEGMENT).rowsBetween(
            Window.unboundedPreceding, -1
        )
        segment_totals = df.groupBy(*self.keys, _SEGMENT).agg(
            agg_func(value).alias(_CARRY)
        )
        carry_df = segment_totals.withColumn(
            _CARRY, agg_func(_CARRY).over(preceding_window)
        )
        return _join_carries(df, carry_df.where(col(_CARRY).isNotNull()))

    def _with(
        self,
        output_col: str,
        window_expr: Column,
        apply_segmented: Callable[[DataFrame], DataFrame],
    ) -> "Sequences":
        segmented = self.segmented
        if segmented is not None:
            # Each step scans the segments twice, so materialize earlier steps to avoid recomputing them.
            segmented = apply_segmented(
                segmented if self.is_materialized else materialize(segmented)
            )
        unsegmented = self.whole.withColumn(output_col, window_expr)
        return replace(
            self, whole=unsegmented, segmented=segmented, is_materialized=False
        )

    def _entity_window(self, *order: str) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*order)

    def _segment_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SEGMENT).orderBy(*self.order, _ROW_ID)


def _join_carries(df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Left-join the carry values, using all other columns of `carry_df` as join keys.

    Only the first entity in a segment can continue from an earlier segment, so there is at most one
    carry row per task regardless of data size, and `carry_df` is safe to broadcast.
    """
    keys = [name for name in carry_df.columns if name != _CARRY]
    carry_df = broadcast(carry_df.select(struct(*keys).alias("_carried_to"), _CARRY))
    return df.join(carry_df, struct(*keys) == col("_carried_to"), "left").drop(
        "_carried_to"
    )
