"""DataFrame helpers shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from matchprint.operators.skew import broadcast_if_small
from matchprint.session import task_count
from matchprint.sources.scratch import materialize_as_table

_BUCKETS_PER_TASK = 4


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a bounded number of rows in the query plan as a literal, with a broadcast hint."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(struct_type)))
    )
    return broadcast(df)


def select_with_passthrough(
    df: DataFrame, replaced_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Select `columns` and pack all input columns except `replaced_cols` into the `carried` struct.

    This lets an operator add columns without name collisions and select `carried.*` at the end.
    """
    passthrough_cols = [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.drop(*replaced_cols).columns
    ]
    return df.select(
        struct(*passthrough_cols).alias("carried"),
        *(c.alias(name) for name, c in columns.items()),
    )


def document_key(*content: Column | str) -> Column:
    """Build a composite key of id and `content` hash to distinguish documents with null or duplicate ids."""
    return struct("doc_id", xxhash64(*content).alias("content_hash"))


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against `excluded_keys`, which must have a single narrow column."""
    excluded_keys = materialize_as_table(excluded_keys.toDF("key"))
    filtered = select_with_passthrough(df, [], key=key).join(
        broadcast_if_small(excluded_keys, excluded_keys.count()), "key", "anti"
    )
    return filtered.select("carried.*")


def with_ranks(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `rank`, a zero-based row number within each group, using `group_sizes` to detect skew.

    Groups that are large for one task are bucketed by a hash of `order_cols`, and each bucket is numbered
    independently. There are at most eight such buckets per task, so their offsets are broadcast.
    """
    spark = df.sparkSession
    bucket_size = (
        sum(group_sizes.values()) // (task_count(spark) * _BUCKETS_PER_TASK) + 1
    )
    large_groups = [
        (key, size // bucket_size + 1)
        for key, size in group_sizes.items()
        if size > bucket_size
    ]
    if not large_groups:
        return df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(group_col).orderBy(*order_cols)) - 1,
        )

    bucketed = df.join(
        literal_table(spark, large_groups, f"{group_col} long, portions long"),
        group_col,
        "left",
    )
    bucketed = bucketed.withColumn(
        "portion", pmod(xxhash64(*order_cols), coalesce("portions", lit(1)))
    )
    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("portion")
    )
    offsets = bucketed.where("portions > 1").groupBy(group_col, "portion").count()
    offsets = offsets.select(
        group_col, "portion", (running_total - col("count")).alias("before")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(group_col, "portion").orderBy(*order_cols))
        - 1
    )
    return bucketed.join(broadcast(offsets), [group_col, "portion"], "left").select(
        *df.columns, (coalesce("before", lit(0)) + rank_in_bucket).alias("rank")
    )


def merge_spans(starts_col: str, width: int) -> Column:
    """Merge overlapping or adjacent windows of `width` into (start, end) spans. Starts must be sorted."""
    starts = col(starts_col)
    first_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(starts, i - 1) + width, lit(True))
    )
    last_starts = F.filter(
        starts, lambda start, i: coalesce(get(starts, i + 1) > start + width, lit(True))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda a, b: struct(a.alias("start"), (b + width).alias("end")),
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of an array of (start, end) spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
