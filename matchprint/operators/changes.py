"""Last-writer-wins merging of change feeds.

Each change carries a full row and a version. Deletes remain in the target table as tombstones,
so the result is the same however the changes are ordered, batched or replayed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, using an aggregation so that hot keys are reduced map-side."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("latest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "latest.*")


def get_effective_changes(
    changes: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return each key's latest change if the target row is missing or older. Null version fields sort oldest."""
    target_versions = target.select(
        *key_cols, struct(*version_cols).alias("stored_stamp")
    )
    target_version = col("stored_stamp")
    return (
        get_latest_per_key(changes, key_cols, version_cols)
        .join(target_versions, list(key_cols), "left")
        .where(target_version.isNull() | (struct(*version_cols) > target_version))
        .drop("stored_stamp")
    )
