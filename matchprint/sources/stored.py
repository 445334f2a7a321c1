"""Versioned Parquet tables that jobs update incrementally.

Every write goes to a new subfolder and becomes visible only when a small manifest listing the
table's subfolders is committed. A job that fails mid-write therefore leaves the previous version
intact, and an upsert writes only the changed rows. Files are never overwritten or deleted. A table
supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from matchprint.session import max_broadcast_rows, task_count_for_rows
from matchprint.sources.folders import Folder

_VERSION = "_version"
_ACTION = "_action"
_MAX_IN_LIST_VALUES = 32


class StoredTable:
    """A versioned table at `path`. `key` lists the upsert key columns, which must not be null.

    Extra keyword arguments to a write are committed atomically with it as table properties. Jobs use
    them to track progress. Files are sorted by `order` so that `prefilter_by_batch` can skip pages.

    Set `is_narrow` if rows contain little besides their key. Reads then resolve each key's versions
    with a window in one scan, which is cheaper than finding the latest in a second scan and joining.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        max_parts: int = 100,
        is_narrow: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.max_parts = max_parts
        self.is_narrow = is_narrow
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._version_seen = 0

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table does not exist yet."""
        step = 1
        while step:
            if self._manifests.has(_manifest_name(self._version_seen + step)):
                self._version_seen += step
                step *= 2
            else:
                step //= 2
        return self._version_seen

    @property
    def properties(self) -> dict:
        """The latest committed value of each table property."""
        return self._manifest(self.version)["properties"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at `version`, by default the latest. Later writes do not change the result."""
        return self._live_rows(self.version if version is None else version).drop(
            _VERSION
        )

    def read_touched(self, batch_df: DataFrame, *join_keys: str) -> DataFrame:
        """Read the current rows that match `batch_df` on `join_keys`, which must be part of the table key.

        This takes one scan. All row versions with the same join key go to one task, so their number
        should be bounded. Grouping the result by `join_keys` needs no further shuffle.
        """
        manifest = self._manifest(self.version)
        if not any(part["removes"] for part in manifest["parts"][1:]):
            return semi_join_batch(self.read(), batch_df, *join_keys)
        folders = [f"{self.path}/{part['folder']}" for part in manifest["parts"]]
        df = self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *folders
        )
        matched_df = semi_join_batch(df.repartition(*join_keys), batch_df, *join_keys)
        return self._without_removed(matched_df).select(*manifest["columns"])

    def written_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after `version`."""
        return self._live_rows(self.version, written_after=version).drop(_VERSION)

    def replace(self, df: DataFrame, **properties) -> None:
        """Replace the table's contents with `df`."""
        self._write(df, "replace", properties)

    def append(
        self, df: DataFrame, clear: DataFrame | None = None, **properties
    ) -> None:
        """Append `df` and delete existing rows whose key is in `clear`."""
        self._write(df, "append", properties, clear)

    def upsert(
        self, df: DataFrame, clear: DataFrame | None = None, **properties
    ) -> None:
        """Insert `df` and delete existing rows whose key is in `df` or `clear`."""
        self._write(df, "upsert", properties, clear)

    def compact(self) -> None:
        """Rewrite the table as one subfolder. Runs automatically once `max_parts` is exceeded."""
        self.replace(self._live_rows(self.version))

    def register(self, name: str) -> None:
        """Register the output of the last `replace` as catalog table `name`, visible to all sessions.

        As with any table, another session that has already read it must run `REFRESH TABLE`.
        """
        manifest = self._manifest(self.version)
        (part,) = manifest["parts"]
        schema = StructType.fromJson(manifest["schema"])
        location = Folder(self.spark, f"{self.path}/{part['folder']}").uri()
        quoted_location = "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"
        schema_ddl = (
            StructType([schema[column] for column in manifest["columns"]])
            .toNullable()
            .toDDL()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet LOCATION {quoted_location}"
        )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted_location}")

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"parts": [], "properties": {}}
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _write(
        self, df: DataFrame, mode: str, properties: dict, clear: DataFrame | None = None
    ) -> None:
        version = self.version + 1
        previous_manifest = self._manifest(version - 1)
        retained_parts = [] if mode == "replace" else previous_manifest["parts"]
        column_types = dict(df.drop(_VERSION).dtypes)
        has_deletes = mode == "upsert" or clear is not None
        if has_deletes and not self.key:
            raise ValueError(f"{self.path} has no key by which to remove rows")
        if retained_parts and column_types != previous_manifest["columns"]:
            raise ValueError(
                f"{self.path} has the columns {previous_manifest['columns']}, not {column_types}"
            )

        df = df.withColumn(_ACTION, lit(mode))
        if retained_parts and clear is not None:
            tombstones_df = clear.select(*self.key, lit("clear").alias(_ACTION))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        if _VERSION not in df.columns:
            df = df.withColumn(_VERSION, lit(version))
        if self.order:
            df = df.sortWithinPartitions(*self.order)
        folder = f"{version:08d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")

        manifest = {
            "columns": column_types,
            "schema": df.schema.jsonValue(),
            "parts": [
                *retained_parts,
                {"folder": folder, "version": version, "removes": has_deletes},
            ],
            "properties": previous_manifest["properties"] | properties,
        }
        self._manifests.publish_text(_manifest_name(version), json.dumps(manifest))
        if len(manifest["parts"]) > self.max_parts:
            self.compact()

    def _without_removed(self, df: DataFrame) -> DataFrame:
        """Drop tombstones and deleted or superseded rows. `df` must contain all versions of its keys."""
        delete_version = when(col(_ACTION).isin("upsert", "clear"), col(_VERSION))
        df = df.withColumn(
            "_removed_at", F.max(delete_version).over(Window.partitionBy(*self.key))
        )
        return df.where(f"{_ACTION} != 'clear' AND {_VERSION} >= nvl(_removed_at, 0)")

    def _live_rows(self, version: int, written_after: int = 0) -> DataFrame:
        manifest = self._manifest(version)
        if not manifest["parts"]:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(manifest["schema"])

        def read_parts(parts: list[dict]) -> DataFrame:
            folders = [f"{self.path}/{part['folder']}" for part in parts]
            return self.spark.read.schema(schema).parquet(*folders)

        parts = [part for part in manifest["parts"] if part["version"] > written_after]
        df = read_parts(parts).where(
            f"{_ACTION} != 'clear' AND {_VERSION} > {written_after}"
        )
        parts_with_deletes = [part for part in parts[1:] if part["removes"]]
        if parts_with_deletes and self.is_narrow:
            df = self._without_removed(
                read_parts(parts).where(f"{_VERSION} > {written_after}")
            )
        elif parts_with_deletes:
            deletes_df = read_parts(parts_with_deletes).where(
                f"{_ACTION} IN ('upsert', 'clear')"
            )
            latest_deletes_df = deletes_df.groupBy(*self.key).agg(
                F.max(_VERSION).alias("_removed_at")
            )
            df = df.join(latest_deletes_df, self.key, "left").where(
                f"{_VERSION} >= nvl(_removed_at, 0)"
            )
        return df.select(*manifest["columns"], _VERSION)


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _compute_batch_stats(batch_df: DataFrame, columns: Sequence[str]) -> Row:
    """Compute the row count and each column's min, max and approximate distinct count in one pass."""
    column_stats = (
        struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            approx_count_distinct(name).alias("variety"),
        ).alias(name)
        for name in columns
    )
    return batch_df.agg(
        count("*").alias("size"), struct(*column_stats).alias("spans")
    ).first()


def prefilter_by_batch(
    df: DataFrame, batch_df: DataFrame, *columns: str, extent: Row | None = None
) -> DataFrame:
    """Prefilter `df` by the batch's values in `columns`, using predicates that can be pushed down.

    Low-cardinality columns use equality filters and others use a min/max range, so the result is a
    superset of the matching rows. Pass precomputed batch statistics as `extent` if available.
    """
    for name, stats in zip(
        columns, (extent or _compute_batch_stats(batch_df, columns)).spans
    ):
        if stats.variety > _MAX_IN_LIST_VALUES:
            df = df.where(col(name).between(stats.least, stats.greatest))
        else:
            values = [value for (value,) in batch_df.select(name).distinct().collect()]
            df = df.where(
                reduce(or_, (col(name) == value for value in values), lit(False))
            )
    return df


def semi_join_batch(df: DataFrame, batch_df: DataFrame, *join_keys: str) -> DataFrame:
    """Semi-join `df` with `batch_df` on `join_keys`, pruning the scan with `prefilter_by_batch`.

    `df` may be an entire table, so a sort-merge join is avoided. Small batches are broadcast. Larger
    ones use a shuffled hash join, partitioned so that each task holds a bounded number of keys.
    """
    spark, keys_df, stats = (
        df.sparkSession,
        batch_df.select(*join_keys),
        _compute_batch_stats(batch_df, join_keys),
    )
    df = prefilter_by_batch(df, batch_df, *join_keys, extent=stats)
    if stats.size <= max_broadcast_rows(spark):
        return df.join(broadcast(keys_df), list(join_keys), "left_semi")
    df, keys_df = (
        side.repartition(task_count_for_rows(spark, stats.size), *join_keys)
        for side in (df, keys_df)
    )
    return df.join(
        keys_df.distinct().hint("shuffle_hash"), list(join_keys), "left_semi"
    )
