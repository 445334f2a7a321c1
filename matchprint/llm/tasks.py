"""Run this package's NumPy code inside Spark tasks, on size-bounded batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchprint.sources.folders import Folder
from matchprint.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parent.parent
_ROWS_PER_BATCH = 4096
_BYTES_PER_BATCH = 1 << 22

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per SparkContext, unless it was submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "code"))
    name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Iterable]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields each output batch as columns in schema order."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batches(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(to_record_batches, spark_schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_batches`, but `func` takes a partition's rows as tuples and yields output rows."""

    def process_partition(batches: Batches) -> Iterator[Iterable]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        buffer, buffer_size = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if len(buffer) >= _ROWS_PER_BATCH or buffer_size >= _BYTES_PER_BATCH:
                yield zip(*buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield zip(*buffer)

    return map_batches(df, process_partition, schema)


def extend_schema(df: DataFrame, extra_fields: str) -> StructType:
    """Return the schema of `df` followed by the fields in the DDL string `extra_fields`."""
    return StructType([*df.schema, *StructType.fromDDL(extra_fields)])


def slice_text_batches(batches: Batches, target_bytes: int = 1 << 19) -> Batches:
    """Yield slices with about `target_bytes` of `text` each, to fit the CPU cache. Texts are never split."""
    for batch in filter(len, batches):
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        )
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)
