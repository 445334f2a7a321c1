"""Read and write a tree of text files as rows of (path, content).

Spark's built-in whole-file sources skip empty files and names that start with `_` or `.`, and they
hold the entire listing on the driver. A copy report must cover every submitted file, so here tasks
list the folders and read the files through Arrow's file systems (local, HDFS, S3, GCS, Azure).

The task functions are closures that depend only on Arrow, so executors do not need this package.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    raise_error,
    when,
)

from matchprint.session import task_count
from matchprint.sources.folders import Folder
from matchprint.sources.storage import resolve_filesystem_factory

Batches = Iterator[pa.RecordBatch]

_ENTRY_SCHEMA = "path string, is_folder boolean"
_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000

# Remote storage has high latency, so each task keeps this many requests in flight.
_MAX_CONCURRENT_REQUESTS = 16

# A path with an empty, `.` or `..` segment could escape the root or collide with another path.
_UNSAFE_PATH = r"(\A|/)\.{0,2}(/|\z)"


def write_tree(files_df: DataFrame, root: str) -> None:
    """Write each row's `content` as the UTF-8 file `root/path`. `root` must be new or empty."""
    spark = files_df.sparkSession
    target = Folder(spark, root)
    if target.names():
        raise FileExistsError(f"{root} is not empty")
    target.make()
    fs_factory, base_path = resolve_filesystem_factory(spark, root)

    def write_partition(batches: Batches) -> Batches:
        filesystem = fs_factory()

        def write_file(path: str, content: bytes) -> None:
            # Avoid truncating a file that another attempt of this task has already completed.
            if filesystem.get_file_info(path).size != len(content):
                with filesystem.open_output_stream(path, compression=None) as stream:
                    stream.write(content)

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_fn = map if filesystem.type_name == "local" else pool.map
            for batch in batches:
                paths = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
                list(
                    map_fn(
                        filesystem.create_dir,
                        {path.rpartition("/")[0] for path in paths},
                    )
                )
                list(map_fn(write_file, paths, batch["content"].to_pylist()))
                yield batch.select(["path"])

    path_col = col("path")
    unsafe_path_error = raise_error(
        concat(lit("not a plain relative path: "), path_col)
    )
    validated_df = files_df.select(
        when(path_col.rlike(_UNSAFE_PATH), unsafe_path_error)
        .otherwise(path_col)
        .alias("path"),
        coalesce("content", lit("")).cast("binary").alias("content"),
    )
    validated_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _make_folder_lister(
    fs_factory: Callable, base_path: str, enough: int | None
) -> Callable[[Batches], Batches]:
    """Build a `mapInArrow` function that recursively lists each input folder.

    Once more than `enough` subfolders are pending, they are emitted unexpanded. None means no limit.
    """

    def walk(batches: Batches) -> Iterator[tuple[str, bool]]:
        filesystem = fs_factory()
        for batch in batches:
            for path, is_folder in zip(*batch.to_pydict().values()):
                pending_folders = [path] if is_folder else []
                if not is_folder:
                    yield path, False
                while pending_folders and (
                    enough is None or len(pending_folders) <= enough
                ):
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(
                            f"{base_path}/{pending_folders.pop()}".rstrip("/")
                        )
                    ):
                        if entry.type == fs.FileType.Directory:
                            pending_folders.append(entry.path[len(base_path) + 1 :])
                        else:
                            yield entry.path[len(base_path) + 1 :], False
                yield from ((folder, True) for folder in pending_folders)

    def list_entries(batches: Batches) -> Batches:
        for entries in batched(walk(batches), _ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*entries)), ["path", "is_folder"])

    return list_entries


def _create_root_entry(spark: SparkSession) -> DataFrame:
    """Create the seed row for a listing, with its size hidden from the optimiser.

    With a literal seed, Spark would estimate the whole corpus at a few bytes and broadcast it. An
    RDD-backed DataFrame has no size statistics, and keeping the RDD in the JVM avoids extra Python workers.
    """
    root_jdf = (
        spark.range(1, numPartitions=1)
        .selectExpr("'' AS path", "true AS is_folder")
        ._jdf
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(root_jdf.rdd(), root_jdf.schema()), spark
    )


def list_tree(spark: SparkSession, root: str, fanout_levels: int = 2) -> DataFrame:
    """List the relative `path` of every file under `root`.

    At the first `fanout_levels` branching points, regardless of depth, folders are repartitioned
    across all tasks. Each task then walks its subtrees, holding one folder's listing at a time.
    """
    factory_and_path = resolve_filesystem_factory(spark, root)
    entries_df = _create_root_entry(spark)
    for _ in range(fanout_levels):
        entries_df = entries_df.mapInArrow(
            _make_folder_lister(*factory_and_path, enough=1), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(task_count(spark), "path")
    return entries_df.mapInArrow(
        _make_folder_lister(*factory_and_path, enough=None), _ENTRY_SCHEMA
    ).select("path")


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under `root` into a row with its relative `path` and full `content`."""
    fs_factory, base_path = resolve_filesystem_factory(spark, root)

    def read_partition(batches: Batches) -> Batches:
        filesystem = fs_factory()

        def read_file(path: str) -> dict:
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                return {"path": path, "content": file.read()}

        rows, buffered_bytes = [], 0
        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            map_fn = map if filesystem.type_name == "local" else pool.map
            paths = (path for batch in batches for path in batch["path"].to_pylist())
            for row in (
                row
                for chunk in batched(paths, _MAX_CONCURRENT_REQUESTS)
                for row in map_fn(read_file, chunk)
            ):
                rows.append(row)
                buffered_bytes += len(row["path"]) + len(row["content"])
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    paths_df = list_tree(spark, root).repartition(task_count(spark), "path")
    files_df = paths_df.mapInArrow(read_partition, "path string, content binary")
    return files_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )
