"""A two-level index that maps sorted keys to byte ranges in archive files.

The lower level stores sorted `key file offset length` lines in compressed blocks. The upper level is a
sparse directory of each block's first key, last key, offset and length. Both are range-partitioned by
key into part files. A lookup binary-searches the directory and reads only the blocks it needs.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain
from operator import itemgetter

from pyspark.sql import DataFrame

from matchprint.llm.tasks import map_rows
from matchprint.session import task_count
from matchprint.sources.storage import resolve_filesystem_factory

ENTRY_SCHEMA = "key string, file string, offset long, length long"

# (first_key, last_key, name) for a part, or (first_key, last_key, offset, length) for a block.
Extent = Sequence


def write_index(
    entries_df: DataFrame, index_dir: str, entries_per_block: int
) -> list[Extent]:
    """Write an index of `ENTRY_SCHEMA` rows and return the extents of its parts, at most one per task.

    `index_dir` must already exist. Each task attempt writes to unique file names, so failed or duplicate
    attempts cannot corrupt the index.
    """
    fs_factory, root = resolve_filesystem_factory(entries_df.sparkSession, index_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        if not (first_row := next(rows, None)):
            return
        fs = fs_factory()
        name, directory = uuid.uuid4().hex, []
        with fs.open_output_stream(f"{root}/{name}.cdx.gz", compression=None) as out:
            for block in batched(chain([first_row], rows), entries_per_block):
                compressed = gzip.compress(
                    "".join("{} {} {} {}\n".format(*entry) for entry in block).encode()
                )
                directory.append(
                    (block[0][0], block[-1][0], out.tell(), len(compressed))
                )
                out.write(compressed)
        with fs.open_output_stream(f"{root}/{name}.directory.json") as out:
            out.write(json.dumps(directory).encode())
        yield directory[0][0], directory[-1][1], name

    sort_cols = ["key", "file", "offset"]
    partitioned_df = entries_df.repartitionByRange(
        task_count(entries_df.sparkSession), *sort_cols
    )
    parts_df = map_rows(
        partitioned_df.sortWithinPartitions(sort_cols),
        write_partition,
        "first string, last string, name string",
    )
    return sorted(map(tuple, parts_df.collect()))


def _find_overlapping_extents(
    extents: Sequence[Extent], low: str, high: str
) -> Sequence[Extent]:
    """Return the extents that overlap the key range `[low, high)`. `extents` must be sorted by key."""
    start = bisect_left(extents, low, key=itemgetter(1))
    return extents[start : bisect_left(extents, high, key=itemgetter(0))]


def lookup_ranges(
    ranges_df: DataFrame, index_dir: str, parts: Sequence[Extent]
) -> DataFrame:
    """Return the entries with `low <= key < high` for each distinct range in `ranges_df`.

    Each range is routed to every part it overlaps, so a wide range is read by many tasks in parallel.
    """
    spark = ranges_df.sparkSession
    broadcast_parts = spark.sparkContext.broadcast(parts)
    fs_factory, root = resolve_filesystem_factory(spark, index_dir)

    def route_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        for low, high in rows:
            yield from (
                (name, low, high)
                for _, _, name in _find_overlapping_extents(
                    broadcast_parts.value, low, high
                )
            )

    def scan_ranges(rows: Iterator[tuple]) -> Iterator[tuple]:
        fs = fs_factory()

        @lru_cache(maxsize=1)
        def read_directory(part: str) -> list[Extent]:
            with fs.open_input_stream(f"{root}/{part}.directory.json") as source:
                return json.loads(source.read())

        @lru_cache(maxsize=2)
        def read_block(part: str, offset: int, length: int) -> list[list[str]]:
            with fs.open_input_file(f"{root}/{part}.cdx.gz") as source:
                lines = (
                    gzip.decompress(source.read_at(length, offset)).decode().split("\n")
                )
            return [line.rsplit(" ", 3) for line in lines[:-1]]

        for part, low, high in rows:
            for _, _, *byte_range in _find_overlapping_extents(
                read_directory(part), low, high
            ):
                entries = read_block(part, *byte_range)
                start, end = (
                    bisect_left(entries, bound, key=itemgetter(0))
                    for bound in (low, high)
                )
                yield from (
                    (key, file, int(offset), int(length))
                    for key, file, offset, length in entries[start:end]
                )

    routed_df = map_rows(
        ranges_df.select("low", "high").distinct(),
        route_ranges,
        "part string, low string, high string",
    )
    sorted_df = routed_df.repartitionByRange(
        task_count(spark), "part", "low"
    ).sortWithinPartitions("part", "low")
    return map_rows(sorted_df, scan_ranges, ENTRY_SCHEMA)
