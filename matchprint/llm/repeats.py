"""Find duplicate hashes in a corpus, along with their locations.

A corpus has about one hash record per word. As Spark rows, these would be several times the corpus
size, so tasks pack them into one compressed block per hash bucket (about ten bytes per record) and
Spark shuffles the blocks. Duplicates within a task's chunk are resolved map-side. Only the first
occurrence is sent to the hash bucket, so even a hash in a third of all documents does not cause skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from matchprint.llm.tasks import Batches, map_batches
from matchprint.session import task_count

# An int64 array with one row per field and one column per record: the hash, then its location fields.
Records = np.ndarray

BUCKET_RECORDS_CONF = "spark.matchprint.llm.bucketRecords"
MAX_FAN_OUT_CONF = "spark.matchprint.llm.maxFanOut"

BLOCK_SCHEMA = "bucket int, fields int, block binary"


def _pack_records(records: Records) -> bytes:
    """Serialize the first field uncompressed, and the rest as zigzag deltas in compressed byte planes."""
    deltas = np.diff(records[1:], prepend=0)
    zigzag = np.ascontiguousarray((deltas << 1) ^ (deltas >> 63))
    byte_planes = zigzag.view(np.uint8).reshape(len(deltas), -1, 8).transpose(0, 2, 1)
    header = records.shape[1].to_bytes(8, "little")
    return header + records[0].tobytes() + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack_records(num_fields: int, block: bytes) -> Records:
    num_records = int.from_bytes(block[:8], "little")
    byte_planes = np.frombuffer(
        zstandard.decompress(block[8 + 8 * num_records :]), np.uint8
    )
    zigzag = (
        byte_planes.reshape(num_fields - 1, 8, num_records)
        .transpose(0, 2, 1)
        .copy()
        .view(np.uint64)[..., 0]
    )
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    return np.vstack(
        [np.frombuffer(block, np.int64, num_records, 8), np.cumsum(deltas, axis=1)]
    )


def _find_duplicate_hashes(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of duplicate records and, for each, the index of its hash's first occurrence."""
    order = np.argsort(records[0])
    is_shared = np.zeros(len(order), bool)
    is_shared[1:] = np.diff(records[0][order]) == 0
    is_shared[:-1] |= is_shared[1:]
    shared_idx = np.sort(order[is_shared])
    shared_idx = shared_idx[np.lexsort(records[::-1].take(shared_idx, axis=1))]
    is_first = np.ones(len(shared_idx), bool)
    is_first[1:] = np.diff(records[0][shared_idx]) != 0
    return (
        shared_idx[~is_first],
        shared_idx[is_first][np.cumsum(is_first)[~is_first] - 1],
    )


def _chunk_records(parts: Iterable[Records], chunk_size: int) -> Iterator[Records]:
    buffer, num_records = [], 0
    for part in parts:
        buffer.append(part)
        num_records += part.shape[1]
        if num_records >= chunk_size:
            chunk = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield chunk
    if num_records:
        yield np.hstack(buffer)


def to_blocks(buckets: np.ndarray, records: Records) -> Iterable:
    """Pack records into one block per bucket, as `BLOCK_SCHEMA` columns. `records` must not be empty."""
    order = np.sort(buckets << 32 | np.arange(len(buckets))) & 0xFFFFFFFF
    bucket_starts = np.append(0, np.flatnonzero(np.diff(buckets[order])) + 1)
    blocks = [
        _pack_records(records.take(idx, axis=1))
        for idx in np.split(order, bucket_starts[1:])
    ]
    return buckets[order[bucket_starts]], [len(records)] * len(blocks), blocks


def _deal(
    parts: Iterable[Records], keep: Callable, chunk_size: int
) -> Iterator[Iterable]:
    """Deduplicate each chunk and partition it into blocks by its first field, the bucket id.

    Duplicates resolved within the chunk are emitted with a negative bucket id.
    """
    for chunk in _chunk_records(parts, chunk_size):
        duplicate_idx, first_idx = _find_duplicate_hashes(chunk[1:])
        resolved = keep(
            chunk[1:].take(duplicate_idx, axis=1), chunk[1:].take(first_idx, axis=1)
        )
        if resolved.size:
            yield [-1 - int(chunk[0].sum() % (1 << 30))], [len(resolved)], [
                _pack_records(resolved)
            ]
        unique_idx = np.delete(np.arange(chunk.shape[1]), duplicate_idx)
        yield to_blocks(chunk[0][unique_idx], chunk[1:].take(unique_idx, axis=1))


def _group_by_bucket(batches: Batches) -> Iterator[tuple[int, Iterator[Records]]]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for bucket, blocks in groupby(rows, itemgetter(0)):
        yield bucket, (
            _unpack_records(num_fields, block) for _, num_fields, block in blocks
        )


def map_buckets(
    blocks_df: DataFrame,
    func: Callable[[int, Iterator[Records]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by bucket and apply `func`, which yields output columns, to each bucket's records."""

    def process_partition(batches: Batches) -> Iterator[Iterable]:
        for bucket, parts in _group_by_bucket(batches):
            yield from func(bucket, parts)

    partitioned_df = blocks_df.repartitionById(
        task_count(blocks_df.sparkSession), "bucket"
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("bucket"), process_partition, schema
    )


def _get_records_per_bucket(spark: SparkSession) -> int:
    return int(spark.conf.get(BUCKET_RECORDS_CONF, "500000"))


def bucket_count(spark: SparkSession, num_records: int) -> int:
    """Return a bucket count that is a multiple of the task count and lets each bucket fit in memory."""
    num_tasks = task_count(spark)
    return num_tasks * (num_records // (_get_records_per_bucket(spark) * num_tasks) + 1)


def find_repeats(
    source_df: DataFrame,
    extract_records: Callable[[Batches], Iterable[tuple[np.ndarray, Records]]],
    expected_records: int,
    keep: Callable[[Records, Records], Records],
    to_columns: Callable[[Records], Iterable],
    schema: str,
) -> DataFrame:
    """Find records whose hash duplicates an earlier record's, and report them as rows of `schema`.

    `extract_records` yields records with unsigned routing hashes that determine their buckets. Records
    with the same hash are ordered by their other fields. `keep` receives the duplicates and, for each,
    the first occurrence in its chunk or bucket; `to_columns` converts its result to output columns.
    If there are so many buckets that blocks would be tiny, the records are shuffled in two stages.
    """
    spark = source_df.sparkSession
    num_buckets = bucket_count(spark, expected_records)
    fan_out = min(num_buckets, int(spark.conf.get(MAX_FAN_OUT_CONF, "8192")))
    num_splits = -(-num_buckets // fan_out)
    partition_records = partial(
        _deal, keep=keep, chunk_size=_get_records_per_bucket(spark)
    )

    def assign_buckets(batches: Batches) -> Iterator[Records]:
        for routing_hashes, records in extract_records(batches):
            yield np.vstack(
                [((routing_hashes >> 32) * fan_out >> 32).view(np.int64), *records]
            )

    def split_buckets(batches: Batches) -> Iterator[Iterable]:
        for bucket, parts in _group_by_bucket(batches):
            if bucket < 0:
                yield from (
                    ([bucket], [len(part)], [_pack_records(part)]) for part in parts
                )
            else:
                yield from partition_records(
                    np.vstack([bucket * num_splits + part[0] % num_splits, part])
                    for part in parts
                )

    def resolve_duplicates(bucket: int, parts: Iterable[Records]) -> Iterator[Iterable]:
        if bucket >= 0:
            records = np.hstack(list(parts))
            parts = [
                keep(
                    *(
                        records.take(idx, axis=1)
                        for idx in _find_duplicate_hashes(records)
                    )
                )
            ]
        return (to_columns(part) for part in parts if part.size)

    blocks_df = map_batches(
        source_df,
        lambda batches: partition_records(assign_buckets(batches)),
        BLOCK_SCHEMA,
    )
    if num_splits > 1:
        salted_df = blocks_df.repartition(
            task_count(spark), "bucket", crc32("block") % num_splits
        )
        blocks_df = map_batches(
            salted_df.sortWithinPartitions("bucket"), split_buckets, BLOCK_SCHEMA
        )
    return map_buckets(blocks_df, resolve_duplicates, schema)
