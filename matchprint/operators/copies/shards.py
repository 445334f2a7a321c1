"""Search a whole corpus using an inverted index sharded by document.

Each task takes a *tile*, one block of probes and one shard, and both finds and scores its pairs.
Term hits and candidates, which grow faster than the corpus, are therefore never shuffled, spilled
or stored. Probes and pairs have the same schema as in `search`, and there are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from matchprint.functions.packed import pack_arrays, portions, unpack_arrays
from matchprint.functions.shard_batch import (
    MAX_SETS,
    build_inverted_index,
    matches,
    check_bloom_filters,
    build_term_filter,
    filter_by_evidence,
)
from matchprint.operators.copies.overlap import signature_metadata
from matchprint.operators.skew import broadcast_if_small, force_shuffle_join, unite
from matchprint.session import limit_arrow_batch_size, packed_rows_per_task
from matchprint.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# A probe is routed to at most this many shards. Beyond that, it is cross-joined with all shards instead.
_MAX_ROUTES = 16

_PIECES_PER_BLOCK = 16
_PREFIX_FILTER_COLUMNS = ("clues", "evidence")


def _count_tokens(documents: DataFrame) -> int:
    return documents.agg(F.sum(size("tokens"))).first()[0] or 0


def _select_shard_members(documents: DataFrame) -> DataFrame:
    return documents.where(size("tokens") > 0).select(
        "id", signature_metadata(documents).alias("labels"), "tokens"
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Pack consecutive rows with the same `shard` into bounded-size (`shard`, `labels`, `index`) blocks."""
    limit_arrow_batch_size(members.sparkSession)
    # Allow 25% headroom so that a task's tokens fit in one block even if partitions are slightly uneven.
    max_block_tokens = packed_rows_per_task(members.sparkSession) * 5 // 4
    min_row_size = 2 * max_block_tokens // MAX_SETS + 1

    def split_batches(
        batches: Batches,
    ) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        cumulative_size = 0
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(batch)]
            ):
                shard_rows = batch[start:end]
                sizes = np.maximum(
                    shard_rows["tokens"].value_lengths().to_numpy(), min_row_size
                )
                for chunk_slice in portions(
                    sizes, max_block_tokens // _PIECES_PER_BLOCK + 1
                ):
                    yield (
                        int(shard_ids[start]),
                        cumulative_size // max_block_tokens,
                    ), shard_rows[chunk_slice]
                    cumulative_size += sizes[chunk_slice].sum()

    def build_blocks(batches: Batches) -> Batches:
        for (shard_id, _), chunks in groupby(
            split_batches(batches), lambda chunk: chunk[0]
        ):
            (rows,) = (
                pa.Table.from_batches([rows for _, rows in chunks])
                .combine_chunks()
                .to_batches()
            )
            labels = pa.ListArray.from_arrays([0, len(rows)], rows["labels"])
            index = pack_arrays(**build_inverted_index(rows["tokens"]))
            yield pa.record_batch(
                {"shard": [shard_id], "labels": labels, "index": [index]}
            )

    schema = (
        StructType()
        .add("shard", "long")
        .add("labels", ArrayType(members.schema["labels"].dataType))
    )
    return members.select("shard", "labels", "tokens").mapInArrow(
        build_blocks, schema.add("index", "binary")
    )


def _build_shards(documents: DataFrame) -> DataFrame:
    """Build index shards with unique IDs from the documents' partitions, without a shuffle."""
    spark = documents.sparkSession
    min_partitions = math.ceil(_count_tokens(documents) / packed_rows_per_task(spark))
    members = _select_shard_members(documents).coalesce(
        max(min_partitions, spark.sparkContext.defaultParallelism)
    )
    shards = _blocks(members.withColumn("shard", lit(0)))
    return materialize(shards.withColumn("shard", monotonically_increasing_id()))


def _cross_join_blocks(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """Cross join two materialised tables, with tasks reading both sides' partitions directly."""
    return shards.crossJoin(blocks.hint("shuffle_replicate_nl"))


def _pair_with_all_shards(probes: DataFrame, shards: DataFrame) -> DataFrame:
    """Pack the probes into blocks and return a tile for every combination of block and shard."""
    partition_count = (
        _count_tokens(probes) // packed_rows_per_task(probes.sparkSession) + 1
    )
    blocks = _blocks(probes.repartition(partition_count).withColumn("shard", lit(0)))
    return _cross_join_blocks(shards, materialize(_as_probes(blocks).drop("shard")))


def _as_probes(blocks: DataFrame) -> DataFrame:
    return blocks.toDF("shard", "probe_labels", "probes")


def _search_tiles(tiles: DataFrame, visitors_only: bool = False) -> DataFrame:
    """Return the matching pairs in each tile. If `visitors_only`, skip probes indexed in the tile's shard."""
    probe_type, instance_type = (
        tiles.schema[column].dataType.elementType
        for column in ("probe_labels", "labels")
    )
    inspected_type = StructType(
        [field for field in probe_type if field.name not in _PREFIX_FILTER_COLUMNS]
    )
    schema = (
        StructType()
        .add("inspected", inspected_type)
        .add("instance", instance_type)
        .add("shared", "long")
    )
    output_cols = schema.names
    label_cols = inspected_type.names
    has_prefix_filter = "clues" in probe_type.names

    def score_tiles(batches: Batches) -> Batches:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            probe_labels = tile["probe_labels"].values
            shard_labels = tile["labels"].values
            min_overlap = probe_labels.field("required").to_numpy().astype(np.int64)
            if visitors_only:
                min_overlap[
                    np.isin(probe_labels.field("id"), shard_labels.field("id"))
                ] = np.iinfo(np.int32).max
            shard = unpack_arrays(tile["index"])
            matched_pairs = matches(unpack_arrays(tile["probes"]), min_overlap, shard)
            if has_prefix_filter:
                prefix_terms, min_prefix_overlap = map(
                    probe_labels.field, _PREFIX_FILTER_COLUMNS
                )
                matched_pairs = filter_by_evidence(
                    matched_pairs, prefix_terms, min_prefix_overlap.to_numpy(), shard
                )
                probe_labels = (
                    pa.RecordBatch.from_struct_array(probe_labels)
                    .select(label_cols)
                    .to_struct_array()
                )
            for probe_idx, doc_idx, shared in matched_pairs:
                yield pa.record_batch(
                    [probe_labels.take(probe_idx), shard_labels.take(doc_idx), shared],
                    output_cols,
                )

    return tiles.mapInArrow(score_tiles, schema)


def _route_probes(
    shards: DataFrame, shard_count: int, filters_per_bundle: int = 32
) -> DataFrame:
    """Return (`id`, `shards`) for the probes that pass other shards' Bloom filters.

    `shards` is null if a probe passes more than `_MAX_ROUTES` of them.
    """

    def build_bloom_filters(batches: Batches) -> Batches:
        for batch in batches:
            filters = [
                pack_arrays(bits=build_term_filter(unpack_arrays(index)))
                for index in batch["index"]
            ]
            yield pa.record_batch(
                {"shard": batch["shard"], "bits": pa.array(filters, pa.binary())}
            )

    def find_candidate_shards(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            labels, (shard_ids, filters) = (
                row["labels"].values,
                row["filters"].values.flatten(),
            )
            filters, shard_ids = (
                unpack_arrays(bits)["bits"] for bits in filters
            ), shard_ids.to_numpy()
            may_match = check_bloom_filters(
                unpack_arrays(row["index"]),
                labels.field("required").to_numpy(),
                filters,
            )
            may_match &= shard_ids != row["shard"].as_py()
            route_counts = may_match.sum(axis=1)
            routes = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(route_counts)), shard_ids[may_match.nonzero()[1]]
            )
            yield pa.record_batch({"id": labels.field("id"), "shards": routes}).filter(
                route_counts > 0
            )

    filters = shards.select("shard", "index").mapInArrow(
        build_bloom_filters, "shard long, bits binary"
    )
    bundle_count = shard_count // filters_per_bundle + 1
    filters = filters.withColumn(
        "bundle", pmod(F.hash("shard"), bundle_count)
    ).repartition(bundle_count, "bundle")
    filters = filters.groupBy("bundle").agg(
        collect_list(struct("shard", "bits")).alias("filters")
    )
    candidates = _cross_join_blocks(shards, materialize(filters)).mapInArrow(
        find_candidate_shards, "id long, shards array<long>"
    )
    target_shards = flatten(
        collect_list(when(size("shards") <= _MAX_ROUTES, col("shards")))
    )
    return candidates.groupBy("id").agg(
        when(F.sum(size("shards")) <= _MAX_ROUTES, target_shards).alias("shards")
    )


def search_all_shards(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return exactly the (probe, indexed document) pairs that share at least the probe's `required` tokens.

    Every probe is checked against every shard, which suits small probes that could match in most shards. If
    the probes have the columns from `search.build_prefix_filters`, matches must also pass that prefix filter.
    """
    return _search_tiles(
        _pair_with_all_shards(_select_shard_members(probes), _build_shards(index))
    )


def similarity_self_join(probes: DataFrame) -> DataFrame:
    """Return exactly the pairs of distinct probes that share at least the inspected probe's `required` tokens.

    Each probe is searched locally in its own shard. It is routed to another shard only if enough of
    its tokens pass that shard's Bloom filter, so most probes stay local.
    """
    shards = _build_shards(probes)
    shard_count = shards.count()
    local_tiles = shards.selectExpr("*", "labels AS probe_labels", "index AS probes")

    routes = materialize(_route_probes(shards, shard_count))
    route_count = routes.agg(F.sum(greatest(size("shards"), lit(1)))).first()[0] or 0
    remote_probes = materialize(
        _select_shard_members(probes).join(
            broadcast_if_small(routes, route_count), "id"
        )
    )
    partition_count = max(shard_count, 1)
    routed = remote_probes.withColumn("shard", explode("shards")).drop("shards")
    routed = _as_probes(
        _blocks(
            routed.repartition(partition_count, "shard").sortWithinPartitions("shard")
        )
    )
    index_side, probe_side = (
        side.repartition(partition_count, "shard") for side in (shards, routed)
    )
    routed_tiles = index_side.join(force_shuffle_join(probe_side), "shard")
    remote_tiles = routed_tiles.unionByName(
        _pair_with_all_shards(remote_probes.where("shards IS NULL"), shards)
    )
    return unite(
        _search_tiles(local_tiles).where("inspected.id != instance.id"),
        _search_tiles(remote_tiles, visitors_only=True),
    )
