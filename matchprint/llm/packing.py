"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that do not fit.

Spark builds a histogram of piece lengths, and `packing_plan` turns it into runs of sequences with the
same layout. The n-th piece of each length is assigned to the plan's n-th slot for that length.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from matchprint.llm.frames import select_with_passthrough, with_ranks
from matchprint.llm.packing_plan import Plan, plan_packing
from matchprint.llm.tasks import Batches, extend_schema, map_batches, slice_text_batches
from matchprint.llm.tokenizing import ID_TYPE, encoder_for
from matchprint.llm.words import utf8_texts
from matchprint.sources.scratch import materialize_as_table

SEQUENCE_TOKENS = 2048

_BYTES_PER_SLICE = 1 << 21
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`) rows into (`doc_id`, `piece`, `start`, `length`, `ids`).

    `eos_token_id` is appended to every document, so null or empty text yields only that token. Documents
    longer than `capacity` are split into full pieces, except that the first may be shorter. `ids` holds
    little-endian uint32 token ids. Each row is a separate document, even if its id is null or duplicated.
    Other columns are ignored.
    """
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(batches: Batches) -> Iterator[Iterable]:
        for batch in slice_text_batches(batches, _BYTES_PER_SLICE):
            token_ids, doc_bounds = encoder_for(tokenizer_broadcast.value).encode(
                utf8_texts(batch["text"])
            )
            token_ids = np.insert(token_ids, doc_bounds[1:], eos_token_id)
            doc_lengths = np.diff(doc_bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(piece_counts) - piece_counts)[row_idx]
            )
            ends = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            byte_offsets = np.append(0, np.cumsum(lengths)) * ID_TYPE.itemsize
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            token_bytes = pa.Array.from_buffers(
                pa.large_binary(), len(row_idx), buffers
            )
            yield batch["doc_id"].take(
                row_idx
            ), piece_idx, ends - lengths, lengths, token_bytes

    schema = extend_schema(
        documents_df.select("doc_id"), "piece int, start long, length long, ids binary"
    )
    return map_batches(
        documents_df.select("doc_id", "text"), tokenize_and_split, schema
    )


def _iter_placements(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield a `_PLACEMENT_COLUMNS` tuple for each piece length in each plan entry."""
    next_ranks, sequence_id = {}, 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, group in groupby(lengths):
            pieces_per_sequence = len(list(group))
            first_rank = next_ranks.get(length, 0)
            next_ranks[length] = first_rank + pieces_per_sequence * num_sequences
            yield length, first_rank, next_ranks[
                length
            ], pieces_per_sequence, sequence_id, offset
            offset += pieces_per_sequence * length
        sequence_id += num_sequences


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Duplicate rows are
    placed separately, and empty input gives empty output. Existing `sequence_id` and `offset` columns
    are replaced, and all other columns are preserved.
    """
    pieces_df = materialize_as_table(pieces_df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = np.array(
        list(_iter_placements(plan_packing(histogram, capacity))), np.int64
    )
    placement_table = pa.table(
        list(placements.reshape(-1, len(_PLACEMENT_COLUMNS)).T), _PLACEMENT_COLUMNS
    )

    key_columns = {name: col(name) for name in ("length", "doc_id", "piece")}
    keyed_df = select_with_passthrough(
        pieces_df, ["sequence_id", "offset"], **key_columns
    )
    return (
        with_ranks(keyed_df, "length", histogram, ["doc_id", "piece"])
        .join(
            broadcast(pieces_df.sparkSession.createDataFrame(placement_table)), "length"
        )
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) div each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` rows into `ids`, `doc_ids` and `lengths` per sequence."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
