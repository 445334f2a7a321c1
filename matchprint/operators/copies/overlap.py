"""Count shared fingerprints between documents, either blockwise or per candidate pair.

The inputs are *signatures*: rows of label columns and a set of `tokens`. They are read several
times and should be materialised or stored. The outputs are pairs, as described in `pairs`. A
*scope* is a list of label columns, such as the folder, that must match for both documents of a pair.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    size,
    struct,
    xxhash64,
)

from matchprint.functions.overlaps import count_shared_tokens, with_overlap_matrix
from matchprint.operators.copies.pairs import SIDES, labels_differ
from matchprint.operators.skew import Crowds
from matchprint.session import limit_arrow_batch_size, max_direct_scope, task_count


def signature_metadata(documents: DataFrame) -> Column:
    """Return a struct of a signature's labels and its token count, `size`."""
    labels = documents.drop("tokens").columns
    return struct(*labels, size("tokens").cast("long").alias("size"))


def _blocks(documents: DataFrame, scopes: Crowds) -> DataFrame:
    """Collect signatures into `members` arrays, one row per bounded-size block of each scope."""
    member = struct(signature_metadata(documents).alias("labels"), "tokens")
    blocked = scopes.with_block(
        documents.select(*scopes.keys, member.alias("member")), "member.labels"
    )
    partition_keys = [*scopes.keys, "block"] if scopes else scopes.keys
    blocked = blocked.repartition(task_count(documents.sparkSession), *partition_keys)
    return blocked.groupBy(*scopes.keys, "block").agg(
        collect_list("member").alias("members")
    )


def compare_blockwise(
    probes: DataFrame, index: DataFrame | None, scopes: Crowds
) -> DataFrame:
    """Compare each probe with every indexed document in its scope, one pair of blocks at a time.

    If `index` is None, the probes are compared with each other, including self-pairs. Use this for
    scopes of bounded size, or for reports that need the full overlap matrix.
    """
    limit_arrow_batch_size(probes.sparkSession)
    probe_blocks = _blocks(probes, scopes)
    if index is None and not scopes:
        tiles = probe_blocks.withColumn("others", col("members"))
    else:
        index_blocks = probe_blocks if index is None else _blocks(index, scopes)
        index_blocks = index_blocks.withColumnsRenamed(
            {"block": "other_block", "members": "others"}
        )
        tiles = scopes.join(probe_blocks, index_blocks, "block", "other_block")
    tiles = tiles.select(
        "members.labels", "others.labels", "members.tokens", "others.tokens"
    )
    tiles = with_overlap_matrix(
        tiles.toDF(*SIDES, "rows", "columns"), "rows", "columns"
    )
    cells = tiles.selectExpr(*SIDES, "posexplode(matrix) AS (cell, shared)")
    return cells.selectExpr(
        "inspected[int(cell div size(instance))] AS inspected",
        "instance[cell % size(instance)] AS instance",
        "shared",
    )


def compare_all_pairs(
    documents: DataFrame, scopes: Crowds, key: str = "path"
) -> DataFrame:
    """Compare every ordered pair of documents in each scope blockwise, excluding self-pairs."""
    return compare_blockwise(documents, None, scopes).where(labels_differ(key))


class Scopes(NamedTuple):
    """Scopes that span multiple blocks (`tiled`) or are too large to compare blockwise (`searched`)."""

    tiled: Crowds
    searched: Crowds

    @classmethod
    def of(cls, documents: DataFrame, scope: Sequence[str]) -> "Scopes":
        """Classify the documents' scopes by size."""
        tiled = Crowds.for_pairing(documents, scope)
        return cls(tiled, tiled.beyond(max_direct_scope(documents.sparkSession)))

    def compare_small(
        self, probes: DataFrame, index: DataFrame | None = None
    ) -> DataFrame:
        """Run `compare_blockwise` on all scopes except those in `searched`."""
        filter_small = self.searched.ordinary
        return compare_blockwise(
            filter_small(probes),
            None if index is None else filter_small(index),
            self.tiled,
        )


def score_candidates(
    candidates: DataFrame, probes: DataFrame, index: DataFrame
) -> DataFrame:
    """Count the shared tokens of each (`inspected_id`, `instance_id`) candidate pair."""
    joined = candidates.repartition(
        task_count(probes.sparkSession), xxhash64(*candidates.columns)
    )
    for side, documents in zip(SIDES, (probes, index)):
        side_signatures = documents.select(
            "id", signature_metadata(documents), "tokens"
        )
        joined = joined.join(
            side_signatures.toDF(f"{side}_id", side, f"{side}_tokens"), f"{side}_id"
        )
    return with_shared_count(joined, "inspected_tokens", "instance_tokens")


def with_shared_count(
    joined: DataFrame, left_tokens_col: str, right_tokens_col: str
) -> DataFrame:
    """Return pairs with a `shared` count, given rows with both side structs and their token columns."""
    # Wrap the count in explode to block predicate pushdown into the join, which would recompute each intersection.
    return joined.select(
        *SIDES,
        explode(array(count_shared_tokens(left_tokens_col, right_tokens_col))).alias(
            "shared"
        ),
    )
