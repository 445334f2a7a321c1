"""Deduplicate signatures by their tokens, so that each group of duplicates is searched only once."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, first, lit, lpad, size, unhex, xxhash64

from matchprint.functions.shares import min_count_for_ratio
from matchprint.operators.copies.corpus import materialize_with_ids
from matchprint.operators.copies.overlap import signature_metadata
from matchprint.operators.copies.pairs import labels_differ
from matchprint.operators.copies.search import search
from matchprint.operators.copies.shards import similarity_self_join
from matchprint.operators.skew import Crowds
from matchprint.sources.scratch import materialize


def token_digest(scope: Sequence[str] = ()) -> Column:
    """Return a 128-bit digest of the scope columns and `tokens`, for use as a deduplication key."""
    hashes = (xxhash64(lit(seed), *scope, "tokens") for seed in (1, 2))
    return unhex(concat(*(lpad(F.hex(hash64), 16, "0") for hash64 in hashes)))


@dataclass(frozen=True)
class CopyGroups:
    """Groups of identical signatures within each scope, excluding empty documents.

    `groups` has one signature per group, with `digest`, the number of `copies` and any extra aggregates.
    `members` has one row per document, with its `digest` and its labels in the `member` struct.
    """

    scope: list[str]
    groups: DataFrame
    members: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, scope: Sequence[str] = (), **aggregates: Column
    ) -> "CopyGroups":
        """Group identical signatures and compute `aggregates` over each group's members."""
        with_digest = documents.where(size("tokens") > 0).withColumn(
            "digest", token_digest(scope)
        )
        groups = with_digest.groupBy("digest", *scope).agg(
            count("*").alias("copies"),
            first("tokens").alias("tokens"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        members = with_digest.select(
            "digest", signature_metadata(documents).alias("member")
        )
        return cls(list(scope), materialize_with_ids(groups), materialize(members))

    def probes(self, threshold: float) -> DataFrame:
        """Return the groups with `required`, the minimum overlap needed to meet `threshold`."""
        return self.groups.withColumn(
            "required", min_count_for_ratio(size("tokens"), threshold)
        )

    def contained_groups(self, threshold: float) -> DataFrame:
        """Return pairs of distinct groups with containment of at least `threshold`."""
        probes = self.probes(threshold)
        return (
            search(probes, scope=self.scope)
            if self.scope
            else similarity_self_join(probes)
        )

    def pairs_with(
        self, index_groups: "CopyGroups", group_pairs: DataFrame
    ) -> DataFrame:
        """Expand pairs between these groups and `index_groups` into document pairs."""
        return self._expand(_select_pair_digests(group_pairs), index_groups)

    def pairs_among(self, group_pairs: DataFrame, key: str) -> DataFrame:
        """Expand pairs of these groups into document pairs, adding the pairs within each group."""
        self_pairs = self.groups.where("copies > 1").select(
            "digest", "digest", size("tokens")
        )
        return self._expand(
            _select_pair_digests(group_pairs).union(self_pairs), self
        ).where(labels_differ(key))

    @cached_property
    def _crowds(self) -> Crowds:
        return Crowds.for_pairing(self.members, ["digest"])

    def _expand(self, digest_pairs: DataFrame, index_groups: "CopyGroups") -> DataFrame:
        partially_expanded = self._put_members(digest_pairs, "inspected", "instance")
        return index_groups._put_members(partially_expanded, "instance", "inspected")

    def _put_members(self, pairs: DataFrame, side: str, other_side: str) -> DataFrame:
        """Expand one side's digest into one row per member, tiling very large groups to limit skew."""
        members = self.members.withColumnRenamed("member", side)
        joined = self._crowds.join(
            pairs.withColumnRenamed(side, "digest"), members, other_side, side
        )
        return joined.select("inspected", "instance", "shared")


def _select_pair_digests(group_pairs: DataFrame) -> DataFrame:
    return group_pairs.selectExpr(
        "inspected.digest AS inspected", "instance.digest AS instance", "shared"
    )
