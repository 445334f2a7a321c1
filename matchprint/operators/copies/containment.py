"""Similarity joins on containment: the fraction of a document's fingerprints found in another.

Small scopes are compared pairwise, which is cheapest. Larger scopes are deduplicated by
fingerprints and then searched through an inverted index (see `search` and `shards`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size, sort_array, struct, transform, xxhash64

from matchprint.functions.shares import min_count_for_ratio
from matchprint.operators.copies.groups import CopyGroups
from matchprint.operators.copies.overlap import Scopes
from matchprint.operators.copies.pairs import labels_differ, meets_threshold
from matchprint.operators.copies.search import build_prefix_filters, search
from matchprint.operators.copies.shards import search_all_shards
from matchprint.operators.skew import unite
from matchprint.sources.scratch import materialize

NEAR_COPY_THRESHOLD = 0.8
PARTIAL_COPY_THRESHOLD = 0.5


def containment_self_join(
    documents: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scope: Sequence[str] = (),
    key: str = "path",
) -> DataFrame:
    """Return all ordered pairs of distinct documents in a scope with containment of at least `threshold`."""

    def search_with_index(subset: DataFrame) -> DataFrame:
        copy_groups = CopyGroups.of(subset, scope)
        return copy_groups.pairs_among(copy_groups.contained_groups(threshold), key)

    if not scope:
        return search_with_index(documents)
    scopes = Scopes.of(documents, scope)
    pairs = scopes.compare_small(documents).where(
        labels_differ(key) & meets_threshold(threshold)
    )
    if scopes.searched:
        pairs = unite(pairs, search_with_index(scopes.searched.crowded(documents)))
    return pairs


def containment_join(
    probes: DataFrame,
    index: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all (probe, indexed document) pairs in a scope with containment of at least `threshold`."""

    def search_with_index(
        probe_subset: DataFrame, index_subset: DataFrame
    ) -> DataFrame:
        probe_groups = CopyGroups.of(probe_subset, scope)
        index_groups = CopyGroups.of(index_subset, scope)
        group_pairs = search(probe_groups.probes(threshold), index_groups.groups, scope)
        return probe_groups.pairs_with(index_groups, group_pairs)

    if not scope:
        return search_with_index(probes, index)
    scopes = Scopes.of(probes.select(*scope).union(index.select(*scope)), scope)
    pairs = scopes.compare_small(probes, index).where(meets_threshold(threshold))
    if large_scopes := scopes.searched:
        pairs = unite(
            pairs,
            search_with_index(
                large_scopes.crowded(probes), large_scopes.crowded(index)
            ),
        )
    return pairs


def find_sampled_pairs(
    documents: DataFrame,
    threshold: float = PARTIAL_COPY_THRESHOLD,
    sample_size: int = 128,
    prefix_size: int = 48,
) -> DataFrame:
    """Run an approximate containment self-join using a token sample of each inspected document.

    The sample is the `sample_size` tokens with the smallest hashes. `inspected.size` and `shared` count
    sampled tokens, so their ratio estimates containment with a standard error of at most
    0.5 / sqrt(`sample_size`). Smaller documents are measured exactly. A prefix filter requires candidates
    to contain some of the rarer tokens among the first `prefix_size`, unless even those are common.
    Candidates are not sampled, so their size does not matter. False negatives are possible, but become
    less likely the further a pair is above `threshold`; identical documents are never missed.
    """

    def truncate_tokens(df: DataFrame, max_tokens: int) -> DataFrame:
        truncated = df.withColumn("tokens", F.slice("tokens", 1, max_tokens))
        return truncated.withColumn(
            "required", min_count_for_ratio(size("tokens"), threshold)
        )

    hashed_tokens = transform(
        "tokens", lambda token: struct(xxhash64(token), token.alias("token"))
    )
    hash_ordered = documents.where(size("tokens") > 0).withColumn(
        "tokens", sort_array(hashed_tokens)["token"]
    )
    samples = materialize(truncate_tokens(hash_ordered, sample_size))
    prefix_filters = build_prefix_filters(
        truncate_tokens(samples, prefix_size), documents
    )
    return search_all_shards(
        materialize(samples.join(prefix_filters, "id")), documents
    ).where(labels_differ("id"))
