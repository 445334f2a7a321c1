"""Use an inverted index to find all documents that meet each probe's overlap threshold.

Probes and indexed documents are signatures with a unique `id`. A probe also has `required`, the
minimum number of tokens a match must share with it (at least 1).

This is prefix filtering with an extended prefix (Wang, Li and Feng, SIGMOD 2012). After dropping a
probe's `required - evidence` most frequent tokens, a true match must still contain `evidence` of the
remaining tokens, the *prefix*. As a result, boilerplate common to all files is never joined, a
chance match on one token yields no candidate, and there are no false negatives.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    transform,
    xxhash64,
)

from matchprint.operators.copies.overlap import (
    compare_blockwise,
    signature_metadata,
    score_candidates,
    with_shared_count,
)
from matchprint.operators.copies.pairs import SIDES, labels_differ
from matchprint.operators.skew import (
    Crowds,
    broadcast_if_small,
    force_shuffle_join,
    unite,
    with_group_totals,
)
from matchprint.session import max_broadcast_rows, max_pair_block, task_count
from matchprint.sources.scratch import materialize

# A candidate's minimum prefix overlap (`evidence`) is `required` divided by this ratio, rounded up.
_EVIDENCE_RATIO = 8

# Comparing one pair blockwise costs about as much as this many rows of the term join.
_HITS_PER_COMPARISON = 4

_MIN_HASHES = 3


class TermIndex(NamedTuple):
    """Probe prefixes and index postings, as (`id`, `term`, `holders`) rows.

    `holders` is the term's document frequency. Prefixes also have `evidence`, the minimum prefix overlap.
    """

    prefixes: DataFrame
    postings: DataFrame


def _explode_terms(documents: DataFrame, scope: Sequence[str], *keep: str) -> DataFrame:
    """Return one `term` row per token, hashed with the scope if any. Collisions can only add candidates."""
    term = xxhash64(*scope, "token") if scope else col("token")
    tokens = documents.select(*keep, *scope, explode("tokens").alias("token"))
    return tokens.select(*keep, term.alias("term"))


def build_term_index(
    probes: DataFrame, index: DataFrame | None = None, scope: Sequence[str] = ()
) -> TermIndex:
    """Build prefixes and postings using document frequencies from `index`, or from `probes` if it is None."""
    doc_frequency = count("*").alias("holders")
    probe_terms = _explode_terms(probes, scope, "id", "required")
    if index is None:
        postings = materialize(
            with_group_totals(
                probe_terms, ["term"], "id", "holders > 1", holders=doc_frequency
            )
        )
        # Prune early: most documents have too many unique tokens to be contained in any other.
        viable_probes = (
            postings.groupBy("id", "required").count().where("count >= required")
        )
        probe_terms = postings.join(viable_probes, "id", "left_semi")
    else:
        distinct_terms = materialize(probe_terms.select("term").distinct())
        term_count = distinct_terms.count()
        distinct_terms = broadcast_if_small(distinct_terms, term_count)
        index_terms = materialize(
            _explode_terms(index, scope, "id").join(distinct_terms, "term", "left_semi")
        )
        frequencies = broadcast_if_small(
            materialize(index_terms.groupBy("term").agg(doc_frequency)), term_count
        )
        probe_terms = probe_terms.join(frequencies, "term")
        postings = index_terms.join(frequencies, "term")
    return TermIndex(_select_prefix_terms(probe_terms), postings)


def _select_prefix_terms(probe_terms: DataFrame) -> DataFrame:
    """Drop each probe's `required - evidence` most frequent terms, ranked by `holders`."""
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("holders"), "term")
    )
    ranked = probe_terms.repartition(
        task_count(probe_terms.sparkSession), "id"
    ).withColumns(
        {
            "commonness": frequency_rank,
            "evidence": ceil(col("required") / _EVIDENCE_RATIO),
        }
    )
    return materialize(
        ranked.where("commonness > required - evidence").drop("commonness", "required")
    )


def build_prefix_filters(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Return each probe's `id`, prefix terms (`clues`) and minimum prefix overlap (`evidence`).

    A prefix whose terms are too frequent gets an empty filter, which accepts every match.
    """
    block_size = max_pair_block(probes.sparkSession)
    is_common = (
        f"max(holders) > {block_size} AND sum(holders) > {block_size} * min(evidence)"
    )
    return (
        build_term_index(probes, index)
        .prefixes.groupBy("id")
        .agg(
            expr(f"if({is_common}, array(), collect_list(term)) AS clues"),
            expr(f"if({is_common}, 0, min(evidence)) AS evidence"),
        )
    )


def find_candidates(prefixes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the (`inspected_id`, `instance_id`) pairs that meet the minimum prefix overlap.

    Long posting lists are salted to avoid join skew.
    """
    spark = prefixes.sparkSession
    salt_count = f"ceil(holders / {max_pair_block(spark)})"
    probe_side = prefixes.selectExpr(
        "id AS inspected_id",
        "evidence",
        "term",
        f"explode(sequence(0, {salt_count} - 1)) AS salt",
    )
    index_side = postings.selectExpr(
        "id AS instance_id", "term", f"pmod(xxhash64(id), {salt_count}) AS salt"
    )
    probe_side, index_side = (
        side.repartition(task_count(spark), "term", "salt")
        for side in (probe_side, index_side)
    )
    hits = probe_side.join(force_shuffle_join(index_side), ["term", "salt"])
    pairs = hits.groupBy("inspected_id", "instance_id").agg(
        expr("count(*) >= min(evidence) AS suffices")
    )
    return pairs.where("suffices").drop("suffices")


def find_candidate_clusters(
    prefixes: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return clustered probes and their candidates, both as (`family`, `id`), or None if no probe qualifies.

    In a large group of near-duplicates, every probe would scan the same long posting lists and be
    compared with the same documents. Such probes are clustered by approximate size and a MinHash of
    their frequent terms, and each cluster (`family`) is looked up once with the union of its prefixes.
    A cluster is kept if comparing it blockwise with its candidates is cheaper than the join it replaces.
    """
    block_size = max_pair_block(prefixes.sparkSession)
    members = prefixes.groupBy("id").agg(
        expr(
            f"min(xxhash64(term, floor(log(4, evidence)))) FILTER (WHERE holders > {block_size}) AS family"
        ),
        expr("sum(holders) AS hits"),
        expr("min(evidence) AS evidence"),
    )
    members = members.where(
        f"family IS NOT NULL AND hits > {block_size} * evidence"
    ).drop("evidence")
    if members.isEmpty():
        return None

    members = materialize(members)
    cluster_prefixes = prefixes.join(members, "id").groupBy(
        col("family").alias("id"), "term", "holders"
    )
    candidates = find_candidates(
        cluster_prefixes.agg(F.min("evidence").alias("evidence")), postings
    )
    candidates = materialize(candidates.toDF("family", "id"))
    selected_clusters = materialize(
        members.groupBy("family")
        .agg(count("*").alias("members"), avg("hits").alias("mean_hits"))
        .join(candidates.groupBy("family").count(), "family")
        .where(f"members > 1 AND count * {_HITS_PER_COMPARISON} <= mean_hits")
    )
    return (
        members.join(selected_clusters, "family", "left_semi").drop("hits"),
        candidates.join(selected_clusters, "family", "left_semi"),
    )


def _compare_candidate_clusters(
    members: DataFrame, candidates: DataFrame, probes: DataFrame, index: DataFrame
) -> DataFrame:
    pairs = compare_blockwise(
        probes.join(members, "id").select(*probes.columns, "family"),
        index.join(candidates, "id").select(*index.columns, "family"),
        Crowds.for_pairing(unite(members, candidates), ["family"]),
    )
    return pairs.withColumns({side: col(side).dropFields("family") for side in SIDES})


def search(
    probes: DataFrame, index: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the pairs within a scope that share at least the probe's `required` tokens.

    If `index` is None, the probes are self-joined, excluding self-pairs.
    """
    prefixes, postings = build_term_index(probes, index, scope)
    documents = probes if index is None else index
    if clusters := find_candidate_clusters(prefixes, postings):
        members, candidates = clusters
        unclustered_candidates = find_candidates(
            prefixes.join(members, "id", "left_anti"), postings
        )
        pairs = score_candidates(unclustered_candidates, probes, documents)
        pairs = unite(
            pairs, _compare_candidate_clusters(members, candidates, probes, documents)
        )
    else:
        pairs = score_candidates(find_candidates(prefixes, postings), probes, documents)

    if index is None:
        pairs = pairs.where(labels_differ("id"))
    for label in scope:
        pairs = pairs.where(~labels_differ(label))
    return pairs.where("shared >= inspected.required")


def fits_broadcast(probes: DataFrame) -> bool:
    """Return whether the probes' total token count is small enough for `broadcast_search`."""
    return (probes.agg(F.sum(size("tokens"))).first()[0] or 0) <= max_broadcast_rows(
        probes.sparkSession
    )


def broadcast_search(
    probes: DataFrame, archive: DataFrame, key: str = "path"
) -> DataFrame:
    """Like `search`, but broadcast a small set of probes against stored signatures with a unique `key`.

    The archive is only scanned, and is filtered as it is read. The amount of data shuffled or
    materialised depends only on the probes and their candidates.
    """
    probe_terms = _explode_terms(probes, (), "id", "required")
    archive_terms = _explode_terms(archive, (), key)
    matched_terms = archive_terms.join(
        broadcast(probe_terms.select("term")), "term", "left_semi"
    )
    frequencies = matched_terms.groupBy("term").agg(count("*").alias("holders"))
    hits = archive_terms.join(
        broadcast(
            _select_prefix_terms(probe_terms.join(broadcast(frequencies), "term"))
        ),
        "term",
    )
    hit_counts = hits.groupBy("id", "evidence", key).count().where("count >= evidence")
    candidates = materialize(hit_counts.select("id", key))

    probe_side = broadcast(
        probes.select("id", signature_metadata(probes).alias("inspected"), "tokens")
    )
    archive_side = archive.select(
        key,
        signature_metadata(archive).alias("instance"),
        col("tokens").alias("offered"),
    )
    joined = archive_side.join(
        broadcast_if_small(candidates, candidates.count()), key
    ).join(probe_side, "id")
    return with_shared_count(joined, "tokens", "offered").where(
        "shared >= inspected.required"
    )


def find_seed_pairs(
    probes: DataFrame,
    index: DataFrame,
    scope: Sequence[str],
    is_eligible: Column,
    max_per_bucket: int = 8,
) -> DataFrame:
    """Find a few likely matches per probe in linear time, to give an exact search a lower bound.

    Each probe is compared with the largest documents in its scope, which contain the most
    boilerplate, and with the largest that share one of its MinHashes, as near-duplicates tend to.
    """

    def min_hash(seed: int) -> Column:
        return array_min(transform("tokens", lambda token: xxhash64(token, lit(seed))))

    def assign_buckets(documents: DataFrame, id_col: str) -> DataFrame:
        buckets = array(lit(0), *map(min_hash, range(_MIN_HASHES)))
        return documents.select(
            *scope,
            col("id").alias(id_col),
            size("tokens").alias("size"),
            explode(buckets).alias("bucket"),
        )

    size_window = Window.partitionBy(*scope, "bucket").orderBy(
        desc("size"), "instance_id"
    )
    largest_docs = assign_buckets(index, "instance_id").withColumn(
        "place", row_number().over(size_window)
    )
    largest_docs = largest_docs.where(col("place") <= max_per_bucket).drop("size")
    candidates = assign_buckets(probes, "inspected_id").join(
        largest_docs, [*scope, "bucket"]
    )
    candidates = candidates.select("inspected_id", "instance_id").distinct()
    return score_candidates(candidates, probes, index).where(is_eligible)
