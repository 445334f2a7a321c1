"""Copy provenance: exact duplicates, near-duplicate clusters, lineage and multi-source attribution."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    size,
    struct,
    try_divide,
    when,
)

from matchprint.functions.overlaps import count_shared_tokens
from matchprint.functions.shares import min_count_for_ratio
from matchprint.functions.text import normalize_source
from matchprint.functions.winnowing import STANDARD, Winnowing, fingerprint_count
from matchprint.operators.copies.containment import NEAR_COPY_THRESHOLD
from matchprint.operators.copies.corpus import (
    materialize_with_ids,
    signatures,
    to_source_documents,
)
from matchprint.operators.copies.groups import CopyGroups, token_digest
from matchprint.operators.copies.overlap import Scopes
from matchprint.operators.copies.ranking import find_top_matches
from matchprint.operators.graphs import connected_components, find_roots
from matchprint.operators.sequences import Sequences
from matchprint.operators.skew import (
    Crowds,
    join_group_totals,
    force_shuffle_join,
    unite,
    with_group_totals,
)
from matchprint.sources.scratch import materialize, materialize_iteration


def find_exact_duplicates(files: DataFrame) -> DataFrame:
    """Map files with identical normalised text to the earliest in their group. Only digests are shuffled."""
    digests = materialize(
        files.withColumn("text", normalize_source("content")).select(
            "path",
            "modified_at",
            when(col("text") != "", sha2("text", 256)).alias("text_digest"),
            sha2("content", 256).alias("raw_digest"),
        )
    ).dropna(subset="text_digest")
    aggregates = {
        "original": F.min(struct("modified_at", "path", "raw_digest")),
        "group_size": F.count("*"),
    }
    return with_group_totals(
        digests, ["text_digest"], "path", "group_size > 1", **aggregates
    ).selectExpr(
        "path",
        "original.path AS original_path",
        "group_size",
        "raw_digest = original.raw_digest AS is_verbatim",
    )


def originality(files: DataFrame, scheme: Winnowing = STANDARD) -> DataFrame:
    """Compute the fraction of each file's fingerprints whose hash appears in no strictly earlier file."""
    hashes = scheme.hash_counts(normalize_source("content")).alias("hashes")
    hashed = materialize_with_ids(files.select("path", "modified_at", hashes))
    counts = hashed.select("id", "modified_at", inline("hashes"))
    first_seen = counts.groupBy("gram_hash").agg(
        F.min("modified_at").alias("modified_at")
    )
    new_counts = counts.join(
        force_shuffle_join(first_seen), ["gram_hash", "modified_at"]
    )
    new_counts = new_counts.groupBy("id").agg(
        F.sum("occurrences").alias("new_fingerprints")
    )
    return (
        hashed.select("id", "path", fingerprint_count("hashes").alias("n_fingerprints"))
        .join(new_counts, "id", "left")
        .fillna(0, ["new_fingerprints"])
        .withColumn("originality", try_divide("new_fingerprints", "n_fingerprints"))
        .drop("id")
    )


def find_copy_clusters(
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Find connected components of files, with an edge where containment meets `threshold` both ways.

    Graph nodes are groups of identical signatures, so duplicates are counted without enumerating their pairs.
    """
    copy_groups = CopyGroups.of(
        signatures(to_source_documents(files), scheme), first_path=F.min("path")
    )
    is_mutual = col("shared") >= min_count_for_ratio(col("instance.size"), threshold)
    edges = materialize(
        copy_groups.contained_groups(threshold)
        .where(is_mutual)
        .selectExpr(
            "inspected.id AS source", "instance.id AS target", "instance.copies"
        )
    )
    neighbour_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("copies").alias("linked")
    )
    groups = materialize(
        copy_groups.groups.selectExpr("id AS node", "digest", "copies", "first_path")
        .join(neighbour_counts, "node", "left")
        .withColumn("links", col("copies") - 1 + coalesce("linked", lit(0)))
        .where("links > 0")
        .join(connected_components(edges.where("source < target")), "node", "left")
        .withColumn("ring", coalesce("component", "node"))
    )
    clustered = with_group_totals(
        groups,
        ["ring"],
        "node",
        ring_path=F.min("first_path"),
        ring_size=F.sum("copies"),
    )
    return join_group_totals(
        copy_groups.members, materialize(clustered), ["digest"], "copies", "member"
    ).select("member.path", "ring_path", "ring_size", "links")


def build_lineage(
    files: DataFrame,
    threshold: float = NEAR_COPY_THRESHOLD,
    scheme: Winnowing = STANDARD,
) -> DataFrame:
    """Return each file's parent, root and depth. The parent is the earlier near-duplicate with most overlap.

    Ties are broken by earliest timestamp, then smallest path, so a parent is always the first member
    (`founder`) of a group of identical signatures. Each group needs only two parents: one for members
    with the first member's timestamp, and one for later members, which also have it as a candidate.
    """
    fingerprinted = signatures(to_source_documents(files, "modified_at"), scheme)
    copy_groups = CopyGroups.of(
        fingerprinted, founder=F.min(struct("modified_at", "path"))
    )
    cross_group_candidates = copy_groups.contained_groups(threshold).selectExpr(
        "inspected.id",
        "inspected.digest",
        "inspected.founder",
        "struct(-shared AS less_shared, instance.founder, instance.id) AS candidate",
    )
    same_group_candidates = copy_groups.groups.selectExpr(
        "id",
        "digest",
        "founder",
        "struct(-bigint(size(tokens)) AS less_shared, founder, id)",
    )
    is_earlier = col("candidate.founder.modified_at") < col("founder.modified_at")
    groups = materialize(
        cross_group_candidates.union(same_group_candidates)
        .groupBy("id", "digest", "founder")
        .agg(
            F.min(when(is_earlier, col("candidate")))["id"].alias("early_parent"),
            F.min("candidate")["id"].alias("late_parent"),
        )
    )

    first_member_paths = groups.select("id", "founder.path")
    parents = (
        find_roots(groups.selectExpr("id AS node", "early_parent AS parent"))
        .join(first_member_paths.toDF("node", "parent_path"), "node")
        .join(first_member_paths.toDF("root", "root_path"), "root")
    )
    children = copy_groups.members.join(groups, "digest").selectExpr(
        "member.path",
        "if(member.modified_at > founder.modified_at, late_parent, early_parent) AS node",
    )
    return fingerprinted.join(
        children.join(parents, "node"), "path", "left"
    ).selectExpr(
        "path",
        "parent_path",
        "coalesce(root_path, path) AS root_path",
        "coalesce(depth + 1, 0) AS depth",
    )


def _prune_source_candidates(
    fingerprinted: DataFrame, large_scopes: Crowds
) -> DataFrame:
    """In large folders, drop each file that a duplicate precedes in both timestamp and path order."""
    if not large_scopes:
        return fingerprinted
    large_scope_files = large_scopes.crowded(fingerprinted).withColumn(
        "digest", token_digest(large_scopes.keys)
    )
    ordered_copies = Sequences.of(
        large_scope_files, ["digest"], ["modified_at", "path"]
    ).min_before("rival", "path")
    candidates = (
        ordered_copies.rows()
        .where("rival IS NULL OR path < rival")
        .select(*fingerprinted.columns)
    )
    return unite(large_scopes.ordinary(fingerprinted), materialize(candidates))


def compute_greedy_source_cover(
    files: DataFrame, min_coverage_gain: float = 0.1, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Compute a greedy set cover of each file's distinct hashes from earlier files in its folder.

    Each selected source must newly cover at least `min_coverage_gain` of the file, which bounds the iterations.
    Each iteration runs one search across all pending files for the best match to their uncovered hashes.
    """
    hashes = scheme.hash_counts("text")["gram_hash"].cast("array<bigint>")
    fingerprinted = materialize_with_ids(
        to_source_documents(files, "modified_at")
        .withColumn("tokens", hashes)
        .drop("text")
    )
    scopes = Scopes.of(fingerprinted, ["folder"])
    sources = _prune_source_candidates(fingerprinted, scopes.searched)
    source_tokens = sources.selectExpr(
        "id AS source_id", "path AS source_path", "tokens AS offered"
    )
    is_earlier = col("instance.modified_at") < col("inspected.modified_at")

    token_count = size("tokens")
    pending = fingerprinted.withColumns(
        {
            "total": token_count,
            "required": min_count_for_ratio(token_count, min_coverage_gain),
        }
    )
    selections = []
    for iteration in count():
        best_matches = find_top_matches(
            pending, sources, scopes, 1, is_earlier
        ).selectExpr("inspected.id", "instance.id AS source_id", "shared AS new_hashes")
        covered = materialize_iteration(
            pending.join(best_matches.join(source_tokens, "source_id"), "id")
            .withColumn("tokens", array_except("tokens", "offered"))
            .drop("offered"),
            iteration,
        )
        selections.append(
            covered.select(
                "path",
                lit(iteration + 1).alias("pick_no"),
                "source_path",
                "new_hashes",
                ((col("total") - token_count) / col("total")).alias("covered_share"),
            )
        )
        pending = covered.where(token_count >= col("required")).select(*pending.columns)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, selections)


def compute_version_drift(
    files: DataFrame, changes: DataFrame, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Compute the containment of each file version in the previous version. Deletes are ignored."""
    tokens = scheme.tokens(normalize_source("content")).alias("tokens")
    versions = files.unionByName(
        changes.where(~col("is_deleted")), allowMissingColumns=True
    )
    fingerprinted = materialize_with_ids(
        versions.select("path", "modified_at", "change_id", tokens)
    )

    distinct_versions = fingerprinted.groupBy("path", "modified_at", "change_id").agg(
        F.min("id").alias("id")
    )
    history = Sequences.of(distinct_versions, ["path"], ["modified_at", "change_id"])
    version_pairs = history.row_number("version_no").lag("previous_id", "id").rows()
    return (
        version_pairs.join(
            fingerprinted.selectExpr("id AS previous_id", "tokens AS previous"),
            "previous_id",
        )
        .join(fingerprinted.select("id", "tokens"), "id")
        .select(
            "path",
            "version_no",
            "change_id",
            size("tokens").cast("long").alias("n_fingerprints"),
            count_shared_tokens("tokens", "previous").alias("shared"),
        )
        .withColumn("containment", try_divide("shared", "n_fingerprints"))
    )
