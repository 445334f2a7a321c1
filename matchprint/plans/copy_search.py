"""Jobs that detect exact and near-duplicate files across all folders of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchprint.functions.text import collapse_whitespace
from matchprint.functions.winnowing import STANDARD, Winnowing
from matchprint.operators.copies import lineage, reports
from matchprint.operators.copies.containment import (
    NEAR_COPY_THRESHOLD,
    containment_self_join,
    find_sampled_pairs,
)
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.groups import CopyGroups
from matchprint.operators.copies.pairs import (
    containment,
    pair_paths,
    plagiarism_measure,
)
from matchprint.plans.definitions import (
    FILE_PAIRS,
    FILES,
    NORMALIZED,
    collapsed,
    build_overlap_cte,
    percent,
    build_winnowing_ctes,
)
from matchprint.sources.tables import read_texts


def _load_file_signatures(
    spark: SparkSession, data_dir: str, scheme: Winnowing = STANDARD
) -> DataFrame:
    return signatures(
        to_source_documents(read_texts(spark, data_dir)).drop("folder"), scheme
    )


def containment_pairs(
    spark: SparkSession, data_dir: str, scheme: Winnowing = STANDARD
) -> DataFrame:
    """Return ordered file pairs where the second contains at least 80% of the first's fingerprints."""
    return containment_self_join(_load_file_signatures(spark, data_dir, scheme)).select(
        *pair_paths(),
        "shared",
        col("inspected.size").alias("inspected_fingerprints"),
        plagiarism_measure(),
    )


CONTAINMENT_PAIRS_SQL = f"""
WITH {FILE_PAIRS}
SELECT inspected_path, instance_path, shared, size AS inspected_fingerprints,
       {percent("shared", "size")} / 100 AS plagiarism_measure
FROM file_pairs WHERE containment >= 0.8
"""


def wide_hash_containment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates using 64-bit hashes, for corpora large enough that 32-bit hashes collide."""
    return containment_pairs(spark, data_dir, Winnowing(hash_bits=64))


def copy_group_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files with identical fingerprints and return the near-duplicate pairs of groups.

    Each group is identified by its minimum path. Unlike file-level pairs, the output does not
    grow quadratically with the number of identical copies.
    """
    copy_groups = CopyGroups.of(
        _load_file_signatures(spark, data_dir), path=F.min("path")
    )
    return copy_groups.contained_groups(NEAR_COPY_THRESHOLD).select(
        *pair_paths(),
        col("inspected.copies").alias("inspected_files"),
        col("instance.copies").alias("instance_files"),
        containment().alias("containment"),
    )


COPY_GROUP_PAIRS_SQL = f"""
WITH {FILE_PAIRS},
copy_groups AS (
    SELECT min(doc) AS path, count(*) AS files
    FROM (SELECT doc, list(gram_hash ORDER BY gram_hash) AS hashes FROM file_prints GROUP BY doc)
    GROUP BY hashes)
SELECT inspected_path, instance_path, a.files AS inspected_files, b.files AS instance_files, containment
FROM file_pairs
JOIN copy_groups a ON a.path = inspected_path
JOIN copy_groups b ON b.path = instance_path
WHERE containment >= 0.8
"""


def approx_containment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for partial copies (containment >= 0.5) by sampling, which may miss a few pairs."""
    pairs = find_sampled_pairs(_load_file_signatures(spark, data_dir))
    return pairs.select(*pair_paths(), containment().alias("estimate"))


def prose_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate prose documents, such as essays, without stripping comment syntax."""
    documents = read_texts(spark, data_dir, "documents")
    doc_signatures = signatures(
        documents.select("doc_id", collapse_whitespace("text").alias("text"))
    )
    return containment_self_join(doc_signatures, key="doc_id").select(
        col("inspected.doc_id").alias("inspected_id"),
        col("instance.doc_id").alias("instance_id"),
        "shared",
        plagiarism_measure(),
    )


PROSE_CONTAINMENT_SQL = f"""
WITH {build_winnowing_ctes("prose", f"SELECT doc_id AS doc, {collapsed('text')} AS text FROM documents")},
{build_overlap_cte("pairs", "prose_counts", "prose_counts")}
SELECT inspected AS inspected_id, instance AS instance_id, shared,
       {percent("shared", "size")} / 100 AS plagiarism_measure
FROM pairs WHERE inspected <> instance AND containment >= 0.8
"""


def containment_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial copies, ignoring fingerprints that occur in more than ten files."""
    return reports.find_copies_excluding_boilerplate(read_texts(spark, data_dir))


CONTAINMENT_WITHOUT_BOILERPLATE_SQL = f"""
WITH {FILES},
rare_counts AS (SELECT * FROM file_counts QUALIFY count(*) OVER (PARTITION BY gram_hash) <= 10),
{build_overlap_cte("pairs", "rare_counts", "rare_counts")}
SELECT inspected AS inspected_path, instance AS instance_path, shared, size AS remaining, containment
FROM pairs WHERE inspected <> instance AND containment >= 0.5
"""


def known_snippet_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that contain each published snippet."""
    snippets = read_texts(spark, data_dir, "known_snippets")
    return reports.find_snippet_matches(snippets, read_texts(spark, data_dir))


KNOWN_SNIPPET_HITS_SQL = f"""
WITH {FILES},
{build_winnowing_ctes("snippet", f"SELECT snippet_id AS doc, {NORMALIZED} AS text FROM known_snippets")},
{build_overlap_cte("pairs", "snippet_counts", "file_counts")}
SELECT inspected AS snippet_id, instance AS path, shared, containment, shared / f.size AS file_share
FROM pairs JOIN file_sizes f ON f.doc = instance WHERE containment >= 0.8
"""


def identical_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are identical after normalisation and map each to its group's earliest submission."""
    return lineage.find_exact_duplicates(read_texts(spark, data_dir))


IDENTICAL_SOLUTIONS_SQL = f"""
SELECT path, first(path) OVER arrivals AS original_path,
       count(*) OVER (PARTITION BY text) AS group_size,
       content = first(content) OVER arrivals AS is_verbatim
FROM (SELECT *, {NORMALIZED} AS text FROM source_files) WHERE text <> ''
WINDOW arrivals AS (PARTITION BY text ORDER BY modified_at, path)
QUALIFY group_size > 1
"""


def file_originality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each file's fingerprints that appear in no earlier submission."""
    return lineage.originality(read_texts(spark, data_dir))


FILE_ORIGINALITY_SQL = f"""
WITH {FILES},
dated AS (
    SELECT path, modified_at = min(modified_at) OVER (PARTITION BY gram_hash) AS is_new
    FROM file_prints JOIN source_files ON path = doc)
SELECT path, count(is_new) AS n_fingerprints, count(*) FILTER (is_new) AS new_fingerprints,
       new_fingerprints / nullif(n_fingerprints, 0) AS originality
FROM source_files LEFT JOIN dated USING (path) GROUP BY path
"""


def copy_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster files into connected components of mutual near-duplicates."""
    return lineage.find_copy_clusters(read_texts(spark, data_dir))


COPY_RINGS_SQL = f"""
WITH RECURSIVE {FILE_PAIRS},
mutual AS MATERIALIZED (
    SELECT inspected_path AS source, instance_path AS target
    FROM file_pairs JOIN file_sizes other ON other.doc = instance_path
    WHERE containment >= 0.8 AND shared / other.size >= 0.8),
reached AS (
    SELECT source AS path, source FROM mutual
    UNION
    SELECT path, target FROM reached JOIN mutual USING (source))
SELECT path, min(source) AS ring_path, count(DISTINCT source) AS ring_size, links
FROM reached JOIN (SELECT source AS path, count(*) AS links FROM mutual GROUP BY ALL) USING (path)
GROUP BY ALL
"""


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each file's copy lineage back to its likely original."""
    return lineage.build_lineage(read_texts(spark, data_dir))


COPY_LINEAGE_SQL = f"""
WITH RECURSIVE {FILE_PAIRS},
parents AS MATERIALIZED (
    SELECT a.path, first(b.path ORDER BY shared DESC, b.modified_at, b.path) AS parent_path
    FROM file_pairs
    JOIN source_files a ON a.path = inspected_path
    JOIN source_files b ON b.path = instance_path
    WHERE containment >= 0.8 AND b.modified_at < a.modified_at GROUP BY a.path),
descent AS (
    SELECT path, NULL::VARCHAR AS parent_path, path AS root_path, 0 AS depth
    FROM source_files ANTI JOIN parents USING (path)
    UNION ALL
    SELECT p.path, p.parent_path, root_path, depth + 1
    FROM parents p JOIN descent d ON d.path = p.parent_path)
SELECT * FROM descent
"""


def patchwork_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, greedily select a few earlier files in its folder that together cover most of it."""
    return lineage.compute_greedy_source_cover(read_texts(spark, data_dir))


def resubmission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resubmission's containment in its previous version, to detect replacements."""
    changes = read_texts(spark, data_dir, "source_changes")
    return lineage.compute_version_drift(read_texts(spark, data_dir), changes)


RESUBMISSION_DRIFT_SQL = f"""
WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY path, modified_at, change_id NULLS FIRST) AS doc,
           row_number() OVER (PARTITION BY path ORDER BY modified_at, change_id NULLS FIRST)
               AS version_no
    FROM (
        FROM source_files
        UNION ALL BY NAME SELECT DISTINCT * FROM source_changes WHERE NOT is_deleted)),
{build_winnowing_ctes("version", f"SELECT doc, {NORMALIZED} AS text FROM versions")},
kept AS (
    SELECT a.doc, sum(least(a.occurrences, b.occurrences))::BIGINT AS kept
    FROM version_counts a JOIN version_counts b ON b.doc = a.doc - 1 AND b.gram_hash = a.gram_hash
    GROUP BY ALL)
SELECT path, version_no, change_id, size AS n_fingerprints, coalesce(kept, 0) AS shared,
       shared / nullif(size, 0) AS containment
FROM versions JOIN version_sizes USING (doc) LEFT JOIN kept USING (doc) WHERE version_no > 1
"""
