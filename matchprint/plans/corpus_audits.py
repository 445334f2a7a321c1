"""Jobs that audit how well solution names and fingerprints distinguish the files in a corpus."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.copies import statistics
from matchprint.plans.definitions import (
    FILES,
    NORMALIZED,
    folder,
    solution,
    build_winnowing_ctes,
)
from matchprint.sources.tables import read_table, read_texts

SWEEP_SIZES = (5, 10, 20)


def solution_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the same folder that share a solution name, making them ambiguous in reports."""
    return statistics.find_name_collisions(read_table(spark, data_dir, "source_files"))


SOLUTION_NAME_COLLISIONS_SQL = f"""
SELECT {folder("path")} AS folder, {solution("path")} AS solution, count(*) AS files,
       list(path ORDER BY path) AS paths, count(DISTINCT content) AS distinct_contents
FROM source_files GROUP BY 1, 2 HAVING count(*) > 1
"""


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprint hashes shared by distinct k-grams, which cause false matches."""
    return statistics.find_hash_collisions(read_texts(spark, data_dir))


HASH_COLLISION_AUDIT_SQL = f"""
WITH {FILES}
SELECT gram_hash, list_sort(list(DISTINCT k_gram)) AS grams, count(DISTINCT doc) AS files,
       count(*) AS occurrences
FROM file_prints GROUP BY gram_hash HAVING count(DISTINCT k_gram) > 1
"""


def boilerplate_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by more than ten files, which indicate boilerplate rather than copying."""
    return statistics.find_frequent_hashes(read_texts(spark, data_dir))


BOILERPLATE_FINGERPRINTS_SQL = f"""
WITH {FILES}
SELECT gram_hash, count(DISTINCT doc) AS files, count(DISTINCT {folder("doc")}) AS folders,
       count(*) AS occurrences, min(k_gram) AS example_gram
FROM file_prints GROUP BY gram_hash HAVING files > 10
"""


def winnowing_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare index size and selectivity for k-gram lengths and window sizes of 5, 10 and 20."""
    return statistics.compare_schemes(
        read_texts(spark, data_dir), SWEEP_SIZES, SWEEP_SIZES
    )


WINNOWING_PARAMETER_SWEEP_SQL = "UNION ALL".join(f"""(
WITH {build_winnowing_ctes("file", f"SELECT path AS doc, {NORMALIZED} AS text FROM source_files", k, w)}
SELECT {k} AS k, {w} AS w, (SELECT count(*) FROM file_grams WHERE is_kept) AS n_grams,
       coalesce(sum(prints), 0)::BIGINT AS n_fingerprints,
       sum(prints) / (SELECT count(*) FROM file_grams WHERE is_kept) AS density,
       count(*) AS distinct_hashes, count(*) FILTER (files > 1) AS shared_hashes
FROM (SELECT sum(occurrences) AS prints, count(*) AS files FROM file_counts GROUP BY gram_hash))
""" for k, w in product(SWEEP_SIZES, repeat=2))


def approx_distinct_kgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct k-grams per folder and across the corpus."""
    return statistics.estimate_distinct_grams(read_texts(spark, data_dir))


def approx_common_kgrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find k-grams with a frequency of at least 1 in 10,000, as candidates for an ignore list."""
    return statistics.find_frequent_grams(read_texts(spark, data_dir))
