"""Jobs that build and incrementally update stored fingerprint indexes and plagiarism reports."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.copies.upkeep import (
    ResumableReport,
    StoredCorpus,
    StoredIndex,
    StoredReport,
    build_index,
)
from matchprint.plans.definitions import (
    CURRENT,
    FILE_PAIRS,
    FILES,
    NORMALIZED,
    folder,
    build_overlap_cte,
    build_report_ctes,
    build_winnowing_ctes,
)
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.stored import StoredTable
from matchprint.sources.tables import read_table, read_texts


def _build_stored_corpus(
    spark: SparkSession, data_dir: str, work_dir: str
) -> StoredCorpus:
    corpus = StoredCorpus(spark, f"{work_dir}/corpus")
    corpus.initialize(read_texts(spark, data_dir))
    return corpus


def fingerprint_index_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write an inverted index from hash to files, overwriting any existing one, and read it back."""
    index = StoredTable(
        spark, f"{work_dir or create_scratch_folder(spark, 'corpus')}/hash_index"
    )
    build_index(read_texts(spark, data_dir), index)
    return index.read()


FINGERPRINT_INDEX_BUILD_SQL = f"""
WITH {FILES}
SELECT gram_hash, doc AS path, count(*) AS occurrences, min(position) AS first_position,
       (sum(count(*)) OVER (PARTITION BY doc))::BIGINT AS file_fingerprints,
       count(*) OVER (PARTITION BY gram_hash) AS hash_files
FROM file_prints GROUP BY gram_hash, doc
"""


def fingerprint_index_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the index, then apply file inserts, updates and deletes to it."""
    work_dir = work_dir or create_scratch_folder(spark, "corpus")
    corpus = _build_stored_corpus(spark, data_dir, work_dir)
    index = StoredIndex(spark, f"{work_dir}/index")
    index.refresh(corpus)
    corpus.merge(read_table(spark, data_dir, "source_changes"))
    index.refresh(corpus)
    return index.table.read()


FINGERPRINT_INDEX_UPSERT_SQL = f"""
WITH {CURRENT} SELECT gram_hash, doc AS path, occurrences FROM current_counts
"""


def new_submission_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check each incoming file against the stored fingerprints of the whole corpus."""
    corpus = _build_stored_corpus(
        spark, data_dir, work_dir or create_scratch_folder(spark, "corpus")
    )
    return corpus.check(read_texts(spark, data_dir, "source_changes"))


_INCOMING_TEXTS = f"""
    SELECT DISTINCT change_id AS doc, path, {NORMALIZED} AS text
    FROM source_changes WHERE NOT is_deleted"""

NEW_SUBMISSION_CHECK_SQL = f"""
WITH {FILES}, {build_winnowing_ctes("incoming", _INCOMING_TEXTS)}, {build_overlap_cte("pairs", "incoming_counts", "file_counts")}
SELECT inspected AS change_id, instance AS instance_path, path, shared, containment
FROM pairs JOIN incoming_texts ON doc = inspected WHERE path <> instance AND containment >= 0.8
"""


def plagiarism_report_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the plagiarism report, refresh it after resubmissions and return the changed scores."""
    work_dir = work_dir or create_scratch_folder(spark, "corpus")
    corpus = _build_stored_corpus(spark, data_dir, work_dir)
    report = StoredReport(spark, f"{work_dir}/report")
    report.initialize(corpus)
    corpus.merge(read_table(spark, data_dir, "source_changes"))
    return report.refresh(corpus)


PLAGIARISM_REPORT_REFRESH_SQL = f"""
WITH {FILE_PAIRS}, {CURRENT}, {build_report_ctes("current")}
SELECT inspected_path, instance_path,
       CASE WHEN earlier.folder IS NULL THEN 'added' WHEN later.folder IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       earlier.plagiarism_measure AS old_measure, later.plagiarism_measure AS new_measure
FROM file_report earlier FULL JOIN current_report later USING (inspected_path, instance_path)
WHERE status <> 'changed' OR old_measure IS DISTINCT FROM new_measure
"""


def plagiarism_report_resume(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write part of the plagiarism report, resume it in a second run and return a per-folder summary."""
    report_path = (
        f"{work_dir or create_scratch_folder(spark, 'corpus')}/resumable_report"
    )
    files = read_texts(spark, data_dir)
    ResumableReport(spark, report_path).write(files, stop_after=1)
    resumed_report = ResumableReport(spark, report_path)
    resumed_report.write(files)
    return resumed_report.summary()


PLAGIARISM_REPORT_RESUME_SQL = f"""
WITH {FILE_PAIRS},
folders AS (SELECT {folder("path")} AS folder, count(*) AS files FROM source_files GROUP BY 1)
SELECT folder, files, count(inspected_path) AS pairs,
       count(inspected_path) - count(plagiarism_measure) AS unscored_pairs,
       count(*) FILTER (plagiarism_measure >= 0.8) AS suspect_pairs,
       avg(plagiarism_measure) AS mean_measure
FROM folders LEFT JOIN file_report USING (folder) GROUP BY folder, files
"""
