"""Jobs that compare files pairwise within each folder."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.copies import approaches, evidence, reports
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.pairs import pair_paths, plagiarism_measure
from matchprint.plans.definitions import (
    FILE_PAIRS,
    FILES,
    IGNORED_SPAN,
    NORMALIZED,
    WHITESPACE,
    folder,
    build_overlap_cte,
    solution,
    build_substrings_query,
    build_winnowing_ctes,
)
from matchprint.sources.file_tree import write_tree
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.tables import read_texts


def export_tree(spark: SparkSession, data_dir: str) -> str:
    """Write the source files to a new directory tree and return its root."""
    root = create_scratch_folder(spark, "sources")
    write_tree(read_texts(spark, data_dir), root)
    return root


def source_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to a directory tree and read it back as one labelled row per file."""
    return reports.load_corpus(spark, export_tree(spark, data_dir))


SOURCE_FOLDER_SCAN_SQL = f"""
SELECT path, {folder("path")} AS folder, {solution("path")} AS solution, content,
       strlen(content) AS n_bytes
FROM source_files
"""


def fingerprint_stage_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus, create a view for each fingerprinting stage and count its rows per file."""
    return reports.count_stage_rows(spark, export_tree(spark, data_dir))


FINGERPRINT_STAGE_VIEWS_SQL = f"""
WITH {FILES},
stages AS (
    SELECT doc, 'characters' AS stage, k_gram[1] AS value FROM file_grams
    UNION ALL SELECT doc, 'grams', k_gram FROM file_grams
    UNION ALL SELECT doc, 'kept_grams', k_gram FROM file_grams WHERE is_kept
    UNION ALL SELECT w.doc, 'window_minima', gram_hash::VARCHAR
        FROM file_windows w JOIN file_grams g ON g.doc = w.doc AND g.position = min_position
    UNION ALL SELECT doc, 'fingerprints', gram_hash::VARCHAR FROM file_prints
    UNION ALL SELECT path, unnest({list(reports.STAGE_VALUES)}), NULL FROM source_files)
SELECT doc AS path, stage, count(value) AS n_rows, count(DISTINCT value) AS n_distinct
FROM stages GROUP BY ALL
"""


def plagiarism_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus and compute each file's containment in every other file in its folder."""
    return reports.build_copy_report(spark, export_tree(spark, data_dir))


PLAGIARISM_REPORT_SQL = f"""
WITH {FILE_PAIRS}
SELECT inspected_path, instance_path, folder, {solution("inspected_path")} AS inspected,
       {solution("instance_path")} AS instance, plagiarism_measure
FROM file_report
"""


def plagiarism_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus and return the top 20 ordered pairs per folder by plagiarism score."""
    return reports.get_top_pairs_in_tree(spark, export_tree(spark, data_dir))


PLAGIARISM_TOP_PAIRS_SQL = f"""
WITH {FILE_PAIRS}
SELECT folder, (row_number() OVER (PARTITION BY folder
           ORDER BY plagiarism_measure DESC NULLS LAST, inspected_path, instance_path))::INT AS place,
       inspected_path, instance_path, plagiarism_measure
FROM file_report QUALIFY place <= 20
"""


def containment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each folder's full, unsorted score matrix with shared counts directly from the table."""
    pairs = reports.compare_within_folders(
        signatures(to_source_documents(read_texts(spark, data_dir)))
    )
    return pairs.select(*pair_paths(), "shared", plagiarism_measure())


CONTAINMENT_MATRIX_SQL = f"WITH {FILE_PAIRS} SELECT * EXCLUDE (folder) FROM file_report"


def closest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top three matches in its folder by containment."""
    return reports.find_nearest_files(read_texts(spark, data_dir))


CLOSEST_SOURCES_SQL = f"""
WITH {FILE_PAIRS}
SELECT inspected_path,
       (row_number() OVER (PARTITION BY inspected_path ORDER BY shared DESC, instance_path))::INT
           AS place,
       instance_path, shared, containment, b.modified_at < a.modified_at AS is_earlier
FROM file_pairs
JOIN source_files a ON a.path = inspected_path
JOIN source_files b ON b.path = instance_path
WHERE in_one_folder QUALIFY place <= 3
"""


def containment_without_starter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partial copies within each folder, excluding the teacher's starter code."""
    starter_files = read_texts(spark, data_dir, "starter_files")
    return reports.find_copies_excluding_starter(
        read_texts(spark, data_dir), starter_files
    )


CONTAINMENT_WITHOUT_STARTER_SQL = f"""
WITH {FILES},
{build_winnowing_ctes("starter", f"SELECT path AS doc, {NORMALIZED} AS text FROM starter_files")},
own_counts AS MATERIALIZED (
    SELECT * FROM file_counts f ANTI JOIN starter_counts s
        ON s.gram_hash = f.gram_hash AND {folder("s.doc")} = {folder("f.doc")}),
{build_overlap_cte("pairs", "own_counts", "own_counts")}
SELECT inspected AS inspected_path, instance AS instance_path, shared, size AS remaining, containment
FROM pairs
WHERE inspected <> instance AND {folder("inspected")} = {folder("instance")} AND containment >= 0.5
"""


def renamed_copy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicates within each folder, including those with renamed identifiers."""
    return reports.find_renamed_copies(read_texts(spark, data_dir))


_MASKED_TEXTS = """
    SELECT doc, regexp_replace(text, '[A-Za-z_][A-Za-z0-9_]*', 'x', 'g') AS text FROM file_texts"""

RENAMED_COPY_PAIRS_SQL = f"""
WITH {FILE_PAIRS}, {build_winnowing_ctes("masked", _MASKED_TEXTS)},
local_counts AS (
    SELECT * REPLACE ({folder("doc")} || '/' || gram_hash AS gram_hash) FROM masked_counts),
{build_overlap_cte("masked", "local_counts", "local_counts")}
SELECT inspected AS inspected_path, instance AS instance_path,
       masked.containment AS masked_containment, coalesce(plain.containment, 0) AS plain_containment
FROM masked LEFT JOIN file_overlaps plain USING (inspected, instance)
WHERE inspected <> instance AND masked.containment >= 0.8
"""


def repeat_copy_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students whose solutions match in at least two assignments."""
    return reports.find_recurring_copy_pairs(read_texts(spark, data_dir))


REPEAT_COPY_PARTNERS_SQL = f"""
WITH {FILE_PAIRS},
named AS (SELECT path, {folder("path")} AS folder, {solution("path")} AS solution FROM source_files)
SELECT least(a.solution, b.solution) AS solution_a, greatest(a.solution, b.solution) AS solution_b,
       count(DISTINCT folder) FILTER (containment >= 0.8) AS matching_folders,
       count(DISTINCT folder) AS common_folders, max(containment) AS max_containment
FROM named a JOIN named b USING (folder)
LEFT JOIN file_pairs ON inspected_path = a.path AND instance_path = b.path
WHERE a.solution <> b.solution GROUP BY 1, 2 HAVING matching_folders >= 2
"""

_MATCHED_CHARACTERS_CTES = f"""{FILE_PAIRS},
long_grams AS MATERIALIZED (
    SELECT * FROM ({build_substrings_query("file_texts", 19)}) WHERE length(string) = 19),
suspect_grams AS MATERIALIZED (
    SELECT inspected_path, instance_path, position, string
    FROM file_pairs JOIN long_grams ON doc = inspected_path
    WHERE in_one_folder AND containment >= 0.8),
matched AS (
    SELECT DISTINCT inspected_path, instance_path, unnest(range(position, position + 19)) AS position
    FROM suspect_grams s SEMI JOIN long_grams g ON g.doc = instance_path AND g.string = s.string)"""


def matched_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each suspect pair, return the passages of one file that also appear in the other."""
    return evidence.find_matched_passages(read_texts(spark, data_dir))


MATCHED_PASSAGES_SQL = f"""
WITH {_MATCHED_CHARACTERS_CTES},
islands AS (
    SELECT *, position - row_number() OVER (
        PARTITION BY inspected_path, instance_path ORDER BY position) AS island
    FROM matched),
stretches AS (
    SELECT inspected_path, instance_path, min(position)::INT AS start_position, count(*)::INT AS n_chars
    FROM islands GROUP BY inspected_path, instance_path, island)
SELECT stretches.*, substr(text, start_position + 1, n_chars) AS passage
FROM stretches JOIN file_texts ON doc = inspected_path
"""


def matched_source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map matched passages back to their lines in the original file for highlighting."""
    return evidence.find_matched_lines(read_texts(spark, data_dir))


MATCHED_SOURCE_LINES_SQL = f"""
WITH {_MATCHED_CHARACTERS_CTES},
pieces AS (
    SELECT path, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
    FROM (SELECT path, regexp_extract_all(content, '{IGNORED_SPAN}|(?s:.)') AS found FROM source_files)),
survivors AS (
    SELECT path, piece_no, piece SIMILAR TO '{WHITESPACE}' AS is_space,
           1 + sum(len(string_split(piece, chr(10))) - 1) OVER (PARTITION BY path ORDER BY piece_no)
               AS line_no
    FROM pieces QUALIFY length(piece) = 1),
normalized AS (
    SELECT * FROM survivors
    QUALIFY NOT (is_space AND lag(is_space, 1, false) OVER (PARTITION BY path ORDER BY piece_no))),
characters AS (
    SELECT path AS inspected_path, line_no::INT AS line_no,
           row_number() OVER (PARTITION BY path ORDER BY piece_no) - 1 AS position,
           (count_if(NOT is_space) OVER (PARTITION BY path, line_no))::INT AS kept_chars
    FROM normalized QUALIFY NOT is_space)
SELECT inspected_path, instance_path, line_no, kept_chars, count(*)::INT AS matched_chars
FROM matched JOIN characters USING (inspected_path, position) GROUP BY ALL
"""


def solution_approach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each assignment's solutions by code structure so they can be graded together."""
    return approaches.cluster_by_approach(read_texts(spark, data_dir))
