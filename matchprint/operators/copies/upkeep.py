"""Incremental maintenance of a stored corpus and its derived indexes and reports.

Each derived table records the corpus version it reflects, and a refresh processes the files written
since that version. Refreshes are idempotent: a rerun, even after a crash, applies each change once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from matchprint.functions.paths import parent_folder
from matchprint.functions.shares import min_count_for_ratio
from matchprint.functions.text import normalize_source
from matchprint.functions.winnowing import STANDARD, Winnowing, hash_counts_to_tokens
from matchprint.operators.changes import get_effective_changes
from matchprint.operators.copies.containment import (
    NEAR_COPY_THRESHOLD,
    containment_join,
)
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.overlap import compare_blockwise
from matchprint.operators.copies.pairs import (
    PAIR_PATHS,
    containment,
    labels_differ,
    add_reverse_pairs,
)
from matchprint.operators.copies.reports import (
    copy_report,
    compare_within_folders,
    to_report_rows,
)
from matchprint.operators.copies.search import fits_broadcast, broadcast_search
from matchprint.operators.copies.statistics import build_index_rows
from matchprint.operators.skew import Crowds
from matchprint.session import task_count
from matchprint.sources.scratch import materialize
from matchprint.sources.stored import StoredTable


def build_index(
    files: DataFrame, table: StoredTable, scheme: Winnowing = STANDARD
) -> None:
    """Overwrite `table` with the index of `files`, sorted by hash so that lookups skip row groups."""
    index_rows = build_index_rows(files, scheme).hint("rebalance", "gram_hash")
    table.replace(index_rows.sortWithinPartitions("gram_hash"), scheme=scheme.settings)


def _build_signatures(versions: DataFrame, *extra_cols: str) -> DataFrame:
    tokens = hash_counts_to_tokens(col("hashes")).alias("tokens")
    return materialize(
        versions.select(
            "path", parent_folder("path").alias("folder"), *extra_cols, tokens
        )
    )


class StoredCorpus:
    """A table of the latest version of each file, with its content and hash counts (`hashes`)."""

    def __init__(
        self, spark: SparkSession, path: str, scheme: Winnowing = STANDARD
    ) -> None:
        self.table = StoredTable(spark, path, key=["path"])
        self.scheme = scheme
        stored_settings = self.table.properties.get("scheme", scheme.settings)
        if stored_settings != scheme.settings:
            raise ValueError(f"{path} was fingerprinted with {stored_settings}")

    def initialize(self, files: DataFrame) -> None:
        """Fingerprint and store the initial files, unless the table exists."""
        if not self.table.exists():
            versions = files.selectExpr(
                "*", "CAST(NULL AS BIGINT) AS change_id", "false AS is_deleted"
            )
            self.table.replace(
                self._fingerprinted(versions), scheme=self.scheme.settings
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes, fingerprinting only the latest per path by `modified_at`, then `change_id`."""
        effective_changes = get_effective_changes(
            changes, self.table.read(), ["path"], ["modified_at", "change_id"]
        )
        repartitioned = effective_changes.repartition(
            task_count(changes.sparkSession), "change_id"
        )
        self.table.upsert(self._fingerprinted(repartitioned))

    def read(self) -> DataFrame:
        """Return the current files, excluding soft-deleted ones."""
        return self.table.read().where(~col("is_deleted")).drop("is_deleted")

    def check(
        self, changes: DataFrame, threshold: float = NEAR_COPY_THRESHOLD
    ) -> DataFrame:
        """For each incoming version, find stored files at other paths that meet the containment threshold."""
        incoming = to_source_documents(changes.where(~col("is_deleted")), "change_id")
        probes = signatures(incoming.dropDuplicates(["change_id"]), self.scheme)
        if fits_broadcast(probes):
            stored_signatures = self.read().select(
                "path", hash_counts_to_tokens(col("hashes")).alias("tokens")
            )
            min_overlap = min_count_for_ratio(size("tokens"), threshold)
            pairs = broadcast_search(
                probes.withColumn("required", min_overlap), stored_signatures
            )
        else:
            pairs = containment_join(probes, _build_signatures(self.read()), threshold)
        return pairs.where(labels_differ("path")).select(
            "inspected.change_id",
            col("instance.path").alias("instance_path"),
            "inspected.path",
            "shared",
            containment().alias("containment"),
        )

    def _fingerprinted(self, versions: DataFrame) -> DataFrame:
        hashes = self.scheme.hash_counts(normalize_source("content")).alias("hashes")
        return versions.select(
            "path", "modified_at", "change_id", "is_deleted", "content", hashes
        )


class StoredIndex:
    """An inverted index of (`gram_hash`, `path`, `occurrences`) for a stored corpus's current files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, key=["path"])

    def refresh(self, corpus: StoredCorpus) -> None:
        """Replace the index entries of files changed or deleted since the last refresh."""
        indexed_version = self.table.properties.get("corpus_version", 0)
        current_version = corpus.table.version
        if indexed_version < current_version:
            changed_files = corpus.table.written_since(indexed_version)
            entries = changed_files.where(~col("is_deleted")).select(
                "path", inline("hashes")
            )
            self.table.upsert(
                entries.select("gram_hash", "path", "occurrences"),
                clear=changed_files,
                corpus_version=current_version,
                scheme=corpus.scheme.settings,
            )


class StoredReport:
    """An incrementally maintained copy report for a stored corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, key=PAIR_PATHS)

    def initialize(self, corpus: StoredCorpus) -> None:
        """Compute and store the full report, unless the table exists."""
        if not self.table.exists():
            report_rows = to_report_rows(
                compare_within_folders(_build_signatures(corpus.read()))
            )
            self.table.replace(report_rows, corpus_version=corpus.table.version)

    def refresh(self, corpus: StoredCorpus) -> DataFrame:
        """Rescore pairs involving a changed file; write and return only the differences."""
        scored_version = self.table.properties["corpus_version"]
        current_version = corpus.table.version
        changed_files = corpus.table.written_since(scored_version).select(
            "path", parent_folder("path").alias("folder")
        )
        changed_files = materialize(changed_files.withColumn("is_changed", lit(True)))

        affected_files = corpus.read().withColumn("folder", parent_folder("path"))
        affected_files = affected_files.join(
            changed_files.select("folder").distinct(), "folder"
        )
        file_signatures = _build_signatures(
            affected_files.join(changed_files, ["path", "folder"], "left"), "is_changed"
        )
        is_canonical_pair = F.expr(
            "instance.is_changed IS NULL OR inspected.path < instance.path"
        )
        hot_keys = Crowds.for_pairing(file_signatures, ["folder"])
        rescored = compare_blockwise(
            file_signatures.where("is_changed"), file_signatures, hot_keys
        )
        new_rows = to_report_rows(add_reverse_pairs(rescored.where(is_canonical_pair)))

        old_rows = self.table.read().select(
            *PAIR_PATHS, col("plagiarism_measure").alias("old_measure")
        )
        for path_col in PAIR_PATHS:
            old_rows = old_rows.join(
                changed_files.selectExpr(
                    f"path AS {path_col}", f"true AS {path_col}_changed"
                ),
                path_col,
                "left",
            )
        was_stored = coalesce(*(f"{path_col}_changed" for path_col in PAIR_PATHS))

        status = (
            when(was_stored.isNull(), "added")
            .when(col("folder").isNull(), "removed")
            .when(~col("old_measure").eqNullSafe(col("plagiarism_measure")), "changed")
        )
        compared = (
            old_rows.where(was_stored)
            .join(new_rows, PAIR_PATHS, "full")
            .withColumn("status", status)
        )
        diff = materialize(compared.dropna(subset="status"))
        self.table.upsert(
            diff.where("status != 'removed'").select(*new_rows.columns),
            clear=diff.where("status = 'removed'"),
            corpus_version=current_version,
        )
        return diff.selectExpr(
            *PAIR_PATHS, "status", "old_measure", "plagiarism_measure AS new_measure"
        )


class ResumableReport:
    """A copy report written in batches of whole folders.

    A folder is finished once it is listed in a checkpoint table, which is written after its rows.
    If a run stops between the two writes, the folder is rescored and its rows are overwritten.
    """

    def __init__(self, spark: SparkSession, path: str, instalments: int = 2) -> None:
        self.rows = StoredTable(spark, f"{path}/rows", key=["folder"])
        self.finished = StoredTable(spark, f"{path}/finished_folders")
        self.instalments = instalments

    def write(
        self,
        files: DataFrame,
        stop_after: int | None = None,
        scheme: Winnowing = STANDARD,
    ) -> None:
        """Score the pending folders, processing at most `stop_after` batches if it is set."""
        pending = files.groupBy(parent_folder("path").alias("folder")).agg(
            count("*").alias("files")
        )
        if self.finished.exists():
            pending = pending.join(self.finished.read(), "folder", "left_anti")
        pending = materialize(pending)
        batch_expr = pmod(xxhash64("folder"), lit(self.instalments))
        pending_batches = sorted(
            batch_id for (batch_id,) in pending.select(batch_expr).distinct().collect()
        )
        if not pending_batches and not self.finished.exists():
            pending_batches = [0]
        for batch_id in pending_batches[:stop_after]:
            folders = pending.where(batch_expr == batch_id)
            batch_files = files.join(
                folders.select("folder"), parent_folder("path") == col("folder")
            )
            self.rows.upsert(copy_report(batch_files, scheme), clear=folders)
            self.finished.append(folders)

    def read(self) -> DataFrame:
        """Return the report rows for finished folders."""
        return self.rows.read().join(self.finished.read(), "folder", "left_semi")

    def summary(self, suspect_threshold: float = NEAR_COPY_THRESHOLD) -> DataFrame:
        """Return file counts, pair counts and the mean plagiarism measure per finished folder."""
        measure = col("plagiarism_measure")
        count_exprs = {
            "pairs": count("*"),
            "unscored_pairs": count_if(measure.isNull()),
            "suspect_pairs": count_if(measure >= suspect_threshold),
        }
        folder_stats = (
            self.rows.read()
            .groupBy("folder")
            .agg(
                *(expr.alias(name) for name, expr in count_exprs.items()),
                avg(measure).alias("mean_measure"),
            )
        )
        return (
            self.finished.read()
            .join(folder_stats, "folder", "left")
            .fillna(0, list(count_exprs))
        )
