"""Streaming copy detection. Each job exposes `follow`, which returns a stream writer, and `read`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, lit
from pyspark.sql.streaming import DataStreamWriter

from matchprint.functions.winnowing import STANDARD, Winnowing, fingerprint_count
from matchprint.operators.copies.containment import (
    NEAR_COPY_THRESHOLD,
    containment_join,
)
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.pairs import containment, labels_differ, pair_paths
from matchprint.operators.copies.upkeep import StoredCorpus
from matchprint.sources.scratch import materialize
from matchprint.sources.stored import StoredTable
from matchprint.streaming.batches import create_foreach_batch_writer, is_batch_pending


class StreamingCorpus:
    """Maintain the latest version of each file from an initial corpus and a change stream."""

    def __init__(
        self, files: DataFrame, work_dir: str, scheme: Winnowing = STANDARD
    ) -> None:
        self.work_dir = work_dir
        self.seen = StoredTable(
            files.sparkSession, f"{work_dir}/changes_seen", key=["change_id"]
        )
        self.corpus = StoredCorpus(files.sparkSession, f"{work_dir}/corpus", scheme)
        self.corpus.initialize(files)

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts and deletes files, tolerating out-of-order and duplicate changes."""
        return create_foreach_batch_writer(changes, self.work_dir, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Both writes are idempotent."""
        self.corpus.merge(changes)
        self.seen.upsert(
            changes.select("change_id", "path").distinct(), batch_id=batch_id
        )

    def read(self) -> DataFrame:
        """Return the current files with the number of distinct changes received for each."""
        files = self.corpus.read().select(
            "path",
            "change_id",
            "modified_at",
            fingerprint_count("hashes").alias("n_fingerprints"),
        )
        if not self.seen.exists():
            return files.withColumn("changes_seen", lit(0).cast("long"))
        change_counts = (
            self.seen.read().groupBy("path").agg(count("*").alias("changes_seen"))
        )
        return files.join(change_counts, "path", "left").fillna(0, ["changes_seen"])


class StreamingAlerts:
    """Emit an alert for each near-duplicate pair within a folder once both files have arrived."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        threshold: float = NEAR_COPY_THRESHOLD,
        scheme: Winnowing = STANDARD,
    ) -> None:
        self.work_dir = work_dir
        self.threshold = threshold
        self.scheme = scheme
        self.alerts = StoredTable(spark, f"{work_dir}/alerts")
        self.signatures = StoredTable(spark, f"{work_dir}/signatures")

    def follow(self, files: DataFrame) -> DataStreamWriter:
        """Return a writer that compares each incoming file with others in its folder. Paths must be new."""
        return create_foreach_batch_writer(files, self.work_dir, self.apply)

    def apply(self, files: DataFrame, batch_id: int) -> None:
        """Compare new files with each other and with stored files, skipping pairs of stored files."""
        new_signatures = signatures(
            to_source_documents(files, "modified_at"), self.scheme
        ).drop("id")
        if is_batch_pending(self.alerts, batch_id):
            self.alerts.append(self._alerts_for(new_signatures), batch_id=batch_id)
        if is_batch_pending(self.signatures, batch_id):
            self.signatures.append(new_signatures, batch_id=batch_id)

    def _alerts_for(self, batch: DataFrame) -> DataFrame:
        if self.signatures.exists():
            stored = self.signatures.read().join(
                batch.select("folder").distinct(), "folder"
            )
            stored = materialize(stored.select(*batch.columns))
            pairs = containment_join(
                batch, stored.union(batch), self.threshold, ["folder"]
            ).unionByName(containment_join(stored, batch, self.threshold, ["folder"]))
        else:
            pairs = containment_join(batch, batch, self.threshold, ["folder"])
        return pairs.where(labels_differ("path")).select(
            *pair_paths(),
            "shared",
            containment().alias("containment"),
            greatest("inspected.modified_at", "instance.modified_at").alias("alert_at"),
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()
