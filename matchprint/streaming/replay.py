"""Backfill a streaming job by replaying table rows into its input directories."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from matchprint.sources.folders import Folder

DEFAULT_NUM_BATCHES = 3


class ReplaySource:
    """A file stream source that replays a table as unordered, hash-partitioned Parquet batches."""

    def __init__(self, df: DataFrame, path: str, num_batches: int) -> None:
        spark = df.sparkSession
        self._waiting = Folder(spark, f"{path}/waiting")
        self._inbox = Folder(spark, f"{path}/inbox")
        if not Folder(spark, path).has("inbox"):
            batch_index = pmod(xxhash64(*df.columns), lit(num_batches))
            df.withColumn("delivery", batch_index).write.partitionBy(
                "delivery"
            ).parquet(self._waiting.path)
            # An empty file triggers a first batch, so the job creates its tables even with no input rows.
            df.where("false").write.parquet(self._inbox.path)
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        self.stream = reader.parquet(self._inbox.path)

    def deliver(self, batch_index: int) -> None:
        """Move a staged batch into the input directory, unless it is empty or was already moved."""
        partition_dir = f"delivery={batch_index}"
        if self._waiting.has(partition_dir):
            self._waiting.move(partition_dir, self._inbox, f"delivery-{batch_index}")


def replay(
    work_dir: str,
    job: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run `job`, which takes one stream per table, over all rows of the tables.

    The job starts once per batch and stops after processing the available data, like a scheduled
    run, so every batch after the first restarts it from its checkpoint. Calling this again with the
    same `work_dir` replays only the remaining batches.
    """
    sources = [
        ReplaySource(df, f"{work_dir}/feed_{i}", num_batches)
        for i, df in enumerate(tables)
    ]
    writer = job(*(source.stream for source in sources)).trigger(availableNow=True)
    for batch_index in range(num_batches):
        for source in sources:
            source.deliver(batch_index)
        writer.start().awaitTermination()
