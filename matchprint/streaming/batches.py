"""Exactly-once writes to stored tables from micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from matchprint.sources.stored import StoredTable


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to `table`, based on its `batch_id` property.

    Spark replays the last batch after a crash. Jobs write derived tables before the state they are
    derived from, so the remaining writes see the same inputs on replay.
    """
    return table.properties.get("batch_id", -1) < batch_id


def create_foreach_batch_writer(
    stream_df: DataFrame, work_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a writer that calls `process_batch` per micro-batch. The caller sets a trigger and starts it."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{work_dir}/progress"
    )
