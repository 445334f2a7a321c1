"""The recommended Spark session and the settings that the library reads from a session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.matchprint.maxGroupRows"
MAX_PAIR_BLOCK = "spark.matchprint.maxPairBlock"
MAX_DIRECT_SCOPE = "spark.matchprint.maxDirectScope"
MAX_BROADCAST_ROWS = "spark.matchprint.maxBroadcastRows"
ROWS_PER_TASK = "spark.matchprint.rowsPerTask"

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.unionOutputPartitioning": "false",
    _ARROW_BATCH_BYTES: "16m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_PARTITIONS = 200

# Number of array-packed rows that use as much memory as one row in a hash table.
_PACKED_ROWS_MULTIPLIER = 4


def build_session(
    app_name: str = "matchprint", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which an ordered history is always processed in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_pair_block(spark: SparkSession) -> int:
    """Return the maximum group size for pair generation in one task. Larger groups are tiled."""
    return int(spark.conf.get(MAX_PAIR_BLOCK, "256"))


def max_direct_scope(spark: SparkSession) -> int:
    """Return the per-folder document limit for direct comparison, above which searching is cheaper."""
    return int(spark.conf.get(MAX_DIRECT_SCOPE, "1024"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcast hints, assuming a few numeric columns per row."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage whose partitions must not be coalesced.

    This follows the shuffle partition count, except that Spark's default is too high for local mode.
    """
    sc = spark.sparkContext
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions == _DEFAULT_PARTITIONS and sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(shuffle_partitions, sc.defaultParallelism)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target output rows per task for stages that produce far more rows than they read."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def packed_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of array-packed tokens or edges per task."""
    return rows_per_task(spark) * _PACKED_ROWS_MULTIPLIER


def task_count_for_rows(spark: SparkSession, estimated_rows: int) -> int:
    """Return a stage's task count from its estimated output. Spark would use the much smaller input."""
    return max(task_count(spark), -(-estimated_rows // rows_per_task(spark)))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the recommended Arrow batch byte limit for large rows, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, RECOMMENDED_SETTINGS[_ARROW_BATCH_BYTES])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
