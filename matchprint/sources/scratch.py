"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Whatever a job needs more than once is kept there, not on executors, so that losing an executor
never loses a result that cannot be recomputed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchprint.sources.folders import Folder

_MAX_CONSECUTIVE_CHECKPOINTS = 4


def _checkpoint_folder(spark: SparkSession) -> str:
    """The application's folder below `spark.checkpoint.dir`, or else below the warehouse."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not current_dir or not current_dir.startswith(
            f"{Folder(spark, configured_dir).uri()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        fallback_dir = Folder(
            spark,
            f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch-{uuid.uuid4().hex}",
        )
        if fallback_dir.uri().startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        fallback_dir.make_temporary()
        sc.setCheckpointDir(fallback_dir.path)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    folder = Folder(spark, f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_temporary()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint and truncate its lineage."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise `df` as Parquet: slower to write than a checkpoint, but with pruning and size statistics."""
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_bucketed_table(
    df: DataFrame, num_buckets: int, key: str
) -> DataFrame:
    """Materialise `df` as a bucketed Parquet table, so grouping by `key` needs no shuffle."""
    spark = df.sparkSession
    table_name = f"matchprint_buckets_{uuid.uuid4().hex}"
    path = f"{create_scratch_folder(spark, 'buckets')}/rows"
    df.write.bucketBy(num_buckets, key).saveAsTable(table_name, "parquet", path=path)
    try:
        return spark.table(table_name).select(*df.columns)
    finally:
        # The table is external, so only the catalog entry is dropped. The resolved DataFrame
        # keeps its files and bucketing.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_iteration(df: DataFrame, iteration: int) -> DataFrame:
    """Materialise the state of an iterative self-join.

    A checkpoint inherits the size estimate of its plan. Self-joins square that estimate until
    planning stalls on the arithmetic, so the state is periodically written as a table to reset it.
    """
    if iteration % (_MAX_CONSECUTIVE_CHECKPOINTS + 1) == _MAX_CONSECUTIVE_CHECKPOINTS:
        return materialize_as_table(df)
    return materialize(df)
