"""Read input tables from a data folder, where table `name` is stored at `name.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches.league import League
from matchprint.session import task_count


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_league(spark: SparkSession, data_dir: str) -> League:
    """Read the players, matches and results tables into a `League`."""
    return League(
        players=read_table(spark, data_dir, "players"),
        matches=read_table(spark, data_dir, "game_matches"),
        results=read_table(spark, data_dir, "player_results"),
    )


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "source_files"
) -> DataFrame:
    """Read a table of full texts, partitioned to use all cores.

    Texts cost far more to process than to read. A table with fewer files than cores is therefore
    repartitioned by its first column, the id; a larger one keeps its input partitioning.
    """
    texts_df = read_table(spark, data_dir, name)
    if len(texts_df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return texts_df
    return texts_df.repartition(task_count(spark), texts_df.columns[0])
