"""Register inputs and intermediate results as temporary views for SQL queries."""

from pyspark.sql import DataFrame, SparkSession


def publish(name: str, df: DataFrame) -> DataFrame:
    """Create or replace the temporary view `name` from `df` and return `df`."""
    df.createOrReplaceTempView(name)
    return df


def create_sql_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create the temporary view `name` from a query over existing views and return its DataFrame."""
    return publish(name, spark.sql(query))
