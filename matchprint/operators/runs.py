"""Find runs of consecutive equal values in ordered sequences (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from matchprint.operators.sequences import Sequences


def number_runs(
    sequences: Sequences, value_col: str, output_col: str = "run_no"
) -> Sequences:
    """Add `output_col` with the 1-based run number per entity. Each null forms its own run."""
    is_run_start = when(col("previous") == col(value_col), 0).otherwise(1)
    return sequences.lag("previous", value_col).running_sum(output_col, is_run_start)


def summarize_runs(
    sequences: Sequences, value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per run with the entity keys, `run_no`, `value_col` and `agg_exprs`."""
    return number_runs(sequences, value_col).reduce(
        lambda df: df.groupBy(*sequences.keys, "run_no", value_col).agg(*agg_exprs)
    )
