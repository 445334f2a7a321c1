"""Column expressions and helpers for *pairs*, the rows that comparisons return.

A pair has the structs `inspected` and `instance`, each holding a document's labels and its `size`
in fingerprints, plus `shared`, the number of fingerprints the two documents have in common.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct, try_divide

from matchprint.functions.shares import min_count_for_ratio, rounded_ratio
from matchprint.session import task_count
from matchprint.sources.scratch import materialize

SIDES = ("inspected", "instance")
PAIR_PATHS = ["inspected_path", "instance_path"]


def pair_paths() -> list[Column]:
    """Return a pair's `inspected_path` and `instance_path` columns."""
    return [col(f"{side}.path").alias(f"{side}_path") for side in SIDES]


def labels_differ(label: str) -> Column:
    """Return whether a pair's two documents have different values for `label`."""
    return col(f"inspected.{label}") != col(f"instance.{label}")


def containment() -> Column:
    """Return the fraction of the inspected document's fingerprints that are shared."""
    return try_divide("shared", "inspected.size")


def plagiarism_measure() -> Column:
    """Return containment rounded to two decimal places, or null if the inspected document is empty."""
    return rounded_ratio(col("shared"), col("inspected.size")).alias(
        "plagiarism_measure"
    )


def meets_threshold(threshold: float) -> Column:
    """Return whether a pair has non-zero overlap and a containment of at least `threshold`."""
    return col("shared") >= min_count_for_ratio(col("inspected.size"), threshold)


def add_reverse_pairs(pairs: DataFrame) -> DataFrame:
    """Return every pair in both directions."""
    reverse = struct(
        col("instance").alias("inspected"), col("inspected").alias("instance")
    )
    return pairs.select(inline(array(struct(*SIDES), reverse)), "shared")


def with_pair_columns(
    path_pairs: DataFrame, files: DataFrame, **columns: Column
) -> DataFrame:
    """Join each of `columns` onto `path_pairs` as `inspected_<name>` and `instance_<name>`.

    The columns are computed once per file, and only for files referenced by a pair. Rows with a
    path that is not in `files` are dropped.
    """
    distinct_paths = path_pairs.select(
        explode(array(*PAIR_PATHS)).alias("path")
    ).distinct()
    computed = materialize(
        files.join(distinct_paths, "path").withColumns(columns).select("path", *columns)
    )
    joined = path_pairs.repartition(task_count(files.sparkSession), *PAIR_PATHS)
    for side in SIDES:
        joined = joined.join(
            computed.toDF(*(f"{side}_{name}" for name in computed.columns)),
            f"{side}_path",
        )
    return joined
