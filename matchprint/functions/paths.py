"""Extract components of a file path."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def solution_name(path: Column | str) -> Column:
    """Return the file name up to the first `.cs`. This is a display label, not a unique key."""
    return substring_index(file_name(path), ".cs", 1)
