"""Strict parsing of CSV fields.

Spark's casts trim whitespace and accept many formats. Uploads must use a single format per type, so
that a malformed field is rejected instead of being parsed as a different value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type, in the order that schema inference tries them.
TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": "(?i:true|false)",
    "timestamp": rf"{_DATE_PATTERN}T{_TIME_PATTERN}:[0-5][0-9]\.[0-9]{{3}}(Z|[+-]{_TIME_PATTERN})",
}


def parse_field(field: Column, type_name: str) -> Column:
    """Parse the field as `type_name`, returning null if it is empty or invalid."""
    if type_name == "string":
        return when(field != "", field)
    return when(
        field.rlike(rf"\A{TYPE_PATTERNS[type_name]}\z"), field.try_cast(type_name)
    )


def is_valid_field(field: Column, type_name: str) -> Column:
    """Return whether the field is empty or parses as `type_name`."""
    return (field == "") | parse_field(field, type_name).isNotNull()
