"""Column functions for parsing URLs. A null URL, or one without `://`, has empty components."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
)

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host: everything after the first `://` up to `/`, `?` or `#`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: everything after the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def reversed_host(host: Column) -> Column:
    """Reverse the host's labels and join them with commas."""
    return array_join(reverse(split(host, r"\.")), ",")


def sort_key(url: Column | str) -> Column:
    """Build a SURT-style key like `org,example)/path?query`, so that a domain's pages sort together.

    The scheme and fragment are omitted. No character in a key sorts before `!`.
    """
    key = concat(
        reversed_host(url_host(url)), lit(")"), url_path(url), _extract_url_part(url, 3)
    )
    return regexp_replace(key, r"[\x00-\x20]", "%20")
