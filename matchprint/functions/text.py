"""Normalize source code and prose for comparison."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    zip_with,
)

# Unicode's White_Space characters and the four ASCII information separators.
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x1c-\x1f]+"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"


def _quoted_span_pattern(delimiter: str) -> str:
    """Build a regex for a quoted span with escapes. Possessive quantifiers avoid stack overflow on long spans."""
    return rf"{delimiter}(?:[^{delimiter[0]}\\]++|\\[^\n])*+{delimiter}"


# Spans ignored during comparison. A single alternation gives the leftmost match precedence, so an
# apostrophe in a comment does not open a quoted span. The lookahead skips characters that cannot start a span.
IGNORED_SPAN = "(?=[\"'/])(?:{})".format(
    "|".join(
        [
            _quoted_span_pattern('""'),
            _quoted_span_pattern("'"),
            r"//[^\n]*+",
            r"/\*(?s:.*?)\*/",
        ]
    )
)

# Each unclosed delimiter makes `IGNORED_SPAN` scan ahead and fail, so many of them take quadratic
# time. One scan of the reversed text finds them: each `/*` before the first `*/`, and each escaped
# apostrophe between the end of the text, or a line-ending backslash, and the next unescaped apostrophe.
_ODD_BACKSLASHES = r"(?:\\\\)*+\\"
_REVERSED_UNCLOSED_PATTERNS = {
    "*": r"\G((?:[^*/]++|\*(?!/)|/(?!\*))*+)\*(?=/)",
    "'": rf"((?:\G|\n(?={_ODD_BACKSLASHES}))(?:[^'\n]++|\n(?!{_ODD_BACKSLASHES}))*+)'(?={_ODD_BACKSLASHES})",
}
_MASK = "\x01"
_MASK_REPLACEMENTS = {"*": f"{_MASK}s", "'": f"{_MASK}a", _MASK: f"{_MASK}m"}
_OPENER_COUNT_THRESHOLD = 16


class _Dialect[Expression](NamedTuple):
    """Builds the same expressions as either Column objects or SQL strings."""

    call: Callable[..., Expression]
    literal: Callable[[str | int], Expression]

    def apply(
        self, function: str, text: Expression, *constants: str | int
    ) -> Expression:
        return self.call(function, text, *map(self.literal, constants))

    def masked(self, content: Expression) -> Expression:
        """Replace unclosed opening delimiters with placeholders."""
        reversed_text = self.apply(
            "reverse", self.apply("replace", content, _MASK, _MASK_REPLACEMENTS[_MASK])
        )
        for char, pattern in _REVERSED_UNCLOSED_PATTERNS.items():
            reversed_text = self.apply(
                "regexp_replace",
                reversed_text,
                pattern,
                f"$1{_MASK_REPLACEMENTS[char][::-1]}",
            )
        return self.apply("reverse", reversed_text)

    def unmasked(self, text: Expression) -> Expression:
        for char, placeholder in _MASK_REPLACEMENTS.items():
            text = self.apply("replace", text, placeholder, char)
        return text

    def stripped(self, content: Expression) -> Expression:
        """Remove ignored spans. Skip masking when there are too few opening delimiters to justify its cost."""
        prefix = content
        for delimiter in ("/*", "\\'"):
            prefix = self.apply(
                "substring_index", prefix, delimiter, _OPENER_COUNT_THRESHOLD
            )
        texts = content, self.masked(content)
        stripped_raw, stripped_masked = (
            self.apply("regexp_replace", text, IGNORED_SPAN, "") for text in texts
        )
        return self.call(
            "if",
            self.call("equal_null", prefix, content),
            stripped_raw,
            self.unmasked(stripped_masked),
        )


def _sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_COLUMNS = _Dialect(call_function, lit)
_SQL = _Dialect(
    lambda function, *arguments: f"{function}({', '.join(arguments)})", _sql_literal
)


def strip_comments(content: Column | str) -> Column:
    """Remove comments, single-quoted spans and spans in doubled double quotes, in linear time."""
    return _COLUMNS.stripped(col(content) if isinstance(content, str) else content)


def collapse_whitespace(content: Column | str) -> Column:
    """Replace each run of whitespace with a single space, treating null as an empty string."""
    return regexp_replace(coalesce(content, lit("")), WHITESPACE_RUN, " ")


def normalize_source(content: Column | str) -> Column:
    """Strip comments and collapse whitespace in source code, preserving case and identifiers."""
    return collapse_whitespace(strip_comments(content))


def mask_identifiers(text: Column | str) -> Column:
    """Replace every ASCII identifier or keyword with `x`, so that renaming does not affect comparison."""
    return regexp_replace(text, IDENTIFIER, "x")


def kept_chars_per_line(content: Column | str) -> Column:
    """Count the non-space characters in each raw line that remain after normalization."""
    masked = _COLUMNS.masked(col(content) if isinstance(content, str) else content)
    segments = zip_with(
        split(masked, IGNORED_SPAN),
        regexp_extract_all(masked, lit(IGNORED_SPAN), 0),
        lambda code, ignored_span: concat_ws(
            "", code, regexp_replace(ignored_span, r"[^\n]+", "")
        ),
    )
    return transform(
        split(_COLUMNS.unmasked(concat_ws("", segments)), "\n"),
        lambda line: length(regexp_replace(line, WHITESPACE_RUN, "")),
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register `normalize_source(content)` and `source_characters(content)` as SQL functions.

    The table function `spread_source(content)` returns the same characters as (`position`, `ch`) rows,
    as in `FROM corpus, LATERAL spread_source(content)`.
    """
    normalized = _SQL.apply(
        "regexp_replace", _SQL.stripped("coalesce(content, '')"), WHITESPACE_RUN, " "
    )
    characters = f"regexp_extract_all({normalized}, '(?s).', 0)"
    definitions = {
        "normalize_source": f"STRING RETURN {normalized}",
        "source_characters": f"ARRAY<STRING> RETURN {characters}",
        "spread_source": f"TABLE (position INT, ch STRING) RETURN SELECT posexplode({characters})",
    }
    for name, definition in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(content STRING) RETURNS {definition}"
        )
