"""Format multimodal conversations for training and parse them back. Runs entirely in the JVM.

A turn's content is a list of text, image, audio and document parts. A visitor with one method per
type renders each part as text. Attachments are rendered as placeholders and recorded with their URI
and the number of tokens they will expand to. The chat template is

    <s><|role|>user<|content|>What is this?
    <|image|></s><|role|>assistant<|content|>A heron.</s>

Control strings in the text are escaped by inserting a backslash after their first character, even if
backslashes are already there. This prevents turn or placeholder injection and is fully reversible.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

BEGIN = "<s>"
ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"
PLACEHOLDERS = {kind: f"<|{kind}|>" for kind in ("image", "audio", "document")}

# The template's markers, plus others that common tokenizers treat as control tokens.
CONTROL_STRINGS = [
    BEGIN,
    ROLE,
    CONTENT,
    END,
    *PLACEHOLDERS.values(),
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
]

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>"
)

_CONTROL_SUFFIX_PATTERN = "|".join(
    f"(?<={re.escape(marker[0])})\\\\*+{re.escape(marker[1:])}"
    for marker in CONTROL_STRINGS
)
_CONTROL_START_PATTERN = rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN})"

# Finding a character offset in UTF-8 requires a scan from the start, so slice spans from a fixed-width
# encoding instead. Its decoder strips a leading byte order mark (BOM), so prepend one to each span.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_WIDE_MARK = b"\x00\x00\xfe\xff"


def escape(text: Column) -> Column:
    """Escape all control strings in the text. Null is treated as an empty string."""
    return regexp_replace(coalesce(text, lit("")), _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Restore the control strings escaped by `escape`."""
    return regexp_replace(text, rf"{_CONTROL_START_PATTERN}\\", "$1")


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as (piece, kind, uri, tokens). Override methods to support other models.

    Token counts are one per patch for images, `tokens_per_second` for audio and `tokens_per_page` for
    documents. Attachments of unknown size fall back to `default_tokens`.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. Null or unknown types are treated as text."""
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        """Render a text part with its control strings escaped."""
        return _build_rendered_part(escape(part["text"]), "text", lit(None), lit(0))

    def image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per patch."""
        patches_x, patches_y = (
            ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._attachment(part, "image", patches_x * patches_y)

    def audio(self, part: Column) -> Column:
        """Render an audio placeholder, with a token count based on duration."""
        return self._attachment(
            part, "audio", ceil(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        """Render a document placeholder, with a token count based on the number of pages."""
        return self._attachment(
            part, "document", part["pages"].cast("long") * self.tokens_per_page
        )

    def _attachment(self, part: Column, kind: str, tokens: Column) -> Column:
        token_count = when(tokens > 0, tokens).otherwise(self.default_tokens)
        return _build_rendered_part(
            lit(PLACEHOLDERS[kind]), kind, part["uri"], token_count
        )


DEFAULT_VISITOR = PartVisitor()


def _build_rendered_part(
    piece: Column, kind: str, uri: Column, tokens: Column
) -> Column:
    fields = struct(piece, lit(kind), uri, tokens)
    return fields.cast("struct<piece: string, kind: string, uri: string, tokens: long>")


def text_to_parts(text: Column | str) -> Column:
    """Wrap plain text in an array containing a single text part."""
    values = {"type": lit("text"), "text": coalesce(text, lit(""))}
    fields = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return array(struct(*fields))


def _render_parts(
    turns_df: DataFrame, parts: Column, visitor: PartVisitor, section: Column
) -> DataFrame:
    """Explode turns into one row per rendered part, with its surrounding markup and `start` offset."""
    parts = when(size(parts) > 0, parts).otherwise(text_to_parts(lit("")))
    rendered_parts = transform(parts, visitor.visit).alias("parts")
    rendered_df = turns_df.select(
        "conv_id", section.alias("section"), "turn", "role", rendered_parts
    )
    example_window = Window.partitionBy("conv_id", "section")
    turn_no = row_number().over(
        example_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    header = concat(lit(ROLE), escape(col("role")), lit(CONTENT))
    cumulative_length = F.sum(length("marked")).over(
        example_window.orderBy("turn_no", "part_no")
    )
    return (
        rendered_df.withColumn("turn_no", turn_no)
        .select(
            "*",
            size("parts").alias("n_parts"),
            posexplode("parts").alias("part_no", "part"),
        )
        .select(
            "conv_id",
            "section",
            "role",
            "turn_no",
            "part_no",
            "part.*",
            when(col("part_no") == 0, header).otherwise("\n").alias("before"),
            when(col("part_no") == col("n_parts") - 1, END)
            .otherwise("")
            .alias("after"),
        )
        .withColumn("marked", concat("before", "piece", "after"))
        .withColumn("length", length("piece"))
        .withColumn(
            "start", len(BEGIN) + cumulative_length - length("after") - col("length")
        )
    )


def format_conversations(
    turns_df: DataFrame,
    parts: Column | None = None,
    visitor: PartVisitor = DEFAULT_VISITOR,
    trained_roles: Sequence[str] = ("assistant",),
    section_turns: int | None = None,
) -> DataFrame:
    """Build one training example per conversation from rows of (`conv_id`, `turn`, `role`) with content.

    Content is read from `parts`, an array of `PART_TYPE`, or from the `text` column by default. Parts
    within a turn are separated by newlines. Returns `conv_id`, `formatted`, `loss_spans` as (start, length)
    of the text parts of `trained_roles`, `attachments` as (start, kind, uri, tokens), and
    `attachment_tokens`. Offsets are zero-based and measured in code points.

    Each conversation must fit in a single row unless `section_turns` is set. In that case, turn numbers
    are bucketed into ranges of that size and each bucket becomes a separate example, numbered by `section`,
    so a conversation of any length is distributed across tasks. Null turn numbers go in the null section.

    Null texts, roles, parts and part arrays are treated as empty. Rows with a null `conv_id` form one
    conversation. Null turn numbers sort last, ties are broken by role and content, and duplicate rows
    are retained. Other columns are ignored, and empty input produces an empty DataFrame.
    """

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    if section_turns is not None and section_turns < 1:
        raise ValueError("section_turns must be positive")
    section = floor(col("turn") / section_turns) if section_turns else lit(0)
    is_text = col("kind") == "text"
    body = array_join(
        collect_sorted(lit(True), "turn_no", "part_no", "marked")["marked"], ""
    )
    parts_df = _render_parts(
        turns_df, text_to_parts("text") if parts is None else parts, visitor, section
    )
    examples_df = parts_df.groupBy("conv_id", "section").agg(
        concat(lit(BEGIN), body).alias("formatted"),
        collect_sorted(
            is_text & col("role").isin(*trained_roles), "start", "length"
        ).alias("loss_spans"),
        collect_sorted(~is_text, "start", "kind", "uri", "tokens").alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )
    return examples_df if section_turns else examples_df.drop("section")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into unescaped (role, text) structs, leaving placeholders intact."""

    def extract_between(start_marker: str, end_marker: str) -> Column:
        pattern = (
            rf"{re.escape(start_marker)}((?:[^<]++|(?!{re.escape(end_marker)})<)*+)"
        )
        return regexp_extract_all(formatted, lit(pattern))

    return zip_with(
        extract_between(ROLE, CONTENT),
        extract_between(CONTENT, END),
        lambda role, text: struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, span["start"] * _WIDE_BYTES + 1, span["length"] * _WIDE_BYTES
        )
        return unescape(decode(concat(lit(_WIDE_MARK), span_bytes), _WIDE))

    def concat_spans(encoded: Column) -> Column:
        return array_join(
            transform(loss_spans, lambda span: extract_span(encoded, span)), ""
        )

    # Wrap the text in a single-element array so it is encoded once rather than once per span.
    return transform(array(encode(formatted, _WIDE)), concat_spans)[0]
