"""Jobs that run each operator on the full tables in a data directory, with reference DuckDB queries.

Each job returns a manifest of its operator's output, with sizes and digests instead of text and ids.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from matchprint.llm import chat
from matchprint.llm.decontamination import find_benchmark_hits
from matchprint.llm.frames import literal_table
from matchprint.llm.html_extraction import extract_articles
from matchprint.llm.jaccard import cluster_near_duplicates
from matchprint.llm.packing import pack_pieces, tokenize_into_pieces
from matchprint.llm.quality import evaluate_quality
from matchprint.llm.sharding import assign_shards
from matchprint.llm.shingles import Similarity
from matchprint.llm.substrings import remove_repeats
from matchprint.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from matchprint.llm.warc import WebArchive
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.tables import read_table, read_texts

SHARDS = 24
CLOSE_COPY = Similarity(shingle_words=3, percent=90)

# URL filter rules for the crawl, as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

_ID_BYTES = 8

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def get_default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, so that shard row counts differ by at most one."""
    manifest_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(manifest_df, shards).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus; return counts and a digest per document."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s++|(?<! ))", " ")
    )
    return remove_repeats(
        read_texts(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
marked AS (
    SELECT *, i + 20 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, i) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 19 PRECEDING) AS removed
    FROM marked)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles_df = extract_articles(read_texts(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def close_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard similarity threshold on three-word shingles."""
    return cluster_near_duplicates(read_texts(spark, data_dir, "documents"), CLOSE_COPY)


CLOSE_COPY_CLASSES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY i) QUALIFY i = 0 OR i + 3 <= n),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning each piece's placement."""
    pieces_df = tokenize_into_pieces(
        read_texts(spark, data_dir, "documents"),
        tokenizer_file or get_default_tokenizer(),
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive all pages in `work_dir`, and list their records as read back through the index."""
    pages_df = read_texts(spark, data_dir, "pages")
    archive = WebArchive.write(
        pages_df, work_dir or create_scratch_folder(spark, "archive")
    )
    return archive.captures_of_pages(pages_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS original,
        unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32),
        lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]), '')
        AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    rules_df = literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part,
        {_LOWER_SQL.format("part['host']")} AS host, part['path'] AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and digest the matched item ids."""
    hits_df = find_benchmark_hits(
        read_texts(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS text_no,
        regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
words AS (SELECT * EXCLUDE (w), len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY text_no, width ORDER BY i ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM words, (SELECT DISTINCT least(n, 10) AS width FROM words WHERE is_item)
    QUALIFY i + width <= n),
hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.i, d.i + d.width)) AS i
    FROM windows d JOIN windows b USING (passage)
    WHERE b.is_item AND NOT d.is_item AND b.width = least(b.n, 10))
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT i) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its base rule and per-source outlier test results."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(read_texts(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


QUALITY_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS w,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM split),
windows AS (
    SELECT doc_id, i, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM words QUALIFY i + 5 <= n),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT i + step) AS n FROM repeated, range(5) steps(step) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows, parse the result back, and compute its digests."""
    parsed_df = chat.format_conversations(turns_df).select(
        "conv_id",
        chat.parse_turns("formatted").alias("turns"),
        chat.extract_loss_text("formatted", "loss_spans").alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
