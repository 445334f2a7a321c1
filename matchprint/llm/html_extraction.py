"""Extract the main text of web pages using wrappers inferred from all pages of the same host.

Each task pre-aggregates its pages into one partial wrapper per host. Only these small wrappers are
shuffled, and they are merged in two stages, so even a host with a third of all pages causes no task skew.

A wrapper too large for one row is distributed across many: its totals are aggregated by host and path
over all of the host's pages, and each page looks up its own paths. Size limits never drop a term.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    lit,
    nullif,
    octet_length,
    xxhash64,
)

from matchprint.llm import wrappers
from matchprint.llm.articles import extract_main_text, extract_matched_text
from matchprint.llm.html_blocks import PROSE_TAGS, Block, parse_blocks
from matchprint.llm.tasks import extend_schema, map_rows
from matchprint.llm.urls import url_host
from matchprint.llm.wrapper_paths import PagePaths
from matchprint.llm.wrappers import Term
from matchprint.operators.skew import (
    Crowds,
    join_group_totals,
    force_shuffle_join,
    unite,
)
from matchprint.session import max_broadcast_rows, max_group_rows, task_count
from matchprint.sources.scratch import materialize_as_table

_WRAPPERS_SCHEMA = "host string, pages long, wrapper string"
_MIN_SIBLINGS_SCHEMA = "host string, path string, fewest long"
_TERMS_SCHEMA = "host string, path string, repeated boolean, seen long, chars long, linked long, constant long"
_MAX_BUFFERED_HOSTS = 512
_MERGES_PER_COUNT = 16
_BYTES_PER_ROW = 32

# Wrappers with up to this many terms are joined inline to each page. Larger ones are distributed across rows.
_TERMS_PER_ROW = 1000
_IS_DISTRIBUTED_WRAPPER = "pages IS NOT NULL AND wrapper IS NULL"


def _build_bounded_expression(root: Block) -> Term | None:
    """Build a page's expression, or return None if its label or sibling count exceeds `_TERMS_PER_ROW`."""
    blocks = list(root.walk())
    if len(blocks) > _TERMS_PER_ROW:
        max_siblings = max(
            sum(child.label not in PROSE_TAGS for child in block.children)
            for block in blocks
        )
        if max(max_siblings, len({block.label for block in blocks})) > _TERMS_PER_ROW:
            return None
    return wrappers.build_expression(root)


def _discard_if_oversized(wrapper: Term | None) -> Term | None:
    return wrapper if wrapper and wrappers.size(wrapper) <= _TERMS_PER_ROW else None


def _merged(
    rows: Iterator[tuple], parse: Callable[[str], Term | None], max_hosts: int
) -> Iterator[tuple]:
    """Merge expressions by host into `_WRAPPERS_SCHEMA` rows, buffering at most `max_hosts` at a time.

    The wrapper is null if it must be distributed across rows.
    """
    buffer: dict[str, Term | None] = {}
    page_counts: Counter[str] = Counter()

    def flush_host(host: str) -> tuple:
        wrapper = _discard_if_oversized(buffer.pop(host))
        return host, page_counts.pop(host), wrapper and wrappers.dumps(wrapper)

    for host, num_pages, source in rows:
        page_counts[host] += num_pages
        if host not in buffer:
            if len(buffer) == max_hosts:
                yield flush_host(next(iter(buffer)))
            buffer[host] = parse(source) if source else None
        elif buffer[host] and source and (expression := parse(source)):
            wrappers.generalize(buffer[host], expression)
            if num_pages > 1 or page_counts[host] % _MERGES_PER_COUNT == 0:
                buffer[host] = _discard_if_oversized(buffer[host])
        else:
            buffer[host] = None
    yield from map(flush_host, list(buffer))


def _infer_partial_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    single_page_rows = ((host, 1, html) for host, html in rows)
    return _merged(
        single_page_rows,
        lambda html: _build_bounded_expression(parse_blocks(html)),
        _MAX_BUFFERED_HOSTS,
    )


def _merge_partial_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    return _merged(rows, wrappers.loads, 1)


def _join_wrappers(pages: DataFrame, wrappers_df: DataFrame) -> tuple[DataFrame, bool]:
    """Add a `page` hash and left-join wrappers by host. Also return whether any wrapper is distributed."""
    spark = pages.sparkSession
    keyed_pages = pages.select(
        "*", xxhash64(*pages.columns).alias("page"), url_host("url").alias("host")
    )
    size_expr = F.sum(octet_length(concat_ws("", "host", "wrapper")))
    size_bytes, num_distributed = wrappers_df.agg(
        size_expr, count_if(expr(_IS_DISTRIBUTED_WRAPPER))
    ).first()
    if (size_bytes or 0) // _BYTES_PER_ROW <= max_broadcast_rows(spark):
        return (
            keyed_pages.join(broadcast(wrappers_df), "host", "left"),
            num_distributed > 0,
        )
    # Salt null and empty hosts to avoid skew. Real hosts contain no slash, so these keys match no wrapper.
    keyed_pages = keyed_pages.withColumn(
        "host", coalesce(nullif("host", lit("")), concat(lit("/"), "page"))
    )
    hot_keys = Crowds.among(wrappers_df, ["host"], "pages", max_group_rows(spark))
    return (
        hot_keys.lookup(keyed_pages, force_shuffle_join(wrappers_df), "page", "left"),
        num_distributed > 0,
    )


def _map_paths(
    pages: DataFrame, key_col: str, func: Callable, schema: str, *lookup_cols: str
) -> DataFrame:
    """Flat-map `func` over each page's paths and parsed JSON `lookup_cols`, prefixing rows with `key_col`."""

    def map_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, host, html, *json_lookups in rows:
            for row in func(
                PagePaths(parse_blocks(html), host), *map(json.loads, json_lookups)
            ):
                yield key, *row

    return map_rows(
        pages.select(col(key_col).alias("key"), "host", "html", *lookup_cols),
        map_partition,
        schema,
    )


def _with_path_lookup(
    pages: DataFrame,
    output_col: str,
    lookup_df: DataFrame,
    get_paths: Callable,
    *lookup_cols: str,
) -> DataFrame:
    """Add `output_col`, a JSON object of the `lookup_df` entries for the paths returned by `get_paths`.

    Pages with the same hash also receive each other's paths, which is harmless.
    """
    page_paths = _map_paths(
        pages,
        "page",
        lambda *page: zip(get_paths(*page)),
        "page long, path string",
        *lookup_cols,
    )
    matches = join_group_totals(
        page_paths, lookup_df.where("path IS NOT NULL"), ["path"], "pages", "page"
    )
    entries = collect_set(concat(lit('"'), "path", lit('":'), "wrapper")).alias(
        output_col
    )
    joined = pages.join(
        force_shuffle_join(matches.groupBy("page").agg(entries)), "page", "left"
    )
    return joined.withColumn(
        output_col, concat(lit("{"), concat_ws(",", output_col), lit("}"))
    )


def _get_page_paths(page: PagePaths, fewest: dict[str, int]) -> set[str]:
    return {path for _, path, _ in page.paths(fewest)}


def _iter_page_terms(page: PagePaths, fewest: dict[str, int]) -> Iterator[tuple]:
    for path, term in page.terms(fewest).items():
        yield path, term.repeated, term.seen, term.chars, term.linked, term.constant


def _aggregate_by_path(rows: DataFrame, wrapper_expr: str) -> DataFrame:
    totals = rows.groupBy("host", "path").agg(
        count("*").alias("pages"), expr(wrapper_expr).alias("wrapper")
    )
    return materialize_as_table(totals)


def _infer_distributed_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per block type with its minimum sibling count, and one row per term with its totals."""
    sibling_counts = _map_paths(
        pages, "host", lambda page: page.fewest.items(), _MIN_SIBLINGS_SCHEMA
    )
    min_siblings = _aggregate_by_path(sibling_counts, "string(min(fewest))")
    enriched_pages = _with_path_lookup(
        pages, "fewest", min_siblings, PagePaths.recurring
    )
    totals_expr = """to_json(struct(
        bool_or(repeated) AS repeated, sum(seen) AS seen, sum(chars) AS chars, sum(linked) AS linked,
        if(count(constant) = count(*) AND min(constant) = max(constant), min(constant), NULL) AS constant))"""
    return unite(
        min_siblings,
        _aggregate_by_path(
            _map_paths(
                enriched_pages, "host", _iter_page_terms, _TERMS_SCHEMA, "fewest"
            ),
            totals_expr,
        ),
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer (`host`, `pages`, `wrapper`, `path`) from the (`url`, `html`) rows that have a host and HTML.

    Each host has one row with a null `path`. If that row's `wrapper` is also null, the wrapper is
    distributed across the host's other rows.
    """
    num_tasks = task_count(pages.sparkSession)
    pages = pages.select("url", "html").where("html != ''")
    keyed_pages = pages.select(url_host("url").alias("host"), "html").where(
        "host != ''"
    )
    merged = map_rows(keyed_pages, _infer_partial_wrappers, _WRAPPERS_SCHEMA)
    for num_salts in (math.isqrt(num_tasks), 1):
        partitioned = merged.repartition(
            num_tasks, "host", coalesce(crc32("wrapper"), "pages") % num_salts
        )
        merged = map_rows(
            partitioned.sortWithinPartitions("host", "wrapper"),
            _merge_partial_wrappers,
            _WRAPPERS_SCHEMA,
        )
    host_wrappers = materialize_as_table(merged)
    wrappers_df = host_wrappers.withColumn("path", lit(None).cast("string"))
    joined, any_distributed = _join_wrappers(pages, host_wrappers)
    return (
        unite(
            wrappers_df,
            _infer_distributed_wrappers(joined.where(_IS_DISTRIBUTED_WRAPPER)),
        )
        if any_distributed
        else wrappers_df
    )


def _extract_without_wrapper(root: Block) -> str:
    if wrapper := _discard_if_oversized(_build_bounded_expression(root)):
        return extract_main_text(root, wrapper)
    page = PagePaths(root, "")
    return extract_matched_text(
        root, page.match(page.fewest, page.terms(page.fewest)), 1
    )


def _extract_with_inline_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    load_wrapper = lru_cache(_MAX_BUFFERED_HOSTS)(wrappers.loads)
    for page_id, url, html, wrapper in rows:
        root = parse_blocks(html)
        yield page_id, url, (
            extract_main_text(root, load_wrapper(wrapper))
            if wrapper
            else _extract_without_wrapper(root)
        )


def _extract_with_distributed_wrappers(rows: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, host, num_pages, min_siblings, totals in rows:
        root = parse_blocks(html)
        terms = {
            path: Term(path, **values) for path, values in json.loads(totals).items()
        }
        yield page_id, url, extract_matched_text(
            root,
            PagePaths(root, host).match(json.loads(min_siblings), terms),
            num_pages,
        )


def extract_articles(
    pages: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Extract (`page_id`, `url`, `text`) from each (`page_id`, `url`, `html`) row.

    The text is the article and its title, excluding menus, headers, footers, sidebars, notices, adverts,
    forms, scripts and reader comments. HTML entities are decoded, and whitespace and block boundaries
    collapse to single spaces. Pass `wrappers_df` to reuse the output of `infer_wrappers`.

    Pages with null HTML or no article get an empty text. Pages with no host, or whose host has no wrapper,
    are processed individually. Ids do not affect extraction, so duplicate rows get identical texts. Other
    columns are ignored, and empty input produces empty output.
    """
    wrappers_df = infer_wrappers(pages) if wrappers_df is None else wrappers_df
    columns = ["page_id", "url", "html"]
    schema = extend_schema(pages.select("page_id", "url"), "text string")
    joined, any_distributed = _join_wrappers(
        pages.select(*columns), wrappers_df.where("path IS NULL").drop("path")
    )
    if not any_distributed:
        return map_rows(
            joined.select(*columns, "wrapper"), _extract_with_inline_wrappers, schema
        )
    enriched_pages = _with_path_lookup(
        joined.where(_IS_DISTRIBUTED_WRAPPER),
        "fewest",
        wrappers_df,
        PagePaths.recurring,
    )
    enriched_pages = _with_path_lookup(
        enriched_pages, "totals", wrappers_df, _get_page_paths, "fewest"
    )
    return unite(
        map_rows(
            joined.where(f"NOT ({_IS_DISTRIBUTED_WRAPPER})").select(
                *columns, "wrapper"
            ),
            _extract_with_inline_wrappers,
            schema,
        ),
        map_rows(
            enriched_pages.select(*columns, "host", "pages", "fewest", "totals"),
            _extract_with_distributed_wrappers,
            schema,
        ),
    )
