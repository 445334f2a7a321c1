"""Store pages as WARC files with a capture index, and fetch captures by URL, domain or page.

An archive folder contains `records/` (the WARC files), `index/` (see `capture_index`) and the manifest
`archive.json`. The manifest is published last and references only files from successful task attempts,
so writes are atomic. The folder must be accessible from every executor through an Arrow filesystem.
"""

import json
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    floor,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from matchprint.llm import warc_records
from matchprint.llm.capture_index import ENTRY_SCHEMA, lookup_ranges, write_index
from matchprint.llm.tasks import map_rows
from matchprint.llm.urls import ascii_lower, reversed_host, sort_key
from matchprint.operators.skew import Crowds, join_group_totals, force_shuffle_join
from matchprint.session import task_count
from matchprint.sources.folders import Folder
from matchprint.sources.scratch import materialize_as_table
from matchprint.sources.storage import resolve_filesystem_factory

_MANIFEST = "archive.json"
_BYTES_PER_CHUNK = 1 << 20


def _capture_key() -> Column:
    """Build a page's index key: its URL's `sort_key` and its id, separated by a space."""
    return concat_ws(
        " ", sort_key("url"), coalesce(col("page_id").cast("string"), lit("-"))
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (`page_id`, `url`, `payload`, `original`), where `original` is the page a revisit refers to."""
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumns(
        {"content": unhex(sha2("payload", 256)), "own": struct("page_id", "url")}
    )
    groups = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    groups = groups.agg(
        count("*").alias("copies"), F.max("own").alias("original")
    ).where("copies > 1")
    # Give payloads too small for revisits a per-page join key, so that many identical ones do not cause skew.
    content_key = when(F.length("payload") >= min_revisit_bytes, col("content"))
    pages = pages.withColumn(
        "content", coalesce(content_key, to_json("own").cast("binary"))
    )
    joined = join_group_totals(
        pages, materialize_as_table(groups), ["content"], "copies", "own", "left"
    )
    original = when(col("original") != col("own"), col("original"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


class WebArchive:
    """A WARC archive committed by `write`. Lookups return rows with the fields of `Capture`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        self.spark, self.path = spark, folder.path
        self.index_parts = json.loads(folder.read_text(_MANIFEST))["index_parts"]

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = 1 << 30,
        block_entries: int = 1024,
    ) -> "WebArchive":
        """Write one record per (`page_id`, `url`, `html`) row into a new or empty folder, and index them.

        The payload is the UTF-8 HTML, or empty if null. Identical payloads of at least `min_revisit_bytes`
        are deduplicated: the page with the largest (id, URL) is stored as the response, and the others as
        revisits. Null ids sort first, and duplicate rows each get a record of the same type. URLs that
        are null or invalid in a header still round-trip unchanged. Other columns are ignored, and empty
        input produces an empty archive.
        """
        spark = pages.sparkSession
        folder = Folder(spark, path)
        if folder.names():
            raise FileExistsError(path)
        for name in ("records", "index"):
            Folder(spark, f"{folder.path}/{name}").make()
        filesystem_factory, root = resolve_filesystem_factory(
            spark, f"{folder.path}/records"
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_files(rows: Iterator[tuple]) -> Iterator[tuple]:
            filesystem = filesystem_factory()
            for first_row in rows:
                name = f"{uuid.uuid4().hex}.warc.gz"
                with filesystem.open_output_stream(
                    f"{root}/{name}", None, _BYTES_PER_CHUNK
                ) as out:
                    offset = out.write(warc_records.build_info_record(name, date))
                    for key, *page in chain([first_row], rows):
                        length = out.write(warc_records.build_page_record(*page, date))
                        yield key, name, offset, length
                        offset += length
                        if offset >= file_bytes:
                            break

        keyed_pages = _with_originals(pages, min_revisit_bytes).select(
            _capture_key().alias("key"), "*"
        )
        entries = materialize_as_table(map_rows(keyed_pages, write_files, ENTRY_SCHEMA))
        index_parts = write_index(entries, f"{folder.path}/index", block_entries)
        folder.publish_text(
            _MANIFEST, json.dumps({"captured_at": date, "index_parts": index_parts})
        )
        return cls(spark, path)

    def captures_of_pages(self, pages: DataFrame) -> DataFrame:
        """Fetch the records matching any input (`page_id`, `url`) pair, returning each record once."""
        return self._fetch(pages, _capture_key(), "", " ")

    def captures_of_urls(self, urls: DataFrame) -> DataFrame:
        """Fetch the records for each input `url`, ignoring scheme and fragment."""
        return self._fetch(urls, sort_key("url"), " ", "!")

    def captures_of_domains(self, domains: DataFrame) -> DataFrame:
        """Fetch the records for each distinct input `domain`, including its subdomains."""
        return self._fetch(
            domains.dropna(subset="domain"),
            reversed_host(ascii_lower("domain")),
            ")",
            "-",
        )

    def with_payloads(self, captures: DataFrame) -> DataFrame:
        """Return the captures with each revisit's `payload` fetched from the response it refers to."""
        captures = materialize_as_table(captures)
        revisits = captures.where(col("record_type") == warc_records.REVISIT)
        referenced_pages = revisits.selectExpr(
            "refers_to AS page_id", "refers_to_url AS url"
        )
        originals = self.captures_of_pages(referenced_pages)
        payloads = (
            originals.dropna(subset="payload")
            .groupBy("payload_digest")
            .agg(first("payload"))
        )
        payloads = materialize_as_table(payloads.toDF("payload_digest", "payload"))
        hot_keys = Crowds.hot_keys(revisits, ["payload_digest"])
        page_key = struct("page_id", "url")
        resolved_revisits = hot_keys.lookup(
            revisits.drop("payload"), force_shuffle_join(payloads), salt_by=page_key
        )
        return captures.where(col("record_type") == warc_records.RESPONSE).unionByName(
            resolved_revisits
        )

    def _fetch(
        self, queries: DataFrame, key_prefix: Column, low_suffix: str, high_suffix: str
    ) -> DataFrame:
        """Range-read the records with keys between `key_prefix + low_suffix` and `key_prefix + high_suffix`."""
        filesystem_factory, root = resolve_filesystem_factory(
            self.spark, f"{self.path}/records"
        )

        def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
            filesystem = filesystem_factory()
            for name, byte_ranges in groupby(rows, itemgetter(0)):
                with filesystem.open_input_file(f"{root}/{name}") as source:
                    for _, offset, length in byte_ranges:
                        yield warc_records.read_record(source.read_at(length, offset))

        key_ranges = queries.select(
            concat(key_prefix, lit(low_suffix)), concat(key_prefix, lit(high_suffix))
        ).toDF("low", "high")
        entries = lookup_ranges(
            key_ranges, f"{self.path}/index", self.index_parts
        ).drop("key")
        chunk_index = floor(col("offset") / _BYTES_PER_CHUNK)
        entries = entries.repartition(task_count(self.spark), "file", chunk_index)
        return map_rows(
            entries.sortWithinPartitions("file", "offset"),
            read_records,
            warc_records.CAPTURE_SCHEMA,
        )
