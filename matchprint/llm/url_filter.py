"""Match URLs against a list of allow/block rules that may be far too large to broadcast.

A rule is a canonical URL prefix: a host and a path prefix. Each URL is expanded into the few prefixes
that could match a rule. A size-bounded blocked Bloom filter of the rules (Putze, Sanders and Singler,
WEA 2007) discards nearly all non-matching prefixes map-side. Only the remaining candidates reach an
exact hash join, which removes the false positives. As many verdicts as fit are broadcast back to the
pages, so few pages, if any, are shuffled. Everything runs in the JVM.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    octet_length,
    pmod,
    size,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from matchprint.llm.frames import select_with_passthrough
from matchprint.llm.urls import ascii_lower, url_host, url_path
from matchprint.operators.skew import unite
from matchprint.session import max_broadcast_rows
from matchprint.sources.scratch import materialize_as_table

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 32

_BYTES_PER_ROW = 16


def _bloom_block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bloom_bit_masks(key: str) -> list[Column]:
    shifts = range(0, 6 * len(_BLOOM_WORD_COLUMNS), 6)
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64({key}, 1), {shift}) & 63))")
        for shift in shifts
    ]


def _might_contain(key: str, num_blocks: int) -> Column:
    has_bits = (
        col(word).bitwiseAND(mask) != 0
        for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks(key))
    )
    return reduce(
        and_, has_bits, _bloom_block_index(key, num_blocks) == col("bloom_block")
    )


def build_bloom_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter over the `key` column, with one row per non-empty block."""
    words = (
        bit_or(mask).alias(word)
        for word, mask in zip(_BLOOM_WORD_COLUMNS, _bloom_bit_masks(key))
    )
    return df.groupBy(_bloom_block_index(key, num_blocks).alias("bloom_block")).agg(
        *words
    )


def apply_bloom_filter(
    df: DataFrame, key: str, bloom: DataFrame, num_blocks: int
) -> DataFrame:
    """Broadcast a `build_bloom_filter` result and keep rows whose `key` may be in it (no false negatives)."""
    return df.join(broadcast(bloom), _might_contain(key, num_blocks), "semi")


def _generate_url_prefixes(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into (`rule_host`, `rule_path`) candidates at the rules' host depths and path lengths."""
    label_count = size(split("host", r"\."))
    hosts = transform(
        F.filter(
            lit(host_depths).cast("array<int>"), lambda depth: depth <= label_count
        ),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    paths = transform(
        F.filter(
            lit(path_lengths).cast("array<int>"),
            lambda length: length <= F.length("path"),
        ),
        lambda length: left("path", length),
    )
    return urls.withColumn("rule_host", explode(hosts)).withColumn(
        "rule_path", explode(paths)
    )


def _join_decisions(
    urls: DataFrame, decisions: DataFrame, max_blocks: int
) -> DataFrame:
    """Left-join `decision` onto `urls` by `stem`, from (`stem`, `hits`, `decision`) rows.

    If the decisions exceed the broadcast budget, only those whose share of the hits is at least their
    share of the budget are broadcast. This bounds the broadcast size and leaves no hot keys among the
    rest. A row is then shuffled only if a Bloom filter of the rest might contain its stem.
    """
    budget_bytes = max_broadcast_rows(urls.sparkSession) * _BYTES_PER_ROW
    row_bytes = (
        octet_length(concat("stem", "decision.rule", "decision.verdict"))
        + _BYTES_PER_ROW
    )
    decision_count, total_bytes, total_hits = decisions.agg(
        count("*"), F.sum(row_bytes), F.sum("hits")
    ).first()
    if (total_bytes or 0) <= budget_bytes:
        return urls.join(broadcast(decisions.drop("hits")), "stem", "left")

    is_hot = col("hits") / total_hits * budget_bytes >= row_bytes
    hot_decisions, cold_decisions = (
        decisions.where(condition).drop("hits") for condition in (is_hot, ~is_hot)
    )
    hot_joined = urls.join(broadcast(hot_decisions), "stem", "left")
    num_blocks = min(decision_count // _KEYS_PER_BLOCK + 1, max_blocks)
    bloom = broadcast(build_bloom_filter(cold_decisions, "stem", num_blocks))
    needs_lookup = (
        col("decision").isNull()
        & (col("host") != "")
        & _might_contain("stem", num_blocks)
    )
    candidates = hot_joined.join(bloom, needs_lookup, "semi").drop("decision")
    cold_joined = candidates.join(cold_decisions.hint("shuffle_hash"), "stem", "left")
    return unite(hot_joined.join(bloom, needs_lookup, "anti"), cold_joined)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_blocks: int = 1 << 19
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` and the `verdict` to rows with a `url`.

    `rules` has (`host`, `path`, `verdict`) rows. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. The longest rule wins; ties go to the longer host, then to a blocking
    rule. If no rule matches, `rule` is null and the verdict is `default`. The Bloom filter uses at most
    `max_blocks` blocks of 64 bytes; a longer list only sends more false positives to the join.

    A null URL, or one without `://`, has an empty host and path. Rules without a host or verdict are
    ignored, and a null path matches every path. Duplicate rows get the same verdict, and either input
    may be empty. Input columns with the same names as the four new ones are replaced; all others are kept.
    """
    grouped_rules = rules.where("host != '' AND verdict IS NOT NULL").groupBy(
        ascii_lower("host").alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
    )
    canonical_rules = materialize_as_table(
        grouped_rules.agg(F.max("verdict").alias("verdict"))
    )
    rule = concat("rule_host", "rule_path")
    rule_count, rule_bytes, host_depths, path_lengths = canonical_rules.agg(
        count("*"),
        F.sum(octet_length(rule)),
        collect_set(size(split("rule_host", r"\."))),
        collect_set(F.length("rule_path")),
    ).first()
    num_blocks = min(rule_count // _KEYS_PER_BLOCK + 1, max_blocks)
    bloom = build_bloom_filter(
        canonical_rules.select(rule.alias("rule")), "rule", num_blocks
    )
    # Both sides of a shuffle join come straight from a scan, so Spark can split a hot rule's skewed partition.
    can_broadcast = rule_count + (
        rule_bytes or 0
    ) // _BYTES_PER_ROW <= max_broadcast_rows(pages.sparkSession)
    canonical_rules = canonical_rules.hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )

    urls = select_with_passthrough(
        pages,
        ["host", "path", "rule", "verdict"],
        host=url_host("url"),
        path=url_path("url"),
    )
    # A stem is a URL truncated to the deepest rule host and longest rule path, so one decision per stem suffices.
    stem_parts = substring_index("host", ".", -max(host_depths, default=0)), left(
        "path", lit(max([0, *path_lengths]))
    )
    prefixes = _generate_url_prefixes(
        urls.select(*stem_parts).toDF("host", "path"), host_depths, path_lengths
    ).withColumn("rule", rule)
    precedence = struct(F.length("rule"), F.length("rule_host"), "rule", "verdict")
    decisions = (
        apply_bloom_filter(prefixes, "rule", bloom, num_blocks)
        .join(canonical_rules, ["rule_host", "rule_path"])
        .groupBy(concat("host", "path").alias("stem"))
        .agg(count("*").alias("hits"), F.max(precedence).alias("best"))
        .select("stem", "hits", struct("best.rule", "best.verdict").alias("decision"))
    )
    keyed_urls = urls.withColumn("stem", concat(*stem_parts))
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    with_decisions = _join_decisions(
        keyed_urls, materialize_as_table(decisions), max_blocks
    )
    return with_decisions.select("carried.*", "host", "path", "decision.rule", verdict)
