"""Exact top-k searches: the top matches per document and the top pairs per scope."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, greatest, lit, size

from matchprint.functions.shares import percent, integer_divide
from matchprint.operators.copies.groups import token_digest
from matchprint.operators.copies.overlap import Scopes, compare_all_pairs
from matchprint.operators.copies.pairs import labels_differ
from matchprint.operators.copies.search import find_seed_pairs, search
from matchprint.operators.skew import Crowds, unite
from matchprint.sources.scratch import materialize


def _top_n_per_group(
    df: DataFrame, n: int, group_by: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows per group, ranked in `place`. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def limit_duplicates(
    documents: DataFrame, scope: Sequence[str], max_copies: int
) -> DataFrame:
    """Keep the first `max_copies` documents, by path, of those in a scope with identical tokens.

    When ties are broken by ascending path, no dropped duplicate can be in the top `max_copies - 1` matches.
    """
    with_digest = documents.withColumn("digest", token_digest(scope))
    return materialize(
        _top_n_per_group(with_digest, max_copies, ["digest"], "path").drop(
            "digest", "place"
        )
    )


def find_top_matches(
    probes: DataFrame, index: DataFrame, scopes: Scopes, top_k: int, is_eligible: Column
) -> DataFrame:
    """Return each probe's `top_k` eligible matches by overlap, sharing at least `required` tokens.

    Ties are broken by ascending path, and `place` is the 1-based rank. In large scopes, a few seed
    pairs first raise the probe's overlap threshold, then an exact search finds all matches that meet it.
    """

    def select_top_k(pairs: DataFrame) -> DataFrame:
        qualifying_pairs = pairs.where(col("shared") >= col("inspected.required"))
        return _top_n_per_group(
            qualifying_pairs, top_k, ["inspected.id"], desc("shared"), "instance.path"
        )

    pairs = scopes.compare_small(probes, index).where(is_eligible)
    if large_scopes := scopes.searched:
        scope = large_scopes.keys
        probes = large_scopes.crowded(probes)
        index = large_scopes.crowded(index)
        lower_bounds = select_top_k(
            find_seed_pairs(probes, index, scope, is_eligible)
        ).where(col("place") == top_k)
        bounded_probes = probes.join(
            lower_bounds.selectExpr("inspected.id", "shared AS bar"), "id", "left"
        )
        bounded_probes = bounded_probes.withColumn(
            "required", greatest("required", "bar")
        ).select(*probes.columns)
        pairs = unite(
            pairs, search(materialize(bounded_probes), index, scope).where(is_eligible)
        )
    return select_top_k(pairs)


def find_top_pairs(documents: DataFrame, scope: Sequence[str], top_k: int) -> DataFrame:
    """Return each scope's `top_k` pairs by containment in whole percent, breaking ties by path.

    Pairs with no overlap are included, and those whose inspected document is empty rank last. In
    large scopes, seed pairs give a lower bound on the score and an exact search finds all pairs that
    meet it. If there are too few, the rest score zero or null and can only come from the scope's
    first paths.
    """
    score = percent(col("shared"), col("inspected.size"))
    group_cols = [col(f"inspected.{label}") for label in scope]

    def select_top_k(pairs: DataFrame) -> DataFrame:
        return _top_n_per_group(
            pairs, top_k, group_cols, score.desc(), "inspected.path", "instance.path"
        )

    scopes = Scopes.of(documents, scope)
    documents = documents.withColumn("required", lit(0).cast("long"))
    pairs = scopes.compare_small(documents).where(labels_differ("id"))
    if large_scopes := scopes.searched:
        large_scope_docs = limit_duplicates(
            large_scopes.crowded(documents), scope, top_k + 1
        )
        seed_pairs = find_seed_pairs(
            large_scope_docs, large_scope_docs, scope, labels_differ("id")
        )
        lower_bounds = (
            select_top_k(seed_pairs)
            .where(col("place") == top_k)
            .select(*group_cols, score.alias("bar"))
        )
        min_half_percents = 2 * greatest("bar", lit(1)) - 1
        min_overlap = integer_divide(min_half_percents * size("tokens") + 199, 200)
        probes = large_scope_docs.join(lower_bounds, list(scope), "left").withColumn(
            "required", min_overlap
        )
        matched_pairs = search(
            materialize(probes.select(*large_scope_docs.columns)), scope=scope
        )

        fallback_docs = _top_n_per_group(
            large_scope_docs, top_k + 1, [*scope, size("tokens") > 0], "path"
        ).drop("place")
        candidates = unite(
            matched_pairs, compare_all_pairs(fallback_docs, Crowds(large_scopes.keys))
        )
        candidates = candidates.withColumn("ids", array("inspected.id", "instance.id"))
        pairs = unite(pairs, candidates.dropDuplicates(["ids"]).drop("ids"))
    return select_top_k(pairs)
