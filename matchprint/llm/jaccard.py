"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles.

1. Exact duplicates are matched by digest, and only the smallest id of each group goes on to later steps.
2. The remaining documents are grouped into neighbourhoods that cover every similar pair (see `shingles`).
3. Each neighbourhood is indexed as an R-tree of count vectors. The tree's bound selects candidate pairs
   to verify, and each task emits only a spanning forest of the matches (see `count_tree`).
4. A neighbourhood too large for one task is split into blocks, with a few anchor documents replicated to
   all of them. The anchors connect a large cluster of near duplicates in one pass; only the unmatched
   documents outside that cluster must also be compared against the other blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from matchprint.llm.count_tree import CountTree
from matchprint.llm.frames import select_with_passthrough, exclude_keys
from matchprint.llm.shingles import (
    Similarity,
    build_neighbourhoods,
    find_shared_prefixes,
)
from matchprint.llm.tasks import Batches, map_batches, map_rows, slice_text_batches
from matchprint.llm.words import utf8_texts
from matchprint.operators.graphs import connected_components
from matchprint.operators.skew import (
    broadcast_if_small,
    join_group_totals,
    with_group_totals,
)
from matchprint.session import max_broadcast_rows, task_count
from matchprint.sources.scratch import materialize_as_table

BLOCK_SHINGLES_CONF = "spark.matchprint.llm.blockShingles"
NEAR_DUPLICATE = Similarity()

_RANDOM_ANCHORS = 4
_TILE_KEYS = ["hood", "block", "other_block"]


def _get_shingles_per_block(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_SHINGLES_CONF, "500000"))


def _search_tiles(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the connected components of similar documents within each tile.

    Returns (`hood`, `doc_id`, `size`, `root`, `least`), where `root` is the component's first id in
    tile order and `least` is its smallest id.
    """

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (neighbourhood_id, *_), tile in groupby(rows, itemgetter(0, 1, 2)):
            texts_by_id = {doc_id: text for *_, doc_id, text in tile}
            ids = list(texts_by_id)
            tree = CountTree(
                similarity.sets(list(texts_by_id.values())), similarity.percent
            )
            min_id_by_root = {}
            for doc_id, size, root in sorted(
                zip(ids, tree.sizes.tolist(), tree.roots().tolist())
            ):
                yield neighbourhood_id, doc_id, size, ids[
                    root
                ], min_id_by_root.setdefault(root, doc_id)

    assignments = materialize_as_table(assignments)
    tiles = (
        texts.join(broadcast_if_small(assignments, assignments.count()), "doc_id")
        .repartition(task_count(texts.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "turn", "doc_id")
        .select(*_TILE_KEYS, "doc_id", col("text").cast("binary"))
    )
    schema = "hood long, doc_id long, size long, root long, least long"
    return materialize_as_table(map_rows(tiles, search_partition, schema))


def _assign_blocks(members: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Hash each member to a block of its neighbourhood, replicating anchors to the front of every block."""
    assignments = join_group_totals(
        members, neighbourhoods, ["hood"], "members", "doc_id"
    ).selectExpr(
        "hood", "pmod(xxhash64(doc_id), blocks) AS block", "doc_id", "rank AS turn"
    )
    anchors = (
        neighbourhoods.where("blocks > 1")
        .selectExpr(
            "hood",
            "blocks",
            "size(anchors) AS count",
            "posexplode(anchors) AS (turn, doc_id)",
        )
        .selectExpr(
            "hood",
            "explode(sequence(0, blocks - 1)) AS block",
            "doc_id",
            "turn - count",
        )
    )
    return assignments.union(anchors).withColumn("other_block", col("block"))


def _assign_unmatched_tiles(tile_components: DataFrame) -> DataFrame:
    """Build tiles pairing each block of unmatched documents with every other block of its neighbourhood.

    A document is unmatched if it is outside the neighbourhood's largest component.
    """
    shingles_per_block = _get_shingles_per_block(tile_components)
    component_sizes = tile_components.groupBy("hood", "root").agg(
        F.sum("size").alias("size"), count("*").alias("members")
    )
    largest_components = component_sizes.groupBy("hood").agg(
        F.sum("members").alias("members"),
        F.max(struct("size", "root"))["root"].alias("core"),
        ceil(F.max("size") / shingles_per_block).alias("core_blocks"),
        ceil((F.sum("size") - F.max("size")) / shingles_per_block).alias(
            "stray_blocks"
        ),
    )
    largest_components = materialize_as_table(
        largest_components.where("stray_blocks > 0")
    )
    return (
        join_group_totals(
            tile_components, largest_components, ["hood"], "members", "doc_id"
        )
        .selectExpr(
            "hood",
            "doc_id",
            "if(doc_id = core, 0, 1) AS turn",
            """if(root = core, stray_blocks + pmod(xxhash64(doc_id), core_blocks),
                pmod(xxhash64(doc_id), stray_blocks)) AS own""",
            "explode(sequence(0, stray_blocks + if(root = core, 0, core_blocks) - 1)) AS other",
        )
        .where("own != other")
        .selectExpr(
            "hood",
            "least(own, other) AS block",
            "greatest(own, other) AS other_block",
            "doc_id",
            "turn",
        )
    )


def _find_spanning_edges(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (`source`, `target`) edges with the same connected components as the full similarity graph."""
    non_blank = texts.where(col("text").rlike(r"[^\x20\x09-\x0D]"))
    digests = non_blank.selectExpr(
        "doc_id", "octet_length(text) AS bytes", "unhex(sha2(text, 256)) AS digest"
    )
    digests = materialize_as_table(digests)
    exact_duplicates = with_group_totals(
        digests,
        ["digest"],
        "doc_id",
        "copies > 1",
        copies=count("*"),
        root=F.min("doc_id"),
    )
    exact_duplicates = materialize_as_table(
        exact_duplicates.where("doc_id != root").select("doc_id", "root")
    )

    prefixes = find_shared_prefixes(
        texts, similarity, digests.agg(F.sum("bytes")).first()[0] or 0
    )
    prefixes = prefixes.join(
        broadcast_if_small(exact_duplicates, exact_duplicates.count()), "doc_id", "anti"
    )
    members = materialize_as_table(build_neighbourhoods(prefixes))
    anchors = [F.min(struct("rank", "doc_id"))["doc_id"]]
    anchors += [
        min_by("doc_id", xxhash64("doc_id", lit(seed)))
        for seed in range(_RANDOM_ANCHORS)
    ]
    neighbourhoods = members.groupBy("hood").agg(
        count("*").alias("members"),
        ceil(F.sum("size") / _get_shingles_per_block(texts)).alias("blocks"),
        array_distinct(array(*anchors)).alias("anchors"),
    )
    neighbourhoods = materialize_as_table(neighbourhoods.where("members > 1"))

    tile_components = _search_tiles(
        _assign_blocks(members, neighbourhoods), texts, similarity
    )
    oversized = neighbourhoods.where("blocks > 1").select("hood")
    if num_oversized := oversized.count():
        oversized_members = tile_components.join(
            broadcast_if_small(oversized, num_oversized), "hood", "semi"
        )
        tile_components = tile_components.union(
            _search_tiles(_assign_unmatched_tiles(oversized_members), texts, similarity)
        )
    return (
        tile_components.where("doc_id != least")
        .select("doc_id", "least")
        .union(exact_duplicates)
        .toDF("source", "target")
    )


def _deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep one row per id, choosing the lexicographically greatest text. All rows with a null id are kept.

    Only rows with duplicate ids are grouped, so a few duplicates do not shuffle the whole corpus.
    """
    duplicate_ids = (
        documents.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
    )
    duplicate_ids = materialize_as_table(duplicate_ids.select("doc_id"))
    if not (num_duplicate_ids := duplicate_ids.count()):
        return documents
    id_lookup = broadcast_if_small(duplicate_ids, num_duplicate_ids)
    df = select_with_passthrough(
        documents, [], doc_id=col("doc_id"), text=coalesce("text", lit(""))
    )
    duplicate_groups = df.join(id_lookup, "doc_id", "semi").groupBy("doc_id")
    deduplicated = materialize_as_table(
        duplicate_groups.agg(max_by("carried", "text").alias("carried"))
    )
    unique_rows = (
        df.where("doc_id IS NOT NULL")
        .join(id_lookup, "doc_id", "anti")
        .select("carried.*")
    )
    if num_duplicate_ids > max_broadcast_rows(documents.sparkSession):
        unique_rows = materialize_as_table(unique_rows)
    return unique_rows.union(deduplicated.select("carried.*")).union(
        documents.where("doc_id IS NULL")
    )


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), "text")


def _find_components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return (`doc_id`, `component_id`) for documents with a near duplicate. Expects one row per id."""
    edges = _find_spanning_edges(
        _texts(documents).where("doc_id IS NOT NULL"), similarity
    )
    components = materialize_as_table(connected_components(edges))
    labelled = with_group_totals(
        components, ["component"], "node", component_id=F.min("node")
    )
    return labelled.selectExpr("node AS doc_id", "component_id")


def cluster_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows, returning `doc_id`, `n_shingles` and `component_id` for each.

    `component_id` is the smallest id in the document's connected component, including its own. Null or
    blank texts have no shingles and match nothing. Rows with a null id also match nothing and get a null
    `component_id`. Rows that share an id count as one document, matched on their lexicographically
    greatest text. Other columns are ignored, and empty input produces empty output.
    """

    def count_shingles(batches: Batches) -> Iterator[Iterable]:
        for batch in slice_text_batches(batches):
            yield batch["doc_id"], list(
                map(len, similarity.sets(utf8_texts(batch["text"])))
            )

    clusters = materialize_as_table(
        _find_components(_deduplicate_by_id(documents), similarity)
    )
    return (
        map_batches(_texts(documents), count_shingles, "doc_id long, n_shingles long")
        .join(broadcast_if_small(clusters, clusters.count()), "doc_id", "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, preserving all columns.

    Rows with a null id and documents without words are never clustered with others, so all are kept.
    """
    documents = _deduplicate_by_id(documents)
    duplicates = _find_components(documents, similarity).where("doc_id != component_id")
    return exclude_keys(documents, col("doc_id"), duplicates.select("doc_id"))
