"""Cluster the solutions to a task by code structure.

A solution's *shape* keeps keywords, operators and punctuation and masks identifiers, numbers and
strings. Each solution is linked to its nearest neighbour in the same folder, if similar enough,
and the connected components are the clusters, so their number need not be set in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
)

from matchprint.functions.text import IDENTIFIER
from matchprint.functions.winnowing import Winnowing
from matchprint.operators.copies.corpus import signatures, to_source_documents
from matchprint.operators.copies.groups import CopyGroups
from matchprint.operators.copies.overlap import Scopes
from matchprint.operators.copies.pairs import labels_differ, add_reverse_pairs
from matchprint.operators.copies.search import find_seed_pairs, search
from matchprint.operators.graphs import connected_components
from matchprint.operators.skew import unite, with_group_totals
from matchprint.sources.scratch import materialize

# The C# keywords that determine control flow or show how data is handled.
STRUCTURE_WORDS = (
    "await break case catch class continue do else finally for foreach if in lock new return "
    "switch throw try using while yield"
).split()

# Shapes have a small alphabet, so a k-gram must span about two statements to be distinctive.
SHAPE_SCHEME = Winnowing(k=24, w=6)


def code_shape(text: Column | str) -> Column:
    """Mask strings, identifiers and numbers in normalised source with one placeholder, and remove spaces."""
    identifier_pattern = rf"\b(?!(?:{'|'.join(STRUCTURE_WORDS)})\b){IDENTIFIER}"
    masked = regexp_replace(text, rf'"[^"]*+"|{identifier_pattern}|[0-9]++', "x")
    return replace(masked, lit(" "), lit(""))


def _jaccard() -> Column:
    return expr("shared / (inspected.size + instance.size - shared)")


def _to_neighbour_rows(pairs: DataFrame) -> DataFrame:
    neighbour = struct(_jaccard().alias("similarity"), "instance.path", "instance.id")
    return pairs.select(col("inspected.id").alias("node"), neighbour.alias("neighbour"))


def _find_candidate_pairs(shapes: DataFrame) -> DataFrame:
    """Pair each shape with every candidate that could be at least as similar as its best seed match.

    The Jaccard index never exceeds the probe's containment, so the best seed score sets a minimum overlap.
    """
    seed_pairs = add_reverse_pairs(
        find_seed_pairs(shapes, shapes, ["folder"], labels_differ("id"))
    )
    lower_bounds = seed_pairs.groupBy("inspected.id").agg(
        F.max(_jaccard()).alias("bar")
    )
    min_overlap = greatest(floor(col("bar") * size("tokens")), lit(1))
    probes = shapes.join(lower_bounds, "id", "left").withColumn("required", min_overlap)
    return search(materialize(probes), scope=["folder"])


def cluster_by_approach(
    files: DataFrame, min_similarity: float = 0.3, scheme: Winnowing = SHAPE_SCHEME
) -> DataFrame:
    """Return one row per file with its cluster and its similarity to its nearest neighbour.

    `batch_path` is the cluster's smallest path. Similarity is the Jaccard index of the shapes'
    fingerprints, and the nearest-neighbour search is exact for folders of any size. Within a folder,
    files that contain no code form one cluster with a null similarity.
    """
    fingerprinted = signatures(
        to_source_documents(files).withColumn("text", code_shape("text")), scheme
    )
    copy_groups = CopyGroups.of(fingerprinted, ["folder"], path=F.min("path"))
    shapes = copy_groups.groups
    scopes = Scopes.of(shapes, ["folder"])
    neighbours = _to_neighbour_rows(
        scopes.compare_small(shapes).where(labels_differ("id"))
    )
    if scopes.searched:
        neighbours = unite(
            neighbours,
            _to_neighbour_rows(_find_candidate_pairs(scopes.searched.crowded(shapes))),
        )

    nearest = materialize(
        neighbours.groupBy("node").agg(F.max("neighbour").alias("best"))
    )
    edges = nearest.where(col("best.similarity") >= min_similarity)
    clusters = connected_components(
        edges.selectExpr("node AS source", "best.id AS target")
    )

    assignments = (
        shapes.selectExpr("id AS node", "digest", "copies")
        .join(nearest, "node", "left")
        .join(clusters, "node", "left")
        .join(copy_groups.members, "digest")
        .selectExpr(
            "member.path",
            "coalesce(component, node) AS batch",
            "if(copies > 1, 1D, coalesce(best.similarity, 0D)) AS nearest_similarity",
        )
    )
    assignments = materialize(
        fingerprinted.select("path", "folder")
        .join(assignments, "path", "left")
        .fillna(-1, ["batch"])
    )
    aggregates = {"batch_path": F.min("path"), "batch_size": count("*")}
    clustered = with_group_totals(
        assignments, ["folder", "batch"], "path", **aggregates
    )
    return clustered.select("path", "folder", *aggregates, "nearest_similarity")
