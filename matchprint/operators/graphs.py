"""Graph algorithms on edge lists that take a logarithmic number of iterations regardless of diameter."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from matchprint.operators.skew import Crowds, join_group_totals
from matchprint.session import max_group_rows, task_count_for_rows
from matchprint.sources.scratch import materialize, materialize_iteration

# The first iterations rank nodes by id, so a star centred on its smallest node contracts in one step.
_ORDERED_PASSES = 2


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each (`source`, `target`) edge and its reverse."""
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)))


def _priority(node_col: str, iteration: int) -> Column:
    rank = lit(0) if iteration < _ORDERED_PASSES else xxhash64(node_col, lit(iteration))
    return struct(rank.alias("draw"), col(node_col).alias("node"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: Crowds
) -> DataFrame:
    """Relabel both endpoints of each edge using the `node` to `component` mapping in `representatives`."""
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        keyed_edges = edges.select(
            col(endpoint).alias("node"),
            opposite,
            xxhash64(*edges.columns).alias("edge"),
        )
        edges = hot_keys.lookup(keyed_edges, representatives, "edge").select(
            col("component").alias(endpoint), opposite, "edge"
        )
    return edges.drop("edge")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in an undirected (`source`, `target`) edge list.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into its
    lowest-priority neighbour, which shrinks any graph by a constant factor per iteration.
    High-degree nodes do not cause skew: representatives are chosen by aggregation, and joins on
    those nodes are salted. Each component is identified by one of its nodes.
    """
    levels = []
    max_degree = max_group_rows(edges.sparkSession)
    edges = materialize(edges.select("source", "target"))
    for iteration in count():
        min_priority = least(
            _priority("source", iteration), F.min(_priority("target", iteration))
        )
        assignments = (
            add_reverse_edges(edges)
            .groupBy("source")
            .agg(min_priority["node"], F.count("*"))
        )
        assignments = materialize(assignments.toDF("node", "component", "degree"))
        representatives = assignments.drop("degree")
        hot_keys = Crowds.among(assignments, ["node"], "degree", max_degree)
        levels.append((representatives, hot_keys))
        contracted_edges = _contract_edges(edges, representatives, hot_keys)
        remaining_edges = contracted_edges.where("source != target").select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges = materialize_iteration(remaining_edges.distinct(), iteration)
        if edges.isEmpty():
            break

    components, _ = levels.pop()
    for representatives, hot_keys in reversed(levels):
        # Only neighbours merge into a node, so a representative with many members is already a hot key.
        members = hot_keys.lookup(
            representatives.toDF("follower", "node"), components, "follower", "left"
        )
        components = members.selectExpr(
            "follower AS node", "coalesce(component, node) AS component"
        )
    return components


def find_roots(forest: DataFrame) -> DataFrame:
    """Return (`node`, `root`, `depth`) for a forest of (`node`, `parent`), where a root's parent is null.

    Every parent must be listed as a node, and there must be no cycles. Uses pointer jumping: each
    iteration doubles the distance covered by unresolved nodes. Ancestors that become hot keys are salted.
    """
    is_root = col("parent").isNull()
    state = materialize(
        forest.select(
            "node",
            coalesce("parent", "node").alias("root"),
            when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("finished"),
        )
    )
    for iteration in count():
        unresolved = state.where(~col("finished"))
        if unresolved.isEmpty():
            break
        ancestors = state.toDF("root", "next_root", "further", "next_finished")
        updated = (
            Crowds.hot_keys(unresolved, ["root"])
            .lookup(unresolved, ancestors, "node")
            .select("node", "next_root", col("depth") + col("further"), "next_finished")
        )
        state = materialize_iteration(state.where("finished").union(updated), iteration)
    return state.drop("finished")


def find_directed_triangles(edges: DataFrame) -> DataFrame:
    """Find each directed 3-cycle among distinct (`source`, `target`, `weight`) edges exactly once.

    Returns `nodes`, in edge order, and the edge `weights`. Each cycle is enumerated only from its
    lowest-degree node, which avoids pairing all neighbours of a high-degree node. Two-edge paths
    through the lowest-degree nodes are counted first to bound the number of paths joined per task.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    edge_count = edges.count()
    edge_tasks = task_count_for_rows(spark, edge_count)
    degrees = materialize(add_reverse_edges(edges).groupBy("source").count())
    ranked_edges = edges
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        degree_col = f"{endpoint}_degree"
        ranked_edges = join_group_totals(
            ranked_edges,
            degrees.toDF(endpoint, degree_col),
            [endpoint],
            degree_col,
            opposite,
            tasks=edge_tasks,
        )
    is_ascending = struct("source_degree", "source") < struct("target_degree", "target")
    pivot_node = when(is_ascending, col("source")).otherwise(col("target"))
    ranked_edges = materialize(
        ranked_edges.select(
            "source",
            "target",
            "weight",
            is_ascending.alias("rises"),
            pivot_node.alias("a"),
        )
    )
    path_counts = ranked_edges.groupBy("a").agg(
        expr("count_if(rises) * count_if(NOT rises) AS paths")
    )
    path_tasks = task_count_for_rows(
        spark, edge_count + (path_counts.agg(F.sum("paths")).first()[0] or 0)
    )

    out_edges = ranked_edges.where("rises").selectExpr(
        "a", "target AS b", "weight AS ab"
    )
    in_edges = ranked_edges.where("NOT rises").selectExpr(
        "source AS c", "a", "weight AS ca"
    )
    closing_edges = edges.selectExpr("source AS b", "target AS c", "weight AS bc")
    return (
        out_edges.repartition(edge_tasks, "a")
        .join(in_edges.repartition(edge_tasks, "a"), "a")
        .repartition(path_tasks, "b", "c")
        .join(closing_edges.repartition(path_tasks, "b", "c"), ["b", "c"])
        .select(
            array("a", "b", "c").alias("nodes"),
            array("ab", "bc", "ca").alias("weights"),
        )
    )
