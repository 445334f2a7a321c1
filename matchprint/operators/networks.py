"""Iterative message passing over a graph without reshuffling its edges.

Nodes are hashed into node partitions (`homes`) and edges into edge partitions (`parts`) of bounded
size, and both are materialized once. In a superstep, each node partition sends each edge partition
one packed array with the values it needs, and the edge partitions return the messages for each node.
Edges are partitioned by target, except that edges into a hub are partitioned by source to avoid skew.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64

from matchprint.functions.packed import Arrays, pack_arrays, unpack_arrays
from matchprint.operators.skew import broadcast_if_small
from matchprint.session import max_group_rows, packed_rows_per_task
from matchprint.sources.scratch import materialize, materialize_as_bucketed_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MESSAGE_SCHEMA = "block int, sender int, data binary"
_BLOCK_SCHEMA = (
    "layer int, block int, data binary, peers array<int>, routes array<binary>"
)


class VertexProgram(NamedTuple):
    """Message-passing callbacks. Each takes and returns arrays with one element per node, edge or message.

    `start(nodes)` returns the first layer's initial values. `gather(edges, values)` returns an edge
    partition's messages in ascending `target` order. `edges["source"]` indexes the values; in a
    single-layer graph, `edges["own"]` also indexes each target's value. `update(nodes, messages)` returns
    a node partition's new values from the messages of all edge partitions, with `target` remapped to
    index the nodes. Values named in `kept` stay local and are not sent.
    """

    start: Callable[[Arrays], Arrays]
    gather: Callable[[Arrays, Arrays], Arrays]
    update: Callable[[Arrays, Arrays], Arrays]
    kept: tuple[str, ...] = ()


def _to_numpy_arrays(rows: pa.Table) -> Arrays:
    return {
        name: rows[name].to_numpy()
        for name in rows.drop_columns(["layer", "block"]).column_names
    }


def _take_from_arrays(arrays: Arrays, indices: np.ndarray | slice) -> Arrays:
    return {name: array[indices] for name, array in arrays.items()}


def _slice_by_partition(partition_ids: np.ndarray) -> Iterator[tuple[int, slice]]:
    bounds = pairwise(
        [*np.flatnonzero(np.diff(partition_ids, prepend=-1)), len(partition_ids)]
    )
    return ((int(partition_ids[start]), slice(start, stop)) for start, stop in bounds)


def _index_unique_ids(
    ids: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the unique ids sorted by (partition, id), their partitions, and each input id's index."""
    encoded = pa.array(ids).dictionary_encode()
    unique_ids = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    partition_by_code = np.empty(len(unique_ids), np.int32)
    partition_by_code[codes] = partition_ids
    order = np.lexsort((unique_ids, partition_by_code))
    return (
        unique_ids[order],
        partition_by_code[order],
        np.argsort(order).astype(np.int32)[codes],
    )


def _block(rows: pa.Table, data: Arrays, routes: dict[int, bytes]) -> pa.Table:
    block = rows.select(["layer", "block"])[:1].append_column(
        "data", pa.array([pack_arrays(**data)])
    )
    block = block.append_column("peers", pa.array([list(routes)], pa.list_(pa.int32())))
    return block.append_column(
        "routes", pa.array([list(routes.values())], pa.list_(pa.binary()))
    )


def _build_edge_partition(rows: pa.Table) -> pa.Table:
    """Pack a partition's edges with locally indexed endpoints and the ids needed from each node partition."""
    edges = _to_numpy_arrays(rows)
    edge_count = len(rows)
    targets, target_partitions, edges["target"] = _index_unique_ids(
        edges["target"], edges.pop("target_home")
    )
    ids, partition_ids = edges["source"], edges.pop("source_home")
    if edges.pop("is_one_layer")[0]:
        ids, partition_ids = np.append(ids, targets), np.append(
            partition_ids, target_partitions
        )
    ids, partition_ids, indices = _index_unique_ids(ids, partition_ids)
    edges["source"] = indices[:edge_count]
    edges = _take_from_arrays(
        edges, np.argsort(edges["target"].astype(np.int64) << 32 | edges["source"])
    )
    edges |= {
        "own": indices[edge_count:],
        "targets": targets,
        "target_homes": target_partitions,
    }
    return _block(
        rows,
        edges,
        {
            peer: pack_arrays(id=ids[span])
            for peer, span in _slice_by_partition(partition_ids)
        },
    )


def _build_node_partition(rows: pa.Table, requests: pa.Table) -> pa.Table:
    """Pack a partition's nodes sorted by id, with the delta-encoded indices each edge partition needs."""
    nodes = _to_numpy_arrays(rows.sort_by("id"))
    requested_indices = (
        np.searchsorted(nodes["id"], unpack_arrays(ids)["id"])
        for ids in requests["routes"]
    )
    routes = (
        pack_arrays(steps=np.diff(indices, prepend=0).astype(np.int32))
        for indices in requested_indices
    )
    return _block(rows, nodes, dict(zip(requests["part"].to_pylist(), routes)))


def _serialize_messages(
    block: pa.Table, messages: Iterable[tuple[int, Arrays]]
) -> pa.Table:
    rows = [
        {
            "block": peer,
            "sender": block["block"][0].as_py(),
            "data": pack_arrays(**data),
        }
        for peer, data in messages
    ]
    schema = pa.schema({"block": pa.int32(), "sender": pa.int32(), "data": pa.binary()})
    return pa.Table.from_pylist(rows, schema)


def _concat_messages(inbox: pa.Table) -> Arrays:
    """Concatenate message arrays in sender order. If there are no messages, every array is empty."""
    messages = [unpack_arrays(data) for data in inbox.sort_by("sender")["data"]]
    concatenated = defaultdict(lambda: np.empty(0, np.int64))
    for name in messages[0] if messages else ():
        concatenated[name] = np.concatenate([message[name] for message in messages])
    return concatenated


def _compute_node_values(
    program: VertexProgram, partition: pa.Table, inbox: pa.Table | None
) -> tuple[np.ndarray, Arrays]:
    """Return a partition's node ids and updated values, or initial values if `inbox` is None."""
    nodes = unpack_arrays(partition["data"][0])
    if inbox is None:
        return nodes["id"], program.start(nodes)
    messages = _concat_messages(inbox)
    messages["target"] = np.searchsorted(nodes["id"], messages["target"])
    return nodes["id"], program.update(nodes, messages)


def _deliver_messages(
    blocks: DataFrame, layer: int, messages: DataFrame, handler: Callable, schema: str
) -> DataFrame:
    cogrouped = (
        blocks.where(f"layer = {layer}")
        .groupBy("block")
        .cogroup(messages.groupBy("block"))
    )
    return cogrouped.applyInArrow(handler, schema)


class Network(NamedTuple):
    """A partitioned, layered graph with edges from each layer to the next and from the last to the first."""

    homes: DataFrame
    parts: DataFrame
    layers: int

    @classmethod
    def of(cls, nodes: DataFrame, edges: DataFrame, layers: int = 1) -> "Network":
        """Partition and materialize (`layer`, `id`, `degree`) nodes and (`layer`, `source`, `target`) edges.

        `degree` is an upper bound on a node's in-degree, and an edge belongs to its target's layer. Both inputs
        may have extra non-null numeric columns for the vertex program. `nodes` is scanned several times.
        """
        spark = nodes.sparkSession
        is_hub = col("degree") > max_group_rows(spark)
        layer_stats = nodes.groupBy("layer").agg(
            F.sum("degree").alias("edges"), count_if(is_hub).alias("hubs")
        )
        edge_count, hub_count = layer_stats.agg(F.max("edges"), F.sum("hubs")).first()
        min_partitions = math.ceil((edge_count or 0) / packed_rows_per_task(spark))
        num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
        partition_ids = {
            name: pmod(xxhash64(name), num_partitions).cast("int")
            for name in ("id", "source", "target")
        }

        nodes = nodes.withColumn("id", col("id").cast("long"))
        edges = edges.withColumns(
            {name: col(name).cast("long") for name in ("source", "target")}
        )
        partitioned = edges.withColumn("block", partition_ids["target"])
        if hub_count:
            hubs = nodes.where(is_hub).selectExpr(
                "layer", "id AS target", "true AS is_hub"
            )
            flagged_edges = edges.join(
                broadcast_if_small(hubs, hub_count), ["layer", "target"], "left"
            )
            block = when(col("is_hub"), partition_ids["source"]).otherwise(
                partition_ids["target"]
            )
            partitioned = flagged_edges.select(*edges.columns, block.alias("block"))
        routing_cols = {
            "source_home": partition_ids["source"],
            "target_home": partition_ids["target"],
        }
        partitioned = partitioned.repartition(num_partitions, "block").withColumns(
            routing_cols | {"is_one_layer": lit(layers == 1)}
        )
        edge_partitions = partitioned.groupBy("layer", "block").applyInArrow(
            _build_edge_partition, _BLOCK_SCHEMA
        )
        edge_partitions = materialize_as_bucketed_table(
            edge_partitions, num_partitions, "block"
        )

        source_layer = f"pmod(layer - 1, {layers}) AS layer"
        requests = edge_partitions.selectExpr(
            source_layer, "block AS part", "inline(arrays_zip(peers, routes))"
        )
        requests = requests.withColumnRenamed("peers", "block").groupBy(
            "layer", "block"
        )
        grouped_nodes = (
            nodes.drop("degree")
            .withColumn("block", partition_ids["id"])
            .groupBy("layer", "block")
        )
        node_partitions = grouped_nodes.cogroup(requests).applyInArrow(
            _build_node_partition, _BLOCK_SCHEMA
        )
        return cls(
            materialize_as_bucketed_table(node_partitions, num_partitions, "block"),
            edge_partitions.drop("peers", "routes"),
            layers,
        )

    def advance(
        self, program: VertexProgram, messages: DataFrame | None = None, laps: int = 1
    ) -> DataFrame:
        """Return the first layer's messages after `laps` full passes, resuming from `messages` if given."""
        for layer in list(range(self.layers)) * laps:
            messages = self._hop(program, messages, layer)
        return materialize(messages)

    def values(
        self, program: VertexProgram, messages: DataFrame, schema: str
    ) -> DataFrame:
        """Apply `messages` to the first layer and return each node's `id` and the values in `schema`."""

        def emit_values(partition: pa.Table, inbox: pa.Table) -> pa.Table:
            ids, values = _compute_node_values(program, partition, inbox)
            return pa.table({"id": ids} | values)

        return _deliver_messages(
            self.homes.drop("peers", "routes"),
            0,
            messages,
            emit_values,
            f"id long, {schema}",
        )

    def _hop(
        self, program: VertexProgram, messages: DataFrame | None, layer: int
    ) -> DataFrame:
        is_first_superstep = messages is None

        def scatter(partition: pa.Table, inbox: pa.Table) -> pa.Table:
            _, values = _compute_node_values(
                program, partition, None if is_first_superstep else inbox
            )
            values = {
                name: array
                for name, array in values.items()
                if name not in program.kept
            }
            payloads = (
                _take_from_arrays(values, np.cumsum(unpack_arrays(route)["steps"]))
                for route in partition["routes"][0]
            )
            return _serialize_messages(
                partition, zip(partition["peers"][0].as_py(), payloads)
            )

        def gather(partition: pa.Table, inbox: pa.Table) -> pa.Table:
            edges = unpack_arrays(partition["data"][0])
            gathered = program.gather(edges, _concat_messages(inbox))
            target_partitions, gathered["target"] = (
                edges[name][gathered["target"]] for name in ("target_homes", "targets")
            )
            return _serialize_messages(
                partition,
                (
                    (peer, _take_from_arrays(gathered, span))
                    for peer, span in _slice_by_partition(target_partitions)
                ),
            )

        if is_first_superstep:
            messages = self.homes.sparkSession.range(0).selectExpr("int(id) AS block")
        scattered = _deliver_messages(
            self.homes, layer, messages, scatter, _MESSAGE_SCHEMA
        )
        return _deliver_messages(
            self.parts, (layer + 1) % self.layers, scattered, gather, _MESSAGE_SCHEMA
        )
