"""Chain resolution and connected components, in a number of passes logarithmic in the path length."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import null_safe_join
from tallyfold.session import register_module_by_value
from tallyfold.sources.staging import stage, stage_with_metric

_JUMPS_PER_PASS = 3
_EDGES_PER_CHUNK = 1_000_000


def resolve_chains(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Follow each ``source`` along ``target`` to a node with no outgoing edge, a null target or a self-loop.

    Each source must have one edge per group. The result has ``source``, ``final``, ``hops`` and ``loops``;
    ``final`` and ``hops`` are null for a path that enters a cycle.
    """
    paths = edges.selectExpr(
        *group_cols,
        "source",
        "coalesce(target, source) AS position",
        "if(target <> source, 1L, 0L) AS hops",
        "coalesce(target = source, true) AS ended",
    )
    num_active = None
    while True:
        # Pointer jumping: each jump appends the whole path of the node reached, so each pass multiplies the distance.
        successors = paths.selectExpr(
            *group_cols,
            "source AS position",
            "position AS next",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        active_paths = paths.where("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = null_safe_join(
                active_paths, successors, [*group_cols, "position"], "left"
            ).selectExpr(
                *group_cols,
                "source",
                "coalesce(next, position) AS position",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        prev_num_active = num_active
        updated_paths = active_paths.union(paths.where("ended"))
        paths, num_active = stage_with_metric(
            updated_paths, "walks", F.expr("count_if(NOT ended)")
        )
        # A chain also contains paths of every shorter length, so if a pass resolves none, only cycles remain.
        if num_active in (0, prev_num_active):
            return paths.selectExpr(
                *group_cols,
                "source",
                "if(ended, position, NULL) AS final",
                "if(ended, hops, NULL) AS hops",
                "NOT ended AS loops",
            )


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Rewrite ``edges`` so that each node points directly to the smallest node in its connected component."""
    endpoints = pa.chunked_array(
        [*edges["node"].chunks, *edges["parent"].chunks]
    ).combine_chunks()
    nodes = endpoints.unique().sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(root[children])}
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _EDGES_PER_CHUNK:
            yield _to_star_edges(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(pa.Table.from_batches(chunk))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    return null_safe_join(edges, min_parents, ["parent"], "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest parent, and attach its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return null_safe_join(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AS is_child"), F.expr("count(*) AS degree")
    )
    return degrees.where("is_child AND degree > 1").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a ``source``/``target`` edge list to ``root``, the minimum of its component.

    This is the large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), written as aggregations and joins so that no task collects all neighbours of a high-degree
    node. Between passes each task merges the edges in its own partition, which eliminates most passes.
    """
    edges = input_edges.where("source <> target").selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    schema = edges.schema.toNullable()
    while True:
        edges = stage(edges.distinct().mapInArrow(_merge_locally, schema), "edges")
        if _is_forest_of_stars(edges):
            return edges.withColumnRenamed("parent", "root")
        edges = _small_star(_large_star(edges))


register_module_by_value(__name__)
