"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.relational import aggregate
from candlemill.operators.lookup import salted_join
from candlemill.sources.scratch import staged

# Once the graph has at most this many edges, the remaining components are computed in a single task.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a representative node of its ``component``.

    In each iteration, every node merges into the node with the lowest hash among itself and its neighbours. This
    shrinks the graph by a constant factor, even along chains, and needs only aggregations and joins.
    """
    edges = staged(edges.filter("a != b"))
    mappings = []
    while edges.count() > max_local_edges:
        incident_edges = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        priorities = ", ".join(
            f"struct(xxhash64({col}, {len(mappings)}) AS priority, {col} AS id)"
            for col in "ab"
        )
        mapping = staged(
            aggregate(
                incident_edges, ["node"], f"min(least({priorities})).id AS component"
            )
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a != b"
        )
        edges = staged(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally,
        edges.selectExpr("a AS node", "b AS component").schema,
    )
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", staged(labels))
    return labels


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node ID in each node's component, for IDs below ``num_nodes`` and edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = salted_join(
        df, labels.toDF(column, "label"), column, ", ".join(df.columns), "left"
    )
    return joined.withColumn(column, F.coalesce("label", column)).selectExpr(
        *df.columns
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[col] for col in "ab" for batch in batches]
        ).dictionary_encode()
        roots = find_component_roots(
            len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(roots),
            }
        )
