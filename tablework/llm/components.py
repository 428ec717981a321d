"""Compute the connected components of an arbitrarily large graph by star contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from tablework.operators.skew import lookup_join
from tablework.staging import stage

EDGE_SCHEMA = "node bigint, root bigint"

_MAX_BUFFERED_EDGES = 1_000_000
_EDGES_PER_SALT = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an integer edge list to its ``root``, the smallest id in its component.

    Roots are omitted from the result. Each iteration applies pointer jumping, repartitions the
    edges by node, and contracts each partition locally. A component is never collected into one
    task: its members only point to its root. Chains shorten by a constant factor per iteration.
    Edges are deduplicated first, and are salted as long as any node has a high degree.
    """
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    stars = stage(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    while (max_roles := _get_max_node_roles(stars)) > 1:
        next_roots = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("onward")
        )
        joined = lookup_join(stars, next_roots, ["root"])
        compressed = joined.selectExpr("node", "least(root, onward) AS root")
        salt = pmod(F.hash("root"), lit(math.ceil(max_roles / _EDGES_PER_SALT)))
        stars = stage(
            compressed.distinct()
            .repartition("node", salt)
            .mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
    return stars


def contract_to_stars(edges: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract edges, given as arrays of shape (2, n), into stars with the same connectivity.

    The edge buffer is bounded, and each flush emits at most one edge per member node.
    """
    buffer, n_buffered = [], 0
    for pairs in edges:
        if pairs.size:
            buffer.append(pairs)
            n_buffered += pairs.shape[1]
        if n_buffered >= _MAX_BUFFERED_EDGES:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _contract_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_member = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_member], "root": nodes[roots[is_member]]})


def _get_max_node_roles(stars: DataFrame) -> int:
    """Return the maximum out-degree, counting one extra for a root. This is 1 at convergence."""
    endpoints_by_node = stars.selectExpr(
        "posexplode(array(node, root)) AS (is_root, node)"
    ).groupBy("node")
    role_count = expr("sum(1 - is_root) + max(is_root) AS roles")
    return endpoints_by_node.agg(role_count).agg(F.max("roles")).first()[0] or 0
