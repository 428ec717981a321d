"""Build the host-level link graph and run personalised PageRank on it."""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from tablework.llm.urls import extract_host
from tablework.operators.skew import get_hot_key_threshold, lookup_join
from tablework.staging import stage, staged_result

DAMPING = 0.85
TOLERANCE = 0.01
# Iterations between score checkpoints, which bounds recomputation after an executor is lost.
STEPS_PER_WRITE = 5

_ANCHOR_PATTERN = r"(?i)<a\s[^<>]*+"
_ABSOLUTE_HREF_PATTERN = (
    r"""(?i)\shref\s*+=\s*+["']?+\s*+(?:https?:)?+(//[^/?#\s"'\\]++)"""
)
# Matches rel values indicating that the page does not endorse the link target.
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*+=\s*+["']?+[\w ]{0,100}\b(?:nofollow|sponsored|ugc)\b"""
)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct cross-host (source, target) pairs from the pages' anchor tags.

    Relative links (same host) and links marked nofollow, sponsored or ugc are excluded.
    """

    def extract_target_host(anchor: Column) -> Column:
        return extract_host(
            concat(lit(":"), regexp_extract(anchor, _ABSOLUTE_HREF_PATTERN, 1))
        )

    anchors = regexp_extract_all("html", lit(_ANCHOR_PATTERN), 0)
    outlinks = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_PATTERN)
    )
    targets = explode(array_distinct(transform(outlinks, extract_target_host))).alias(
        "target"
    )
    links = pages.select(extract_host(col("url")).alias("source"), targets)
    return links.filter("source != '' AND target NOT IN ('', source)").distinct()


@staged_result
def personalised_pagerank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the ``score`` of each ``node`` reachable from ``seeds``, in multiple graphs at once.

    ``edges`` are distinct (graph, source, target) rows and ``seeds`` distinct (graph, node) rows.
    Each seed starts with unit mass, and each node splits a ``damping`` fraction of its incoming
    mass evenly among its targets. A score is the total mass a node receives; normalising a graph's
    scores gives its personalised PageRank. Iteration stops once each seed's residual mass is at
    most ``tolerance``, so how far one seed propagates does not depend on the others.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    node_keys = ["graph", "node"]
    edges = edges.selectExpr("graph", "source AS node", "target")
    degrees = stage(edges.groupBy(*node_keys).agg(count("*").alias("degree")))

    # Salt the edges of high-degree nodes into blocks, and shuffle edges once for all iterations.
    n_blocks = ceil(col("degree") / get_hot_key_threshold(edges.sparkSession))
    edges = lookup_join(edges, degrees, node_keys, "inner")
    edges = edges.select(
        *node_keys, pmod(xxhash64("target"), n_blocks).alias("block"), "target"
    )
    edges = (
        edges.repartition(*node_keys, "block")
        .sortWithinPartitions(*node_keys, "block")
        .persist()
    )

    def propagate_scores(nodes: DataFrame) -> DataFrame:
        # Block -1 has no edges and carries the score forward, so an iteration reads its input once.
        last_block = coalesce(when(col("moving") > 0, n_blocks - 1), lit(-1))
        outgoing = nodes.join(degrees, node_keys, "left").select(
            *node_keys,
            "score",
            explode(sequence(lit(-1), last_block)).alias("block"),
            (col("moving") * damping / col("degree")).alias("share"),
        )
        contributions = outgoing.join(edges, [*node_keys, "block"], "left").selectExpr(
            "graph",
            "coalesce(target, node) AS node",
            "IF(block < 0, score, 0D) AS held",
            "IF(target IS NULL, 0D, share) AS share",
        )
        agg_exprs = expr("sum(held + share) AS score"), expr("sum(share) AS moving")
        return contributions.groupBy(*node_keys).agg(*agg_exprs)

    try:
        nodes = stage(seeds.selectExpr(*node_keys, "1D AS score", "1D AS moving"))
        for iterations in batched(
            range(math.ceil(math.log(tolerance, damping))), STEPS_PER_WRITE
        ):
            if (
                nodes.filter("moving > 0")
                .join(degrees, node_keys, "left_semi")
                .isEmpty()
            ):
                break
            for _ in iterations:
                nodes = propagate_scores(nodes)
            nodes = stage(nodes)
    finally:
        edges.unpersist()
    return nodes.drop("moving")
