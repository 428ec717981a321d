"""Main text extraction from web pages using a style tree per site.

Pages on the same host share a template: the article varies, while the surrounding structure and
text stay the same. The page trees are merged, and each node gets two importance scores from 0 to 1.
Presentation importance is the entropy of its child arrangements across pages. Content importance
is one minus the entropy of its texts' distribution across pages (Yi, Liu and Li, "Eliminating noisy
information in web pages for data mining", 2003). Branches that score low on both are pruned from
each page. Weighted by text length, the scores also identify the main branch, which contains the
site's titles and most of its unique content. Content outside that branch is downweighted.

Entropy cannot distinguish comments from articles and gives no signal for single-page sites, so a
node's content is also weighted by markup hints and by its fraction of non-link text. Weights are
finite and non-zero, so with enough pages the tree can override the markup in either direction.

Pages are parsed once, in their input partitions. Trees are merged by aggregating hashes, so a large
site is never collected in a single task.
"""

import operator
from collections.abc import Iterator, Mapping
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr
from xxhash import xxh3_64_intdigest

from tablework.llm.batches import slice_batches
from tablework.llm.page_marks import (
    ARTICLE,
    FURNITURE,
    INSIDE,
    OUTSIDE,
    SUSPECT,
    aggregate_ancestors,
    classify_nodes,
    aggregate_descendants,
)
from tablework.llm.page_outline import Node, hash_text, parse_outline
from tablework.llm.urls import extract_host
from tablework.operators.skew import lookup_join
from tablework.session import to_arrow_batch, arrow_schema
from tablework.staging import stage, staged_result

MIN_IMPORTANCE = 0.5
MARKUP_WEIGHTS = {
    FURNITURE: 0.02,
    OUTSIDE: 0.05,
    SUSPECT: 0.7,
    INSIDE: 2.0,
    ARTICLE: 8.0,
}
MIN_CONFIDENT_PAGES = 5
"""Minimum distinct pages for a site's tree to select a main branch and override markup hints."""

_MAIN_BRANCH_FRACTION = 0.75
_OFF_MAIN_BRANCH_WEIGHT = 0.3
_OUTLINE_SCHEMA = """
    page_id bigint, url string, site bigint, layout bigint, digest bigint,
    nodes array<struct<id: bigint, parent: int, look: bigint, style: bigint, has_heading: boolean,
        is_heading: boolean, weight: double, prose: double>>,
    features array<struct<node: bigint, feature: bigint, chars: int>>,
    blocks array<struct<node: int, text: string>>"""


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    markup_weights: Mapping[str, float] = MARKUP_WEIGHTS,
) -> DataFrame:
    """Return the page_id, url, main ``text`` and ``n_chars`` for each (page_id, url, html) row.

    The text consists of the retained blocks in page order, joined by two line feeds. A branch is
    pruned if its importance is below ``min_importance``, unless it contains most of the important
    content for that layout. If ``markup_weights`` is empty, tag and class name hints carry no
    weight and only the style tree is used.

    Null html produces empty text. Pages without a host are treated as one site. Duplicate rows and
    identical pages each produce output but count once in the tree. Long pages are not truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    pages_with_host = pages.select(
        "page_id", "url", extract_host(col("url")).alias("host"), "html"
    )
    parse_pages = partial(
        _parse_pages, dict(markup_weights), arrow_schema(_OUTLINE_SCHEMA)
    )
    outlines = stage(pages_with_host.mapInArrow(parse_pages, _OUTLINE_SCHEMA))

    @arrow_udf("array<boolean>")
    def compute_keep_masks(nodes: pa.Array, importances: pa.Array) -> pa.Array:
        trees = zip(nodes.to_pylist(), importances.to_pylist(), strict=True)
        return pa.array(
            [_compute_keep_mask(*tree, min_importance) for tree in trees],
            pa.list_(pa.bool_()),
        )

    scored = lookup_join(outlines, _compute_layout_importances(outlines), ["layout"])
    text_expr = (
        "concat_ws('\n\n', filter(blocks, block -> kept[block.node]).text) AS text"
    )
    flagged = scored.withColumn("kept", compute_keep_masks("nodes", "importances"))
    return flagged.selectExpr("page_id", "url", text_expr).selectExpr(
        "*", "bigint(length(text)) n_chars"
    )


def _style_tree(outlines: DataFrame) -> DataFrame:
    """Compute importance scores, mean ``chars`` and page count for each merged tree ``node``."""
    styles_expr = "transform(nodes, one -> struct(one.id AS node, one.style)) AS styles"
    pages = stage(
        outlines.selectExpr("site", "digest", styles_expr, "features").distinct()
    )
    style_counts = (
        pages.selectExpr("site", "inline(styles)")
        .groupBy("site", "node", "style")
        .count()
    )
    style_stats = style_counts.groupBy("site", "node").agg(
        expr("sum(count) AS pages"),
        expr("ln(sum(count)) - sum(count * ln(count)) / sum(count) AS style_entropy"),
    )
    grouped_features = pages.selectExpr("inline(features)").groupBy("node", "feature")
    text_stats = (
        grouped_features.agg(count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("node")
        .agg(
            expr("sum(chars) AS chars"), expr("sum(chars * ln(pages)) AS text_entropy")
        )
    )
    # Adding one avoids division by zero for single-page sites and lowers confidence in small ones.
    sites = pages.groupBy("site").agg(expr("ln(count(*) + 1) AS most_entropy"))
    return lookup_join(
        stage(style_stats.join(text_stats, "node", "left")), sites, ["site"]
    ).selectExpr(
        "node",
        "style_entropy / most_entropy AS presentation",
        "1 - coalesce(text_entropy / chars, 0) / most_entropy AS content",
        "coalesce(chars, 0) / pages AS chars",
        "pages",
    )


@staged_result
def _compute_layout_importances(outlines: DataFrame) -> DataFrame:
    """Look up node importances once per layout. Pages with the same nodes share a layout."""
    layouts = outlines.selectExpr("layout", "nodes.id AS ids").distinct()
    layout_nodes = stage(
        layouts.selectExpr("layout", "posexplode(ids) AS (place, node)")
    )
    importances_expr = (
        "sort_array(collect_list(struct(place, presentation, content, chars, pages)))"
    )
    scored_nodes = lookup_join(layout_nodes, _style_tree(outlines), ["node"], "inner")
    return scored_nodes.groupBy("layout").agg(
        expr(importances_expr).alias("importances")
    )


def _parse_pages(
    weights: Mapping[str, float], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_node_record(node: Node, label: str) -> tuple:
        hashes = hash_text(node.look), hash_text(",".join(node.style))
        non_link_fraction = max(node.chars - node.link_chars, 1) / max(node.chars, 1)
        heading_flags = node.heading > 0, node.heading > 0 and not node.is_container
        return (
            node.id,
            node.parent,
            *hashes,
            *heading_flags,
            weights.get(label, 1.0),
            non_link_fraction,
        )

    def parse_page(
        page_id: int | None, url: str | None, host: str, html: str | None
    ) -> tuple:
        nodes, blocks = parse_outline(html or "", host)
        labels = classify_nodes(nodes, blocks)
        feature_lengths = {
            (nodes[i].id, _hash_text_feature(text, labels[i])): len(text)
            for i, text in blocks
        }
        features = [(*feature, chars) for feature, chars in feature_lengths.items()]
        layout = hash_text(str([node.id for node in nodes]))
        digest = hash_text("\n".join(text for _, text in blocks))
        node_records = list(map(build_node_record, nodes, labels))
        return page_id, url, nodes[0].id, layout, digest, node_records, features, blocks

    for pages in slice_batches(batches, "html"):
        yield to_arrow_batch(map(parse_page, *pages.to_pydict().values()), schema)


def _hash_text_feature(text: str, label: str) -> int:
    """Hash text, ignoring digits outside articles so dates and counters do not make it unique."""
    ignored_bytes = b"" if label in (ARTICLE, INSIDE, SUSPECT) else b"0123456789"
    return xxh3_64_intdigest(text.encode().translate(None, ignored_bytes)) >> 1


def _compute_keep_mask(
    nodes: list[dict], importances: list[dict], threshold: float
) -> list[bool]:
    """Return, for each node of a page, whether to keep the text it directly contains."""
    nodes = [node | stats for node, stats in zip(nodes, importances, strict=True)]
    parents = [node["parent"] for node in nodes]
    has_enough_pages = nodes[0]["pages"] >= MIN_CONFIDENT_PAGES
    if has_enough_pages:
        main_branch_mask = _compute_main_branch_mask(nodes, parents, threshold)
        for node, in_main_branch in zip(nodes, main_branch_mask, strict=True):
            node["weight"] *= 1.0 if in_main_branch else _OFF_MAIN_BRANCH_WEIGHT
    node_importances = list(map(_compute_node_importance, nodes))
    node_scores = [
        node["chars"] * importance
        for node, importance in zip(nodes, node_importances, strict=True)
    ]
    # Low-weight text is dropped anyway, so discount it to avoid pruning its whole branch.
    branch_chars = aggregate_descendants(
        parents, (node["chars"] * min(node["weight"], 1.0) for node in nodes)
    )
    branch_scores = aggregate_descendants(parents, node_scores)

    def is_majority(score: float) -> bool:
        return 2 * score > branch_scores[0]

    def should_keep_branch(i: int) -> bool:
        content = branch_scores[i] / branch_chars[i] if i and branch_chars[i] else 1.0
        importance = 1 - (1 - content) * (1 - nodes[i]["presentation"])
        return importance >= threshold or is_majority(branch_scores[i])

    def should_override_markup(i: int) -> bool:
        """Check whether a branch has most of the page's score but only low-weight body text."""
        return (
            has_enough_pages
            and max_body_weights[i] < threshold
            and is_majority(branch_scores[i])
        )

    def should_keep_text(i: int) -> bool:
        if override_mask[i]:
            return (
                main_branch_mask[i]
                and nodes[i]["prose"] * nodes[i]["content"] >= threshold
            )
        is_dominant = is_majority(node_scores[i]) and nodes[i]["weight"] >= threshold
        return node_importances[i] >= threshold or is_dominant

    body_weights = (
        node["weight"] if node["chars"] and not node["is_heading"] else 0
        for node in nodes
    )
    max_body_weights = aggregate_descendants(parents, body_weights, max)
    override_mask = aggregate_ancestors(
        parents, map(should_override_markup, range(len(nodes)))
    )
    branch_keep_mask = aggregate_ancestors(
        parents, map(should_keep_branch, range(len(nodes))), operator.and_
    )
    return [
        is_branch_kept and should_keep_text(i)
        for i, is_branch_kept in enumerate(branch_keep_mask)
    ]


def _compute_node_importance(node: dict) -> float:
    return min(node["weight"] * node["prose"] * node["content"], 1.0)


def _compute_main_branch_mask(
    nodes: list[dict], parents: list[int], threshold: float
) -> list[bool]:
    """Flag the nodes in the deepest branch that contains the title and most of the unique content.

    Sibling branches with the same ``look`` are included. Without a title, the whole page is flagged.
    """
    branch_scores = aggregate_descendants(
        parents, (node["chars"] * _compute_node_importance(node) for node in nodes)
    )
    heading_indices = (i for i, node in enumerate(nodes) if node["has_heading"])
    title_indices = (i for i in heading_indices if nodes[i]["content"] >= threshold)
    main_index = max(
        title_indices, key=lambda i: min(nodes[i]["weight"], 1.0), default=0
    )
    while (
        main_index
        and branch_scores[main_index] < _MAIN_BRANCH_FRACTION * branch_scores[0]
    ):
        main_index = parents[main_index]
    sibling_key = itemgetter("parent", "look")
    return aggregate_ancestors(
        parents,
        (sibling_key(node) == sibling_key(nodes[main_index]) for node in nodes),
        operator.or_,
    )
