"""Classify the nodes of a single page as content or boilerplate based on its markup.

An id or class name is weak evidence: ``share-price`` is not a share button. A node with a
boilerplate-like name is labeled boilerplate only if its position or structure confirms it.
Otherwise the decision is left to the style tree.
"""

import operator
from collections.abc import Callable, Iterable

from tablework.llm.page_outline import Node

# Node labels, in order: boilerplate; outside the article; boilerplate-like name but positioned like
# content; no specific signal; a styled part of the article; the article itself.
FURNITURE = "furniture"
OUTSIDE = "outside"
SUSPECT = "suspect"
PLAIN = "plain"
INSIDE = "inside"
ARTICLE = "article"


def aggregate_descendants(
    parents: list[int], values: Iterable, combine: Callable = operator.add
) -> list:
    """Combine each node's value with those of its descendants. Parents must precede children."""
    totals = list(values)
    for idx in range(len(parents) - 1, 0, -1):
        totals[parents[idx]] = combine(totals[parents[idx]], totals[idx])
    return totals


def aggregate_ancestors(
    parents: list[int], values: Iterable, combine: Callable = operator.add
) -> list:
    """Combine each node's value with those of its ancestors."""
    totals = list(values)
    for idx in range(1, len(parents)):
        totals[idx] = combine(totals[parents[idx]], totals[idx])
    return totals


def classify_nodes(nodes: list[Node], blocks: list[tuple[int, str]]) -> list[str]:
    """Return a label for every node of a page outline."""
    page = _PageTree(nodes, [idx for idx, _ in blocks])
    article_idx, is_declared = page.article()
    # Without a declared article, exclude only nodes outside the wrapper and its matching siblings.
    wrapper_key = nodes[article_idx].parent, nodes[article_idx].look
    is_content_root = [
        not is_declared and (node.parent, node.look) == wrapper_key for node in nodes
    ]
    is_content_root[article_idx] = True
    in_content = aggregate_ancestors(page.parents, is_content_root)
    is_candidate = [
        node.is_named and in_content[idx] and not is_content_root[idx]
        for idx, node in enumerate(nodes)
    ]
    is_suspect = aggregate_ancestors(page.parents, is_candidate)
    is_plain = [
        in_content[idx] and not is_suspect[idx] and not page.furniture[idx]
        for idx in page.numbers
    ]
    is_confirmed = aggregate_ancestors(
        page.parents, page.confirmed(is_candidate, is_plain, article_idx)
    )

    def get_label(idx: int) -> str:
        if page.furniture[idx] or is_confirmed[idx]:
            return FURNITURE
        if not in_content[idx]:
            return FURNITURE if page.doubted[idx] else OUTSIDE
        if is_suspect[idx]:
            return SUSPECT
        return (ARTICLE if idx == article_idx else INSIDE) if is_declared else PLAIN

    title_idx = page.title_before(article_idx)
    return [PLAIN if idx == title_idx else get_label(idx) for idx in page.numbers]


class _PageTree:
    """A page outline with features aggregated over each node's ancestors and descendants."""

    def __init__(self, nodes: list[Node], block_node_indices: list[int]):
        self.nodes = nodes
        self.owners = block_node_indices
        self.numbers = range(len(nodes))
        self.parents = parents = [node.parent for node in nodes]
        self.furniture = aggregate_ancestors(
            parents, (node.is_furniture for node in nodes)
        )
        content_nodes = [
            node if not self.furniture[idx] else Node(0, 0)
            for idx, node in enumerate(nodes)
        ]
        self.prose = aggregate_descendants(
            parents, (node.chars - node.link_chars for node in content_nodes)
        )

        # The title is the highest-ranked heading among those under the fewest boilerplate names.
        boilerplate_name_counts = aggregate_ancestors(
            parents, (node.is_named for node in nodes)
        )
        reply_depths = aggregate_ancestors(parents, (node.is_reply for node in nodes))
        ranks = {
            idx: (-boilerplate_name_counts[idx], node.heading)
            for idx, node in enumerate(content_nodes)
            if node.heading > bool(reply_depths[idx])
        }
        best_rank = max(ranks.values(), default=())
        is_title = (
            ranks.get(idx) == best_rank or node.tag == "main"
            for idx, node in enumerate(content_nodes)
        )
        self.has_title = aggregate_descendants(parents, is_title, operator.or_)
        self.doubted = aggregate_ancestors(parents, map(self._is_doubted, self.numbers))

    def article(self) -> tuple[int, bool]:
        """Return the article's node index and whether the markup declares it.

        Picks the most likely declared article, or else the innermost node that contains the title
        and most of the prose.
        """
        candidates = [
            (
                self.has_title[idx] or self._holds_most(idx),
                node.tag == "article",
                self.prose[idx],
                idx,
            )
            for idx, node in enumerate(self.nodes)
            if node.tag in ("article", "main")
            and not (self.furniture[idx] or self.doubted[idx])
        ]
        if candidates:
            return max(candidates)[-1], True
        wrappers = (
            idx for idx in self.numbers if self.has_title[idx] and self._holds_most(idx)
        )
        return max(wrappers, default=0), False

    def confirmed(
        self, is_candidate: list, is_plain: list, article_idx: int
    ) -> Iterable[bool]:
        """Yield whether each node is a candidate confirmed as boilerplate.

        A candidate is confirmed if it is an auxiliary container that lies before or after the main
        text, or is not prose.
        """
        plain_blocks = [
            block_idx
            for block_idx, node_idx in enumerate(self.owners)
            if is_plain[node_idx]
        ] or [0]
        interior_nodes = set(self.owners[plain_blocks[0] : plain_blocks[-1]])
        is_within_text = aggregate_descendants(
            self.parents, (idx in interior_nodes for idx in self.numbers)
        )
        has_paragraph = aggregate_descendants(
            self.parents, (node.has_paragraph for node in self.nodes)
        )
        for idx, node in enumerate(self.nodes):
            is_content = (
                node.tag == "section"
                or self.has_title[idx]
                or self._holds_most(idx, article_idx)
            )
            is_auxiliary = node.is_container and (node.is_reply or not is_content)
            is_prose = is_within_text[idx] and has_paragraph[idx] and not node.is_insert
            yield bool(is_candidate[idx] and is_auxiliary and not is_prose)

    def title_before(self, article_idx: int) -> int | None:
        """Find the last top-ranked heading before an untitled article, ignoring the site header."""
        heading_ranks = aggregate_descendants(
            self.parents, (node.heading for node in self.nodes), max
        )
        preceding = (
            idx
            for idx in range(article_idx)
            if self.nodes[idx].heading > heading_ranks[article_idx]
        )
        in_main = aggregate_ancestors(
            self.parents, (node.tag == "main" for node in self.nodes)
        )
        has_article = aggregate_descendants(
            self.parents, (idx == article_idx for idx in self.numbers)
        )
        is_excluded_root = (
            self.nodes[idx].is_named and not (in_main[idx] or has_article[idx])
            for idx in self.numbers
        )
        is_excluded = aggregate_ancestors(self.parents, is_excluded_root)
        candidates = (
            idx for idx in preceding if not (self.furniture[idx] or is_excluded[idx])
        )
        return max(
            candidates, key=lambda idx: (self.nodes[idx].heading, idx), default=None
        )

    def _holds_most(self, idx: int, root_idx: int = 0) -> bool:
        return 2 * self.prose[idx] > self.prose[root_idx]

    def _is_doubted(self, idx: int) -> bool:
        is_wrapper = (
            self.has_title[idx]
            or self._holds_most(idx)
            and not self.nodes[idx].is_reply
        )
        return self.nodes[idx].is_named and not is_wrapper
