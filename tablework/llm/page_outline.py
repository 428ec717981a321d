"""Parse an HTML page into a tree of layout nodes and the text blocks they contain.

A node's id is a hash of its path of tags, ids and classes from the root. The same position in two
pages that share a template therefore has the same id, and pages can be merged by grouping on id.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags by category: elements without visible prose, void elements, layout containers, text
# blocks and site boilerplate.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header main menu nav ol section table td th ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# ARIA roles and id/class keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement adverts".split())
_COMMENT_WORDS = frozenset("comment comments disqus replies reply responses".split())
_BOILERPLATE_WORDS = (
    _ADVERT_WORDS
    | _COMMENT_WORDS
    | frozenset(
        "banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav navbar "
        "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
        "sponsored subscribe widget".split()
    )
)
# Classes such as no-sidebar or category-social describe a state or topic, not the node's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|topic|with|without)[-_]\S*"
)
_TITLE_RANKS = {"h1": 2, "h2": 1}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_HIDDEN_STYLE_PATTERN = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A layout element of a page.

    ``look`` is its signature: the tag plus its class and id words. ``style`` lists its children's
    signatures, with consecutive duplicates collapsed.

    ``is_furniture`` means its tag or role identifies it as boilerplate, while ``is_named`` means it
    only has a boilerplate-like name. Such a node may also be a user comment (``is_reply``), or a
    form or explicit ad (``is_insert``).
    """

    id: int
    parent: int
    look: str = ""
    tag: str = ""
    is_furniture: bool = False
    is_named: bool = False
    is_reply: bool = False
    is_insert: bool = False
    is_container: bool = False
    has_paragraph: bool = False
    heading: int = 0
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


def parse_outline(html: str, site: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Return a page's nodes, parents first, and its (node index, text) blocks in document order.

    Character references are decoded and whitespace is collapsed. Malformed or truncated markup is
    tolerated.
    """
    parser = _OutlineParser(hash_text(site))
    # Python rejects integers with thousands of digits, and eight already exceed every code point.
    parser.feed(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    if not _TRUNCATED_MARKUP_PATTERN.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.nodes, parser.blocks


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit integer."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class _OpenElement(NamedTuple):
    tag: str = ""
    node: int = 0
    is_unseen: bool = False
    in_article: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self, root_id: int):
        super().__init__()
        self.nodes = [Node(root_id, parent=-1)]
        self.blocks: list[tuple[int, str]] = []
        self._numbers: dict[int, int] = {}
        self._siblings: Counter = Counter()
        self._open = [_OpenElement()]
        self._open_tags = Counter()
        self._pieces, self._in_link = [], False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        is_block = tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS
        if (is_block or tag == "hr") and self._open[-1].tag not in _NON_CONTENT_TAGS:
            self.end_block()
            while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_innermost()
        attributes = dict(attrs)
        if tag == "br":
            self.handle_data(" ")
        elif (
            tag in _NON_CONTENT_TAGS
            or attributes
            and _should_skip_element(tag, attributes)
        ):
            self._push(self._open[-1]._replace(tag=tag, is_unseen=True))
        elif tag == "a":
            self._in_link = "href" in attributes
        elif is_block:
            self._enter_block(tag, attributes)
        elif self._open_tags[tag]:
            self._push(self._open[-1]._replace(tag=tag))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            if tag in _CONTAINER_TAGS or tag in _TEXT_BLOCK_TAGS:
                self.end_block()
                self._in_link = False
            while self._close_innermost() != tag:
                pass
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "p" and not self._open[-1].is_unseen:
            self.end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip from ``<![`` to the next ``>``, as browsers do; the base class usually raises."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._pieces.append(data)
            if self._in_link:
                self.nodes[element.node].link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1].node, text))
            self.nodes[self._open[-1].node].chars += len(text)
        self._pieces.clear()

    def _enter_block(self, tag: str, attributes: dict) -> None:
        parent = self._open[-1]
        classes = (
            _MODIFIER_CLASS_PATTERN.sub("", attributes["class"])
            if attributes.get("class")
            else ""
        )
        id_words = _split_name(attributes.get("id"))
        words = _split_name(classes)
        # Inside an article, a multi-word id is a section anchor generated from its heading.
        if len(id_words) == 1 or not parent.in_article:
            words += id_words
        role = attributes.get("role")
        semantic_tag = role if role in ("article", "main") else tag
        is_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        # Inside an article, a nested article is a user comment and a header contains the title.
        is_reply = (
            parent.in_article
            and semantic_tag == "article"
            or not _COMMENT_WORDS.isdisjoint(words)
        )
        is_header = not parent.in_article and (tag == "header" or "header" in words)
        has_boilerplate_name = (
            tag == "form"
            or is_reply
            or is_header
            or not _BOILERPLATE_WORDS.isdisjoint(words)
        )

        node_idx = parent.node
        is_layout = (
            tag in _CONTAINER_TAGS or tag in _TITLE_RANKS
        ) and not parent.in_article
        if words or is_layout or is_boilerplate or has_boilerplate_name:
            node_idx = self._child(
                parent.node, " ".join([tag, *words]), tag in _CONTAINER_TAGS
            )
            node = self.nodes[node_idx]
            node.tag, node.is_furniture = semantic_tag, is_boilerplate
            node.is_named, node.is_reply = has_boilerplate_name, is_reply
            node.is_insert = tag == "form" or not _ADVERT_WORDS.isdisjoint(
                classes.split()
            )
        else:
            self._add_to_style(node_idx, tag)
        if tag in _TITLE_RANKS:
            self.nodes[node_idx].heading = max(
                self.nodes[node_idx].heading, _TITLE_RANKS[tag]
            )
        self.nodes[node_idx].has_paragraph |= tag == "p"
        self._push(
            _OpenElement(
                tag,
                node_idx,
                parent.is_unseen,
                parent.in_article or semantic_tag == "article",
            )
        )

    def _child(self, parent_idx: int, signature: str, is_container: bool) -> int:
        """Get or create a child node and return its index.

        Containers with the same signature are distinguished by order; paragraphs share one node.
        """
        self._add_to_style(parent_idx, signature)
        self._siblings[parent_idx, signature] += is_container
        node_id = hash_text(
            f"{signature} {self._siblings[parent_idx, signature]}",
            self.nodes[parent_idx].id,
        )
        if node_id not in self._numbers:
            self._numbers[node_id] = len(self.nodes)
            self.nodes.append(
                Node(node_id, parent_idx, signature, is_container=is_container)
            )
        return self._numbers[node_id]

    def _add_to_style(self, node_idx: int, signature: str) -> None:
        if self.nodes[node_idx].style[-1:] != [signature]:
            self.nodes[node_idx].style.append(signature)

    def _push(self, element: _OpenElement) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _split_name(name: str | None) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)] if name else []


def _should_skip_element(tag: str, attributes: dict) -> bool:
    """Return whether an element is hidden or is an inline ad, which has no node to prune later.

    A hidden body is not skipped, because such pages reveal it once their scripts have loaded.
    """
    if tag in _VOID_TAGS or tag in ("body", "html"):
        return False
    if tag in ("a", "ins", "span") and _ADVERT_WORDS & set(
        _split_name(attributes.get("class"))
    ):
        return True
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )
