import html
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import concat, lit, md5, regexp_extract, regexp_replace

from tablework.llm import site_style
from tablework.llm.page_outline import parse_outline
from tablework.llm.site_style import extract_main_text
from tests.helpers import rows
from tests.llm.samples import PAGE_SCHEMA, prose

TEMPLATE = """<html><body><div><div>Daily Example</div><div>World Sport Culture Weather</div></div>
    <div><div>{article}</div><div><p>Follow us for more.</p><p>Ask for our brochure.</p></div></div>
    <div><p>Printed on recycled electrons by the staff of this paper, all year round.</p>
    <div>{teaser}</div><p>Visitor {number}</p></div>"""


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a&amp;b&nbsp;&#233; <b>c</b>d\n e<br>f<p>g", ["a&b é cd e f", "g"]),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p> -->x",
            ["x"],
        ),
        ("a<div>b</div>c<hr>d</span></div>", ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><th>e</table>", [*"abcde"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button></p>", ["ae"]),
        (
            '<div style="display: none"><div>a</div>b</div>1 < 2 &amp;lt;<a href="x',
            ["1 < 2 &lt;"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "loose text", "implied ends", "hidden", "broken", "deep"],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for _, text in parse_outline(markup, "site")[1]] == blocks


# The malformed markup is synthetic test data.
@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("a<![x y]>b<![>c<![if IE]>d<![endif]><![CDATA[e]]>", ["abcd"]),
        (f"<p id='&#{'9' * 5000}'>&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        ("<div>a</p>b</br>c</div>", ["a", "b c"]),
        (
            "a<a hidden>b</a><i style='DISPLAY : none'>c</i>d<b style=visibility:hidden>e",
            ["ad"],
        ),
        (
            "<body style='display:none'><p>a <span class='inline-ad'>Buy!</span>b",
            ["a b"],
        ),
    ],
    ids=[
        "marked sections",
        "endless references",
        "stray ends",
        "hidden inline",
        "inline advert",
    ],
)
def test_parses_text_blocks_from_edge_case_markup(markup, blocks):
    assert [text for _, text in parse_outline(markup, "site")[1]] == blocks


def test_parser_handles_fuzzed_markup():
    rng = random.Random(6)
    fragments = [
        *"<>/=&;'\" é9\0",
        *"</ <! <![ ]]> <!-- --> <? &# &#x d800 CDATA[ p a hidden".split(),
    ]
    fragments += [
        f"<{slash}{tag}>"
        for tag in "a article h1 p svg td".split()
        for slash in ("", "/")
    ]
    for _ in range(20_000):
        nodes, blocks = parse_outline(
            "".join(rng.choices(fragments, k=rng.randint(1, 15))), "site"
        )
        assert all(
            node_index < len(nodes) and text == text.strip() != ""
            for node_index, text in blocks
        )


def test_style_tree_removes_template_without_markup_hints(frame, either_path):
    articles = [
        [prose(i, 5), "A line in most articles.", prose(i + 20, 40)] for i in range(11)
    ]
    articles.append(["Brief."])
    html_pages = [
        TEMPLATE.format(
            article="<p>".join(["", *blocks]), teaser=prose(50 + i, 2), number=i
        )
        for i, blocks in enumerate(articles)
    ]
    # On another site, the same text at the same DOM position counts as main content.
    other_site_page = (12, "http://other.net/", "<div><div>Daily Example</div></div>")
    site_pages = [
        (i, f"http://paper.net/{i}", page) for i, page in enumerate(html_pages)
    ]
    extracted_df = extract_main_text(
        frame(PAGE_SCHEMA, [*site_pages, other_site_page]), markup_weights={}
    )
    assert rows(extracted_df, "page_id", "text") == list(
        enumerate([*map("\n\n".join, articles), "Daily Example"])
    )


def test_uses_markup_hints_when_style_tree_is_inconclusive(cluttered):
    story = prose(1, 30)
    long_story = prose(2, 200_000)
    semantic_html = f"""<header><h1>Site</h1></header><div class="cookieNotice">We bake.</div>
        <form><div class="with-sidebar"><main><article><header><h1>Title</h1></header><p>{story}
        <div class="ad-slot">Buy!</div><ul><li><a href="/x">Source</a></ul>
        <article>First!</article></article><div>Unnamed teaser.</div></main>
        <aside>{prose(3, 90)}</aside></div></form><section id="comments"><p>Nice.</section>"""
    plain_html = f'<div><a href="/a">One</a> <a href="/b">Two</a></div><div><p>{long_story}</p></div>'
    opaque_class_html = f"""<div class="x">Buy now.</div><div class="y"><h1>Title</h1>{story}</div>
        <div class="y">Second part.</div><div class="z">Imprint.</div>"""
    misleading_html = f"""<article class="post tag-social"><h1>Title</h1>
        <section id="related-work">Kept.</section></article><div id="comments">{story}</div>"""
    near_duplicate_template = (
        "<article><h1>Same</h1><blockquote>Same too.</blockquote><p>{}</p></article>"
    )
    pages = [
        (1, "http://lone.net/", semantic_html),
        (2, "http://plain.net/", plain_html),
        *[(3, "http://copies.net/", f"<p>{story}</p>")] * 3,
        *(
            (4, "http://near.net/", near_duplicate_template.format(letter))
            for letter in "abcd"
        ),
        (
            5,
            "http://empty.net/",
            "<nav>Menu</nav><article></article><footer>End</footer>",
        ),
        (6, None, None),
        (7, "http://unnamed.net/", opaque_class_html),
        (8, "http://misleading.net/", misleading_html),
        (None, "", ""),
    ]
    expected = [
        (None, ""),
        (1, f"Title\n\n{story}\n\nSource"),
        (2, long_story),
        *[(3, story)] * 3,
        *((4, f"Same\n\nSame too.\n\n{letter}") for letter in "abcd"),
        (5, ""),
        (6, ""),
        (7, f"Title\n\n{story}\n\nSecond part."),
        (8, "Title\n\nKept."),
    ]
    actual = rows(
        extract_main_text(cluttered(PAGE_SCHEMA, pages)), "page_id", "text", "n_chars"
    )
    assert actual == [(page_id, text, len(text)) for page_id, text in expected]


MISLEADING_TEMPLATES = [
    '<article class="post category-social"><h2>{0}</h2><p>{1}<p>{2}</article>',
    '<article class="social"><h2>{0}</h2><p>{1}<p>{2}</article>',
    '<div class="content no-sidebar"><article><h2>{0}</h2><p>{1}<p>{2}</article></div>',
    '<div class="sidebar-left"><article><h3>{0}</h3><p>{1}<p>{2}</article></div>',
    "<form><div><h2>{0}</h2><p>{1}<p>{2}</div><div>Send us your thoughts.</div></form>",
    '<article><h1>{0}</h1><div class="article-body has-ads"><p>{1}<p>{2}</div></article>',
    "<article><h1>{0}</h1><div class=ads-on><p>{1}<div class=ad><p>{3}</div><p>{2}</div></article>",
    '<article><h1>{0}</h1><p>{1}<p class="share-price">{2}</article>',
    '<article><h1>{0}</h1><p>{1}<section id="menu"><p>{2}</section></article>',
    "<main><header><h1>{0}</h1></header><p>{1}<p>{2}</main>",
    "<main><header><h1>{0}</h1></header><article><p>{1}<p>{2}</article></main>",
    "<h1>{0}</h1><article><p>{1}<h2>{2}</h2></article>",
    '<div><h1>{0}</h1><p>{1}<p>{2}</div><div id="disqus_thread"><p>{3}<p>{4}</div>',
    '<div><h2>{0}</h2><p>{1}<p>{2}<div id="disqus_thread"><h2>Replies</h2><p>{4}</div></div>',
    '<article><h1>{0}</h1><p>{1}<p>{2}<section id="comments"><p>{4}</section></article>',
    '<div class="post"><header><h1>{0}</h1></header><p>{1}<p>{2}</div><div>{3}</div>',
    "<aside><h1>{0}</h1><p>{1}<p>{2}<div>Tell a friend.</div></aside>",
    "<div><h1>{0}</h1><p>{1}<p>{2}</div><article><p>The same teaser on every page.</article>",
]


def test_extracts_articles_despite_misleading_markup(frame):
    layout = """<header><h1>The Site</h1></header><nav><a href="/">Home</a></nav>{}
        <div class="sidebar"><h2>About</h2><p>We write.</div><footer>Imprint</footer>"""
    pages, expected = [], []
    for site, body in enumerate(MISLEADING_TEMPLATES):
        for page_id in range(20 * site, 20 * site + 20):
            texts = [
                prose(5 * page_id + i, size)
                for i, size in enumerate([4, 70, 20, 6, 300])
            ]
            pages.append(
                (page_id, f"http://{site}.net/", layout.format(body.format(*texts)))
            )
            expected.append((page_id, "\n\n".join(texts[:3])))
    actual = rows(extract_main_text(frame(PAGE_SCHEMA, pages)), "page_id", "text")
    assert {
        MISLEADING_TEMPLATES[page_id // 20]
        for page_id, _ in set(expected) - set(actual)
    } == set()


def test_importance_scores_match_reference_implementation(frame, monkeypatch):
    rng = random.Random(5)
    trees = []
    original_style_tree = site_style._style_tree

    def generate_div():
        parts = (
            f"<{rng.choice(['p', 'h3'])}>{prose(rng.randrange(6), 3)}" for _ in range(2)
        )
        return f"<div>{''.join(parts)}</div>"

    def spy_style_tree(outlines):
        trees.append(
            rows(
                tree_df := original_style_tree(outlines),
                "node",
                "presentation",
                "content",
            )
        )
        return tree_df

    html_pages = [
        f"{prose(50 + i, 3)}{generate_div()}{generate_div() * (i % 2)}"
        for i in range(30)
    ]
    monkeypatch.setattr(site_style, "_style_tree", spy_style_tree)
    extract_main_text(
        frame(
            PAGE_SCHEMA,
            [(i, "http://a/", page) for i, page in enumerate(html_pages * 2)],
        )
    )

    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    max_entropy = math.log(len(html_pages) + 1)
    for nodes, blocks in (parse_outline(page, "a") for page in html_pages):
        for node in nodes:
            style_counts[node.id][tuple(node.style)] += 1
        for node_index, text in set(blocks):
            text_counts[nodes[node_index].id][text] += 1
    assert [node for node, _, _ in trees[0]] == sorted(style_counts)
    for node, presentation, content in trees[0]:
        probabilities = [
            count / style_counts[node].total() for count in style_counts[node].values()
        ]
        assert presentation == pytest.approx(
            -sum(p * math.log(p) for p in probabilities) / max_entropy
        )
        terms = [
            (len(text) * count, math.log(count))
            for text, count in text_counts[node].items()
        ]
        entropy = sum(weight * log_count for weight, log_count in terms) / sum(
            weight for weight, _ in terms
        )
        assert content == pytest.approx(1 - entropy / max_entropy)


def test_extracts_crawled_articles_with_and_without_semantic_tags(spark, data_root):
    def extract_expected_article(page):
        inner_html = re.search(r"(?s)<article>(.*)</article>", page)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages_df = spark.read.parquet(f"{data_root}/sf0.1/pages.parquet")
    expected = [
        (page_id, extract_expected_article(page))
        for page_id, page in rows(pages_df, "page_id", "html")
    ]
    assert rows(extract_main_text(pages_df), "page_id", "text") == expected

    tree_only_rows = rows(
        extract_main_text(pages_df, markup_weights={}), "page_id", "text"
    )
    assert len(set(tree_only_rows) & set(expected)) > 0.95 * len(expected)

    # Menus vary between pages on the same host in this crawl, so treat each distinct menu as a site.
    site_url = concat(lit("http://"), md5(regexp_extract("html", "<nav>.*</nav>", 0)))
    generic_html = regexp_replace(
        "html", r"<(/?)(?:nav|article|footer|div)[^>]*>", "<$1div>"
    )
    stripped_html = regexp_replace(generic_html, r"</?a( [^>]*)?>|&copy; \S+", "")
    stripped_df = pages_df.withColumns({"url": site_url, "html": stripped_html})
    assert rows(extract_main_text(stripped_df), "page_id", "text") == expected


def test_empty_input(frame):
    assert rows(extract_main_text(frame(PAGE_SCHEMA, []))) == []
