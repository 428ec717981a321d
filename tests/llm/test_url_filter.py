import random
from itertools import product

import numpy as np
import pytest

from tablework.llm.corpus import URL_RULES
from tablework.llm.link_graph import extract_host_links, personalised_pagerank
from tablework.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tests.helpers import rows
from tests.llm.samples import PAGE_SCHEMA

SEED_SCHEMA = "host string, verdict string"


def page(page_id, host, *targets):
    links = "".join(f'<a href="https://{target}/x">link</a>' for target in targets)
    return page_id, f"http://{host}/", links


def test_longest_matching_rule_takes_precedence(frame, cluttered):
    rules = [*URL_RULES, Rule(ALLOW, "t.net", "/a"), Rule(BLOCK, "net", "/abc")]
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?u=a://b/c", "example.org", "", None, ALLOW),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, ALLOW),
        ("http://casino.com/fr/\n", "casino.com", "/fr/\n", "com/fr/", ALLOW),
        ("http://casino.com/en/", "casino.com", "/en/", None, BLOCK),
        ("http://t.net/abc", "t.net", "/abc", "net/abc", BLOCK),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages = [(page_id, row[0], None) for page_id, row in enumerate(expected)]
    seeds_df = frame(SEED_SCHEMA, [("casino.com", BLOCK)])
    result_df = filter_urls(
        cluttered(PAGE_SCHEMA, [*pages, *[(None, None, "")] * 2]), rules, seeds_df
    )
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == [
        *[(None, "", "", None, ALLOW)] * 2,
        *((page_id, *row[1:]) for page_id, row in enumerate(expected)),
    ]


def test_trust_propagates_forward_and_distrust_backward(frame):
    pages = [
        page(1, "good.org", "cited.net", "reporter.net"),
        page(2, "reporter.net", "casino.com"),
        *[page(3, "farm.net", "casino.com")] * 2,
        page(4, "feeder.net", "farm.net"),
        page(5, "casino.com", "victim.net"),
        page(6, "victim.net"),
        page(7, "alone.net"),
    ]
    seeds_df = frame(SEED_SCHEMA, [("casino.com", BLOCK), ("good.org", ALLOW)])
    result_df = filter_urls(frame(PAGE_SCHEMA, pages), seeds=seeds_df)
    results_by_host = {
        host: rest for host, *rest in rows(result_df, "host", "verdict", "distrust")
    }
    assert results_by_host["farm.net"] == [BLOCK, pytest.approx(0.85 / 2)]
    assert results_by_host["feeder.net"] == [BLOCK, pytest.approx(0.85**2 / 2)]
    assert results_by_host["reporter.net"] == [ALLOW, pytest.approx(0.85 / 2)]
    assert results_by_host["victim.net"] == results_by_host["alone.net"] == [ALLOW, 0]
    assert results_by_host["casino.com"] == [BLOCK, 1]


def test_unrelated_seeds_do_not_affect_distrust_propagation(frame):
    chain = [
        page(1, "a.net", "casino.com"),
        page(2, "b.net", "a.net"),
        page(3, "c.net", "b.net"),
    ]
    isolated_pages = [
        page(page_id, f"spam.site{page_id}.net") for page_id in range(4, 1000)
    ]
    blocked_hosts = [
        "casino.com",
        *(f"spam.site{page_id}.net" for page_id in range(4, 1000)),
    ]
    seeds_df = frame(SEED_SCHEMA, [(host, BLOCK) for host in blocked_hosts])
    result_df = filter_urls(
        frame(PAGE_SCHEMA, chain + isolated_pages), seeds=seeds_df
    ).filter("page_id < 4")
    assert rows(result_df, "page_id", "verdict", "distrust") == [
        (hops, BLOCK, pytest.approx(0.85**hops)) for hops in (1, 2, 3)
    ]


def test_hostname_keyword_alone_does_not_block_host(frame):
    pages = [
        page(1, "ads.college.edu", "college.edu"),
        page(2, "reader.net", "anti-spam.net"),
        page(3, "gambling-help.org", "casino.com"),
        page(4, "poker.net", "casino.com"),
        page(5, "farm.net", "poker.net"),
    ]
    result_df = filter_urls(frame(PAGE_SCHEMA, pages), [Rule(ALLOW, "org")])
    assert rows(result_df.filter(f"verdict = '{BLOCK}'"), "page_id") == [(4,), (5,)]
    assert rows(result_df.filter("trust > 0"), "page_id") == [(3,)]


def test_verdicts_match_brute_force_with_100k_rules(spark, frame):
    rng, damping = random.Random(4), 0.5
    hosts = [
        f"{subdomain}h{idx}.{tld}"
        for subdomain in ("", "m.")
        for idx in range(8)
        for tld in "xy"
    ]
    paths = ["", "/", "/a", "/ab", "/a/b", "/b"]
    rules = [(ALLOW, "x", "/a"), (BLOCK, "y", "/ab")]
    rules += [tuple(map(rng.choice, ([ALLOW, BLOCK], hosts, paths))) for _ in range(25)]
    unmatched_rules_df = spark.range(100_000).selectExpr(
        f"'{BLOCK}'", "concat('idle', id, '.x')", "'/'"
    )
    # Edges only point to higher-indexed hosts (a DAG), so propagation terminates with exact scores.
    edges = np.triu(np.random.default_rng(4).random((32, 32)) < 0.15, 8)
    seeds = {0: ALLOW, 1: ALLOW, 2: ALLOW, 29: BLOCK, 30: BLOCK, 31: BLOCK}

    def solve_pagerank(adjacency, verdict):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        seed_mask = [seeds.get(idx) == verdict for idx in range(32)]
        return np.linalg.solve(np.eye(32) - damping * transition.T, seed_mask)

    trust = solve_pagerank(edges, ALLOW)
    distrust = solve_pagerank(edges.T, BLOCK)
    pages, expected = [], []
    for (idx, host), path in product(enumerate(hosts), paths):
        matching_rules = [
            (len(domain + prefix), verdict == BLOCK, domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        link_verdict = (
            BLOCK
            if distrust[idx] >= 0.11 and distrust[idx] > trust[idx] + 1e-12
            else ALLOW
        )
        expected.append(
            (
                len(pages),
                *max(matching_rules, default=(None, seeds.get(idx, link_verdict)))[-2:],
            )
        )
        _, _, html = page(0, host, *np.array(hosts)[edges[idx]])
        pages.append((len(pages), f"http://{host}{path}", html))
    result_df = filter_urls(
        frame(PAGE_SCHEMA, pages),
        frame("verdict string, host string, path string", rules).union(
            unmatched_rules_df
        ),
        frame(SEED_SCHEMA, [(hosts[idx], verdict) for idx, verdict in seeds.items()]),
        min_distrust=0.11,
        damping=damping,
    )
    assert rows(result_df, "page_id", "rule", "verdict") == expected


def test_pagerank_matches_exact_solution_with_split_hub(frame, hot):
    rng = random.Random(2)
    num_nodes = 30
    damping = 0.3
    edges = {(0, node) for node in range(1, num_nodes)}
    edges |= {tuple(rng.sample(range(num_nodes), 2)) for _ in range(50)}
    scores_df = personalised_pagerank(
        frame("graph int, source int, target int", [(0, *edge) for edge in edges]),
        frame("graph int, node int", [(0, 0), (0, 1)]),
        damping,
        tolerance=0.003,
    )
    transition = np.zeros((num_nodes, num_nodes))
    transition[tuple(zip(*edges, strict=True))] = 1
    transition /= np.maximum(transition.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transition.T, np.arange(num_nodes) < 2
    )
    assert [score for _, _, score in rows(scores_df)] == pytest.approx(
        expected, abs=0.001
    )


def test_extracts_only_unsponsored_external_anchor_links(frame):
    html = """<A class=x HREF = 'HTTPS://One.net/a'><a href=//two.net><a href="/local">
        <a href="http://self.net/"><a href="http://paid.net" rel="external sponsored">
        <a href="mailto:a@b.net"><link href="http://style.net"><a href="/out?to=http://via.net">"""
    pages = [(1, "http://self.net", "<a " * 200_000 + html), (2, None, html)]
    links = rows(extract_host_links(frame(PAGE_SCHEMA, pages)))
    assert links == [("self.net", "one.net"), ("self.net", "two.net")]


def test_handles_empty_input(frame):
    assert rows(filter_urls(frame(PAGE_SCHEMA, []))) == []
