"""Allow or block pages using explicit rules, falling back to host reputation.

Reputation propagates over the host link graph. Trust propagates forward from trusted seeds, since
good sites rarely link to bad ones. Distrust propagates backward from blocked seeds, since the sites
that link to them are mostly bad.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    split,
    struct,
    when,
)

from tablework.llm.link_graph import (
    DAMPING,
    TOLERANCE,
    extract_host_links,
    personalised_pagerank,
)
from tablework.llm.urls import extract_host, extract_path
from tablework.operators.skew import lookup_join
from tablework.session import create_literal_df
from tablework.staging import stage, staged_result

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.1

# Words in a host name that suggest adult, advertising, gambling, drug or spam content.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "gambling",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_RULE_SCHEMA = "verdict string, host string, path string"
_ADDRESS_COLUMNS = ["host", "path"]
_STRICTEST_VERDICT_EXPR = f"IF(any(verdict = '{BLOCK}'), '{BLOCK}', '{ALLOW}')"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[Rule] = (),
    seeds: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify each (page_id, url, html) row as allowed or blocked; other columns are ignored.

    Returns page_id, ``host``, ``path``, the matching ``rule``, the ``verdict``, and the host's
    ``trust`` and ``distrust``. ``rules`` may be a (verdict, host, path) DataFrame of any size. The
    longest matching rule takes precedence, and block rules win ties. If no rule matches, the host's
    verdict from :func:`judge_hosts` applies. It is computed from the (host, verdict) ``seeds``,
    which default to the result of :func:`infer_seed_hosts`.

    A null or hostless URL has an empty host and path and is allowed, like any host with no
    distrust. Null html has no links, and long html is scanned in full. Duplicate rows are each
    classified but add no link weight. Empty input returns no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = create_literal_df(pages.sparkSession, map(astuple, rules), _RULE_SCHEMA)
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).groupBy("host", "path")
    rules = stage(
        rules.agg(expr(f"{_STRICTEST_VERDICT_EXPR} AS verdict")).toDF(
            "domain", "prefix", "verdict"
        )
    )
    url = col("url")
    addresses = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    links = stage(extract_host_links(pages))

    # The rule for a host's root path determines whether it is trusted, so look up that path too.
    hosts = addresses.select("host").union(links.select("target"))
    lookup_keys = addresses.select(*_ADDRESS_COLUMNS).union(
        hosts.withColumn("path", lit("/"))
    )
    rule_matches = _match_rules(lookup_keys.distinct(), rules)
    if seeds is None:
        seeds = infer_seed_hosts(
            links, rule_matches.filter(f"path = '/' AND fitting.verdict = '{ALLOW}'")
        )
    reputations = judge_hosts(links, seeds, min_distrust, damping, tolerance)
    # Rule matches scale with the pages but compress well enough to look broadcastable, so force a
    # shuffle hash join for them.
    enriched = lookup_join(addresses, reputations, ["host"])
    enriched = lookup_join(
        enriched, rule_matches, _ADDRESS_COLUMNS, strategy="shuffle_hash"
    )
    return enriched.selectExpr(
        *addresses.columns,
        "fitting.rule",
        f"coalesce(fitting.verdict, verdict, '{ALLOW}') AS verdict",
        "coalesce(trust, 0) AS trust",
        "coalesce(distrust, 0) AS distrust",
    )


def infer_seed_hosts(
    links: DataFrame, trusted: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Infer (host, verdict) seeds when no curated list exists. ``trusted`` hosts are allowed.

    A keyword match alone can be a false positive, as in ``anti-spam.net``. A host containing a
    blocked word is blocked only if it is not trusted and links to another host containing one.
    """

    def has_blocked_word(host_column: str) -> Column:
        return exists(
            split(host_column, "[^a-z]+"), lambda word: word.isin(list(blocked_words))
        )

    trusted = trusted.select("host", lit(ALLOW).alias("verdict"))
    candidates = links.filter(
        has_blocked_word("source") & has_blocked_word("target")
    ).selectExpr("source AS host")
    blocked = candidates.distinct().join(trusted, "host", "left_anti")
    return trusted.union(blocked.withColumn("verdict", lit(BLOCK)))


@staged_result
def judge_hosts(
    links: DataFrame,
    seeds: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for each host either score propagates to.

    Scores are relative to one seed's initial score. A host is blocked if its distrust is at least
    ``min_distrust`` and exceeds its trust. Seeds keep their own verdict; block wins any conflict.
    """
    strictest_verdict = expr(f"{_STRICTEST_VERDICT_EXPR} AS graph")
    valid_seeds = seeds.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
    seeds = valid_seeds.groupBy(col("host").alias("node")).agg(strictest_verdict)
    forward_edges = links.selectExpr(f"'{ALLOW}' AS graph", "source", "target")
    reverse_edges = links.selectExpr(
        f"'{BLOCK}' AS graph", "target AS source", "source AS target"
    )
    scores = personalised_pagerank(
        forward_edges.union(reverse_edges), seeds, damping, tolerance
    )
    reputations = scores.groupBy("node").agg(
        expr(f"sum(IF(graph = '{ALLOW}', score, 0)) AS trust"),
        expr(f"sum(IF(graph = '{BLOCK}', score, 0)) AS distrust"),
    )
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce("graph", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return reputations.join(seeds, "node", "left").select(
        col("node").alias("host"), "trust", "distrust", verdict.alias("verdict")
    )


@staged_result
def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule and its verdict as ``fitting`` for each distinct address.

    Unmatched addresses are dropped. Each host is exploded into its domain suffixes and, for domains
    with rules, the path into prefixes of the lengths those rules use. Both lookups are therefore
    equi-joins, regardless of the number of rules.
    """
    (max_labels,) = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    domains_expr = (
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> substring(path, 1, n))"
    )

    candidates = stage(addresses).withColumn(
        "domain", explode(array_distinct(expr(domains_expr)))
    )
    candidates = lookup_join(candidates, prefix_lengths, ["domain"], "inner")
    candidates = candidates.select(
        *_ADDRESS_COLUMNS, "domain", explode(expr(prefixes_expr)).alias("prefix")
    )
    matches = lookup_join(candidates, rules, ["domain", "prefix"], "inner")
    precedence = struct(length("rule"), col("verdict") == BLOCK, "rule")
    longest_match = max_by(struct("rule", "verdict"), precedence).alias("fitting")
    return (
        matches.withColumn("rule", concat("domain", "prefix"))
        .groupBy(_ADDRESS_COLUMNS)
        .agg(longest_match)
    )
