"""Fuzzy matching of free text to a vocabulary of names, using a filter-and-verify similarity join.

The score is the Ratcliff-Obershelp similarity 2M / L, where M is the number of matching characters
and L the combined length. Two texts with M matching characters share at least M unigrams and, since
each unmatched character breaks at most one bigram, at least 3M - L + 1 bigrams. A name that reaches
a given score must therefore contain one of the text's rarest n-grams, so only those are joined
(prefix filtering). The actual n-gram overlap gives an upper bound on each candidate's score, which
leaves few candidates to verify.

Bigrams are selective but give no guarantee at low scores. A bigram pass therefore runs first and
resolves every text with a close match; the remaining texts fall back to unigrams.
"""

from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    length,
    split,
    struct,
)

from tablework.functions.binding import let
from tablework.functions.json_text import with_column_evaluated_once
from tablework.operators.skew import get_hot_key_threshold, lookup_join
from tablework.session import to_arrow_batch, arrow_schema, get_task_count
from tablework.staging import stage

SIMILARITY_THRESHOLD = 0.8
NAMES_PER_BLOCK = 200

_MATCH_SCHEMA = "text string, name string, score double"
_MATCHES_PER_BATCH = 10_000
_NGRAM_EXPRS = {
    1: "letters -> sort_array(letters)",
    2: """letters -> sort_array(zip_with(
        concat(array(''), letters), concat(letters, array('')), (one, other) -> one || other))""",
}
# Numbering each n-gram's occurrences reduces multiset overlap to a set intersection.
_NUMBERED_NGRAMS_EXPR = """grams -> transform(grams,
    (one, at) -> concat(at + 2 - array_position(grams, one), ':', one))"""


def fuzzy_match_names(
    texts: DataFrame,
    names: DataFrame,
    cutoff: float,
    names_per_block: int = NAMES_PER_BLOCK,
) -> DataFrame:
    """Return the best ``name`` and ``score`` for each distinct ``text``, if it meets ``cutoff``.

    Ties go to the name that sorts last, and empty text never matches. The result is identical to
    a brute-force search. Both inputs can be any size: each n-gram's posting list is joined in
    blocks of about ``names_per_block`` names, and texts are salted for skewed blocks.
    """
    if not 0 < cutoff <= 1:
        raise ValueError("the cutoff must lie above 0 and not above 1")
    combined = texts.selectExpr("false AS is_name", "text").union(
        names.selectExpr("true", "name")
    )
    combined = stage(combined.filter("text != ''").distinct())
    row_count, max_name_len = combined.selectExpr(
        "count(*)", "max(IF(is_name, length(text), 0))"
    ).first()
    names = combined.filter("is_name").selectExpr("text AS name")
    length_filter = (
        2 * (max_name_len or 0) / (length("text") + (max_name_len or 0)) >= cutoff
    )
    texts = combined.filter(~col("is_name") & length_filter).select("text")
    # Small inputs cannot have hot n-grams, and skew detection would take longer than the join.
    join_fn = (
        lookup_join
        if row_count > get_hot_key_threshold(texts.sparkSession)
        else DataFrame.join
    )

    close_matches = stage(
        _find_best_matches(
            texts, names, max(cutoff, SIMILARITY_THRESHOLD), 2, names_per_block, join_fn
        )
    )
    if cutoff >= SIMILARITY_THRESHOLD:
        return close_matches
    unmatched = texts.join(close_matches, "text", "left_anti")
    return close_matches.union(
        stage(_find_best_matches(unmatched, names, cutoff, 1, names_per_block, join_fn))
    )


def _find_best_matches(
    texts: DataFrame,
    names: DataFrame,
    min_score: float,
    n: int,
    block_size: int,
    join_fn: Callable,
) -> DataFrame:
    """Find each text's best name scoring at least ``min_score``, using n-grams of size ``n``."""
    postings = with_column_evaluated_once(names, "name_grams", _build_ngrams("name", n))
    postings = postings.withColumn("gram", explode("name_grams"))
    ngram_stats = postings.groupBy("gram").agg(
        count("*").alias("names"), ceil(count("*") / block_size).alias("blocks")
    )
    postings = join_fn(postings, ngram_stats, ["gram"], "inner").selectExpr(
        "gram", "pmod(xxhash64(name), blocks) AS block", "name", "name_grams"
    )

    slope = (2 * n - 1) * min_score / 2 - (n - 1)
    min_overlap = (
        f"ceil({slope * 2 / (2 - min_score) * (1 - 1e-9)}D * length(text)) + {n - 1}"
    )
    ngrams = texts.select("text", explode(_build_ngrams("text", n)).alias("gram"))
    indexed_ngrams = join_fn(ngrams, ngram_stats, ["gram"], "inner")
    by_text = indexed_ngrams.repartition(
        get_task_count(texts.sparkSession), "text"
    ).groupBy("text")
    probes = (
        by_text.agg(
            expr("sort_array(collect_list(struct(names, gram, blocks))) AS rarest")
        )
        .selectExpr(
            "text",
            "rarest.gram AS text_grams",
            f"inline(slice(rarest, 1, int(greatest(size(rarest) - ({min_overlap}) + 1, 0))))",
        )
        .selectExpr(
            "text", "text_grams", "gram", "explode(sequence(0L, blocks - 1)) AS block"
        )
    )

    pairs = join_fn(probes, postings, ["gram", "block"], "inner")
    pairs = with_column_evaluated_once(
        pairs, "shared", array_intersect("text_grams", "name_grams")
    )
    total_len = "(length(text) + length(name))"
    max_matching = f"(size(shared) + {n - 1} * ({total_len} - 1)) DIV {2 * n - 1}"
    upper_bound = (
        f"2D * least({max_matching}, length(text), length(name)) / {total_len} AS bound"
    )
    # The join emits a pair once per shared n-gram; deduplicate by keeping only the rarest.
    candidates = pairs.filter("get(shared, 0) = gram").selectExpr(
        "text", "name", upper_bound
    )
    viable_candidates = candidates.filter(col("bound") >= min_score)
    sorted_candidates = viable_candidates.sortWithinPartitions("text", desc("bound"))
    scored = sorted_candidates.mapInArrow(_make_verifier(min_score), _MATCH_SCHEMA)
    best_matches = scored.groupBy("text").agg(
        F.max(struct("score", "name")).alias("best")
    )
    return best_matches.select("text", "best.name", "best.score")


def _build_ngrams(column: str, n: int) -> Column:
    return let(let(split(column, ""), _NGRAM_EXPRS[n]), _NUMBERED_NGRAMS_EXPR)


def _make_verifier(min_score: float) -> Callable:
    """Build a ``mapInArrow`` function that scores candidates and yields each text's best match.

    Candidates must be sorted by text and descending upper bound, because scoring stops once the
    bound drops below the best score so far.
    """
    schema = arrow_schema(_MATCH_SCHEMA)

    def iter_best_matches(candidates: Iterator[tuple]) -> Iterator[tuple]:
        for text, group in groupby(candidates, itemgetter(0)):
            matcher = SequenceMatcher(b=text, autojunk=False)
            best = (min_score, "")
            for _, name, upper_bound in group:
                if upper_bound < best[0]:
                    break
                matcher.set_seq1(name)
                best = max(best, (matcher.ratio(), name))
            if best[1]:
                yield text, best[1], best[0]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        for matches in batched(iter_best_matches(rows), _MATCHES_PER_BATCH):
            yield to_arrow_batch(matches, schema)

    return verify
