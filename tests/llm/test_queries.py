"""Test the named queries on a corpus directory against equivalent SQL or the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from tablework.llm.plans import queries
from tablework.plans import equivalent_sql
from tests.helpers import to_multiset, run_duckdb_query, in_order, rows

QUERIES_WITH_SQL = [
    queries.cross_site_lines,
    queries.repeated_passages,
    queries.benchmark_leaks,
]


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tokens(corpus, plain_ids):
    docs = in_order(
        run_duckdb_query(corpus, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    return {doc_id: plain_ids(text) for doc_id, text in docs}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, corpus, query):
    expected = run_duckdb_query(corpus, equivalent_sql(query))
    result_df = query(spark, corpus)
    assert result_df.columns == expected.column_names
    assert to_multiset(result_df) == to_multiset(expected)


def test_packed_pieces_preserve_all_tokens_with_minimal_padding(spark, corpus, tokens):
    pieces = in_order(queries.packed_pieces(spark, corpus))
    for doc_id, _, start, length, crc, _, _ in pieces:
        assert crc == checksum([*tokens[doc_id], 2][start : start + length])
    total_tokens = sum(len(ids) + 1 for ids in tokens.values())
    assert sum(piece[3] for piece in pieces) == total_tokens
    assert len({piece[5] for piece in pieces}) < 1.005 * total_tokens / 1024


def test_window_pieces_preserve_all_tokens_and_fill_sequences(spark, corpus, tokens):
    global_offset = 0
    for piece in sorted(
        in_order(queries.window_pieces(spark, corpus)), key=lambda row: row[-2:]
    ):
        doc_id, start, length, crc, doc_tokens, *placement = piece
        assert crc == checksum([*tokens[doc_id], 1][start : start + length])
        assert (doc_tokens, *placement) == (
            len(tokens[doc_id]) + 1,
            *divmod(global_offset, 2048),
        )
        global_offset += length
    assert global_offset == sum(len(ids) + 1 for ids in tokens.values())


def test_stored_tokens_round_trip(spark, corpus, tokens):
    offsets = accumulate((len(ids) + 1 for ids in tokens.values()), initial=0)
    assert rows(queries.stored_tokens(spark, corpus)) == [
        (doc_id, next(offsets), len(ids) + 1, checksum([*ids, 0]))
        for doc_id, ids in tokens.items()
    ]
