"""Test concatenated windows against a flat list of token IDs. All test data is synthetic."""

from itertools import batched

import numpy as np
import pytest
from pyspark import TaskContext

from tablework.llm.concatenation import assemble_windows, concatenate_and_chunk
from tests.helpers import in_order, get_executed_plan, rows
from tests.llm.samples import DOC_SCHEMA, prose

END, PAD = 1, 70_000


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def compute_expected_pieces(docs, encode, window_size, eos_id=END):
    """Compute the expected pieces by iterating over the documents one token at a time."""
    pieces, position = [], 0
    for doc_id, text in docs:
        ids = [*encode(text), eos_id]
        for start, token in enumerate(ids):
            if not start or not position % window_size:
                pieces.append(
                    [doc_id, start, 0, b"", len(ids), *divmod(position, window_size)]
                )
            pieces[-1][2] += 1
            pieces[-1][3] += token.to_bytes(4, "little")
            position += 1
    return list(map(tuple, pieces))


def sort_by_stream_position(pieces):
    return sorted(in_order(pieces), key=lambda piece: piece[-2:])


@pytest.mark.parametrize(("window", "end"), [(1, END), (37, END), (2048, 100_000)])
def test_preserves_input_order_without_shuffle(
    frame, tokenizer_path, plain_ids, window, end
):
    docs = [(doc_id, prose(doc_id, doc_id * 7 % 90)) for doc_id in range(120)]
    sorted_df = (
        frame(DOC_SCHEMA, docs[::-1])
        .repartitionByRange(9, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    pieces = concatenate_and_chunk(sorted_df, tokenizer_path, end, window)
    assert sort_by_stream_position(pieces) == compute_expected_pieces(
        docs, plain_ids, window, end
    )
    assert "Exchange" not in get_executed_plan(pieces)


def test_handles_edge_cases_long_texts_and_column_collisions(
    cluttered, tokenizer_path, plain_ids
):
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "<|endoftext|>"),
    ]
    docs += [(4, prose(4, 400_000)), (5, prose(5, 30))]
    pieces = concatenate_and_chunk(cluttered(DOC_SCHEMA, docs), tokenizer_path, END)
    assert sort_by_stream_position(pieces) == compute_expected_pieces(
        docs, plain_ids, 2048
    )


def test_task_retry_with_different_row_order_leaves_no_gaps(
    frame, tokenizer_path, plain_ids
):
    def fail_once_then_reverse(batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        yield from (batch if is_first_attempt else batch[::-1] for batch in batches)
        if is_first_attempt:
            raise ConnectionError("lost by the test")

    docs = [(doc_id, prose(doc_id, 20 + doc_id)) for doc_id in range(30)]
    flaky_df = (
        frame(DOC_SCHEMA, docs)
        .coalesce(1)
        .mapInArrow(fail_once_then_reverse, DOC_SCHEMA)
    )
    pieces = concatenate_and_chunk(flaky_df, tokenizer_path, END, 64)
    assert sort_by_stream_position(pieces) == compute_expected_pieces(
        docs[::-1], plain_ids, 64
    )


@pytest.mark.parametrize(("tail", "padding"), [(8, 0), (9, 15), (24, 0)])
def test_pads_last_window_unless_length_is_power_of_two(
    frame, tokenizer_path, plain_ids, tail, padding
):
    docs = [(7, " a" * 29), (8, " b" * (17 + tail))]
    pieces = concatenate_and_chunk(frame(DOC_SCHEMA, docs), tokenizer_path, END, 24)
    windows = rows(assemble_windows(pieces, PAD, 24))
    expected = [token for _, text in docs for token in (*plain_ids(text), END)] + [
        PAD
    ] * padding
    assert [tuple(unpack_token_ids(ids)) for _, ids, _, _ in windows] == list(
        batched(expected, 24)
    )
    assert [n_tokens for _, _, n_tokens, _ in windows] == [24, 24, tail]
    assert [tuple(span.values()) for span in windows[1][3]] == [
        (0, 6, 7, 24, 30),
        (6, 18, 8, 0, 18 + tail),
    ]


def test_handles_empty_tables_and_partitions(frame, tokenizer_path, plain_ids):
    empty_df = concatenate_and_chunk(frame(DOC_SCHEMA, []), tokenizer_path, END)
    assert empty_df.count() == assemble_windows(empty_df, PAD).count() == 0
    docs = [(2, "two"), (5, "five")]
    sparse_df = (
        frame(DOC_SCHEMA, docs)
        .selectExpr("*", "int(doc_id) AS part")
        .repartitionById(8, "part")
    )
    pieces = concatenate_and_chunk(sparse_df, tokenizer_path, END)
    assert sort_by_stream_position(pieces) == compute_expected_pieces(
        docs, plain_ids, 2048
    )
