import random
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tablework.llm import perfect_hash, token_store
from tablework.llm.token_store import TokenStore, write_token_store
from tests.helpers import rows
from tests.llm.samples import DOC_SCHEMA, prose


def read_stored_ids(store):
    shard_paths = (
        Path(store.path, "shards", name) for name in store.manifest["shards"]
    )
    return [
        token_id
        for path in shard_paths
        for token_id in np.fromfile(path, store.manifest["id_type"]).tolist()
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 100, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, count)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, count)) == list(range(count))


def test_round_trip_with_sequential_scan_and_key_lookup(
    spark, frame, tmp_path, tokenizer_path, plain_ids
):
    rng = random.Random(10)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(0, 2000, 2), 200)]
    docs = {doc_id: prose(doc_id, rng.randint(0, 40)) for doc_id in doc_ids}
    docs |= {-1: None, -2: "", -3: prose(0, 30_000)}
    write_token_store(
        frame(DOC_SCHEMA, docs.items()), f"{tmp_path}/a b", tokenizer_path, 0, 2000, 30
    )
    store = TokenStore(spark, f"{tmp_path}/a b")
    expected = {doc_id: [*plain_ids(docs[doc_id]), 0] for doc_id in sorted(docs)}

    assert len(store.manifest["shards"]) > 5 < len(store.manifest["indexes"])
    assert read_stored_ids(store) == [
        token_id for tokens in expected.values() for token_id in tokens
    ]
    assert all(
        store.get(doc_id).tolist() == tokens for doc_id, tokens in expected.items()
    )
    assert all(store.get(missing_id) is None for missing_id in range(1, 2000, 2))

    offsets = accumulate(map(len, expected.values()), initial=0)
    lookup_df = frame("doc_id bigint", zip([*docs, *docs, 1, 3, None]))
    assert rows(store.fetch(lookup_df)) == [
        (doc_id, next(offsets), len(tokens), np.array(tokens, "<u4").tobytes())
        for doc_id, tokens in expected.items()
    ]


def test_stores_null_and_duplicate_keys_and_32_bit_token_ids(
    cluttered, tmp_path, tokenizer_path, plain_ids
):
    docs = [(None, "c"), (2, "b"), (2, "b"), (1, "a")]
    store = write_token_store(
        cluttered(DOC_SCHEMA, docs), str(tmp_path), tokenizer_path, 70_000
    )
    assert read_stored_ids(store) == [
        token_id for text in "abbc" for token_id in (*plain_ids(text), 70_000)
    ]
    assert rows(store.catalog(), "doc_id") == [(None,), (1,), (2,), (2,)]
    assert rows(store.fetch(store.catalog()), "doc_id", "start") == [(1, 0), (2, 2)]
    assert rows(store.read_all(), "start", "doc_id", "ids") == [
        (2 * idx, doc_id, np.array([*plain_ids(text), 70_000], "<u4").tobytes())
        for idx, (doc_id, text) in enumerate(reversed(docs))
    ]
    with pytest.raises(FileExistsError):
        write_token_store(cluttered(DOC_SCHEMA, docs), str(tmp_path), tokenizer_path, 0)


def test_task_retry_after_write_does_not_duplicate_tokens(
    frame, tmp_path, tokenizer_path, monkeypatch
):
    write_shards = token_store._write_shards

    def fail_first_attempt(*args):
        yield from write_shards(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    monkeypatch.setattr(token_store, "_write_shards", fail_first_attempt)
    store = write_token_store(
        frame(DOC_SCHEMA, [(1, ""), (2, "")]), str(tmp_path), tokenizer_path, 5
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) == 2 * len(store.manifest["shards"])
    assert read_stored_ids(store) == [5, 5]


def test_handles_empty_input(frame, tmp_path, tokenizer_path):
    store = write_token_store(frame(DOC_SCHEMA, []), str(tmp_path), tokenizer_path, 0)
    assert store.get(1) is None
    assert rows(store.read_all()) == []
    assert rows(store.fetch(frame("doc_id int", [(1,)]))) == []


def test_coalesces_nearby_ranges_into_one_read():
    shard = Mock(wraps=pa.BufferReader(np.arange(100_000, dtype="<u4").tobytes()))
    offsets = np.array([0, 2, 500, 90_000])
    lengths = np.array([2, 1, 2, 1])
    ranges = token_store._read_ranges(shard, "<u4", offsets, lengths)
    assert [ids.tolist() for ids in ranges] == [[0, 1], [2], [500, 501], [90_000]]
    assert shard.read_at.call_count == 2


def test_duplicate_doc_id_stores_both_texts_and_get_returns_first(
    frame, tmp_path, tokenizer_path, plain_ids
):
    store = write_token_store(
        frame(DOC_SCHEMA, [(1, "b"), (1, "a")]), str(tmp_path), tokenizer_path, 0
    )
    assert read_stored_ids(store) == [*plain_ids("a"), 0, *plain_ids("b"), 0]
    assert store.get(1).tolist() == [*plain_ids("a"), 0]
