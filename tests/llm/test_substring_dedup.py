import random
import time
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from tablework.llm import substring_dedup
from tablework.llm.substring_dedup import remove_repeated_passages
from tests.helpers import to_multiset, in_order, rows
from tests.llm.samples import DOC_SCHEMA, prose, split_words

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def deduplicate_brute_force(docs, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            removed_positions.update(
                range(start, start + window_size) if passage in seen else ()
            )
            seen.add(passage)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results[doc_id] = (len(words), len(removed_positions), remaining_words)
    return results


@pytest.fixture(scope="module")
def tangled():
    """Return documents with shared passages, low-entropy text and long words differing only mid-word."""
    rng = random.Random(1)
    similar_words = [f"same-start-{middle}-same-ending" for middle in "xy"]
    passages = [prose(seed, rng.randint(3, 60)) for seed in range(25)]
    texts = [
        "\t \n".join(rng.choices(passages, k=rng.randint(0, 5))) for _ in range(60)
    ]
    texts += [
        " ".join(rng.choices(vocab, k=3000))
        for vocab in (["0", "1"], similar_words, ["a"])
    ]
    texts += [f"{prose(99, 30_000)} {prose(99, 50)}", "no\u00a0break\vhere"]
    return list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("window, passes, slice_bytes", [(20, 2, 2**21), (7, 3, 2000)])
def test_matches_brute_force(frame, tangled, monkeypatch, window, passes, slice_bytes):
    monkeypatch.setattr(substring_dedup, "SLICE_BYTES", slice_bytes)
    cleaned_df = remove_repeated_passages(
        frame(DOC_SCHEMA, tangled), window, passes=passes
    )
    actual = {
        row[0]: (*row[1:3], split_words(row[3]))
        for row in in_order(cleaned_df.select(*RESULT_COLUMNS))
    }
    assert actual == deduplicate_brute_force(tangled, window)


def test_salted_buckets_match_brute_force(frame, tangled, hot):
    cleaned_df = remove_repeated_passages(frame(DOC_SCHEMA, tangled), passes=1)
    actual = {
        row[0]: (*row[1:3], split_words(row[3]))
        for row in in_order(cleaned_df.select(*RESULT_COLUMNS))
    }
    assert actual == deduplicate_brute_force(tangled, 20)


def test_handles_edge_case_rows(cluttered):
    docs = [
        *[(1, "a b c\nd")] * 2,
        (2, "x\ny  a b\tc z"),
        (2, "own text, same id"),
        (3, None),
        (4, ""),
        (5, "a b"),
        (None, "q b c d"),
    ]
    cleaned_df = remove_repeated_passages(cluttered(DOC_SCHEMA, docs), window=3)
    assert to_multiset(
        cleaned_df.filter("words = 'extra'").select(*RESULT_COLUMNS)
    ) == Counter(
        [
            *[(1, 4, 0, "a b c\nd")] * 2,
            (2, 6, 3, "x\ny  z"),
            (2, 4, 0, "own text, same id"),
            (3, 0, 0, None),
            (4, 0, 0, ""),
            (5, 2, 0, "a b"),
            (None, 4, 3, "q "),
        ]
    )


def test_empty_input(frame):
    assert rows(remove_repeated_passages(frame(DOC_SCHEMA, [])), *RESULT_COLUMNS) == []


def test_super_kmers_emit_each_window_once_and_each_word_about_three_times():
    batch = pa.record_batch({"id": [1], "text_hash": [0], "text": [prose(3, 50_000)]})
    (super_kmers,) = substring_dedup._build_super_kmers(20, 4, 0, 1, [batch])
    lengths = super_kmers["length"].to_pylist()
    assert sum(length - 19 for length in lengths) == 50_000 - 19
    assert sum(lengths) < 3.3 * 50_000


def test_each_pass_cleans_up_shuffle_files_and_preserves_session_config(
    spark, frame, monkeypatch
):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    post_pass_states = []
    original_stage = substring_dedup.stage

    def list_shuffle_files():
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    def spy_stage(buckets_df, settings):
        files_before = list_shuffle_files()
        staged_df = original_stage(buckets_df, settings=settings)
        deadline = time.monotonic() + 5
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.05)
        post_pass_states.append(
            (list_shuffle_files() - files_before, *map(spark.conf.get, settings))
        )
        return staged_df

    monkeypatch.setattr(substring_dedup, "stage", spy_stage)
    remove_repeated_passages(
        frame(DOC_SCHEMA, [(1, prose(1, 500)), (2, prose(2, 500))]), passes=2
    )
    assert post_pass_states == [(set(), "false")] * 2
