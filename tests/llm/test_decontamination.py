import random
import re

import pytest

from tablework.llm.decontamination import detect_contamination
from tablework.sources.metering import metered
from tests.helpers import in_order, get_executed_plan, rows, list_staged_folders
from tests.llm.samples import DOC_SCHEMA, ascii_lower, prose

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_expected_contamination(text, items):
    words = normalise_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalise_words(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        }
        for start in range(len(words) - n + 1 if n else 0):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("words_per_automaton", [250_000, 120])
def test_matches_brute_force_reference(frame, words_per_automaton):
    rng = random.Random(3)
    items = [
        (seed, prose(seed, size)) for seed, size in enumerate([1, 2, 9, 10, 11, 40] * 3)
    ]
    items += [(100, items[5][1].upper()), (5, prose(77, 12)), (101, "?!"), (102, None)]

    def sample_excerpt():
        words = rng.choice(items[:-1])[1].split(" ")[rng.randint(0, 2) :]
        return rng.choice([" ", ",\n", "_"]).join(words).title()

    texts = [
        f"{prose(200 + n, n)} {sample_excerpt()} - {sample_excerpt()}"
        for n in range(60)
    ]
    item_words = items[3][1].split(" ")
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        f"{prose(999, 40_000)} {items[4][1]}",
    ]
    result_df = detect_contamination(
        frame(DOC_SCHEMA, enumerate(texts)).coalesce(1),
        frame(ITEM_SCHEMA, items),
        words_per_automaton=words_per_automaton,
    )
    expected = [
        (doc_id, *compute_expected_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(result_df, *RESULT_COLUMNS) == expected


def test_many_short_items_flag_only_matching_words(frame):
    items = [(seed, prose(seed, 1 + seed % 3)) for seed in range(1500)]
    texts = [prose(2000 + doc_id, 150) for doc_id in range(5)]
    expected = [
        (doc_id, *compute_expected_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert all(0 < n_hit < n_words / 2 for _, n_words, n_hit, _, _ in expected)
    assert (
        rows(
            detect_contamination(
                frame(DOC_SCHEMA, enumerate(texts)), frame(ITEM_SCHEMA, items)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_question_and_answer_spans_index_into_original_text(frame):
    text = "Größe 😀: WHAT is -- two+two?\nÉh… bien,  Four, of course!"
    benchmark = frame(
        "item_id string, question string, answer string",
        [("sum", "What is two + two", "four of course")],
    )
    result_df = detect_contamination(
        frame(DOC_SCHEMA, [(1, text)]), benchmark, ["question", "answer"]
    )
    ((spans,),) = in_order(result_df.select("spans"))
    matched_texts = [text[span["start"] : span["end"]] for span in spans]
    assert matched_texts == ["WHAT is -- two+two", "Four, of course"]
    plan = get_executed_plan(result_df.filter("NOT contaminated"))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_finds_overlapping_and_nested_ngrams_with_small_vocabulary(frame):
    rng = random.Random(9)

    def generate_text(max_words):
        return " ".join(rng.choices("ab", k=rng.randint(4, max_words)))

    items = [(item_id, generate_text(14)) for item_id in range(25)]
    texts = [generate_text(400) for _ in range(60)]
    expected = [
        (doc_id, *compute_expected_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows(
            detect_contamination(
                frame(DOC_SCHEMA, enumerate(texts)), frame(ITEM_SCHEMA, items)
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_two_million_word_benchmark_scans_documents_once(spark, frame, tmp_path):
    words_expr = (
        "transform(sequence(1, 100), at -> concat('w', pmod(hash(id, at), 50000)))"
    )
    benchmark = spark.range(20_000).selectExpr(
        "id AS item_id", f"concat_ws(' ', {words_expr}) AS text"
    )
    ((item_text,),) = rows(benchmark.filter("item_id = 19999"), "text")
    frame(
        DOC_SCHEMA, [(1, f"It says: {item_text}!"), (2, prose(2, 500))]
    ).write.parquet(f"{tmp_path}/docs")
    staged_before = list_staged_folders(spark)
    result_df = detect_contamination(spark.read.parquet(f"{tmp_path}/docs"), benchmark)
    actual, metrics = metered(spark, lambda: rows(result_df, *RESULT_COLUMNS))
    assert actual == [(1, 102, 100, ["19999"], True), (2, 500, 0, [], False)]
    assert (metrics.rows_read, metrics.rows_shuffled, list_staged_folders(spark)) == (
        2,
        0,
        staged_before,
    )


def test_stages_only_matches_between_automaton_passes(spark, frame):
    items = [(seed, prose(seed, 10)) for seed in range(3)]
    docs = [(doc_id, prose(100 + doc_id, 30)) for doc_id in range(50)]
    docs.append((50, " ".join(text for _, text in items)))
    staged_before = list_staged_folders(spark)
    result_df = detect_contamination(
        frame(DOC_SCHEMA, docs), frame(ITEM_SCHEMA, items), words_per_automaton=10
    )
    assert (
        spark.read.parquet(
            *map(str, list_staged_folders(spark) - staged_before)
        ).count()
        == 2
    )
    assert "ExistingRDD" not in get_executed_plan(result_df)
    assert rows(result_df.filter("contaminated"), *RESULT_COLUMNS) == [
        (50, 30, 30, ["0", "1", "2"], True)
    ]


@pytest.mark.parametrize("limit", [250_000, 1])
def test_handles_nulls_duplicates_and_column_collisions(cluttered, limit):
    docs = [(None, "a b"), (1, None), (2, ""), (3, "z"), *[(3, "x y")] * 2]
    items = [(None, "a b"), *[(7, "x y")] * 2]
    result_df = detect_contamination(
        cluttered(DOC_SCHEMA, docs),
        cluttered(ITEM_SCHEMA, items),
        words_per_automaton=limit,
    )
    assert rows(result_df.filter("_result = 'extra'"), *RESULT_COLUMNS) == [
        (None, 2, 2, [], True),
        (1, 0, 0, [], False),
        (2, 0, 0, [], False),
        (3, 1, 0, [], False),
        *[(3, 2, 2, ["7"], True)] * 2,
    ]


def test_handles_empty_corpus_or_benchmark(frame):
    assert (
        rows(
            detect_contamination(frame(DOC_SCHEMA, []), frame(ITEM_SCHEMA, [(1, "a")])),
            *RESULT_COLUMNS,
        )
        == []
    )
    result_df = detect_contamination(
        frame(DOC_SCHEMA, [(1, "a")]), frame(ITEM_SCHEMA, [])
    )
    assert rows(result_df, *RESULT_COLUMNS) == [(1, 1, 0, [], False)]
