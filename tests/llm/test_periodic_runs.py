"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
from itertools import product

import pytest

from tablework.llm.periodic_runs import collapse_periodic_runs
from tablework.llm.plans.digests import build_periodic_run_report
from tests.helpers import in_order, get_executed_plan, rows
from tests.llm import plain_runs
from tests.llm.samples import DOC_SCHEMA, prose, split_words


def nested_repeats(rng, depth):
    """Generate a word list with nested periodic runs whose last repetition may be truncated."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = nested_repeats(rng, depth - 1) + rng.choices("abcd", k=rng.randint(0, 2))
    return (unit * 7)[: rng.randint(len(unit), 6 * len(unit))] + nested_repeats(
        rng, depth - 1
    )


def found(result_df):
    return [
        ([tuple(run.values()) for run in runs], n_removed, text)
        for _, runs, n_removed, text in rows(
            result_df, "doc_id", "runs", "n_removed", "kept_text"
        )
    ]


@pytest.mark.parametrize(
    ("min_length", "min_repeats"), [(6, 4), (1, 3), (25, 3), (10, 6)]
)
def test_runs_match_brute_force(frame, min_length, min_repeats):
    rng = random.Random(min_length)
    texts = [nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)]
    texts += [list(letters) for letters in product("ab", repeat=12)]
    docs_df = frame(DOC_SCHEMA, enumerate(map(" ".join, texts)))
    results = found(collapse_periodic_runs(docs_df, min_length, min_repeats))
    for words, (runs, n_removed, text) in zip(texts, results, strict=True):
        assert runs == plain_runs.find_runs(words, min_length, min_repeats)
        expected_words = plain_runs.remove_repeated_words(words, runs)
        assert (n_removed, text) == (
            len(words) - len(expected_words),
            " ".join(expected_words),
        )


def test_detects_each_period_at_minimum_length_but_not_below(frame):
    cases = [
        (period, max(6, 4 * period) - delta)
        for period in range(1, 200)
        for delta in (0, 1)
    ]
    texts = (
        " ".join(f"w{i % period}" for i in range(length)) for period, length in cases
    )
    results = found(collapse_periodic_runs(frame(DOC_SCHEMA, enumerate(texts))))
    for (period, length), (runs, _, _) in zip(cases, results, strict=True):
        assert runs == ([(0, length, period)] if length >= max(6, 4 * period) else [])


def test_preserves_whitespace_and_case(frame):
    texts = ["\tÉh  no no\nno no no no\n\nend ", "no no no No no no", "a " * 9]
    assert found(collapse_periodic_runs(frame(DOC_SCHEMA, enumerate(texts)))) == [
        ([(1, 6, 1)], 5, "\tÉh  no\n\nend "),
        ([], 0, texts[1]),
        ([], 0, texts[2]),
    ]


def test_runs_do_not_cross_document_boundaries(frame):
    docs_df = frame(
        DOC_SCHEMA, [(1, "x x x x"), (2, "x x x x"), (3, "x x x x x x")]
    ).coalesce(1)
    assert [runs for runs, _, _ in found(collapse_periodic_runs(docs_df))] == [
        [],
        [],
        [(0, 6, 1)],
    ]


def test_long_texts_are_scanned_without_truncation(frame):
    unit = prose(1, 40_000)
    # The Thue-Morse sequence never repeats a substring three times in a row,
    # but causes collisions in polynomial hashes.
    thue_morse = " ".join("ab"[i.bit_count() % 2] for i in range(2**15))
    texts = ["la " * 1_000_000, "start " + f"{unit} " * 5, thue_morse]
    assert found(collapse_periodic_runs(frame(DOC_SCHEMA, enumerate(texts)))) == [
        ([(0, 1_000_000, 1)], 999_999, "la "),
        ([(1, 200_000, 40_000)], 160_000, f"start {unit} "),
        ([], 0, thue_morse),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(cluttered):
    periodic_text = "a b " * 4
    docs_df = cluttered(
        DOC_SCHEMA,
        [
            (None, periodic_text),
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, periodic_text),
            (4, periodic_text),
        ],
    )
    result_df = collapse_periodic_runs(
        docs_df.selectExpr("*", "1 AS runs", "2 AS longest")
    )
    collapsed = ([(0, 8, 2)], 6, "a b ")
    assert found(result_df) == [
        collapsed,
        ([], 0, None),
        ([], 0, ""),
        ([], 0, " \n"),
        collapsed,
        collapsed,
    ]
    assert set(in_order(result_df.select("start", "words"))) == {("extra", "extra")}
    assert build_periodic_run_report(result_df).count() == 6
    assert "Exchange" not in get_executed_plan(result_df)
    assert collapse_periodic_runs(docs_df.limit(0)).count() == 0


def test_report_breaks_length_ties_by_earliest_run(frame):
    texts = [
        "a b a b a b a b c c c c c c c c",
        "x x x x x x y z y z y z y z y",
        "no run",
        None,
    ]
    report_df = build_periodic_run_report(
        collapse_periodic_runs(frame(DOC_SCHEMA, enumerate(texts)))
    )
    assert rows(report_df) == [
        (i, *plain_runs.report(split_words(text))) for i, text in enumerate(texts)
    ]
    assert rows(report_df)[0][1:6] == (2, 0, 8, 2, 4000)


def test_rejects_min_repeats_of_two(frame):
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_periodic_runs(frame(DOC_SCHEMA, []), min_repeats=2)
