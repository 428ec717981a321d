import random
import re
import textwrap
from collections import Counter

from tablework.llm import quality_rules
from tablework.llm.quality_rules import apply_quality_rules, keep_good_documents
from tests.helpers import get_executed_plan, rows
from tests.llm.samples import DOC_SCHEMA, prose, split_words

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
REMOVED_LINE_COLUMNS = (
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_punctuation_lines",
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_metrics_match_brute_force(frame):
    rng = random.Random(4)
    fragments = [*"aab😀#|<\u00a0\x1c\\", "a b c", *" \t\n\n\v\f\r", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(150)]
    texts += [
        None,
        "",
        "a a a a",
        "ab c d a bc d",
        prose(1, 49),
        prose(1, 50),
        prose(2, 200_000),
    ]
    texts += [f"{prose(3, 25)} {prose(4, size)} {prose(3, 25)}" for size in (49, 50)]
    metrics_df = apply_quality_rules(frame(DOC_SCHEMA, enumerate(texts)).repartition(4))
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert rows(metrics_df, "doc_id", *METRIC_COLUMNS) == expected


def compute_expected_line_failures(text):
    """Yield the first failed rule for each line, or None if the line passes."""
    lines = [line.strip(" \t\v\f\r") for line in text.split("\n")]

    def ends_sentence(line):
        return line.rstrip("\"'”’»)]").endswith(tuple(".!?…:;"))

    def is_wrapped(i):
        if not (0 <= i < len(lines) - 1 and 0 < len(lines[i]) <= 100 and lines[i + 1]):
            return False
        prev_length = len(lines[i - 1]) if i and len(lines[i - 1]) <= 100 else 0
        with_next_word = f"{lines[i]} {lines[i + 1].split(' ')[0]}"
        return len(with_next_word) > max(
            40, prev_length, len(lines[i + 1])
        ) and not ends_sentence(lines[i])

    for i in range(len(lines)):
        line = " ".join(lines[i - is_wrapped(i - 1) : i + 1 + is_wrapped(i)])
        n_bytes, lowercased = len(line.encode()), line.lower()
        is_menu_entry = (
            n_bytes < 30 and lowercased.rstrip(".:…") in quality_rules.MENU_ENTRIES
        )
        is_symbol_heavy = 12 * (sum(map(line.count, "#*$%&|<>!")) - 1) > n_bytes
        if is_menu_entry or 30 * sum(map(line.count, "|>›·•")) > n_bytes:
            yield "navigation"
        elif n_bytes < 300 and any(
            phrase in lowercased for phrase in quality_rules.BOILERPLATE_PHRASES
        ):
            yield "boilerplate"
        else:
            yield (
                "punctuation"
                if 0 < n_bytes < 80 and not ends_sentence(line) or is_symbol_heavy
                else None
            )


def test_line_rules_match_brute_force(frame):
    rng = random.Random(7)
    noise_lines = [
        "",
        " ",
        "Leer más…",
        "A | B",
        "Tous droits réservés.",
        "Win $$$ now!!",
        '"So."',
    ]

    def generate_segment():
        sentence = prose(rng.random(), rng.choice([3, 8, 12, 50]))[
            : rng.choice([None, -1])
        ]
        wrapped = textwrap.fill(sentence, rng.randint(30, 110))
        return rng.choice(
            [sentence, wrapped, noise := rng.choice(noise_lines), sentence + noise]
        )

    texts = ["\n".join(generate_segment() for _ in range(6)) for _ in range(400)]
    expected = []
    for doc_id, text in enumerate(texts):
        failures, lines = list(compute_expected_line_failures(text)), text.split("\n")
        valid_lines = [
            line for line, failure in zip(lines, failures, strict=True) if not failure
        ]
        removed_fraction = 1 - len("".join(valid_lines)) / len("".join(lines))
        is_kept = not compute_expected_metrics(text)[-1] and removed_fraction <= 0.4
        failure_counts = map(failures.count, quality_rules.LINE_RULES)
        expected.append((doc_id, is_kept, "\n".join(valid_lines), *failure_counts))
    result_df = apply_quality_rules(frame(DOC_SCHEMA, enumerate(texts)))
    assert (
        rows(result_df, "doc_id", "kept", "kept_text", *REMOVED_LINE_COLUMNS)
        == expected
    )
    filtered_df = keep_good_documents(frame(DOC_SCHEMA, enumerate(texts)))
    assert rows(filtered_df, "doc_id", "kept_text") == [
        (row[0], row[2]) for row in expected if row[1]
    ]


def test_standalone_filter_is_exact_near_repetition_threshold(cluttered):
    def build_repeated_trigrams(count):
        """Build text with isolated trigram repeats, for which the cheap repetition bound is tight."""
        return " ".join(
            f"a{n % count} b{n % count} c{n % count} x{n}" for n in range(2 * count)
        )

    texts = [
        f"{build_repeated_trigrams(10)} {prose(1, size)}" for size in range(35, 45)
    ]
    texts += [
        f"{prose(3, 25)} {prose(4, size)} {prose(3, 25)}" for size in range(45, 55)
    ]
    texts += [None, "", prose(1, 49), prose(1, 50), prose(2, 200_000), "a " * 500]
    docs = [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    filtered_df = keep_good_documents(cluttered(DOC_SCHEMA, docs)).where(
        "words = 'extra'"
    )
    expected = [
        (doc_id, text)
        for doc_id, text in docs
        if not compute_expected_metrics(text)[-1]
    ]
    assert Counter(rows(filtered_df, "doc_id", "kept_text")) == Counter(expected)
    assert len(expected) == 14
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(filtered_df))


def test_line_wrapping_rarely_changes_filter_decisions(spark, frame, data_root):
    def wrap_lines(text):
        return "\n".join(textwrap.fill(line, 72) for line in (text or "").split("\n"))

    docs = rows(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    wrapped_df = frame(
        DOC_SCHEMA, [(doc_id, wrap_lines(text)) for doc_id, text in docs]
    )
    result_dfs = map(apply_quality_rules, (frame(DOC_SCHEMA, docs), wrapped_df))
    before, after = (set(rows(df, "doc_id", "kept")) for df in result_dfs)
    assert len(before - after) < 0.02 * len(docs)


def test_removes_failing_lines_and_rejects_only_above_removal_threshold(cluttered):
    article = f"{prose(5, 60)}\n\nIt costs $5!\n{prose(6, 30)[:-1]}"
    boilerplate = "Home | News | About\nRead more...\nAll Rights Reserved.\nClick here\nWOW!! $$$."
    docs = [
        *[(1, f"{boilerplate}\n{article}")] * 2,
        (
            2,
            "\n".join(
                [
                    article,
                    *(f"{prose(n, 3)} | {prose(-n, 2)} | x" for n in range(10, 30)),
                ]
            ),
        ),
        (3, None),
        (None, ""),
    ]
    result_df = apply_quality_rules(cluttered(DOC_SCHEMA, docs))
    assert rows(
        result_df.where("words = 'extra'"),
        "doc_id",
        "kept",
        "kept_text",
        *REMOVED_LINE_COLUMNS,
    ) == [
        (None, False, "", 0, 0, 0),
        *[(1, True, article, 2, 1, 2)] * 2,
        (2, False, article, 20, 0, 0),
        (3, False, None, 0, 0, 0),
    ]


def test_filter_decisions_agree_with_held_out_labels(spark, data_root):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = apply_quality_rules(docs_df)
    assert not re.search(
        "Python|Pandas|Arrow|Exchange", get_executed_plan(result_df.where("kept"))
    )
    by_quality = (
        result_df.where("NOT base_failed").join(labels_df, "doc_id").groupBy("quality")
    )
    kept_counts = dict(rows(by_quality.agg({"kept": "count_if"})))
    total_counts = dict(rows(by_quality.count()))
    assert kept_counts[1] / total_counts[1] > 0.99
    assert kept_counts[0] / total_counts[0] < 0.1


def test_empty_input(frame):
    assert rows(apply_quality_rules(frame(DOC_SCHEMA, [])), "kept") == []
    assert rows(keep_good_documents(frame(DOC_SCHEMA, []))) == []
