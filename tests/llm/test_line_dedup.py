import random
from collections import Counter

from tablework.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines
from tests.helpers import to_multiset, rows
from tests.llm.samples import prose

SOURCE_DOC_SCHEMA = "doc_id bigint, text string, source string"
RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_removed_lines")


def test_removes_lines_by_distinct_site_count_not_occurrence_count(
    cluttered, either_path
):
    long_text = "\n".join(prose(seed, 5) for seed in range(20_000))
    docs = [
        (1, "notice\nown one\n\npair", "a"),
        (2, " notice\r\nlocal\nlocal\n\nlocal", "b"),
        (3, "pair\n\nnotice\nnotice", "c"),
        (4, "pair\nlocal", None),
        (5, "notice", None),
        (6, None, "a"),
        (7, "", "b"),
        *[(8, "local\nnotice", "b")] * 3,
        (8, "notice\nsame id", "b"),
        (None, "no id\nnotice", "b"),
        (9, f"notice\n{long_text}", "c"),
    ]
    cleaned_df = remove_cross_site_lines(
        cluttered(SOURCE_DOC_SCHEMA, docs), min_sites=3
    )
    assert to_multiset(
        cleaned_df.filter("id = 'extra' AND line = 'extra'").select(*RESULT_COLUMNS)
    ) == Counter(
        [
            (1, "own one\n\npair", 4, 1),
            (2, "local\nlocal\n\nlocal", 5, 1),
            (3, "pair\n", 4, 2),
            (4, "pair\nlocal", 2, 0),
            (5, "", 1, 1),
            (6, None, 0, 0),
            (7, "", 1, 0),
            *[(8, "local", 2, 1)] * 3,
            (8, "same id", 2, 1),
            (None, "no id", 2, 1),
            (9, long_text, 20_001, 1),
        ]
    )


def test_matches_brute_force_near_threshold(frame):
    rng = random.Random(1)

    def generate_lines():
        return [
            rng.choice(["", " "]) + str(int(rng.expovariate(0.01))) for _ in range(12)
        ] + [""]

    docs = [
        (doc_id, generate_lines(), rng.choice([None, *map(str, range(40))]))
        for doc_id in range(400)
    ]
    line_site_pairs = {
        (line.strip(), site)
        for _, lines, site in docs
        for line in lines
        if site and line
    }
    site_counts = Counter(line for line, _ in line_site_pairs)
    assert {9, 10} <= set(site_counts.values())
    expected_lines = [
        [line for line in lines if site_counts[line.strip()] < 10]
        for _, lines, _ in docs
    ]
    input_df = frame(
        SOURCE_DOC_SCHEMA,
        [(doc_id, "\n".join(lines), site) for doc_id, lines, site in docs],
    )
    assert rows(remove_cross_site_lines(input_df), *RESULT_COLUMNS) == [
        (doc_id, "\n".join(lines), 13, 13 - len(lines))
        for doc_id, lines in enumerate(expected_lines)
    ]


def test_spare_reprints_preserves_reprints_and_cleans_other_documents(frame):
    docs = [
        (1, "one\n \ntwo", "a"),
        (2, "one\ntwo", "b"),
        (3, "own\ntwo", "c"),
        (4, None, "c"),
    ]
    cleaned_df = remove_cross_site_lines(
        frame(SOURCE_DOC_SCHEMA, docs), min_sites=2, spare_reprints=True
    )
    assert rows(cleaned_df, *RESULT_COLUMNS) == [
        (1, "one\n \ntwo", 3, 0),
        (2, "one\ntwo", 2, 0),
        (3, "own", 2, 1),
        (4, None, 0, 0),
    ]


def test_document_with_enough_unique_text_is_not_a_reprint(frame):
    sizes = [30, 330, 390, 500, 2000]
    docs = [(size, f"{'o' * size}\n{'s' * 1000}", str(size)) for size in sizes]
    cleaned_df = remove_cross_site_lines(
        frame(SOURCE_DOC_SCHEMA, docs), min_sites=2, spare_reprints=True
    )
    assert rows(cleaned_df.filter("n_removed_lines = 1"), "doc_id") == [(500,), (2000,)]


def test_uses_exact_counts_when_sketch_estimate_is_near_threshold(spark):
    site_counts = [5, *range(990, 1011), 5000]
    occurrences_df = spark.range(5000).selectExpr(
        "id AS site", f"explode(array({', '.join(map(str, site_counts))})) AS line"
    )
    occurrences_df = occurrences_df.filter("site < line").selectExpr(
        "line", "site * 7919 + line AS site"
    )
    *borderline, (line, estimate, is_exact) = rows(
        find_cross_site_lines(occurrences_df, min_sites=1000, sketch_bits=7)
    )
    assert borderline == [(n_sites, n_sites, True) for n_sites in range(1000, 1011)]
    assert (line, is_exact) == (5000, False)
    assert 3500 < estimate < 6500


def test_empty_input(frame):
    assert (
        rows(remove_cross_site_lines(frame(SOURCE_DOC_SCHEMA, [])), *RESULT_COLUMNS)
        == []
    )
