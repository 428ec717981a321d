import random
import time
from functools import reduce

import pytest
from pyspark.sql.functions import col, expr, substring_index

from tablework.functions import replacing
from tests.helpers import in_order


def in_turn(text, replacements):
    return reduce(
        lambda acc, replacement: acc.replace(*replacement), replacements, text
    )


@pytest.mark.parametrize("letters", ["ab", "abcé😀", "abcdefghijkl"])
def test_single_pass_matches_sequential_replacement(monkeypatch, letters):
    monkeypatch.setattr(replacing, "_FEW_STEPS", 1)
    rng = random.Random(letters)

    def generate_string(min_length, max_length):
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    for _ in range(5000):
        text = generate_string(0, 60)
        replacements = [
            (generate_string(1, 4), generate_string(0, 3))
            for _ in range(rng.randint(2, 8))
        ]
        assert replacing.replaced(text, replacements) == in_turn(text, replacements), (
            text,
            replacements,
        )


@pytest.mark.parametrize(
    "feeding", [[], [("![Picture 0]", "![First]")]], ids=["plain", "feeding"]
)
def test_replacement_time_scales_linearly_with_input_size(feeding):
    def measure_cpu_seconds(count):
        replacements = [
            (f"![](/{i}.png)", f"![Picture {i}](/{i}.png)") for i in range(count)
        ]
        text, expected = (
            " and ".join(links) for links in zip(*replacements, strict=True)
        )
        start_time = time.process_time()
        assert replacing.replaced(text, replacements + feeding) == in_turn(
            expected, feeding
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(80_000) < 8 * measure_cpu_seconds(20_000)


def test_replace_sequentially_handles_edge_cases(frame):
    chained = [(f"<{number}>", f"<{number + 1}>") for number in range(100)]
    input_rows = [
        ("a<0>", chained),
        ("$1", [("", "x"), ("$1", "\\0")]),
        ("", chained),
        (None, []),
        ("a", []),
    ]
    df = frame("text string, steps array<struct<old: string, new: string>>", input_rows)
    result_df = df.select(replacing.replace_sequentially(col("text"), col("steps")))
    assert in_order(result_df) == [("a<100>",), ("\\0",), ("",), (None,), ("a",)]


def test_task_limits_output_strings_held_in_memory(spark, monkeypatch):
    class TrackedString(str):
        alive = 0

        def __del__(self):
            type(self).alive -= 1

    def replace_with_live_count(text, replacements):
        TrackedString.alive += 1
        return TrackedString(f"{TrackedString.alive} {in_turn(text, replacements)}")

    monkeypatch.setattr(replacing, "replaced", replace_with_live_count)
    replacements_col = expr("array(struct('a' AS old, 'b' AS new))")
    replaced_col = replacing.replace_sequentially(
        expr("rpad(id, 50000, 'a')"), replacements_col
    )
    live_count_col = substring_index(replaced_col, " ", 1).cast("int")
    counts = [
        count
        for (count,) in in_order(
            spark.range(500, numPartitions=1).select(live_count_col)
        )
    ]
    assert len(counts) == 500
    assert max(counts) <= 20


def test_output_stays_aligned_with_input_rows_across_batches(frame):
    texts = [None, "", "a😀", "a" * 300_000, "éa" * 50_000] * 8
    input_rows = [
        (row_id, text, [("a", str(row_id))]) for row_id, text in enumerate(texts)
    ]
    df = frame(
        "number int, text string, steps array<struct<old: string, new: string>>",
        input_rows,
    )
    result_df = df.select(
        "number", replacing.replace_sequentially(col("text"), col("steps"))
    )
    assert in_order(result_df) == [
        (row_id, text and in_turn(text, replacements))
        for row_id, text, replacements in input_rows
    ]
