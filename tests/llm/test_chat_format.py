"""Tests for chat formatting. All conversation turns are synthetic."""

import random
import re

from pyspark.sql.functions import array, col, transform

from tablework.llm.chat_format import (
    CONTROL_STRINGS,
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
    build_text_parts,
)
from tests.helpers import in_order, get_executed_plan, rows

TEXT_TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURN_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def formatted(messages, **kwargs):
    return format_conversations(
        messages.withColumn("parts", build_text_parts(col("text"))), **kwargs
    )


def parse_segments(segments):
    text = col("formatted")
    turns = transform(parse_turns(text), lambda turn: array(turn["role"], turn["text"]))
    return rows(
        segments,
        "conv_id",
        "segment",
        turns,
        extract_loss_text(text, col("loss_spans")),
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(frame):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part["seconds"] * 100)

    question = [
        {"type": "text", "text": "😀 <|image|>?"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "video", "uri": "d.mp4", "seconds": 2},
        {"type": "sheet", "uri": "e.csv"},
    ]
    answer = [
        {"text": "Here:"},
        {"type": "image"},
        None,
        {"type": "text", "text": "Done."},
    ]
    messages = [
        (1, 1, "assistant", answer),
        (1, 0, "user", question),
        (1, 2, "x", None),
    ]
    segments = format_conversations(
        frame(TYPED_TURN_SCHEMA, messages), VideoPartVisitor()
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(segments))
    assert get_executed_plan(segments).count("Exchange") == 1

    ((_, _, n_turns, text, spans, attachments, n_tokens),) = in_order(segments)
    assert text == (
        "<|turn|>user<|says|>😀 <␛1|image|>?\n<|image|>\n<|audio|>\n<|document|>\n<|video|>\n"
        "<|document|><|end|>\n<|turn|>assistant<|says|>Here:\n<|image|>\n\nDone.<|end|>\n"
        "<|turn|>x<|says|><|end|>\n"
    )
    assert [text[span["start"] :][: span["length"]] for span in spans] == [
        "Here:",
        "",
        "Done.",
    ]
    assert [
        (text[part["start"] :][:7], part["uri"], part["tokens"]) for part in attachments
    ] == [
        ("<|image", "a.png", 3),
        ("<|audio", "b.wav", 50),
        ("<|docum", "c.pdf", 768),
        ("<|video", "d.mp4", 200),
        ("<|docum", "e.csv", 256),
        ("<|image", None, 1),
    ]
    assert (n_turns, n_tokens) == (3, 1278)


def test_adversarial_text_and_roles_round_trip_without_injecting_control_strings(frame):
    rng = random.Random(11)
    fragments = [
        *CONTROL_STRINGS,
        *"<|>[␛01\n\\é",
        "<|end|>\n",
        "<|turn|>",
        "<|says|>",
        "␛1",
        "␛0",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    conversations = [
        [
            [rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text()]
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    messages = [
        (conv_id, turn, *turns[turn])
        for conv_id, turns in enumerate(conversations)
        for turn in range(4)
    ]
    segments = formatted(frame(TEXT_TURN_SCHEMA, messages[::-1]))
    assert parse_segments(segments) == [
        (
            conv_id,
            0,
            turns,
            "".join(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in enumerate(conversations)
    ]
    for (text,) in rows(segments, "formatted"):
        assert [text.count(control) for control in CONTROL_STRINGS] == [
            3 * 4,
            0,
            0,
            0,
            0,
            0,
        ]


def test_splits_long_conversation_into_bounded_segments(frame, hot):
    texts = [f"reply {turn}" for turn in range(600)] + ["long " * 100_000]
    messages = frame(
        TEXT_TURN_SCHEMA,
        [(1, turn, "assistant", text) for turn, text in enumerate(texts)],
    )
    segments = parse_segments(formatted(messages, segment_chars=1000))
    assert max(len(turns) for _, _, turns, _ in segments) <= 25
    assert [text for _, _, turns, _ in segments for _, text in turns] == texts
    assert "".join(loss_text for *_, loss_text in segments) == "".join(texts)


def test_handles_nulls_duplicates_and_column_collisions(cluttered):
    messages = [
        (1, None, "user", "last"),
        (1, 0, "user", "a"),
        *[(1, 0, "assistant", "b")] * 2,
        (1, 1, None, None),
        (None, 0, "assistant", ""),
    ]
    turns = [
        ["assistant", "b"],
        ["assistant", "b"],
        ["user", "a"],
        ["", ""],
        ["user", "last"],
    ]
    assert parse_segments(formatted(cluttered(TEXT_TURN_SCHEMA, messages))) == [
        (None, 0, [["assistant", ""]], ""),
        (1, 0, turns, "bb"),
    ]


def test_handles_empty_input(frame):
    assert rows(formatted(frame(TEXT_TURN_SCHEMA, []))) == []
