"""Apply many literal replacements in order, scanning the text once instead of once per replacement.

An Aho-Corasick automaton finds all matches in one pass, and overlaps are resolved in replacement
order. This is equivalent to sequential replacement unless one replacement creates a match for a
later one. To detect that, the context around each edit is searched as it would appear right after
that edit. If a match is found, the list is split in half and the halves are applied in order.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tablework.session import iter_python_rows, iter_text_batches

# Up to this many replacements, repeated str.replace calls are faster than an automaton.
_FEW_STEPS = 32
_NEW_TEXT = pa.schema({"text": pa.string()})

Replacements = Sequence[tuple[str, str]]


class _Edit(NamedTuple):
    start: int
    end: int
    turn: int
    new: str


def replace_sequentially(text: Column, replacements: Column) -> Column:
    """Apply an array of literal (old, new) replacements in order, each to every occurrence.

    Later replacements operate on the output of earlier ones. An empty ``old`` is ignored. Each task
    processes one text at a time and streams the results back.
    """

    @arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = (
                [
                    text
                    and replaced(
                        text,
                        [(step["old"], step["new"]) for step in steps if step["old"]],
                    )
                ]
                for text, steps in iter_python_rows(columns)
            )
            yield from (batch["text"] for batch in iter_text_batches(rows, _NEW_TEXT))

    return replace(text, replacements)


def replaced(text: str, steps: Replacements) -> str:
    """Return ``text`` with the (old, new) replacements in ``steps`` applied in order."""
    if len(steps) <= _FEW_STEPS:
        for old, new in steps:
            text = text.replace(old, new)
        return text

    automaton = ahocorasick.Automaton()
    for step_index, (old, _) in enumerate(steps):
        first_step_index = automaton.get(old)[0] if old in automaton else step_index
        automaton.add_word(old, (first_step_index, step_index, len(old)))
    automaton.make_automaton()
    edits = _plan_edits(text, steps, automaton)
    reach = max(len(old) for old, _ in steps) - 1
    if any(
        _affects_later_step(text, edits, i, reach, automaton) for i in range(len(edits))
    ):
        mid = len(steps) // 2
        return replaced(replaced(text, steps[:mid]), steps[mid:])
    ends = [0, *(edit.end for edit in edits)]
    chunks = (
        text[end : edit.start] + edit.new
        for end, edit in zip(ends, edits, strict=False)
    )
    return "".join(chunks) + text[ends[-1] :]


def _plan_edits(
    text: str, steps: Replacements, automaton: ahocorasick.Automaton
) -> list[_Edit]:
    """Return non-overlapping edits sorted by position, giving precedence to earlier steps."""
    edited_mask, edits = bytearray(len(text)), []
    for step_index, end in sorted(
        (step_index, last + 1) for last, (step_index, _, _) in automaton.iter(text)
    ):
        old, new = steps[step_index]
        if edited_mask.find(1, end - len(old), end) < 0:
            edited_mask[end - len(old) : end] = b"\1" * len(old)
            edits.append(_Edit(end - len(old), end, step_index, new))
    return sorted(edits)


def _affects_later_step(
    text: str,
    edits: list[_Edit],
    edit_index: int,
    reach: int,
    automaton: ahocorasick.Automaton,
) -> bool:
    """Check whether a later step's match overlaps an edit's new text or spans its deletion point."""
    edit = edits[edit_index]

    def get_current_text(other: _Edit) -> str:
        return other.new if other.turn <= edit.turn else text[other.start : other.end]

    def iter_left_context() -> Iterator[str]:
        start = edit.start
        for other in map(edits.__getitem__, range(edit_index - 1, -1, -1)):
            yield (
                get_current_text(other) + text[max(other.end, start - reach) : start]
            )[::-1]
            start = other.start
        yield text[max(start - reach, 0) : start][::-1]

    def iter_right_context() -> Iterator[str]:
        end = edit.end
        for other in map(edits.__getitem__, range(edit_index + 1, len(edits))):
            yield text[end : min(other.start, end + reach)] + get_current_text(other)
            end = other.end
        yield text[end : end + reach]

    left_context = _take_prefix(iter_left_context(), reach)[::-1]
    window = left_context + edit.new + _take_prefix(iter_right_context(), reach)
    return any(
        step_index > edit.turn
        and len(left_context) <= last < len(left_context) + len(edit.new) + length - 1
        for last, (_, step_index, length) in automaton.iter(window)
    )


def _take_prefix(chunks: Iterable[str], count: int) -> str:
    prefix = ""
    for chunk in chunks:
        prefix += chunk
        if len(prefix) >= count:
            break
    return prefix[:count]
