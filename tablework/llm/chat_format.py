"""Format conversations of typed content parts as training text with a loss mask.

A message has a conv_id, a turn, a role and a list of ``parts``, each of type text, image, audio or
document. It is rendered as::

    <|turn|>user<|says|>What is this?
    <|image|><|end|>

A visitor flattens the parts in order, one per line. Text is escaped. An attachment is replaced by a
placeholder and recorded with its URI and the number of tokens that the placeholder will expand to.
Everything is implemented with column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    length,
    lit,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from tablework.functions.binding import let
from tablework.operators.ordering import with_window_columns

PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
SEGMENT_CHARS = 100_000

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"
# The prefix of this template's markers, plus the control strings of common tokenizers.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")

_ESCAPE = "␛"
_ITSELF, _BREAK = f"{_ESCAPE}0", f"{_ESCAPE}1"


def escape(text: Column) -> Column:
    """Insert an escape sequence after the first character of each control string."""
    text = replace(text, lit(_ESCAPE), lit(_ITSELF))
    for control in CONTROL_STRINGS:
        text = replace(text, lit(control), lit(control[0] + _BREAK + control[1:]))
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`, restoring the original text exactly."""
    return replace(replace(text, lit(_BREAK)), lit(_ITSELF), lit(_ESCAPE))


def build_text_parts(text: Column) -> Column:
    """Build the ``parts`` array for a plain-text message."""
    return array(struct(lit("text").alias("type"), text.alias("text")))


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part by calling ``visit_<type>``. Subclasses can add types or change token counts.

    An attachment with no size counts as one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return the part's rendered ``text`` and, for an attachment, its number of ``tokens``.

        A null type is treated as text, and an unknown type as a document.
        """
        part_type = coalesce(part["type"], lit("text"))
        branches = (
            when(part_type == name.removeprefix("visit_"), getattr(self, name)(part))
            for name in dir(self)
            if name.startswith("visit_")
        )
        return coalesce(*branches, self.visit_document(part))

    def visit_text(self, part: Column) -> Column:
        """Render escaped text, treating null as empty."""
        return _build_flat_part(escape(coalesce(part["text"], lit(""))), lit(None))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patches_x, patches_y = (
            _round_up_size(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens for its duration in seconds, rounded up."""
        return self.placeholder(
            "audio", _round_up_size(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting ``tokens_per_page`` for each page."""
        return self.placeholder(
            "document", _round_up_size(part["pages"]) * self.tokens_per_page
        )

    def placeholder(self, part_type: str, tokens: Column) -> Column:
        """Build the placeholder for an attachment that expands to ``tokens`` tokens."""
        return _build_flat_part(lit(f"<|{part_type}|>"), tokens)


def format_conversations(
    messages: DataFrame,
    visitor: PartVisitor | None = None,
    trained_role: str = "assistant",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format messages as training text, returning one row per conv_id and ``segment``.

    Concatenating the segments in order gives the full conversation. A segment contains the whole
    turns that start in the same range of ``segment_chars`` characters, so most conversations have
    only segment 0 and no task collects an unbounded conversation. The output columns are
    ``n_turns``, the ``formatted`` text, the ``loss_spans`` (start, length) of the text parts of
    ``trained_role``, the ordered ``attachments`` (start, type, uri, tokens), and their total
    ``attachment_tokens``. Start offsets are zero-based code point positions within the segment.

    Turns are sorted ascending with nulls last, and ties are broken by role and then content.
    Duplicate rows produce duplicate turns. A null role, text or parts array is treated as empty,
    and rows with a null conv_id form one conversation. A part may omit any field of
    ``PART_SCHEMA``. Long turns are never split. Other columns are ignored, and empty input returns
    no rows.
    """
    role = coalesce("role", lit(""))
    turns = messages.select(
        "conv_id",
        "turn",
        role.alias("role"),
        concat(lit(TURN), escape(role), lit(SAYS)).alias("opening"),
        _flatten_parts(messages, visitor or PartVisitor()).alias("parts"),
    )
    text = concat("opening", array_join("parts.text", "\n"), lit(END))
    order_by = [asc_nulls_last("turn"), "role", "parts"]
    turns = with_window_columns(
        turns, ["conv_id"], order_by, sums={"stop": length(text)}
    )
    turns = turns.withColumn("text", text).withColumn(
        "start", expr("stop - length(text)")
    )

    # Add 1 to each offset for the newline that separates consecutive parts.
    part_starts = """aggregate(
        parts,
        array(start + length(opening)),
        (starts, part) -> array_append(starts, element_at(starts, -1) + length(part.text) + 1))"""
    parts_with_offsets = zip_with(
        "parts",
        expr(f"slice({part_starts}, 1, size(parts))"),
        lambda part, start: struct(
            start.alias("start"),
            length(part["text"]).cast("bigint").alias("length"),
            (part["tokens"].isNull() & (col("role") == trained_role)).alias(
                "is_trained"
            ),
            *(part[name].alias(name) for name in ("type", "uri", "tokens")),
        ),
    )
    sorted_turns = sort_array(
        collect_list(struct("start", "text", parts_with_offsets.alias("parts")))
    )
    segments = turns.groupBy(
        "conv_id", expr(f"start DIV {segment_chars:d} AS segment")
    ).agg(
        count("*").alias("n_turns"),
        F.min("start").alias("origin"),
        sorted_turns.alias("turns"),
    )
    return segments.selectExpr(
        "conv_id",
        "segment",
        "n_turns",
        "concat_ws('', turns.text) AS formatted",
        """transform(
            filter(flatten(turns.parts), part -> part.is_trained),
            part -> struct(part.start - origin AS start, part.length)) AS loss_spans""",
        """transform(
            filter(flatten(turns.parts), part -> part.tokens IS NOT NULL),
            part -> struct(part.start - origin AS start, part.type, part.uri, part.tokens)
        ) AS attachments""",
    ).selectExpr(
        "*", "aggregate(attachments.tokens, 0L, (a, b) -> a + b) AS attachment_tokens"
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an unescaped (role, text) struct per turn, keeping placeholders."""

    def parse_turn(raw_turn: Column) -> Column:
        role, body = (
            split_part(raw_turn, lit(SAYS), lit(position)) for position in (1, 2)
        )
        text = substring_index(body, END, 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    raw_turns = split(formatted, rf"\Q{TURN}\E")
    return transform(F.filter(raw_turns, lambda raw_turn: raw_turn != ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    def extract_spans(text: Column) -> Column:
        return transform(
            loss_spans, lambda span: text.substr(span["start"] + 1, span["length"])
        )

    return unescape(concat_ws("", let(formatted, extract_spans)))


def _flatten_parts(messages: DataFrame, visitor: PartVisitor) -> Column:
    input_fields = messages.select("parts").schema[0].dataType.elementType.names
    schema = StructType.fromDDL(PART_SCHEMA)

    def conform_to_schema(part: Column) -> Column:
        values = (
            part[name] if name in input_fields else lit(None) for name in schema.names
        )
        return struct(*values).cast(schema)

    def flatten_part(part: Column) -> Column:
        return let(
            visitor.visit(part),
            lambda flat: flat.withField("type", part["type"]).withField(
                "uri", part["uri"]
            ),
        )

    return coalesce(
        transform(transform("parts", conform_to_schema), flatten_part), array()
    )


def _build_flat_part(text: Column, tokens: Column) -> Column:
    return struct(text.alias("text"), tokens.cast("bigint").alias("tokens"))


def _round_up_size(size: Column) -> Column:
    """Round a size up, defaulting to 1 if it is null, non-positive or overflows an int."""
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("bigint")
