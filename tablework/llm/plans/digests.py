"""Flat reports on operator output, with long values replaced by their digests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
)

from tablework.llm import chat_format


def hash_words(text: Column | str) -> Column:
    """Return the SHA-256 of a text's words joined by single spaces. Null is treated as empty."""
    # Don't match single spaces, since those no-op replacements would dominate the runtime.
    normalized = regexp_replace(coalesce(text, lit("")), r"\s{2,}+|[\t-\r]", " ")
    return sha2(trim(normalized), 256)


def build_periodic_run_report(collapsed: DataFrame) -> DataFrame:
    """Report each document's longest periodic run and digests of all its runs and remaining words.

    Ties go to the first run. The longest-run columns are null for documents without runs.
    """
    longest_run_sql = (
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    serialized_runs_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return collapsed.withColumn("longest", expr(longest_run_sql)).select(
        "doc_id",
        expr("bigint(size(runs)) AS n_runs"),
        "longest.*",
        expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        expr(f"sha2(concat_ws('', {serialized_runs_sql}), 256) AS runs_sha256"),
        hash_words("kept_text").alias("collapsed_sha256"),
    )


def build_conversation_report(segments: DataFrame) -> DataFrame:
    """Report digests of the turns and loss text parsed from each conversation's segments."""
    parsed = segments.select(
        "conv_id",
        "segment",
        chat_format.parse_turns(col("formatted")).alias("turns"),
        chat_format.extract_loss_text(col("formatted"), col("loss_spans")).alias(
            "loss"
        ),
        length("formatted").alias("chars"),
    )
    serialized_turns = expr(
        "concat_ws('', transform(turns, t -> concat(t.role, '\n', t.text, '\n')))"
    )

    def hash_segments(text: Column) -> Column:
        # Partial SHA-256 digests cannot be merged, so this is the only place where a whole
        # conversation is collected into one row.
        sorted_segments = sort_array(
            collect_list(struct("segment", text.alias("text")))
        )
        return sha2(concat_ws("", sorted_segments["text"]), 256)

    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        hash_segments(serialized_turns).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_segments(col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def build_attachment_report(segments: DataFrame) -> DataFrame:
    """Return one row per attachment with its tokens and the ``placeholder`` at its start offset."""
    placeholder_sql = (
        "substring(formatted, int(one.start) + 1, length(one.type) + 4) AS placeholder"
    )
    attachments_sql = f"transform(attachments, one -> struct(one.type, one.uri, one.tokens, {placeholder_sql}))"
    return segments.selectExpr(
        "conv_id", f"inline({attachments_sql}) AS (type, uri, tokens, placeholder)"
    )
