"""Remove boilerplate lines that occur on many sites, such as notices, menus and licence lines.

Raw line frequency is a poor signal, since one site may repeat a line on purpose, so distinct sites
are counted instead. Each task keeps one HyperLogLog sketch of sites per line hash, and the sketches
are merged by aggregation, so a line on a million sites costs a few hundred bytes. Exact counts are
computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablework.functions.binding import let
from tablework.llm.documents import (
    DOC_KEY_COLUMNS,
    WHITE_SPACE,
    build_key_columns,
    join_findings,
)
from tablework.operators.skew import lookup_join
from tablework.staging import stage, staged_result

MIN_SITES = 10
SKETCH_BITS = 9
REPRINT_THRESHOLD = 0.75
MIN_KEPT_CHARS = 400

_MARGIN_IN_STANDARD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove cross-site boilerplate, adding ``kept_text``, ``n_lines`` and ``n_removed_lines``.

    Text is split on line feeds. A line is removed everywhere if it occurs on at least ``min_sites``
    sites. Lines are compared by a 64-bit hash of their whitespace-trimmed text.

    An article reprinted on that many sites would be reduced to its bylines. With ``spare_reprints``
    such a document is left intact for near-duplicate removal to handle. A document counts as a
    reprint if it would lose more than ``REPRINT_THRESHOLD`` of its characters, or lose most of them
    and keep fewer than ``MIN_KEPT_CHARS``.

    Blank lines are kept. Null sites and duplicate rows do not increase a line's site count. A null
    text has no lines and stays null, an empty text is one blank line, and long texts are processed
    in full. Empty input returns no rows. See :mod:`tablework.llm.documents` for how null or
    duplicate ids and other columns are handled.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")

    def drop_lines(removed_indices: Column, lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), removed_indices
        )
        kept_text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
        return struct(
            when(removed_indices.isNull(), col("text"))
            .otherwise(kept_text)
            .alias("kept_text"),
            coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
            coalesce(array_size(removed_indices), lit(0))
            .cast("bigint")
            .alias("n_removed_lines"),
        )

    def clean_document(boilerplate_indices: Column, lines: Column) -> Column:
        if spare_reprints:
            removed_chars = _count_trimmed_chars(
                transform(boilerplate_indices, lambda i: lines[i])
            )
            sizes = struct(
                removed_chars.alias("lost"), _count_trimmed_chars(lines).alias("total")
            )
            boilerplate_indices = when(
                boilerplate_indices.isNotNull() & ~let(sizes, _is_reprint),
                boilerplate_indices,
            )
        return let(
            boilerplate_indices,
            lambda removed_indices: drop_lines(removed_indices, lines),
        )

    return join_findings(
        docs,
        _find_boilerplate_by_document(docs, site, min_sites, sketch_bits),
        lambda findings: let(
            split("text", "\n"),
            lambda lines: clean_document(findings["numbers"], lines),
        ),
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines in (line, site) rows that occur on at least ``min_sites`` distinct sites.

    Returns the ``line``, its number of ``sites``, and whether that count is ``exact`` or estimated.
    """
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(min_sites * standard_error * _MARGIN_IN_STANDARD_ERRORS)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    n_sites = col("sites")
    candidates = stage(
        occurrences.groupBy("line").agg(estimate).filter(n_sites >= min_sites - margin)
    )

    is_above_margin = n_sites >= min_sites + margin
    borderline = lookup_join(
        occurrences, candidates.filter(~is_above_margin), ["line"], "left_semi"
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    confirmed = exact_counts.filter(n_sites >= min_sites).withColumn("exact", lit(True))
    return confirmed.unionByName(
        candidates.filter(is_above_margin).withColumn("exact", lit(False))
    )


@staged_result
def _find_boilerplate_by_document(
    docs: DataFrame, site: Column | str, min_sites: int, sketch_bits: int
) -> DataFrame:
    site_hash = when(isnotnull(site), xxhash64(site)).alias("site")
    lines = docs.select(*build_key_columns(), site_hash, "text").select(
        *DOC_KEY_COLUMNS,
        "site",
        posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = _trim_line(col("line"))
    occurrences = stage(
        lines.filter(trimmed != "").withColumn("line", xxhash64(trimmed))
    )

    boilerplate = stage(
        find_cross_site_lines(
            occurrences.select("line", "site"), min_sites, sketch_bits
        )
    )
    lines_to_remove = lookup_join(
        occurrences.drop("site"), boilerplate, ["line"], "left_semi"
    )
    return lines_to_remove.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("number").alias("numbers")
    )


def _is_reprint(sizes: Column) -> Column:
    n_removed = sizes["lost"]
    n_kept = sizes["total"] - sizes["lost"]
    return (n_removed > REPRINT_THRESHOLD * sizes["total"]) | (
        n_kept < least(n_removed, lit(MIN_KEPT_CHARS))
    )


def _count_trimmed_chars(lines: Column) -> Column:
    return length(concat_ws("", transform(lines, _trim_line))).cast("bigint")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))
