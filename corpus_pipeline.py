"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last return the ``documents`` columns and drop any others; stages that can remove lines
recompute ``n_chars``. No stage truncates long texts, and empty input yields empty output. See the
underlying operators for how null and duplicate ids are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tablework.llm import packing
from tablework.llm.corpus import (
    DOCUMENT_COLUMNS,
    SEQUENCE_END_ID,
    BYTE_LEVEL_TOKENIZER_FILE,
    read_corpus_table,
)
from tablework.llm.decontamination import detect_contamination
from tablework.llm.line_dedup import remove_cross_site_lines
from tablework.llm.quality_rules import MIN_WORDS, keep_good_documents
from tablework.llm.simhash import drop_near_duplicates
from tablework.llm.tokenizing import resolve_tokenizer_path
from tablework.staging import staged_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts."""
    return _apply_cleaned_text(keep_good_documents(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many sources. Null and empty texts pass through unchanged.

    Articles reprinted by many sources are left intact for the next stage to deduplicate, even if
    their bylines differ. Documents left with too few words after line removal are dropped.
    """
    cleaned = remove_cross_site_lines(docs, site="source", spare_reprints=True)
    is_long_enough = col("kept_text").rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")
    return _apply_cleaned_text(
        cleaned.filter((col("n_removed_lines") == 0) | is_long_enough)
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark text. Null and empty texts are kept."""
    flagged_docs = detect_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.filter("NOT contaminated").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, checksum and position in a packed sequence.

    A null or empty text yields one chunk containing only the end-of-sequence token.
    """
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), SEQUENCE_END_ID
    )
    return packing.pack(chunks).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged_result(stage)(spark, docs, sf_dir)
    return docs


def _apply_cleaned_text(docs: DataFrame) -> DataFrame:
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("bigint"),
    }
    return docs.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)
