"""Queries that each apply one operator to a full table and report long values as digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, when

from tablework.llm import packing
from tablework.llm.concatenation import concatenate_and_chunk
from tablework.llm.corpus import (
    SENTENCEPIECE_MODEL_FILE,
    SEQUENCE_END_ID,
    STORED_END_ID,
    BYTE_LEVEL_TOKENIZER_FILE,
    URL_RULES,
    WINDOW_END_ID,
    read_corpus_table,
)
from tablework.llm.decontamination import detect_contamination
from tablework.llm.line_dedup import remove_cross_site_lines
from tablework.llm.plans.digests import hash_words
from tablework.llm.quality_rules import apply_quality_rules
from tablework.llm.simhash import group_near_duplicates
from tablework.llm.site_style import extract_main_text
from tablework.llm.substring_dedup import remove_repeated_passages
from tablework.llm.token_alignment import align_tokenizers
from tablework.llm.token_store import write_token_store
from tablework.llm.tokenizing import resolve_tokenizer_path
from tablework.llm.url_filter import filter_urls
from tablework.session import new_work_folder


def cross_site_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that occur in many sources from each document."""
    cleaned = remove_cross_site_lines(_read_documents(spark, corpus), site="source")
    return cleaned.selectExpr(
        "doc_id", "kept_text AS text", "n_lines", "n_removed_lines"
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and hash the remaining words."""
    cleaned = remove_repeated_passages(_read_documents(spark, corpus))
    digest = hash_words("kept_text").alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the host link graph."""
    return filter_urls(read_corpus_table(spark, corpus, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    contamination = detect_contamination(
        _read_documents(spark, corpus), read_corpus_table(spark, corpus, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def main_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract each page's main text by removing its site template."""
    return extract_main_text(read_corpus_table(spark, corpus, "pages"))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and ``kept`` flag."""
    evaluated = apply_quality_rules(_read_documents(spark, corpus))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    removal_columns = (
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns
    )


def near_copy_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Fingerprint each document and assign it to a near-duplicate group."""
    return group_near_duplicates(_read_documents(spark, corpus))


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, splitting them only when necessary."""
    docs = _read_documents(spark, corpus)
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), SEQUENCE_END_ID
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def stored_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Write all documents to a token store, and read each back through the store's index."""
    docs = _read_documents(spark, corpus)
    folder = new_work_folder(spark, "tokens")
    store = write_token_store(
        docs, folder, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), STORED_END_ID
    )
    return store.read_all().withColumn("ids_crc32", crc32("ids")).drop("ids")


def aligned_tokens(spark: SparkSession, corpus: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment."""
    aligned = align_tokenizers(
        _read_documents(spark, corpus),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        groups_as=lambda groups: when(groups != "", sha2(groups, 256)).otherwise(
            groups
        ),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def window_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Concatenate all documents and split them into 2,048-token sequences."""
    docs = _read_documents(spark, corpus)
    chunks = concatenate_and_chunk(
        docs, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE), WINDOW_END_ID
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    return read_corpus_table(spark, corpus, "documents")
