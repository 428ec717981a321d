"""Prepare training text. Inputs are Parquet tables; --output stores a command's result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablework.llm import (
    chat_format,
    concatenation,
    decontamination,
    line_dedup,
    packing,
    periodic_runs,
    quality_rules,
    simhash,
    site_style,
    substring_dedup,
    token_alignment,
    token_store,
    url_filter,
)


def filter_urls(
    spark: SparkSession,
    pages: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
    seeds: str | None = None,
    rule_table: str | None = None,
) -> DataFrame:
    """Classify pages by host/path rules, falling back to links to and from (host, verdict) seeds.

    Rules can be given as a (verdict, host, path) table instead of allow and block lists.
    """
    if rule_table and (allow or block):
        raise SystemExit("give the rules either as lists or as a table")
    rules = [
        url_filter.Rule(verdict, host.lower(), slash + path)
        for verdict, rule_list in ((url_filter.ALLOW, allow), (url_filter.BLOCK, block))
        for host, slash, path in (rule.partition("/") for rule in rule_list)
    ]
    seeds_df = spark.read.parquet(seeds) if seeds else None
    rules = spark.read.parquet(rule_table) if rule_table else rules
    return url_filter.filter_urls(spark.read.parquet(pages), rules, seeds_df)


def extract_text(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text of web pages."""
    return site_style.extract_main_text(spark.read.parquet(pages))


def judge_quality(
    spark: SparkSession,
    docs: str,
    max_lost_share: float = quality_rules.MAX_REMOVED_FRACTION,
) -> DataFrame:
    """Clean documents line by line and flag those that pass the quality rules."""
    docs_df = spark.read.parquet(docs)
    return quality_rules.apply_quality_rules(docs_df, max_lost_share=max_lost_share)


def remove_lines(
    spark: SparkSession,
    docs: str,
    site: str = "source",
    min_sites: int = line_dedup.MIN_SITES,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove boilerplate lines that occur on many sites."""
    docs_df = spark.read.parquet(docs)
    return line_dedup.remove_cross_site_lines(
        docs_df, site, min_sites, spare_reprints=spare_reprints
    )


def remove_passages(
    spark: SparkSession,
    docs: str,
    window: int = substring_dedup.WINDOW_WORDS,
    passes: int = substring_dedup.NUM_PASSES,
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence."""
    return substring_dedup.remove_repeated_passages(
        spark.read.parquet(docs), window, passes=passes
    )


def collapse_runs(
    spark: SparkSession,
    docs: str,
    min_length: int = periodic_runs.MIN_LENGTH,
    min_repeats: int = periodic_runs.MIN_REPEATS,
) -> DataFrame:
    """Collapse consecutive repeats of a word sequence to a single occurrence."""
    return periodic_runs.collapse_periodic_runs(
        spark.read.parquet(docs), min_length, min_repeats
    )


def drop_near_copies(
    spark: SparkSession, docs: str, radius: int = simhash.HAMMING_RADIUS
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(spark.read.parquet(docs), radius=radius)


def find_leaks(
    spark: SparkSession, docs: str, benchmark: str, columns: Sequence[str] = ("text",)
) -> DataFrame:
    """Detect document spans contaminated with benchmark text."""
    return decontamination.detect_contamination(
        *map(spark.read.parquet, (docs, benchmark)), columns
    )


def format_chats(spark: SparkSession, messages: str) -> DataFrame:
    """Format messages (typed parts or plain text) as training text with a loss mask."""
    messages_df = spark.read.parquet(messages)
    if "parts" not in messages_df.columns:
        messages_df = messages_df.withColumn(
            "parts", chat_format.build_text_parts(col("text"))
        )
    return chat_format.format_conversations(messages_df)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    capacity: int = packing.SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    chunks = packing.tokenize_and_chunk(
        spark.read.parquet(docs), tokenizer, end_id, capacity
    )
    return packing.assemble_sequences(packing.pack(chunks, capacity))


def concatenate(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    window: int = concatenation.SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize and concatenate documents, then split them into fixed-length sequences."""
    chunks = concatenation.concatenate_and_chunk(
        spark.read.parquet(docs), tokenizer, end_id, window
    )
    return concatenation.assemble_windows(chunks, end_id, window)


def align_tokens(
    spark: SparkSession, docs: str, byte_level: str, piece_model: str
) -> DataFrame:
    """Align the tokens of a byte-level tokenizer and a SentencePiece model on documents."""
    return token_alignment.align_tokenizers(
        spark.read.parquet(docs), byte_level, piece_model
    )


def map_vocabulary(
    spark: SparkSession, docs: str, byte_level: str, piece_model: str
) -> DataFrame:
    """Count the documents in which each pair of token ids from the two tokenizers overlaps."""
    return token_alignment.count_linked_id_pairs(
        spark.read.parquet(docs), byte_level, piece_model
    )


def store_tokens(
    spark: SparkSession, docs: str, store: str, tokenizer: str, end_id: int
) -> str:
    """Tokenize documents into a new token store."""
    new_store = token_store.write_token_store(
        spark.read.parquet(docs), store, tokenizer, end_id
    )
    return f"{new_store.manifest['shard_starts'][-1]} tokens stored in {store}"


def get_tokens(spark: SparkSession, store: str, doc_id: int) -> list[int]:
    """Print one document's token ids from a token store."""
    token_ids = token_store.TokenStore(spark, store).get(doc_id)
    if token_ids is None:
        raise SystemExit(f"{store} has no document {doc_id}")
    return token_ids.tolist()


COMMANDS = [
    filter_urls,
    extract_text,
    judge_quality,
    remove_lines,
    remove_passages,
    collapse_runs,
    drop_near_copies,
    find_leaks,
    format_chats,
    pack,
    concatenate,
    align_tokens,
    map_vocabulary,
    store_tokens,
    get_tokens,
]
