"""Corpus tables and the preprocessing settings used by the named queries.

``documents`` has doc_id, text, lang, source and n_chars; ``pages`` has page_id, url and html;
``benchmark`` has item_id and text; ``conversations`` has conv_id, turn, role and text.
"""

from pyspark.sql import DataFrame, SparkSession

from tablework.llm.url_filter import ALLOW, BLOCK, Rule
from tablework.sources.dataset import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_END_ID = 2
WINDOW_END_ID = 1
STORED_END_ID = 0
URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from a corpus directory, inferring the schema from its files."""
    return spark.read.parquet(table_path(corpus_dir, name))
