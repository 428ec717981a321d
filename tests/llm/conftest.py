import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablework.llm.corpus import BYTE_LEVEL_TOKENIZER_FILE
from tablework.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import CLASHING_COLUMNS


@pytest.fixture
def cluttered(frame):
    """Return a DataFrame factory that adds extra columns to test for name collisions."""

    def build(schema, records):
        df = frame(schema, records)
        extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
        return df.select("*", *(lit("extra").alias(name) for name in extra_columns))

    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a reference encoder that passes the whole text directly to the tokenizer."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
