import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablework.llm import tokenizing
from tablework.llm.tokenizing import CachingEncoder, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"   \n\t\r.,!?'-<aeZ19é😀\u00a0\u0085\u2003\u3000\u1680\x1c\x00£中",
    *("'s", "'ll", " the", "...", "<|endoftext|>"),
]


def with_white_space_merges(definition: str) -> str:
    """Add whitespace merges to a tokenizer definition to expose bad splits in whitespace runs."""
    config = json.loads(definition)
    model = config["model"]
    for left, right in [("Ġ", "Ġ"), ("Ċ", "Ġ"), ("Ġ", "Ċ"), ("ĠĠ", "Ġ")]:
        model["vocab"][left + right] = len(model["vocab"])
        has_string_merges = isinstance(model["merges"][0], str)
        model["merges"].insert(
            0, f"{left} {right}" if has_string_merges else [left, right]
        )
    return json.dumps(config)


@pytest.mark.parametrize(
    "name, adapt",
    [
        ("byte_bpe_50k.json", str),
        ("byte_bpe_50k.json", with_white_space_merges),
        ("word_bpe_49k.json", str),
    ],
)
def test_cached_fragment_encoding_matches_full_text_encoding(monkeypatch, name, adapt):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_FRAGMENTS", 3000)
    definition = adapt(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    rng = random.Random(9)
    encoder = CachingEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for batch_size in (0, 1000, 1000, 1000):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30)))
            for _ in range(batch_size)
        ]
        encoded = encoder.encode(
            pa.array(["skipped", None, *texts, ""])[1:]
        ).to_pylist()
        expected = tokenizer.encode_batch(["", *texts, ""], add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            encoding.ids for encoding in expected
        ]
