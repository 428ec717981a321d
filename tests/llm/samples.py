"""Synthetic text and edge-case data shared across tests."""

import random
import re

DOC_SCHEMA = "doc_id bigint, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CLASHING_COLUMNS = (
    "id",
    "text_hash",
    "_result",
    "_RESULT_",
    "_salt",
    "_salts",
    "kept_text",
    "n_words",
    "kept",
    "words",
    "line",
    "site",
    "host",
    "path",
    "verdict",
    "fingerprint",
    "spans",
    "item_ids",
    "row",
    "piece",
    "start",
    "offset",
    "segment",
    "formatted",
    "origin",
    "nodes",
    "count",
    "a.b`c",
)


def prose(seed: int, n_words: int) -> str:
    """Generate a sentence of random words that shares no passage with those of other seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghéñ", k=rng.randint(2, 9))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
