"""Compare token alignment with a reference built on both tokenizers. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablework.cli import main
from tablework.llm import commands
from tablework.llm.corpus import SENTENCEPIECE_MODEL_FILE
from tablework.llm.plans.queries import aligned_tokens
from tablework.llm.token_alignment import align_tokenizers, count_linked_id_pairs
from tablework.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import to_multiset, run_duckdb_query, in_order, rows
from tests.llm.samples import DOC_SCHEMA, prose

EDGE_CASE_FRAGMENTS = (
    "the",
    " the",
    "ing",
    "naïve",
    "日本語",
    "🙂",
    "𠜎",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "'s",
    "123",
    ".",
    "!?",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "\x00",
    " ",
    "�",
    "ﬁ",
)


@pytest.fixture(scope="module")
def paths(tokenizer_path):
    return tokenizer_path, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def plain_links(paths):
    """Reference implementation that aligns a text byte by byte and returns its links and groups."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        is_byte = tokenizer_b.is_byte(token_id)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        ids_b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, ids_b)) != f" {text}".encode():
            return [], []
        encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        ids_a = encoded.ids
        # Byte-level tokens use one character per byte.
        byte_to_token_a = [
            idx for idx, token in enumerate(encoded.tokens) for _ in token
        ]
        byte_to_token_b = [
            idx for idx, token_id in enumerate(ids_b) for _ in get_piece_bytes(token_id)
        ]
        links = sorted(set(zip(byte_to_token_a, byte_to_token_b, strict=True)))
        groups = []
        for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links], strict=False):
            if i != prev_i and j != prev_j:
                groups.append(([], []))
            groups[-1][0].extend([ids_a[i]] * (i != prev_i))
            groups[-1][1].extend([ids_b[j]] * (j != prev_j))
        return [(ids_a[i], ids_b[j]) for i, j in links], groups

    return align_text


@pytest.fixture(scope="module")
def plain_alignment(plain_links):
    """Reference implementation that aligns (doc_id, text) rows and counts token pairs in memory."""

    def align(docs):
        aligned = [(doc_id, *plain_links(text)) for doc_id, text in docs]
        pair_counts = Counter(pair for _, links, _ in aligned for pair in set(links))
        max_counts = defaultdict(int)
        for (id_a, _), count in pair_counts.items():
            max_counts[id_a] = max(max_counts[id_a], count)
        return [
            (
                doc_id,
                *(sum(len(group[side]) for group in groups) for side in (0, 1)),
                len(groups),
                len(links),
                sum(pair_counts[pair] == max_counts[pair[0]] for pair in links),
                sum(pair_counts[pair] for pair in links),
                ";".join(
                    "|".join(",".join(map(str, ids)) for ids in group)
                    for group in groups
                ),
            )
            for doc_id, links, groups in aligned
        ]

    return align


def as_spelled(groups):
    return groups


@pytest.mark.parametrize(
    "division",
    [
        {},
        {"links_per_spill": 1, "radix_bits": 2, "fan_in": 2},
        {"radix_bits": 0, "fan_in": 5},
    ],
    ids=["one merge", "four levels", "one digit"],
)
def test_alignment_matches_brute_force(frame, paths, plain_alignment, division):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    texts += [prose(seed, 40) for seed in range(100)] + [
        "A third of all rows say this."
    ] * 350
    docs = list(enumerate(texts))
    result_df = align_tokenizers(
        frame(DOC_SCHEMA, docs).repartition(12), *paths, as_spelled, **division
    )
    assert rows(result_df) == plain_alignment(docs)


def test_aligns_long_texts_with_multiple_spills_per_task(frame, paths, plain_alignment):
    docs = [(0, prose(0, 90_000)), (1, None), (2, " ha" * 200_000), (3, "ha"), (4, "")]
    single_partition_df = frame(DOC_SCHEMA, docs).coalesce(1)
    result_df = align_tokenizers(
        single_partition_df, *paths, as_spelled, links_per_spill=1000
    )
    assert rows(result_df) == plain_alignment(docs)


def test_handles_edge_case_rows_and_column_name_collisions(
    cluttered, paths, plain_alignment
):
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (4, " "),
        (5, "twice"),
        (5, "twice"),
    ]
    input_df = cluttered(DOC_SCHEMA, docs).selectExpr(
        "*", "0 AS groups", "0 AS spill", "0 AS n_best"
    )
    result_df = align_tokenizers(input_df, *paths, as_spelled)
    assert to_multiset(result_df) == Counter(plain_alignment(docs))
    assert rows(result_df)[1:4] == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]
    assert align_tokenizers(input_df.limit(0), *paths).count() == 0
    assert rows(align_tokenizers(input_df.filter("doc_id = 1"), *paths)) == [
        (1, *[0] * 6, [])
    ]


def test_returns_groups_as_arrays_and_counts_all_tied_pairs_as_best(
    frame, paths, plain_ids
):
    # Tokenizer A emits one token for the year; B emits one for the space and one per digit.
    piece_ids = SentencePieceProcessor(model_file=paths[1]).encode("1984")
    assert rows(align_tokenizers(frame(DOC_SCHEMA, [(1, "1984")]), *paths)) == [
        (1, 1, 5, 1, 5, 5, 5, [{"a": plain_ids(" 1984"), "b": piece_ids}])
    ]


def test_aligned_tokens_query_matches_brute_force(spark, data_root, plain_alignment):
    corpus_dir = data_root / "sf0.001"
    docs = in_order(
        run_duckdb_query(
            corpus_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    )
    assert rows(aligned_tokens(spark, str(corpus_dir))) == [
        (*fields, groups and sha256(groups.encode()).hexdigest())
        for *fields, groups in plain_alignment(docs)
    ]


@pytest.mark.parametrize(
    "division",
    [{}, {"links_per_spill": 1, "radix_bits": 3, "fan_in": 2}],
    ids=["one merge", "three levels"],
)
def test_vocabulary_map_matches_brute_force(cluttered, paths, plain_links, division):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        "a▁b",
        prose(1, 20_000),
        *["A third of all rows say this."] * 150,
    ]
    pair_counts = Counter(pair for text in texts for pair in set(plain_links(text)[0]))
    counts_by_id_a = defaultdict(list)
    for (id_a, _), count in pair_counts.items():
        counts_by_id_a[id_a].append(count)

    docs_df = cluttered(DOC_SCHEMA, [(None, text) for text in texts]).repartition(6)
    assert rows(count_linked_id_pairs(docs_df, *paths, **division)) == [
        (
            id_a,
            id_b,
            count,
            count / sum(counts_by_id_a[id_a]),
            count == max(counts_by_id_a[id_a]),
        )
        for (id_a, id_b), count in sorted(pair_counts.items())
    ]


def test_cli_writes_vocabulary_map(spark, frame, tmp_path, paths):
    docs_path = f"{tmp_path}/docs"
    output_path = f"{tmp_path}/map"
    frame(DOC_SCHEMA, [(1, "1984"), (1, "1984")]).write.parquet(docs_path)
    main(
        ["map-vocabulary", docs_path, *paths, "--output", output_path], spark, commands
    )
    assert (
        rows(spark.read.parquet(output_path), "n_docs", "share", "is_best")
        == [(2, 0.2, True)] * 5
    )
    assert rows(count_linked_id_pairs(frame(DOC_SCHEMA, []), *paths)) == []
