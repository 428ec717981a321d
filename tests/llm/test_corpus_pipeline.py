import numpy as np
import pytest

import corpus_pipeline
from tablework.llm.corpus import DOCUMENT_COLUMNS
from tests.helpers import rows
from tests.llm.samples import prose

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose(1000, 15)


@pytest.fixture
def corpus(frame, tmp_path):
    benchmark = frame("item_id bigint, text string", [(1, QUESTION)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_each_filter_and_preserves_clean_text(
    spark, frame, corpus, plain_ids
):
    clean_texts = {doc_id: prose(doc_id, 80) for doc_id in range(12)} | {
        12: prose(12, 5000)
    }
    texts = {
        doc_id: f"{prose(2000, 8)}\n{text}\nHome | Contact"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        20: " | ".join(prose(20, 80).split()),
        21: clean_texts[3],
        22: f"{clean_texts[12]} Really.",
        23: f"{prose(23, 80)} {QUESTION}",
        24: None,
    }
    clean_texts[30] = prose(30, 80)
    texts |= dict.fromkeys(range(30, 45), clean_texts[30])
    docs = [(doc_id, text, "en", f"site {doc_id}", 0) for doc_id, text in texts.items()]
    frame(DOCUMENT_SCHEMA, docs).write.parquet(f"{corpus}/documents.parquet")

    packed_ids = dict.fromkeys(clean_texts, b"")
    for doc_id, _, ids in rows(
        corpus_pipeline.run(spark, corpus), "doc_id", "piece", "ids"
    ):
        packed_ids[doc_id] += ids
    assert packed_ids == {
        doc_id: np.array([*plain_ids(text), 2], "<u4").tobytes()
        for doc_id, text in clean_texts.items()
    }


def test_pipeline_keeps_syndicated_article_and_drops_stubs(
    spark, frame, corpus, plain_ids
):
    article = "\n".join(prose(seed, 60) for seed in range(4))
    texts = {doc_id: f"By {prose(100 + doc_id, 4)}\n{article}" for doc_id in range(15)}
    texts |= {
        doc_id: f"{prose(doc_id, 35)}\n{prose(99, 20)}" for doc_id in range(20, 35)
    }
    docs = [(doc_id, text, "en", f"site {doc_id}", 0) for doc_id, text in texts.items()]
    frame(DOCUMENT_SCHEMA, docs).write.parquet(f"{corpus}/documents.parquet")
    token_counts = dict(
        rows(corpus_pipeline.run(spark, corpus).groupBy("doc_id").sum("length"))
    )
    assert 0 in token_counts and max(token_counts) < 15
    assert token_counts == {
        doc_id: len(plain_ids(texts[doc_id])) + 1 for doc_id in token_counts
    }


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [None, 1, 1, 4]),
        ("line_dedup", [None, 1, 1, 2, 3, 4]),
        ("simhash_near_dedup", [None, 1, 2, 4]),
        ("benchmark_decontamination", [None, 1, 1, 2, 3, 4]),
        ("best_fit_packing", [None, 1, 1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, cluttered, corpus, stage, kept
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs = [(None, prose(0, 60)), *[(1, prose(1, 60))] * 2, (2, None), (3, "")]
    docs.append((4, prose(4, 9000)))
    result = run_stage(
        spark,
        cluttered(DOCUMENT_SCHEMA, [(*row, None, None, None) for row in docs]),
        corpus,
    )
    if stage == "best_fit_packing":
        result = result.filter("piece = 0")
    else:
        assert result.columns == list(DOCUMENT_COLUMNS)
    assert rows(result, "doc_id") == list(zip(kept))
    assert rows(run_stage(spark, cluttered(DOCUMENT_SCHEMA, []), corpus)) == []
