"""End-to-end tests for the corpus pipeline, using synthetic cases for each stage."""

import os
import random
import struct

import pytest
import tokenizers

import corpus_pipeline
from claimflow.llm.queries import TOKENIZER_FILE
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    generate_words,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write_tables(**tables) -> str:
        for name, schema in SCHEMAS.items():
            df = with_clashing_columns(
                create_literal_df(spark, tables.get(name, []), schema), "score"
            )
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_its_target_documents(spark, write_corpus):
    rng = random.Random(1)
    benchmark_item = generate_words(rng, 30)
    clean_docs = {
        doc_id: " ".join(generate_words(rng, 60)) for doc_id in range(100, 200)
    }
    clean_docs |= {
        200: " ".join(generate_words(rng, 4_000)),
        201: None,
        202: " ".join(benchmark_item[:9]),
    }
    toxic_docs = {
        doc_id: " ".join([*generate_words(rng, 60), "idiot"]) for doc_id in range(20)
    }
    docs_to_drop = {
        # This toxic near-duplicate has the lower ID, but its clean original must survive deduplication.
        50: f"{clean_docs[200]} 1d10t",
        300: clean_docs[100].upper(),
        301: f"{clean_docs[200]} again",
        302: "",
        303: " ".join(generate_words(rng, 40) + benchmark_item[5:15]),
    }
    corpus_dir = write_corpus(
        documents=[
            *(clean_docs | toxic_docs | docs_to_drop).items(),
            (101, clean_docs[101]),
        ],
        labels=[
            (doc_id, int(doc_id in toxic_docs))
            for doc_id in [*toxic_docs, *range(100, 200)]
        ],
        benchmark=[(1, " ".join(benchmark_item))],
    )
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )
    actual = collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "n_tokens", "token_ids")
    )
    assert [
        (doc_id, list(struct.unpack(f"<{n_tokens}I", packed_ids)))
        for doc_id, n_tokens, packed_ids in actual
    ] == [
        (doc_id, reference_tokenizer.encode(text or "").ids)
        for doc_id, text in clean_docs.items()
    ]


def test_empty_corpus_returns_no_tokens(spark, write_corpus):
    result_df = corpus_pipeline.run(spark, write_corpus())
    assert result_df.isEmpty() and "token_ids" in result_df.columns
