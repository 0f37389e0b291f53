"""Tests for word splitting, Arrow UDF kernels and connected components."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.kernels import (
    WordCache,
    append_columns,
    slice_by_bytes,
    sanitise_text,
)
from claimflow.llm.words import WORD_PATTERN, split_words
from claimflow.operators.frames import create_literal_df
from tests.compare import get_executed_plan
from tests.llm.samples import documents, collect_sorted_tuples

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


@given(st.lists(st.text(st.sampled_from("aZ9É ßİ\n-_\0\x7f😀")), max_size=6))
def test_split_words_matches_word_pattern(texts):
    words = split_words(pa.array(["left out", *texts], pa.string())[1:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [
        re.findall(WORD_PATTERN, text.encode().lower().decode()) for text in texts
    ]


def test_slices_respect_byte_limit_without_splitting_values():
    values = pa.array(["a" * 10] * 50 + ["b" * 5_000] + ["c" * 10] * 50)
    chunks = list(slice_by_bytes(values, 200))
    assert pa.concat_arrays(chunks) == values
    assert all(len(chunk) == 1 or chunk.nbytes <= 200 for chunk in chunks)


def test_word_cache_limits_size_and_word_length():
    cache = WordCache(str.upper, capacity=3, longest=2)
    assert [cache[word] for word in ["a", "b", "c", "d", "long"]] == [
        "A",
        "B",
        "C",
        "D",
        "LONG",
    ]
    assert len(cache) <= 3 and "long" not in cache


def test_kernel_runs_once_when_output_columns_are_reused(spark):
    def compute_lengths(texts):
        return [[len(text) for text in texts.to_pylist()], texts]

    lengths_df = append_columns(
        documents(spark, ["ab", None]),
        sanitise_text("text"),
        compute_lengths,
        "n long, t string",
    )
    result_df = lengths_df.where("n >= 0").selectExpr("n", "n + 1", "t")
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted_tuples(result_df) == [(0, 1, ""), (2, 3, "ab")]


def test_kernel_handles_task_retry_and_invalid_utf8(spark):
    def fail_on_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return [texts.to_pylist()]

    input_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    result_df = append_columns(
        input_df, sanitise_text("text"), fail_on_first_attempt, "text string"
    )
    assert collect_sorted_tuples(result_df) == [("a�b",)]


@pytest.mark.parametrize("chunk_edges", [64, 100_000])
def test_finds_components_of_chain_star_and_degenerate_edges(
    strained_spark, chunk_edges
):
    chain = random.Random(1).sample(range(1_000, 1_400), 400)
    edges = [*zip(chain, chain[1:]), *[(leaf, 500) for leaf in range(100, 400)]]
    edges += [(7, 7), (8, 9), (9, 8), (8, 9), (None, 3), (4, None)]
    random.Random(2).shuffle(edges)
    actual = dict(
        collect_sorted_tuples(
            connected_components(
                create_literal_df(strained_spark, edges, EDGE_SCHEMA), chunk_edges
            )
        )
    )
    star_component = dict.fromkeys([*range(100, 400), 500], 100)
    assert actual == {**dict.fromkeys(chain, 1_000), **star_component, 7: 7, 8: 8, 9: 8}


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(create_literal_df(spark, [], EDGE_SCHEMA)).isEmpty()
