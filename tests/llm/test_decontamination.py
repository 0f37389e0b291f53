"""Tests for suffix-array decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.decontamination.blocks import store_benchmark
from claimflow.llm.decontamination.leaks import (
    drop_contaminated,
    find_leaks,
    longest_matches,
)
from claimflow.llm.decontamination.matcher import ItemMatcher
from claimflow.llm.decontamination.suffix_array import SEPARATOR, SuffixArray
from claimflow.llm.queries import contamination_report
from claimflow.llm.words import WORD_PATTERN
from claimflow.operators.frames import create_literal_df
from tests.compare import get_executed_plan
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    generate_words,
    collect_sorted_tuples,
    with_clashing_columns,
)

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}

repetitive_texts = st.lists(
    st.lists(st.sampled_from("aaabbc"), max_size=14).map(" ".join), max_size=5
)
repeated_pattern = st.builds(
    str.__mul__, st.text("ab", min_size=1, max_size=3), st.integers(1, 25)
)
repeated_patterns = st.lists(repeated_pattern, min_size=1, max_size=3).map("".join)
two_symbol_text = st.text("ab", min_size=1, max_size=60) | repeated_patterns


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def find_overlaps_brute_force(
    texts, items, window: int = 10
) -> list[tuple[int, set, set]]:
    """Return the word count, matched word positions and matching item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(words_of, texts):
        spans = [
            range(offset, offset + length)
            for length in lengths
            for offset in range(len(words) - length + 1)
        ]
        item_ids_by_span = {
            span: item_ids_by_ngram.get(words[span.start : span.stop], ())
            for span in spans
        }
        hit_positions = {
            position
            for span, ids in item_ids_by_span.items()
            if ids
            for position in span
        }
        results.append(
            (len(words), hit_positions, set().union(*item_ids_by_span.values()))
        )
    return results


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_separator(text):
    index = SuffixArray(np.array(text, np.int64))
    terminated = [*text, SEPARATOR]
    suffixes = [
        terminated[start : terminated.index(SEPARATOR, start)]
        for start in index.positions
    ]
    assert suffixes == sorted(suffixes)
    assert sorted(index.positions) == [
        position for position, word in enumerate(text) if word != SEPARATOR
    ]


@settings(max_examples=300, deadline=None)
@given(texts=repetitive_texts, items=repetitive_texts, window=st.integers(1, 5))
def test_matches_are_verbatim_maximal_and_cover_every_window(texts, items, window):
    word_counts, matches_per_text = ItemMatcher(range(len(items)), items, window)(
        pa.array(texts, pa.string())
    )
    expected = find_overlaps_brute_force(texts, enumerate(items), window)
    for text, n_words, matches, expected_overlap in zip(
        texts, word_counts, matches_per_text, expected, strict=True
    ):
        hit_positions = {
            position
            for start, length, *_ in matches
            for position in range(start, start + length)
        }
        assert (
            n_words,
            hit_positions,
            {item_id for *_, item_id in matches},
        ) == expected_overlap
        for start, length, item_start, item_id in matches:
            text_suffix = [*text.split(), "end"][start:]
            item_suffix = [*items[item_id].split(), "stop"][item_start:]
            assert (
                text_suffix[:length] == item_suffix[:length]
                and text_suffix[length] != item_suffix[length]
            )


def test_matches_repetitive_item_in_long_repetitive_text():
    _, (matches,) = ItemMatcher([1], ["la " * 300], 10)(pa.array(["la " * 100_000]))
    assert len(matches) == 100_000 - 299 and {length for _, length, *_ in matches} == {
        300
    }


@pytest.mark.parametrize("phrase", ["la ", "tra la la "])
def test_matches_long_periodic_item_in_texts_with_same_period(phrase):
    period = len(phrase.split())
    item, shorter, longer = (
        phrase * (n_words // period) for n_words in (90_000, 60_000, 90_006)
    )
    _, actual = ItemMatcher([1], [item], 10)(pa.array([item, shorter, longer]))
    assert actual == [
        [(0, 90_000, 0, 1)],
        [(0, 60_000, 0, 1)],
        [(start, 90_000, 0, 1) for start in range(0, 7, period)],
    ]


@settings(max_examples=300, deadline=None)
@given(text=two_symbol_text, item=two_symbol_text, window=st.integers(1, 6))
def test_matches_are_maximal_common_substrings(text, item, window):
    expected, max_end = [], 0
    for start in range(len(text)):
        lengths = [
            len(commonprefix([text[start:], item[offset:]]))
            for offset in range(len(item))
        ]
        max_length = max(lengths)
        if max_length >= min(window, len(item)) and start + max_length > max_end:
            expected.append((start, max_length, lengths.index(max_length), 1))
            max_end = start + max_length
    _, (matches,) = ItemMatcher([1], [" ".join(item)], window)(
        pa.array([" ".join(text)])
    )
    assert matches == expected


def test_matches_of_long_item_extend_to_end_of_each_overlap():
    item = generate_words(random.Random(2), 200_000)
    texts = [
        item,
        ["then", *item[50_000:]],
        [*item[:70_000], "changed", *item[70_001:]],
    ]
    _, actual = ItemMatcher([1], [" ".join(item)], 10)(pa.array(map(" ".join, texts)))
    assert actual == [
        [(0, 200_000, 0, 1)],
        [(1, 150_000, 50_000, 1)],
        [(0, 70_000, 0, 1), (70_001, 129_999, 70_001, 1)],
    ]


def test_result_is_independent_of_block_and_shard_sizes(strained_spark):
    rng = random.Random(1)
    items = [generate_words(rng, length) for length in (3, 10, 25, 40)]
    texts = []
    for _ in range(60):
        excerpts = [
            rng.choice(items)[rng.randint(0, 2) :][: rng.randint(8, 30)]
            for _ in range(2)
        ]
        texts.append(
            " ".join(generate_words(rng, 20) + excerpts[0] + excerpts[1]).title()
        )
    rows = [(item_id, ", ".join(item)) for item_id, item in enumerate(items)]
    docs_df = documents(strained_spark, texts)
    benchmark_df = create_literal_df(strained_spark, rows, ITEM_SCHEMA)
    expected = find_overlaps_brute_force(texts, rows)

    size_limits = {"block_chars": 60, "shard_bytes": 600}
    leaks_df = find_leaks(docs_df, benchmark_df, **size_limits)
    assert collect_sorted_tuples(leaks_df) == collect_sorted_tuples(
        find_leaks(docs_df, benchmark_df)
    )
    assert [row[-1] for row in collect_sorted_tuples(leaks_df)] == [
        len(hits) for _, hits, _ in expected
    ]
    clean_rows = [
        (doc_id, texts[doc_id])
        for doc_id, (_, hits, _) in enumerate(expected)
        if not hits
    ]
    assert (
        clean_rows
        and collect_sorted_tuples(
            drop_contaminated(docs_df, benchmark_df, **size_limits)
        )
        == clean_rows
    )


@pytest.mark.parametrize("operator, n_rows", [(find_leaks, 3), (drop_contaminated, 1)])
def test_scans_documents_once_without_collecting_blocks_to_driver(
    spark, monkeypatch, operator, n_rows
):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    docs_df = documents(spark, ["so item 0 says", "clean", "item 5 says so"])
    benchmark_df = create_literal_df(
        spark, [(item_id, f"item {item_id} says") for item_id in range(6)], ITEM_SCHEMA
    )
    monkeypatch.setattr(type(benchmark_df), "toLocalIterator", None)
    result_df = operator(
        docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df, block_chars=20
    )
    assert (len(result_df.collect()), rows_scanned.value) == (n_rows, 3)


def test_stored_blocks_are_bounded_and_contain_every_item(spark):
    benchmark_df = create_literal_df(
        spark, [(item_id, "word " * 4) for item_id in range(20)], ITEM_SCHEMA
    )
    blocks = [
        block.item_ids for block in store_benchmark(benchmark_df, 10, 60).blocks()
    ]
    assert max(map(len, blocks)) <= 3
    assert sorted(item_id for block in blocks for item_id in block) == list(range(20))


def test_supports_shared_folder_on_hadoop_only_filesystem(spark, monkeypatch, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.leaks.link./in", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "claimflow.sources.scratch.shared_folder", lambda _: "viewfs://leaks/in"
    )
    docs_df = documents(spark, ["a b", "c"])
    benchmark_df = create_literal_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == [(1, "c")]


def test_locates_longest_match_per_item(spark):
    docs_df = documents(spark, ["b c d", "x y b c d e z", "b c d e"])
    benchmark_df = create_literal_df(
        spark, [("q1", "a b c d e f")], {"item_id": "string", "text": "string"}
    )
    assert collect_sorted_tuples(
        longest_matches(find_leaks(docs_df, benchmark_df, window=3))
    ) == [("q1", 4, 1, 2, 1, 3)]


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Two words"),
        (3, "one two"),
        (3, "one two"),
        (3, "words"),
    ]
    docs_df = with_clashing_columns(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "matches", "n_words"
    )
    items = [
        (None, "two words"),
        (5, None),
        (5, "?!"),
        (6, "TWO words"),
        (6, "TWO words"),
    ]
    benchmark_df = with_clashing_columns(
        create_literal_df(spark, items, ITEM_SCHEMA), "doc_id"
    )
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert collect_sorted_tuples(
        leaks_df.select("doc_id", "n_words", "n_hit", "matches.item_id")
    ) == [
        (None, 2, 2, [None, 6]),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 1, 0, []),
        (3, 2, 0, []),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        docs_df.where("doc_id IS NOT NULL")
    )
    assert "Exchange" not in get_executed_plan(clean_df)


def test_handles_empty_tables(spark):
    docs_df = documents(spark, ["a"])
    benchmark_df = create_literal_df(spark, [(1, "a")], ITEM_SCHEMA)
    assert collect_sorted_tuples(find_leaks(docs_df, benchmark_df.limit(0))) == [
        (0, 1, [], 0)
    ]
    assert find_leaks(documents(spark, []), benchmark_df).isEmpty()


def test_contamination_report_matches_brute_force(spark, sample_dir):
    docs, items = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    overlaps = find_overlaps_brute_force(
        docs["text"], zip(items["item_id"], items["text"])
    )
    expected = []
    for doc_id, (n_words, hit_positions, item_ids) in zip(docs["doc_id"], overlaps):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert collect_sorted_tuples(
        contamination_report(spark, sample_dir).drop("longest_match")
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
