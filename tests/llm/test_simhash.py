"""Tests for SimHash fingerprints, the Gray index and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.queries import simhash_groups
from claimflow.llm.simhash.dedup import (
    build_spanning_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from claimflow.llm.simhash.fingerprints import add_fingerprints
from claimflow.llm.simhash.gray_index import GrayIndex, gray_rank
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    find_min_reachable_ids,
    generate_words,
    collect_sorted_tuples,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left[:, None] ^ right[None, :])


def generate_clustered_hashes(seed: int, count: int) -> np.ndarray:
    """Generate distinct 64-bit hashes, most within a small Hamming distance of an earlier one."""
    rng, hashes = random.Random(seed), [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        hashes.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(hashes) ^ flip_mask
        )
    return np.array(list(dict.fromkeys(hashes)), np.uint64)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> np.uint64(1))), ranks)


def test_index_stores_each_bit_once_per_leaf_to_root_path():
    hashes = generate_clustered_hashes(1, 300)
    index = GrayIndex(hashes)
    leaves = np.arange(len(hashes))
    path = [
        (level, leaves >> height) for height, level in enumerate(reversed(index.levels))
    ]
    assert (
        sum(np.bitwise_count(level.masks[nodes]) for level, nodes in path) == 64
    ).all()
    assert np.array_equal(
        sum(level.patterns[nodes] for level, nodes in path), hashes[index.order]
    )


@pytest.mark.parametrize(
    "size, max_distance", [(0, 3), (1, 3), (7, 0), (1_500, 3), (500, 40)]
)
def test_index_finds_exactly_the_hashes_within_max_distance(size, max_distance):
    queries = generate_clustered_hashes(2, 2_000)
    batches = GrayIndex(queries[:size]).search(queries, max_distance)
    actual = sorted(pair for batch in batches for pair in np.transpose(batch).tolist())
    assert (
        actual
        == np.argwhere(
            pairwise_hamming_distances(queries, queries[:size]) <= max_distance
        ).tolist()
    )


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 40), (4, 10_000)])
def test_splitting_skewed_shards_preserves_connectivity(
    strained_spark, max_distance, tile_rows
):
    hashes = generate_clustered_hashes(3, 900)
    nodes = hashes.view(np.int64).tolist()
    nodes_df = create_literal_df(
        strained_spark, [(node,) for node in nodes], {"node": "bigint"}
    )
    component_by_node = dict(
        collect_sorted_tuples(
            connected_components(
                build_spanning_edges(nodes_df, len(nodes), max_distance, tile_rows)
            )
        )
    )
    expected = find_min_reachable_ids(
        nodes, pairwise_hamming_distances(hashes, hashes) <= max_distance
    )
    assert [component_by_node.get(node, node) for node in nodes] == expected


def test_fingerprints_match_reference_on_edge_cases(spark):
    long_text = " ".join(generate_words(random.Random(1), 70_000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "É\xa0b\x1cc d",
        "a b c d",
        "A\vb\fc",
        "x " * 140_000,
        long_text,
    ]
    actual = collect_sorted_tuples(
        add_fingerprints(documents(spark, texts)).select("doc_id", "fingerprint")
    )
    assert [fingerprint % 2**64 for _, fingerprint in actual] == list(
        map(plain_fingerprint, texts)
    )
    assert actual[3][1] == spark.range(1).select(F.xxhash64(F.lit("one"))).first()[0]


def test_handles_nulls_repeated_ids_and_large_duplicate_group(strained_spark):
    words = generate_words(random.Random(4), 3_000)
    original = " ".join(words)
    edited = " ".join(["changed", *words[1:]])
    rows = [
        (9, original),
        (5, edited),
        (None, original),
        (1, None),
        (2, ""),
        (None, "no id"),
    ]
    rows += [
        *[(3, "sent twice")] * 2,
        (3, "same id"),
        *[(doc_id, "Copy") for doc_id in range(100, 600)],
    ]
    docs_df = create_literal_df(strained_spark, rows, DOCUMENT_SCHEMA)
    docs_df = with_clashing_columns(
        docs_df, "fingerprint", "leader", "member", "component_id"
    )
    assert collect_sorted_tuples(
        near_duplicate_groups(docs_df).drop("fingerprint")
    ) == [
        *[
            (None, None),
            (None, 5),
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 3),
            (3, 3),
            (5, 5),
            (9, 5),
        ],
        *[(doc_id, 100) for doc_id in range(100, 600)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select(*DOCUMENT_SCHEMA)) == [
        *[
            (None, "no id"),
            (1, None),
            (3, "same id"),
            (3, "sent twice"),
            (5, edited),
            (100, "Copy"),
        ]
    ]


def test_empty_input_returns_no_documents(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_simhash_groups_match_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    fingerprints = np.array(list(map(plain_fingerprint, docs["text"])), np.uint64)
    component_ids = find_min_reachable_ids(
        docs["doc_id"], pairwise_hamming_distances(fingerprints, fingerprints) <= 3
    )
    expected = zip(
        docs["doc_id"],
        [f"{fingerprint:016x}" for fingerprint in fingerprints],
        component_ids,
    )
    assert collect_sorted_tuples(simhash_groups(spark, sample_dir)) == sorted(expected)
    assert len(set(component_ids)) < len(component_ids)
