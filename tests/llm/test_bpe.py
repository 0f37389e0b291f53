"""Tests comparing the tokenization automaton with rank-ordered BPE merging and reference libraries."""

import hashlib
import itertools
import json
import os
import random
import struct
import sys
from base64 import b64decode
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.bpe.automaton import NONE, START_STATE, Merge, TokenAutomaton
from claimflow.llm.bpe.coding import decode, encode, load_tokenizer
from claimflow.llm.bpe.tokenizer import Tokenizer
from claimflow.llm.queries import TOKENIZER_FILE, token_round_trip
from claimflow.operators.frames import create_literal_df
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    documents,
    collect_sorted_tuples,
    with_clashing_columns,
)

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FRAGMENTS = [
    *[
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "l",
        "e",
        "a",
        "the",
        "7",
        "42",
        ".",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "　",
        "\0",
        "é",
        "́",
        "漢",
    ],
    *["²", "😀", "<|endoftext|>", "<|endoftext", "|>"],
]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer(spark, path) -> Tokenizer:
    return load_tokenizer(spark, path.as_uri())


@pytest.fixture(scope="module")
def library(path) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(path))


def encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def encode_with_reference(
    reference: tokenizers.Tokenizer, texts: list[str]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in reference.encode_batch_fast(texts, add_special_tokens=False)
    ]


def merge_by_rank(word: bytes, merges: list[Merge]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens) - 1:
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


def generate_random_merges(rng: random.Random) -> tuple[list[bytes], list[Merge]]:
    """Generate a vocabulary and random merges over ``a`` and ``b``, including unreachable merges."""
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = list(b"ab")
    while len(merges) < 14:
        left, right = rng.choices(candidate_ids, k=2)
        if len(token := vocab[left] + vocab[right]) <= 6 and token not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(token)
    return vocab, merges


@pytest.mark.parametrize("seed", range(20))
def test_automaton_is_equivalent_to_merge_by_rank(seed):
    vocab, merges = generate_random_merges(random.Random(seed))
    automaton = TokenAutomaton(vocab, merges)
    for length in range(9):
        for word in map(bytes, itertools.product(b"ab", repeat=length)):
            assert automaton.encode(word) == merge_by_rank(word, merges)
    for first, second in itertools.product([*b"ab", *range(256, len(vocab))], repeat=2):
        state = automaton.step(START_STATE, first)
        is_accepted = state != NONE and automaton.step(state, second) != NONE
        assert is_accepted == (
            merge_by_rank(vocab[first] + vocab[second], merges) == [first, second]
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_encode_matches_reference_for_edge_case_texts(tokenizer, library, texts):
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


def test_encode_matches_reference_across_unicode_planes(tokenizer, library):
    code_points = [
        cp for cp in range(0, sys.maxunicode, 13) if not 0xD800 <= cp < 0xE000
    ]
    texts = [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


def test_encode_matches_reference_for_very_long_words(tokenizer, library):
    letters = "".join(random.Random(1).choices("etaoin", k=100_000))
    texts = ["a" * 100_001, " " * 50_000 + "x", "-" * 30_003, "0" * 20_001, letters]
    assert encode_with_tokenizer(tokenizer, texts) == encode_with_reference(
        library, texts
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, tokenizer, packed):
    rows = [(1, None), (2, ""), (None, "é😀 <|endoftext|>"), (3, "twice"), (3, "twice")]
    docs = create_literal_df(spark, rows, DOCUMENT_SCHEMA)
    docs = with_clashing_columns(docs, "TOKEN_IDS", "n_tokens", "decoded")
    result_df = decode(encode(docs, tokenizer, packed=packed), tokenizer)
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_tokens", "decoded", "`a.b`")
    ) == [
        (None, 5, "é😀 <|endoftext|>", "x"),
        (1, 0, "", "x"),
        (2, 0, "", "x"),
        (3, 2, "twice", "x"),
        (3, 2, "twice", "x"),
    ]
    assert decode(
        encode(documents(spark, []), tokenizer, packed=packed), tokenizer
    ).isEmpty()


def test_decode_matches_reference_for_arbitrary_ids(spark, tokenizer, library):
    rng = random.Random(1)
    id_sequences = [
        [rng.randrange(limit) for _ in range(30)] for limit in (256, 50_300) * 20
    ]
    tokens_df = create_literal_df(
        spark,
        [(ids,) for ids in [*id_sequences, None, [None, -1]]],
        {"token_ids": "array<int>"},
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    assert [row.decoded for row in decode(tokens_df, tokenizer).collect()] == [
        *expected,
        "",
        "",
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_for_rank_files(spark, path, sample_dir, name):
    lines = map(bytes.split, path.with_name(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        "Привет, мир! 你好世界 مرحبا नमस्ते",
        "".join(FRAGMENTS),
        "a" * 99 + "-" * 99,
    ]
    tokenizer = load_tokenizer(spark, str(path.with_name(name)))
    assert encode_with_tokenizer(tokenizer, texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_rejects_options_that_would_change_token_ids(path):
    config = {**json.loads(path.read_text("utf-8")), "normalizer": {"type": "NFC"}}
    with pytest.raises(ValueError, match="normalizer"):
        Tokenizer(json.dumps(config))


def test_round_trip_query_digests_match_reference(spark, sample_dir, library):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_reference(library, docs["text"])
        )
    ]
    assert collect_sorted_tuples(token_round_trip(spark, sample_dir)) == sorted(
        expected
    )
