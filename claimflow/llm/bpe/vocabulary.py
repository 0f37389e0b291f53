"""Parsers for the two common byte-level tokenizer formats: ``tokenizer.json`` and tiktoken ranks."""

import json
from base64 import b64decode
from itertools import pairwise
from typing import NamedTuple

from claimflow.llm.bpe.automaton import Merge

# Maximum vocabulary size, which limits the size of the broadcast.
MAX_TOKENS = 500_000

# Bytes that map to their own code point in a vocabulary. The rest map, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """Token bytes indexed by id, merges in rank order, and added tokens, which are never split."""

    labels: list[bytes]
    merges: list[Merge]
    added: dict[str, int]


def parse_vocabulary(definition: str) -> Vocabulary:
    """Parse a vocabulary in either format, rejecting options that would change the token ids."""
    is_json = definition.lstrip().startswith("{")
    return _from_json(definition) if is_json else _from_ranks(definition)


def _from_json(definition: str) -> Vocabulary:
    config = json.loads(definition)
    _check_supported(config)
    ids = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config.get("added_tokens", [])}
    merges = []
    for merge in config["model"]["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append(Merge(ids[left], ids[right], ids[left + right]))
    return Vocabulary(
        _byte_labels(ids, _vocabulary_size([*ids.values(), *added.values()])),
        merges,
        added,
    )


def _from_ranks(definition: str) -> Vocabulary:
    """Parse a ranks file, in which each line holds a Base64 token and its id.

    Each token's merge is recovered by applying the lower-ranked merges to its bytes.
    """
    lines = filter(None, map(str.split, definition.splitlines()))
    ids = {b64decode(token): int(rank) for token, rank in lines}
    labels = [b""] * _vocabulary_size(list(ids.values()))
    merges = []
    for label in sorted(ids, key=ids.get):
        token, parts = ids[label], [bytes([byte]) for byte in label]
        while len(parts) > 2:
            rank, index = min(
                (ids.get(a + b, token), i) for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= token:
                raise ValueError(f"token {token} is not a merge of two earlier ones")
            parts[index : index + 2] = [labels[rank]]
        labels[token] = label
        if len(parts) == 2:
            merges.append(Merge(ids[parts[0]], ids[parts[1]], token))
    return Vocabulary(labels, merges, {})


def _vocabulary_size(ids: list[int]) -> int:
    if max(ids) >= MAX_TOKENS:
        raise ValueError(
            f"the vocabulary has the id {max(ids)}; all must be below {MAX_TOKENS}"
        )
    return max(ids) + 1


def _byte_labels(vocabulary: dict[str, int], vocab_size: int) -> list[bytes]:
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    labels = [b""] * vocab_size
    for text, token in vocabulary.items():
        is_byte_level = char_to_byte.keys() >= set(text)
        labels[token] = (
            bytes(map(char_to_byte.get, text)) if is_byte_level else text.encode()
        )
    return labels


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    feature_usage = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a pre-tokenizer other than ByteLevel with its own pattern": (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config.get("added_tokens", []))
            for option in ("single_word", "lstrip", "rstrip")
        },
    }
    if unsupported := [
        feature for feature, is_used in feature_usage.items() if is_used
    ]:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(unsupported)}")
