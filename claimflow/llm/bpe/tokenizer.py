"""Byte-level BPE tokenizer, compiled from a tokenizer file for batch encoding and decoding."""

import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from claimflow.llm.bpe.automaton import TokenAutomaton
from claimflow.llm.bpe.presplit import character_classes, presplit
from claimflow.llm.bpe.vocabulary import parse_vocabulary
from claimflow.llm.kernels import WordCache
from claimflow.llm.words import cut, flatten


class Tokenizer:
    """Tokenizer built from the contents of a ``tokenizer.json`` or ``.tiktoken`` file.

    Truncation, padding and the post-processor's special tokens are never applied.
    """

    def __init__(self, definition: str):
        labels, merges, added_tokens = parse_vocabulary(definition)
        self.automaton = TokenAutomaton(labels, merges)

        self._added = {
            content.encode(): token for content, token in added_tokens.items()
        }
        for content, token in self._added.items():
            labels[token] = content
        # Unknown ids map to a trailing empty label.
        self.labels = pa.array([*labels, b""], pa.large_binary())
        alternatives = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({alternatives or '(?!)'})")
        self._classes = character_classes()
        self._packed = WordCache(self._encode_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        splits = [self._added_pattern.split(text) for text in texts.to_pylist()]
        segments = [segment for split in splits for segment in split]
        is_added = [index % 2 == 1 for split in splits for index in range(len(split))]
        words = presplit(segments, is_added, self._classes)

        dict_array = words.values.dictionary_encode()
        packed = [
            self._packed[word]
            for word in dict_array.dictionary.to_numpy(zero_copy_only=False)
        ]
        data, byte_offsets = flatten(
            pa.array(packed, pa.large_binary()).take(dict_array.indices)
        )
        segment_offsets = np.cumsum([0, *map(len, splits)])
        return data.view("<u4"), byte_offsets[words.bounds[segment_offsets]] // 4

    def _encode_word(self, word: bytes) -> bytes:
        tokens = (
            [self._added[word]] if word in self._added else self.automaton.encode(word)
        )
        return struct.pack(f"<{len(tokens)}I", *tokens)


def decode_token_ids(
    labels: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> list[str]:
    """Decode token ids into one string per text. Invalid UTF-8 is replaced with U+FFFD."""
    unknown_id = len(labels) - 1
    data, byte_offsets = flatten(
        labels.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return [
        str(data[start:end], "utf-8", "replace")
        for start, end in pairwise(byte_offsets[offsets])
    ]


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's token ids into one binary value of little-endian uint32s."""
    return cut(ids.view(np.uint8), offsets * 4)


def unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_token_ids`` into token ids and offsets."""
    data, byte_offsets = flatten(packed)
    if (byte_offsets % 4).any():
        raise ValueError("packed token ids must be a whole number of 32-bit integers")
    return data.view("<u4"), byte_offsets // 4
