"""Vectorised word tokenization of text batches into flat arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are
lower-cased, so results are independent of the Unicode version.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[0-9A-Za-z\x80-\U0010ffff]+"

# Maps word bytes to lower case and all other bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """A tokenized batch in which the words of text ``i`` are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lower-cased words. The input must not contain nulls."""
    data, offsets = flatten(texts)
    case_folded = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    is_word_byte = case_folded != 0
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = case_folded[is_word_byte]
    words = cut(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return TokenizedTexts(
        words.view(pa.large_string()),
        np.searchsorted(np.flatnonzero(is_word_start), offsets),
    )


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and value offsets. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
