"""Character n-gram language model trained on the full corpus.

Characters are mapped to a 32-symbol alphabet, so the 4-gram table is a fixed 4 MB regardless of
corpus size and no counts need to be pruned.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.kernels import MAX_SLICE_BYTES, slice_by_bytes, sanitise_text

ORDER = 4
SYMBOL_BITS = 5
SYMBOLS = 1 << SYMBOL_BITS
CONTEXT_MASK = (1 << SYMBOL_BITS * (ORDER - 1)) - 1

# Letters a-z map to symbols 1-26. All non-letters, including digits, are word boundaries so that
# the model doesn't learn leetspeak from the corpus.
BOUNDARY = 0
MARKED_VOWEL = 27
MARKED_CONSONANT = 28
OTHER_LETTER = 29


class CharModel(NamedTuple):
    """A code point to symbol lookup table, and the cost in nats of each 4-gram's last symbol."""

    symbols: bytes
    costs: np.ndarray


class Gaps(NamedTuple):
    """Positions of spaces between letters, with the costs of keeping and removing each space.

    Costs cover up to three symbols after the space.
    """

    places: np.ndarray
    kept: np.ndarray
    closed: np.ndarray


def train_char_model(docs_df: DataFrame, text_col: str = "text") -> CharModel:
    """Train a 4-gram model on all texts, pre-aggregating counts in each task before the shuffle."""
    symbols = symbol_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for texts in slice_by_bytes(batch.column(0), MAX_SLICE_BYTES):
                totals += count_ngrams(" ".join(texts.to_pylist()), symbols)
        ngrams = np.flatnonzero(totals)
        yield pa.record_batch({"gram": ngrams, "count": totals[ngrams]})

    partial_counts_df = docs_df.select(sanitise_text(text_col)).mapInArrow(
        count_partition, "gram long, count long"
    )
    counts_table = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[counts_table["gram"].to_numpy()] = counts_table["count"].to_numpy()
    return CharModel(symbols, compute_smoothed_costs(counts))


def count_ngrams(text: str, symbols: bytes) -> np.ndarray:
    """Count 4-grams, treating words as independent and left-padding each with three boundaries."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    encoded = np.frombuffer(symbols, np.uint8)[code_points]
    in_word = encoded != BOUNDARY
    ngrams = encoded.astype(np.int32)
    for _ in range(ORDER - 1):
        ngrams[1:] = (ngrams * in_word)[:-1] << SYMBOL_BITS | encoded[1:]
    counts = np.bincount(ngrams, minlength=SYMBOLS**ORDER)
    counts[BOUNDARY] = 0
    return counts


def compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute negative log probabilities using Witten-Bell interpolation with a uniform base."""
    probs = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        observed = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
        n_types = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
        probs = (observed + n_types * probs) / (
            observed.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probs).astype(np.float32).ravel()
    costs[BOUNDARY] = 0
    return costs


def compute_gap_costs(text: str, model: CharModel) -> Gaps:
    """Compute the costs of keeping and removing each space between letters in one vectorised pass.

    Only the next three symbols are scored, since later 4-grams are unaffected.
    """
    padding = ORDER - 1
    code_points = np.frombuffer(
        text.center(len(text) + 2 * padding).encode("utf-32-le"), "<u4"
    )
    encoded = np.frombuffer(model.symbols, np.uint8)[code_points]
    positions = np.flatnonzero(code_points[padding:-padding] == ord(" "))
    windows = encoded[positions + np.arange(2 * padding + 1)[:, None]].astype(np.int32)
    before = windows[:padding]
    after = windows[-padding:]

    context = np.zeros(len(positions), np.int32)
    for symbol in before:
        context = (context << SYMBOL_BITS | symbol) * (symbol != BOUNDARY)
    contexts = np.array([np.zeros_like(context), context])
    costs = np.array(
        [model.costs[context << SYMBOL_BITS | BOUNDARY], np.zeros(len(positions))]
    )
    in_word = True
    for symbol in after:
        ngrams = (contexts << SYMBOL_BITS | symbol) * in_word
        costs += model.costs[ngrams]
        contexts = ngrams & CONTEXT_MASK
        in_word = in_word & (symbol != BOUNDARY)
    is_gap = (before[-1] != BOUNDARY) & (after[0] != BOUNDARY)
    return Gaps(positions[is_gap], *costs[:, is_gap])


@cache
def symbol_table() -> bytes:
    """Build the lookup table from Unicode code points to model symbols."""
    return bytes(map(_encode_char, map(chr, range(sys.maxunicode + 1))))


def _encode_char(character: str) -> int:
    if not character.isalpha():
        return BOUNDARY
    if character.isascii():
        return ascii_lowercase.index(character.lower()) + 1
    base = unicodedata.normalize("NFD", character.casefold())[0]
    if not base.isascii():
        return OTHER_LETTER
    return MARKED_VOWEL if base in "aeiouy" else MARKED_CONSONANT
