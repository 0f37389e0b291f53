"""64-bit SimHash fingerprints of word shingles."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from claimflow.llm.kernels import append_columns, sanitise_text

SHINGLE_WORDS = 3
SEED = 42

_SHINGLES_PER_BATCH = 65_535


def add_fingerprints(
    df: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, the SimHash of each full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 hashes of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint zero.
    """
    kernel = partial(_fingerprint_batch, shingle_words)
    return append_columns(
        df, sanitise_text(text_col).cast("binary"), kernel, "fingerprint long"
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list:
    return [
        [
            _fingerprint(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        ]
    ]


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, n_shingles)
        shingles = zip(
            *[words[start + offset : end + offset] for offset in range(shingle_size)]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > n_shingles).tobytes(), "big", signed=True
    )
