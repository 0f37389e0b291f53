r"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes independently.

Words are the matches of the standard byte-level pre-tokenizer pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the neighbouring characters, so boundary detection is vectorized
over the whole batch.
"""

import sys

import numpy as np
from tokenizers import Regex
from tokenizers.normalizers import Replace

from claimflow.llm.words import TokenizedTexts, cut

OTHER, LETTER, NUMBER, SPACE = range(4)

_CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines differ in their Unicode version, so the classes come from the engine in
    ``tokenizers``, the reference implementation for tokenizer files.
    """
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    scalars = np.r_[:0xD800, 0xE000 : len(classes)].astype("<u4")
    for chunk in np.array_split(scalars, 16):
        characters = chunk.tobytes().decode("utf-32-le")
        for char_class, pattern in _CLASS_PATTERNS.items():
            matching_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                characters
            )
            classes[_code_points(matching_chars)] = char_class
    return classes


def presplit(
    segments: list[str], is_atomic: list[bool], classes: np.ndarray
) -> TokenizedTexts:
    """Split each segment into UTF-8 words. Segments flagged in ``is_atomic`` are not split."""
    joined = "".join(segments)
    code_points = _code_points(joined)
    lengths = np.fromiter(map(len, segments), np.int64, len(segments))
    offsets = np.append(0, np.cumsum(lengths))
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[offsets] = True

    is_word_start = _find_run_starts(code_points, classes[code_points], is_boundary)
    _separate_contractions(code_points, is_boundary, is_word_start)
    is_word_start[:-1] &= ~np.repeat(np.array(is_atomic, bool), lengths)
    starts = np.flatnonzero(is_word_start | is_boundary)

    data = np.frombuffer(joined.encode(), np.uint8)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return TokenizedTexts(
        cut(data, byte_offsets[starts]), np.searchsorted(starts, offsets)
    )


def _find_run_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts at segment boundaries and character class changes.

    The last whitespace character before a word is split from its run. If it is a plain space, it
    becomes the first character of that word.
    """
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]
    is_last_space = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    is_word_start[:-2] |= is_last_space
    is_word_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    return is_word_start


def _separate_contractions(
    code_points: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
