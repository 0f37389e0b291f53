"""Lexicon-based toxicity scoring for deobfuscated texts.

A cue is either a whole word or a stem that matches any longer word with that prefix. Weak cues also
occur in non-toxic texts, so a logistic regression weighs cue strength against text length. A cue
seen in many toxic examples is sufficient on its own: it sets a minimum score (its floor) regardless
of text length.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimflow.llm.words import split_words

STEM_LENGTHS = range(3, 9)


class Cue(NamedTuple):
    """A lexicon entry: a stem, or a whole word marked by a trailing space."""

    text: str
    # Log odds that a word matching this cue occurs in a toxic text.
    strength: float
    floor: float


class CueFeatures(NamedTuple):
    """Indices of the ``texts`` that match a cue, with their features and highest-floor cue index."""

    texts: np.ndarray
    features: np.ndarray
    surest: np.ndarray


def extract_cues(words: pa.Array) -> list[pa.Array]:
    """Return the whole-word cues and one array per stem length, null where a word is too short."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )
        for length in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(words, "", " "), *stems]


class Lexicon:
    """Cues, logistic regression ``coefficients``, and the ``base`` score for texts with no cue."""

    def __init__(
        self, cues: Iterable[Cue], coefficients=(0.0, 0.0, 0.0, 0.0), base: float = 0.0
    ):
        self.cues = sorted(cues, key=lambda cue: (cue.floor, cue.text))
        self.coefficients = np.array(coefficients)
        self.base = base

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's score and its matching cue with the highest floor, if any."""
        matches = self.evidence(texts)
        top_cues = [self.cues[index] for index in matches.surest]
        probabilities = logistic(matches.features @ self.coefficients)
        scores = np.full(len(texts), self.base)
        cues = np.full(len(texts), None)
        scores[matches.texts] = np.maximum(
            probabilities, [max(cue.floor, self.base) for cue in top_cues]
        )
        cues[matches.texts] = [cue.text.strip() for cue in top_cues]
        return scores, cues

    def evidence(self, texts: pa.Array) -> CueFeatures:
        """Extract features per text, counting each distinct word once with its strongest cue."""
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        vocabulary = pa.array([cue.text for cue in self.cues], pa.string())
        cue_indices = np.array(
            [
                pc.index_in(cues, vocabulary).fill_null(-1)
                for cues in extract_cues(encoded.dictionary)
            ]
        )
        strengths = np.array([*(cue.strength for cue in self.cues), 0.0])[
            cue_indices
        ].max(axis=0)

        word_ids = encoded.indices.to_numpy()
        has_cue = strengths[word_ids] > 0
        text_indices, matched_word_ids = np.unique(
            [words.owners()[has_cue], word_ids[has_cue]], axis=1
        )
        text_indices, group_starts = np.unique(text_indices, return_index=True)
        features = [
            np.ones(len(text_indices)),
            np.maximum.reduceat(strengths[matched_word_ids], group_starts),
            np.log(np.add.reduceat(strengths[matched_word_ids], group_starts)),
            np.log(words.counts()[text_indices]),
        ]
        top_cue_indices = np.maximum.reduceat(
            cue_indices.max(axis=0)[matched_word_ids], group_starts
        )
        return CueFeatures(text_indices, np.column_stack(features), top_cue_indices)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
