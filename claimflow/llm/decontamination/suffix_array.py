"""Suffix array over token IDs with vectorised multi-pattern search."""

from typing import NamedTuple

import numpy as np

# Marks a boundary that no match can cross. Token IDs start at 1.
SEPARATOR = 0

_INITIAL_STRIDE = 16
_WORDS_PER_BATCH = 1 << 18
# Growth factor for the number of patterns compared in each refinement pass.
_REFINEMENT_FACTOR = 16


class Ranges(NamedTuple):
    """Suffix ranges ``[low, high)`` that share exactly ``length`` leading tokens with a pattern."""

    pattern: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray

    def where(self, selector: np.ndarray) -> "Ranges":
        """Select ranges by boolean mask or index array."""
        return Ranges(*[column[selector] for column in self])

    def occupied(self) -> "Ranges":
        """Return the non-empty ranges."""
        return self.where(self.low < self.high)

    def halved(self, mask: np.ndarray) -> "Ranges":
        """Split the ranges selected by ``mask`` in half and drop all empty ranges."""
        mid = np.where(mask, (self.low + self.high) // 2, self.high)
        halves = self._replace(high=mid).occupied(), self._replace(low=mid).occupied()
        return Ranges(*np.hstack(halves))


class SuffixArray:
    """Token positions sorted lexicographically by suffix, up to the next separator."""

    def __init__(self, text: np.ndarray):
        self.text = np.append(text, SEPARATOR)
        self.positions = _sort_suffixes(self.text)
        # The token preceding each suffix, and the start of each run of equal preceding tokens.
        self._before = self.text[self.positions - 1]
        self._runs = np.flatnonzero(np.diff(self._before, prepend=-1, append=-1))

    def search(
        self, tokens: np.ndarray, starts: np.ndarray, min_lens: np.ndarray
    ) -> Ranges:
        """Find matches for the patterns from ``starts`` to the next separator in ``tokens``.

        Each pattern narrows its suffix range by binary search, one token at a time. Suffixes that
        leave the range have reached their longest match, which is reported if it meets the
        pattern's minimum length in ``min_lens``.

        Left-extendable matches may be omitted because the preceding pattern reports a longer one.
        A long quotation is therefore scanned once rather than once per token. Ranges still active
        past the minimum length are halved, so repetitive text doesn't drop one suffix per step.

        ``starts`` must be sorted in suffix order.
        """
        zeros = np.zeros(len(starts), np.int64)
        active = Ranges(
            np.arange(len(starts)), zeros, zeros + len(self.positions), zeros
        )
        matches = [np.empty((4, 0), np.int64)]
        while len(active.pattern):
            targets = tokens[starts[active.pattern] + active.length]
            low = self._first_at_least(targets, active)
            high = self._first_at_least(
                targets + (targets != SEPARATOR), active._replace(low=low)
            )
            meets_min = active.length >= min_lens[active.pattern]
            for finished in (active._replace(high=low), active._replace(low=high)):
                matches.append(np.stack(finished.where(meets_min).occupied()))

            active = Ranges(active.pattern, low, high, active.length + 1).halved(
                meets_min
            )
            active = self._trimmed(active, tokens[starts[active.pattern] - 1])
            meets_min = active.length >= min_lens[active.pattern]
            active.length[meets_min] = self._shared_length(
                tokens, starts, active.where(meets_min)
            )
        return Ranges(*np.hstack(matches))

    def _first_at_least(self, targets: np.ndarray, ranges: Ranges) -> np.ndarray:
        """Binary search each range for the first suffix whose next token is at least the target."""
        low, high = ranges.low.copy(), ranges.high.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            next_tokens = self.text[self.positions[mid] + ranges.length[active]]
            is_below = next_tokens < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
        return low

    def _trimmed(self, ranges: Ranges, preceding: np.ndarray) -> Ranges:
        """Trim suffixes whose previous token equals ``preceding`` from both ends of each range."""
        first, last = ranges.low, ranges.high - 1
        extends = (preceding != SEPARATOR) & (
            self._before[np.stack([first, last])] == preceding
        )
        low, high = ranges.low.copy(), ranges.high.copy()
        low[extends[0]] = self._runs[
            np.searchsorted(self._runs, first[extends[0]], "right")
        ]
        high[extends[1]] = self._runs[
            np.searchsorted(self._runs, last[extends[1]], "right") - 1
        ]
        return ranges._replace(low=low, high=high).occupied()

    def _shared_length(
        self, tokens: np.ndarray, starts: np.ndarray, ranges: Ranges
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and its whole range.

        For a given range, a pattern sorted between two others has an LCP of at least the smaller
        of theirs. A sparse sample is compared first, and progressively denser passes use their
        neighbours' results as lower bounds.
        """
        order = np.lexsort((ranges.pattern, ranges.high, ranges.low))
        ranges, steps = ranges.where(order), [1]
        _, low, high, length = ranges
        while steps[-1] * _REFINEMENT_FACTOR < len(order):
            steps.append(steps[-1] * _REFINEMENT_FACTOR)
        for step in reversed(steps):
            sampled = np.arange(0, len(order), step)
            left = sampled - sampled % (step * _REFINEMENT_FACTOR)
            right = np.minimum(left + step * _REFINEMENT_FACTOR, len(order) - 1)
            is_same_range = (low[left] == low[right]) & (high[left] == high[right])
            lower_bound = np.minimum(length[left], length[right]) * is_same_range
            length[sampled] = np.maximum(length[sampled], lower_bound)
            length[sampled] = self._compare_onwards(
                tokens, starts, ranges.where(sampled)
            )
        return length[np.argsort(order)]

    def _compare_onwards(
        self, tokens: np.ndarray, starts: np.ndarray, ranges: Ranges
    ) -> np.ndarray:
        """Extend each pattern's LCP with its range. Checking the first and last suffix suffices."""
        length = ranges.length.copy()
        stride = _INITIAL_STRIDE
        endpoints = self.positions[np.stack([ranges.low, ranges.high - 1])]
        active = np.arange(len(length))
        while len(active):
            stride = max(min(stride, _WORDS_PER_BATCH // len(active)), 1)
            offsets = length[active, None] + np.arange(stride)
            targets = tokens.take(
                starts[ranges.pattern[active], None] + offsets, mode="clip"
            )
            first, last = self.text.take(
                endpoints[:, active, None] + offsets, mode="clip"
            )
            is_mismatch = (
                (targets != first) | (targets != last) | (targets == SEPARATOR)
            )
            has_mismatch = is_mismatch.any(axis=1)
            length[active] += np.where(has_mismatch, is_mismatch.argmax(axis=1), stride)
            active, stride = active[~has_mismatch], 2 * stride
        return length


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007), re-sorting only ties.

    Each separator has a unique rank below all tokens, so comparisons never cross a separator.
    """
    separators = np.flatnonzero(text == SEPARATOR)
    positions = np.flatnonzero(text != SEPARATOR)
    rank = np.empty(len(text), np.int64)
    rank[separators] = np.arange(len(separators))
    slots = np.arange(len(positions))
    keys = text[positions]
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        positions[slots], keys = positions[slots][order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[positions[slots]] = len(separators) + np.maximum.accumulate(
            slots * is_group_start
        )
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = positions[slots]
        keys = rank[tied] * len(text) + rank[tied + prefix_length]
        prefix_length *= 2
    return positions
