"""Deterministic finite automaton (DFA) over tokens that accepts exactly the valid BPE encodings.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a self-loop per byte, which accepts the encodings with no
merges. Each merge ``u v -> uv`` then adds a gadget:

- every state with a ``u`` transition gets a ``uv`` transition to the target of ``v``;
- the ``u`` transitions are redirected to a copy of their target that has no ``v`` transition.

All transitions on a token share one target, so the transition table only stores which tokens each
state disallows. A state that disallows ``v`` also disallows every token that later merges build by
appending to ``v``. Columns are ordered so that those tokens are contiguous, which reduces each
state's row to a short list of disallowed (``closed``) ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

START_STATE = 0
NONE = -1


class Merge(NamedTuple):
    """A BPE merge rule: the ids of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


class TokenAutomaton:
    """BPE tokenization DFA built from byte ``labels`` indexed by token id and merges in rank order."""

    def __init__(self, labels: Sequence[bytes], merges: Sequence[Merge]):
        self.labels = list(labels)
        byte_tokens = [token for token, label in enumerate(labels) if len(label) == 1]
        _validate_merges(byte_tokens, merges)
        self.column, subtree_sizes = _order_columns(len(labels), byte_tokens, merges)

        target_rows = self._add_gadgets(byte_tokens, merges, subtree_sizes)
        states = {b"": START_STATE}
        self.target = array("i", [NONE]) * len(labels)
        for token, row in target_rows.items():
            self.target[token] = states.setdefault(row.tobytes(), len(states))
        self.closed = [array("i", row) for row in states]
        self._index_labels(target_rows)

    def step(self, state: int, token: int) -> int:
        """Return the next state, or ``NONE`` if ``state`` has no transition on ``token``."""
        if bisect_right(self.closed[state], self.column[token]) % 2:
            return NONE
        return self.target[token]

    def encode(self, word: bytes) -> list[int]:
        """Return the token ids on the unique path whose labels concatenate to ``word``.

        Tries the longest token first and backtracks one token at a dead end. Every prefix also has
        a unique path, so no position is visited twice and the runtime is linear in the word length.
        """
        path, state, position = [], START_STATE, 0
        token = self._longest_label(word, 0)
        while position < len(word):
            if token == NONE:
                last_token = path.pop()
                position -= len(self.labels[last_token])
                state = self.target[path[-1]] if path else START_STATE
                token = self.shorter[last_token]
            elif (next_state := self.step(state, token)) == NONE:
                token = self.shorter[token]
            else:
                path.append(token)
                position += len(self.labels[token])
                state = next_state
                token = self._longest_label(word, position)
        return path

    def _add_gadgets(
        self, byte_tokens: list[int], merges: Sequence[Merge], subtree_sizes: list[int]
    ) -> dict[int, array]:
        """Apply the merges and map each token that has transitions to its target state's row."""
        target_rows = dict.fromkeys(byte_tokens, array("i"))
        # Number of columns, starting at a token's own, that cover it and its not yet merged descendants.
        remaining_sizes = list(subtree_sizes)
        for left, right, merged in merges:
            start = self.column[right]
            both_reachable = left in target_rows and right in target_rows
            if both_reachable and not bisect_right(target_rows[left], start) % 2:
                target_rows[merged] = target_rows[right]
                target_rows[left] = _add_closed_range(
                    target_rows[left], start, start + remaining_sizes[right]
                )
            remaining_sizes[left] -= subtree_sizes[merged]
        return target_rows

    def _index_labels(self, tokens: Iterable[int]) -> None:
        """Index the longest matching token per label prefix, and each token's next shorter match."""
        self.longest: dict[bytes, int] = {}
        self.shorter = array("i", [NONE]) * len(self.labels)
        for token in sorted(tokens, key=self.labels.__getitem__):
            label, prefix_token = self.labels[token], NONE
            for end in range(1, len(label)):
                prefix_token = self.longest.setdefault(label[:end], prefix_token)
            self.longest[label], self.shorter[token] = token, prefix_token

    def _longest_label(self, word: bytes, start: int) -> int:
        token = NONE
        for end in range(start + 1, len(word) + 1):
            prefix_token = self.longest.get(word[start:end])
            if prefix_token is None:
                break
            token = prefix_token
        return token


def _validate_merges(byte_tokens: list[int], merges: Sequence[Merge]) -> None:
    if len(byte_tokens) != 256:
        raise ValueError("the vocabulary must have one token for each of the 256 bytes")
    defined = set(byte_tokens)
    for left, right, merged in merges:
        if merged in defined or left not in defined or right not in defined:
            raise ValueError(
                f"token {merged} must be made once, and after both of its parts"
            )
        defined.add(merged)


def _order_columns(
    vocab_size: int, byte_tokens: list[int], merges: Sequence[Merge]
) -> tuple[array, list[int]]:
    """Return each token's column index and subtree size.

    A token's subtree is the token plus every token built by appending to it. Columns are assigned
    in preorder: the token first, then its children's subtrees, latest merge first.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
    column = array("i", [0]) * vocab_size
    next_column = 0
    for token in byte_tokens:
        column[token], next_column = next_column, next_column + subtree_sizes[token]
    remaining_sizes = list(subtree_sizes)
    for left, _, merged in merges:
        remaining_sizes[left] -= subtree_sizes[merged]
        column[merged] = column[left] + remaining_sizes[left]
    return column, subtree_sizes


def _add_closed_range(row: array, start: int, end: int) -> array:
    """Return a copy of ``row``, the disallowed range boundaries, with ``[start, end)`` merged in."""
    low = bisect_left(row, start)
    high = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if index % 2 == 0]
    return row[:low] + array("i", bounds) + row[high:]
