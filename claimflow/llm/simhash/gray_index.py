"""Hierarchical index for Hamming distance search over 64-bit codes.

Implements the HA-Index from Tang et al., "Efficient Processing of Hamming-Distance-Based
Similarity-Search Queries Over MapReduce" (2015). Codes that are close in Gray order share most of
their leading bits, even across a carry. Each node stores the bits common to all codes in its
subtree, excluding those stored by an ancestor. A search accumulates the Hamming distance as it
descends and prunes a subtree once the distance exceeds the limit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 2

_VISITS_PER_BATCH = 1 << 15


class Level(NamedTuple):
    """Bit masks and masked values for the nodes at one tree depth."""

    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected binary Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Tree index over unsigned codes. The children of node ``i`` start at ``i * FAN_OUT``."""

    def __init__(self, codes: np.ndarray):
        self.order = np.argsort(gray_rank(codes))
        and_bits = or_bits = codes[self.order]
        shared_mask = ~(and_bits ^ or_bits)
        self.levels: list[Level] = []
        while len(shared_mask) > 1:
            values = and_bits
            group_starts = np.arange(0, len(shared_mask), FAN_OUT)
            and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
            or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
            parent_mask = ~(and_bits ^ or_bits)
            node_mask = (
                shared_mask & ~np.repeat(parent_mask, FAN_OUT)[: len(shared_mask)]
            )
            self.levels.insert(0, Level(node_mask, values & node_mask))
            shared_mask = parent_mask
        self.levels.insert(0, Level(shared_mask, and_bits & shared_mask))

    def search(
        self, queries: np.ndarray, max_distance: int, equal_bits: int = 0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and code indices for all pairs within ``max_distance``.

        Pairs must also match on every bit in the ``equal_bits`` mask.
        """
        count = len(queries) if len(self.order) else 0
        stack = [
            (0, np.arange(count), np.zeros(count, np.int64), np.zeros(count, np.uint8))
        ]
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_PER_BATCH:
                stack.append(
                    (depth, *[column[_VISITS_PER_BATCH:] for column in frontier])
                )
            query, node, distance = (column[:_VISITS_PER_BATCH] for column in frontier)

            level = self.levels[depth]
            diff_bits = (queries[query] & level.masks[node]) ^ level.patterns[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (
                diff_bits & np.uint64(equal_bits) == 0
            )
            query = query[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]

            if depth == len(self.levels) - 1:
                yield query, self.order[node]
            elif len(query):
                children = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                valid = np.flatnonzero(children < len(self.levels[depth + 1].masks))
                parent_idx = valid // FAN_OUT
                stack.append(
                    (
                        depth + 1,
                        query[parent_idx],
                        children[valid],
                        distance[parent_idx],
                    )
                )
