"""Match blocks of benchmark items against one shard of training documents."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimflow.llm.decontamination.suffix_array import SEPARATOR, Ranges, SuffixArray
from claimflow.llm.words import TokenizedTexts, split_words


class Block(NamedTuple):
    """A batch of benchmark items encoded as token IDs. Every suffix is a search pattern."""

    item_ids: Sequence
    vocabulary: pa.Array
    words: np.ndarray
    # For each suffix in sorted order: its offset in ``words``, its item index, its offset within
    # that item, and the minimum match length in words.
    starts: np.ndarray
    item: np.ndarray
    item_word: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, item_ids: Sequence, texts: Sequence[str], window: int) -> "Block":
        """Build a block by tokenising the items and sorting their suffixes."""
        items = split_words(pa.array(texts, pa.large_string()))
        encoded = items.values.dictionary_encode()
        tokens, item_starts = _concat_with_separators(
            encoded.indices.to_numpy() + 1, items
        )
        starts = SuffixArray(tokens).positions
        item_idx = np.searchsorted(item_starts, starts, "right") - 1
        offsets = starts - item_starts[item_idx]
        min_lens = np.minimum(items.counts(), window)[item_idx]
        return cls(
            list(item_ids),
            encoded.dictionary,
            tokens,
            starts,
            item_idx,
            offsets,
            min_lens,
        )

    def search(self, index: SuffixArray, vocabulary: pa.Array) -> Iterator[Ranges]:
        """Yield each item's matching ranges in a suffix array encoded with ``vocabulary``."""
        id_map = (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
            + 1
        )
        tokens = np.append(SEPARATOR, id_map)[self.words]
        return self._by_item(index.search(tokens, self.starts, self.least))

    def _by_item(self, ranges: Ranges) -> Iterator[Ranges]:
        """Group ranges by item, sorting each group by ascending match length."""
        items = self.item[ranges.pattern]
        order = np.lexsort((-self.starts[ranges.pattern], ranges.length, items))
        for group in np.split(order, np.flatnonzero(np.diff(items[order])) + 1):
            if len(group):
                yield ranges.where(group)


class ItemMatcher:
    """Kernel that runs ``search_shard`` for benchmark items that fit in memory."""

    def __init__(self, item_ids: Sequence, texts: Sequence[str], window: int):
        self.block = Block.of(item_ids, texts, window)

    def __call__(self, texts: pa.Array) -> list:
        return search_shard(texts, [self.block.vocabulary], [self.block])


def search_shard(
    texts: pa.Array, vocabularies: Iterable[pa.Array], blocks: Iterable[Block]
) -> list:
    """Return each document's word count and matches, using one suffix array for all blocks.

    A match is a maximal run of words shared by a document and an item. It must span at least one
    window, or the entire item if that is shorter. Matches contained in another match for the same
    item are dropped. Blocks and their vocabularies are consumed one at a time.
    """
    docs = split_words(texts)
    encoded = docs.values.dictionary_encode()
    is_shared = np.zeros(len(encoded.dictionary), bool)
    for vocabulary in vocabularies:
        is_shared |= pc.is_in(encoded.dictionary, vocabulary).to_numpy(
            zero_copy_only=False
        )
    # Words that appear in no item can't be part of a match, so treat them as separators.
    id_map = np.where(is_shared, is_shared.cumsum(), SEPARATOR)
    tokens, doc_starts = _concat_with_separators(
        id_map[encoded.indices.to_numpy()], docs
    )
    index = SuffixArray(tokens)
    shared_vocabulary = encoded.dictionary.filter(is_shared)
    matches = [[] for _ in range(len(texts))]
    for block in blocks:
        for ranges in block.search(index, shared_vocabulary):
            positions, suffixes, lengths = _find_maximal_matches(index, ranges)
            doc_ids = np.searchsorted(doc_starts, positions, "right") - 1
            item_id = block.item_ids[block.item[suffixes[0]]]
            columns = [
                doc_ids,
                positions - doc_starts[doc_ids],
                lengths,
                block.item_word[suffixes],
            ]
            for doc_id, *span in np.stack(columns, axis=1).tolist():
                matches[doc_id].append((*span, item_id))
    return [docs.counts(), matches]


def _concat_with_separators(
    tokens: np.ndarray, texts: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token IDs with a separator after each text, and each text's start offset."""
    text_starts = texts.bounds[:-1] + np.arange(len(texts.bounds) - 1)
    return np.insert(tokens, texts.bounds[1:], SEPARATOR), text_starts


def _find_maximal_matches(index: SuffixArray, ranges: Ranges) -> tuple[np.ndarray, ...]:
    """Return the position, pattern and length of each match not contained in another.

    Overlapping ranges overwrite each other instead of each being expanded. For a repetitive item
    and document, memory then scales with document length, not the product of the two lengths.
    """
    bounds = np.unique([ranges.low, ranges.high])
    longest = np.full(len(bounds) - 1, -1)
    for range_idx, (start, end) in enumerate(
        np.searchsorted(bounds, [ranges.low, ranges.high]).T
    ):
        longest[start:end] = range_idx
    covered = np.flatnonzero(longest >= 0)
    positions = np.concatenate(
        [index.positions[bounds[i] : bounds[i + 1]] for i in covered]
    )
    order = np.argsort(positions)
    positions = positions[order]
    best = np.repeat(longest[covered], np.diff(bounds)[covered])[order]
    ends = positions + ranges.length[best]
    is_maximal = np.append(True, ends[1:] > np.maximum.accumulate(ends)[:-1])
    best = best[is_maximal]
    return positions[is_maximal], ranges.pattern[best], ranges.length[best]
