"""Look up a text's word n-grams in an index of benchmark items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyguard.llm.latent_space import Passages
from tallyguard.llm.text import offsets_to_parent_indices

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 22


class NgramIndex:
    """Hash index of all n-grams of length ``words`` in the benchmark items.

    A shorter item is indexed as a single n-gram if it has at least ``min_words`` words. Identical
    n-grams have identical hashes, so there are no false negatives; the caller compares the words
    to rule out hash collisions.
    """

    def __init__(self, items: Passages, words: int, min_words: int) -> None:
        sizes = np.diff(items.offsets)
        item_ids = offsets_to_parent_indices(items.offsets)
        lengths = np.where(sizes >= min_words, np.minimum(sizes, words), 0)[item_ids]
        starts = np.arange(len(item_ids)) - items.offsets[item_ids]
        lengths[starts + lengths > sizes[item_ids]] = 0
        # Prefilter: most of a text's n-grams hash to an empty slot and skip the binary search.
        self._taken = np.zeros(1 << _SLOT_BITS, bool)
        self._runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, hashes in _iter_ngram_hashes(items.words, lengths.max(initial=0)):
            if len(positions := np.flatnonzero(lengths == length)):
                positions = positions[np.argsort(hashes[positions], kind="stable")]
                is_new = (np.diff(hashes[positions]) != 0) | (
                    np.diff(item_ids[positions]) != 0
                )
                positions = positions[np.append(True, is_new)]
                postings = np.column_stack(
                    [item_ids[positions], starts[positions]]
                ).astype(np.int32)
                self._runs[length] = hashes[positions], postings
                self._taken[_hashes_to_slots(hashes[positions])] = True

    def found_in(self, texts: Passages) -> Iterator[tuple[int, int, int, int]]:
        """Yield n-gram matches as (text index, text word offset, item index, item word offset).

        Only the first match is yielded for each alignment of an item within a text.
        """
        seen = set()
        for length, hashes in _iter_ngram_hashes(
            texts.words, max(self._runs, default=0)
        ):
            if length not in self._runs:
                continue
            keys, postings = self._runs[length]
            positions = np.flatnonzero(self._taken.take(_hashes_to_slots(hashes)))
            starts, ends = (
                keys.searchsorted(hashes[positions], side) for side in ("left", "right")
            )
            text_ids = texts.offsets.searchsorted(positions, "right") - 1
            is_hit = (starts < ends) & (
                positions + length <= texts.offsets[text_ids + 1]
            )
            hits = np.column_stack(
                [text_ids, positions - texts.offsets[text_ids], starts, ends]
            )[is_hit]
            for text_id, text_offset, start, end in hits.tolist():
                for item_id, item_offset in postings[start:end].tolist():
                    if (
                        alignment := (text_id, item_id, text_offset - item_offset)
                    ) not in seen:
                        seen.add(alignment)
                        yield text_id, text_offset, item_id, item_offset


def _iter_ngram_hashes(
    words: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 1 to ``max_length`` with the hashes of all n-grams of that length."""
    hashes = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, max_length + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER
        hashes += words[length - 1 :]
        yield length, hashes


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
