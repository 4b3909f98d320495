"""Word n-gram shingling and the Jaccard similarity threshold for shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyguard.llm.text import splitmix64_mix, word_hashes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSimilarity:
    """The shingle size (``words``) and minimum Jaccard similarity (``percent``) for a match.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    produces one shingle; a text with no words produces none and never matches.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the share must be 1 to 100 percent"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size must share with a match."""
        return -(-size * self.percent // 100)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes in ascending order."""
        hashes, offsets = word_hashes(texts)
        # Zero-pad each text so that a short text still fills one shingle.
        pad_width = self.words - 1
        padded = np.insert(hashes, np.repeat(offsets[1:], pad_width), 0)
        ngram_hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for pos in range(self.words):
            ngram_hashes = (
                ngram_hashes * _HASH_MULTIPLIER + padded[pos : pos + len(ngram_hashes)]
            )
        shingles = splitmix64_mix(ngram_hashes).view(np.int64)
        for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            count = max(end - start - pad_width, min(end - start, 1))
            ordered = np.sort(shingles[start + text_idx * pad_width :][:count])
            yield np.concatenate(
                [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
            )
