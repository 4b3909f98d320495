"""Encode full texts as token ids using a pretrained tokenizer from the tokenizers library."""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyguard.llm.runtime import ship_library
from tallyguard.llm.text import (
    byte_lookup_table,
    iter_blocks,
    to_list_array,
    lengths_to_offsets,
    utf8_bytes,
)

MAX_CACHED_WORDS = 900_000
MAX_CACHED_BYTES = 64 << 20
_BLOCK_BYTES = 6 << 20
_WORDS_PER_CALL = 2_000

# Configuration of a tokenizer that lowercases, drops whitespace and splits letters from
# punctuation. With this configuration, a word's token ids do not depend on its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoding:
        """Load and broadcast a tokenizer file, which only needs to exist on the driver."""
        ship_library(spark)
        return cls(spark.sparkContext.broadcast(Path(path).read_text("utf-8")), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each block of rows with its token ids and per-text offsets. Runs on executors."""
        encoder = _get_cached_encoder(self.definition.value)
        for block in iter_blocks(batches, _BLOCK_BYTES):
            token_ids, offsets = encoder.encode(block["text"].fill_null(""))
            terminated_ids = np.insert(token_ids, offsets[1:], self.end_id)
            # Arrow's memory pool would otherwise retain freed memory several times the block size.
            pa.default_memory_pool().release_unused()
            yield block, terminated_ids, offsets + np.arange(len(offsets))


def crc32_checksums(token_ids: pa.ListArray) -> pa.Array:
    """Compute the CRC-32 of each token id list, as little-endian unsigned 32-bit integers."""
    values = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy()).tolist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> TextEncoder | WordEncoder:
    """Return this worker's encoder, which is reused across tasks along with its word cache."""
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
    can_cache_words = (
        normalizers == _WORD_NORMALIZERS and pre_tokenizers == _WORD_SPLITTERS
    )
    return WordEncoder(tokenizer) if can_cache_words else TextEncoder(tokenizer)


class TextEncoder:
    """Encoder that passes each full text to the tokenizer. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded])
        )


class WordEncoder:
    """Encoder that caches token ids per word. Matches ``TextEncoder``, several times faster."""

    def __init__(self, tokenizer: Tokenizer, capacity: int = MAX_CACHED_WORDS) -> None:
        self._tokenizer = tokenizer
        self._capacity = capacity
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._forget_excess()
        word_lists = pc.ascii_split_whitespace(self._respell(texts.cast(pa.string())))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten()]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_ids = [
            self._look_up(self._words[start : start + _WORDS_PER_CALL])
            for start in range(num_cached, len(self._words), _WORDS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        offsets = ids_per_word.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return ids_per_word.flatten().to_numpy(), offsets.astype(np.int64)

    def _forget_excess(self) -> None:
        """Evict the newest words, which tend to be rare, until the cache fits both size limits."""
        while (
            len(self._words) > self._capacity
            or self._words.nbytes + self._ids.nbytes > MAX_CACHED_BYTES
        ):
            new_size = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]

    def _respell(self, texts: pa.Array) -> pa.Array:
        """Normalize "Word," to "word ,", as the tokenizer would, to reduce cache misses.

        Skips capitals that may precede a combining accent, and texts containing a special token.
        """
        data, offsets = utf8_bytes(texts, " ")
        data = data.copy()
        upper_indices = np.flatnonzero(data - ord("A") < 26)
        data[upper_indices[data[upper_indices + 1] < 0x80]] += ord("a") - ord("A")
        punct_indices = np.flatnonzero(_IS_PUNCTUATION[data])
        split_points = punct_indices[_IS_LETTER[data[punct_indices - 1]]]
        new_offsets = (offsets + np.searchsorted(split_points, offsets)).astype(
            np.int32
        )
        normalized = pa.StringArray.from_buffers(
            len(texts),
            pa.py_buffer(new_offsets),
            pa.py_buffer(np.insert(data, split_points, ord(" "))),
        )
        lowercase_bytes = data.tobytes()
        for token in self._special:
            if token.lower().encode() in lowercase_bytes:
                contains_token = pc.match_substring(texts, token, ignore_case=True)
                normalized = pc.if_else(contains_token, texts, normalized)
        return normalized

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.int32)
        )
