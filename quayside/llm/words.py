"""Vectorized word splitting and sliding-window hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from quayside.functions.text import ASCII_WHITESPACE
from quayside.llm.arrays import lengths_to_offsets

WHITESPACE_BYTES = ASCII_WHITESPACE.encode()

# 2**64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def distinct_slices(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the slices between consecutive offsets as ``(dictionary, indices)``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    encoded = slices.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return (prefix_hashes + word_hashes) * _HASH_MULTIPLIER


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words starting at each position. Hashes of partial windows are invalid."""
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(min(width, len(word_hashes))):
        hashes[: len(word_hashes) - offset] += word_hashes[offset:]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _non_whitespace_mask(data: bytes) -> np.ndarray:
    return ~byte_membership_mask(data, WHITESPACE_BYTES)


class Words:
    """Flat index of the words in a batch of texts, split on ASCII whitespace by default.

    ``data`` holds the texts at offsets ``text_starts``; word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``t`` has ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_mask_fn: Callable[[bytes], np.ndarray] = _non_whitespace_mask,
    ):
        self.data = b"\n".join([b"", *texts, b""])
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self._inside = word_mask_fn(self.data)
        boundaries = 1 + np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_index(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def position(self) -> np.ndarray:
        """Zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def starts_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full window of ``width`` words in their text."""
        return self.position <= np.repeat(self.counts - width, self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        return distinct_slices(word_bytes, lengths_to_offsets(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        vocabulary, codes = self.vocabulary()
        return hash_strings(vocabulary)[codes]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_index, values, len(self.counts)).astype(np.float64)

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(mask)[self.bounds])
