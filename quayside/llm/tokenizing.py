"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.arrays import lengths_to_offsets, concat_ranges
from quayside.llm.corpus import Columns, map_texts, select_texts
from quayside.llm.words import byte_membership_mask, distinct_slices

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_PRETOKENS_PER_CALL = 256
_PUNCTUATION = ".,;:!?"


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into pieces of at most ``max_length`` tokens.

    Returns ``PIECES_SCHEMA`` rows. Only documents over the limit are split: the first piece holds
    the remainder and the rest are full. ``start`` is the piece's token offset in the document, and
    ``ids`` holds little-endian uint32 values. A null or empty text yields only the EOS token.
    Duplicate rows each produce their own pieces.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read on the driver and broadcast.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder = _CachingEncoder(
        docs.sparkSession.sparkContext.broadcast(tokenizer_json),
        _can_cut(tokenizer_json),
    )

    def tokenize_batch(batch: pa.RecordBatch, texts: list[bytes]) -> Columns:
        ids, ends = encoder.encode(texts)
        ids, doc_lengths = np.insert(ids, ends, eos_id), np.diff(ends, prepend=0) + 1
        n_pieces = -(-doc_lengths // max_length)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_ends = (
            np.repeat(doc_lengths - (n_pieces - 1) * max_length, n_pieces)
            + piece_idx * max_length
        )
        piece_lengths = np.minimum(piece_ends, max_length)
        return {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), n_pieces),
            "piece": piece_idx.astype(np.int32),
            "start": piece_ends - piece_lengths,
            "length": piece_lengths,
            "ids": [
                ids[start:stop].tobytes()
                for start, stop in pairwise(lengths_to_offsets(piece_lengths))
            ],
        }

    return map_texts(select_texts(docs), tokenize_batch, PIECES_SCHEMA)


def _can_cut(tokenizer_json: str) -> bool:
    """Check for plain byte-level BPE, whose tokens never cross ``_pretoken_offsets`` boundaries."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and "merges" in model
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or not _is_single_pretoken(token["content"])
            for token in config["added_tokens"]
        )
    )


def _is_single_pretoken(text: str) -> bool:
    return text.isascii() and not set(text) & set(f" \n{_PUNCTUATION}")


def _pretoken_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return pretoken offsets, splitting between a word and trailing whitespace or punctuation."""
    visible_ascii = (string.ascii_letters + string.digits + string.punctuation).encode()
    can_end_word = byte_membership_mask(data, visible_ascii).copy()
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    can_end_word[1:] |= byte_membership_mask(data, bytes(range(0xC3, 0xE0)))[:-1]
    is_letter = byte_membership_mask(data, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & byte_membership_mask(data, b" \n")[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1] & byte_membership_mask(data, _PUNCTUATION.encode())[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _CachingEncoder:
    """Per-task tokenizer that caches each distinct pretoken's ids when splitting is safe."""

    def __init__(self, broadcast_json: Broadcast, can_pretokenize: bool):
        self._definition = broadcast_json
        self._can_cut = can_pretokenize
        self._forget()

    def _forget(self) -> None:
        """Reset the cache. The ids of ``_known[i]`` start at ``_known_ids[_id_bounds[i]]``."""
        self._known = pa.array([], pa.large_binary())
        self._known_ids, self._id_bounds = np.empty(0, TOKEN_ID_DTYPE), np.zeros(
            1, np.int64
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._can_cut:
            ids_per_text = [self._ids(text.decode(errors="replace")) for text in texts]
            return (
                np.fromiter(chain(*ids_per_text), TOKEN_ID_DTYPE),
                lengths_to_offsets(list(map(len, ids_per_text)))[1:],
            )
        texts = [text.decode(errors="replace").encode() for text in texts]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        boundaries = _pretoken_offsets(data, text_offsets)
        pretokens, codes = distinct_slices(np.frombuffer(data, np.uint8), boundaries)
        cache_indices = self._places_of(pretokens)
        starts = self._id_bounds[cache_indices]
        lengths = (self._id_bounds[cache_indices + 1] - starts)[codes]
        ends = lengths_to_offsets(lengths)[
            np.searchsorted(boundaries, text_offsets[1:])
        ]
        return self._known_ids[concat_ranges(starts[codes], lengths)], ends

    def _places_of(self, pretokens: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct pretoken, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(pretokens, self._known).fill_null(-1))
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(pretokens.take(misses))
        return cache_indices

    def _learn(self, pretokens: pa.Array) -> None:
        texts = pretokens.view(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = batched(texts, _PRETOKENS_PER_CALL)
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), TOKEN_ID_DTYPE)
        # Byte-level tokens cover the input exactly, so their lengths give the pretoken boundaries.
        byte_ends = np.cumsum(pc.binary_length(pretokens).to_numpy())
        ends = len(self._known_ids) + np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_ends
        )
        self._known = pa.concat_arrays([self._known, pretokens])
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._id_bounds = np.concatenate([self._id_bounds, ends])

    def _ids(self, text: str | tuple[str, ...]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, tuple), add_special_tokens=False
        )
        return encoding.ids
