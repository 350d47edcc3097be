"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import codecs
import json
import os
import re
from functools import reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from voltmart.llm.arrays import (
    to_binary_array,
    flatten_utf8,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000
_KEY_BYTES, _SLOT_IDS = 24, 9
_SLOT_DTYPE = np.dtype(
    [("key", "<u8", _KEY_BYTES // 8), ("ids", ID_TYPE, _SLOT_IDS), ("count", "<u4")]
)
# Masks indexed by word length that zero the key bytes past the end of the word.
_KEY_MASKS = (np.tri(_KEY_BYTES, k=-1, dtype=np.uint8) * 0xFF).view("<u8")
_WORDS_PER_CALL = 1024
_WORDS_PER_RUN = 32
# Latin and Cyrillic letters with an optional leading space, which the pre-tokenizer keeps as a single piece.
_SINGLE_PIECE_PATTERN = (
    r"^ ?[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}\x{400}-\x{481}]+$"
)
# This byte never occurs in UTF-8, so a vocabulary trained on text has no merges that involve it.
_SEPARATOR_BYTE = 0xFF
# Byte-to-character mapping of byte-level BPE: non-printable bytes map, in order, to code points above U+00FF.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class SharedTokenizer:
    """A tokenizer whose vocabulary file is read on the driver and broadcast to the executors once.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. ``end_id`` is appended to every text.
    Each worker caches the token ids of up to ``remembered`` words, at 64 bytes per word.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        end_id: int = 0,
        remembered: int = WORD_CACHE_SIZE,
    ):
        vocabulary_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": vocabulary_path.read_text(encoding="utf-8")}
        )
        self._end_id = end_id
        self._remembered = remembered

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids, with the end id after each text, and the count per text. Nulls count as empty."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self._shared.value
        if "encoder" not in state:
            # Each task has one core, so the library's thread pool would only add overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"], self._remembered)
        ids, lengths = state["encoder"].encode(texts)
        return (
            np.insert(ids, lengths_to_offsets(lengths)[1:], self._end_id),
            lengths + 1,
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, truncation or padding.

    A byte-level tokenizer never merges across certain boundaries, such as the end of a word. Texts are split there and
    only uncached words are passed to the library, which is several times faster. Other tokenizers receive full texts.
    """

    def __init__(self, definition: str, remembered: int = WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _is_standard_byte_level_bpe(config)
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._without_added = Tokenizer(self._tokenizer.model)
        self._without_added.pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._model_only = Tokenizer(self._tokenizer.model)
        self._gap = _get_separator_id(config["model"])
        self._memory = _WordCache(remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        texts = texts.fill_null("")
        needs_fallback = np.full(len(texts), not self._by_words)
        for token in self._added:
            needs_fallback |= pc.match_substring_regex(
                texts, re.escape(token)
            ).to_numpy(zero_copy_only=False)
        if not needs_fallback.any():
            return self._encode_by_words(texts)
        ids, lengths = self._encode_by_words(pc.if_else(needs_fallback, "", texts))
        ids_by_text = np.split(ids, lengths_to_offsets(lengths)[1:-1])
        for row in np.flatnonzero(needs_fallback):
            ids_by_text[row] = np.array(
                self._tokenizer.encode(
                    texts[row].as_py(), add_special_tokens=False
                ).ids,
                ID_TYPE,
            )
        return np.concatenate(ids_by_text), np.array(list(map(len, ids_by_text)))

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_utf8(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        word_token_ids, starts, counts = self._recall(words.dictionary)
        word_indices = words.indices.to_numpy().astype(np.int64)
        lengths = counts.take(word_indices)
        ids = word_token_ids.take(concat_ranges(starts.take(word_indices), lengths))
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _recall(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words through the cache. Returns ids in arbitrary word order, plus each word's offset and count."""
        slots, keys = self._memory.addresses(words)
        cached_ids, counts = self._memory.recall(slots, keys)
        id_chunks = [cached_ids]
        starts = lengths_to_offsets(counts)[:-1]
        misses = np.flatnonzero(counts == 0)
        use_fast_path = pc.match_substring_regex(
            words.take(misses).view(pa.string()), _SINGLE_PIECE_PATTERN
        )
        use_fast_path = use_fast_path.to_numpy(zero_copy_only=False) & (
            self._gap is not None
        )
        for indices, tokenize in (
            (misses[use_fast_path], self._tokenize_pieces),
            (misses[~use_fast_path], self._tokenize),
        ):
            if len(indices):
                uncached_words = words.take(indices)
                results = (
                    tokenize(uncached_words[i : i + _WORDS_PER_CALL])
                    for i in range(0, len(indices), _WORDS_PER_CALL)
                )
                new_ids, counts[indices] = map(np.concatenate, zip(*results))
                starts[indices] = (
                    sum(map(len, id_chunks)) + lengths_to_offsets(counts[indices])[:-1]
                )
                self._memory.keep(
                    slots[indices], keys[indices], new_ids, counts[indices]
                )
                id_chunks.append(new_ids)
        return np.concatenate(id_chunks), starts, counts

    def _tokenize_pieces(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode single-piece words directly with the model, joined by separator bytes, skipping the pre-tokenizer."""
        data, offsets = flatten_utf8(words)
        byte_level_text, _ = codecs.charmap_decode(
            np.insert(data, offsets[1:], _SEPARATOR_BYTE), "strict", _BYTE_ALPHABET
        )
        split_offsets = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_RUN].tolist()
        runs = [
            byte_level_text[start:end]
            for start, end in pairwise([*split_offsets, len(byte_level_text)])
        ]
        encodings = self._model_only.encode_batch_fast(runs, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        return (
            ids[ids != self._gap],
            np.diff(np.flatnonzero(ids == self._gap), prepend=-1) - 1,
        )

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one call, then derive each word's token count from the tokens' byte lengths."""
        data, offsets = flatten_utf8(words)
        # Leave words concatenated wherever the pre-tokenizer will split them again.
        split_offsets = offsets[~_word_end_mask(data)[offsets]].tolist()
        raw_bytes = data.tobytes()
        runs = [raw_bytes[start:end].decode() for start, end in pairwise(split_offsets)]
        [encoding] = self._without_added.encode_batch_fast(
            [runs], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. A collision evicts the older word.

    Each slot fills one CPU cache line: the word's bytes and length, followed by its token ids and their count.
    """

    def __init__(self, num_slots: int):
        self._slots = np.zeros(max(num_slots, 1), _SLOT_DTYPE)

    def addresses(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot index and cache key. Words too long to cache get the key of an empty slot."""
        data, offsets = flatten_utf8(words)
        lengths = np.diff(offsets)
        lengths[lengths >= _KEY_BYTES] = 0
        byte_windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=(1,)
        )
        keys = byte_windows[offsets[:-1]].view("<u8").reshape(
            -1, _KEY_BYTES // 8
        ) & _KEY_MASKS.take(lengths, axis=0)
        keys.view(np.uint8)[:, -1] = lengths
        hashes = reduce(lambda acc, part: splitmix64(acc ^ part), keys.T, np.uint64(0))
        return (hashes >> 32).view(np.int64) * len(self._slots) >> 32, keys

    def recall(
        self, slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached token ids and the token count per word, which is zero on a cache miss."""
        entries = self._slots.take(slots)
        counts = entries["count"].astype(np.int64) * reduce(
            np.logical_and, map(np.equal, entries["key"].T, keys.T)
        )
        return (
            entries["ids"].take(
                concat_ranges(np.arange(len(slots)) * _SLOT_IDS, counts)
            ),
            counts,
        )

    def keep(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        [cacheable] = (keys[:, -1].astype(bool) & (counts <= _SLOT_IDS)).nonzero()
        entries = np.empty(len(cacheable), _SLOT_DTYPE)
        entries["key"], entries["count"] = keys[cacheable], counts[cacheable]
        entries["ids"] = ids.take(
            lengths_to_offsets(counts)[cacheable, None] + np.arange(_SLOT_IDS),
            mode="clip",
        )
        # Assign as raw bytes so that each slot is written as a unit, even when two words collide on it.
        self._slots.view(f"V{_SLOT_DTYPE.itemsize}")[slots[cacheable]] = entries.view(
            f"V{_SLOT_DTYPE.itemsize}"
        )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Return whether the config describes plain byte-level BPE with the standard pre-tokenizer regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_config = config["model"]
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    extra_options = (
        model_config.get(name)
        for name in (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
    )
    return is_standard and not (
        pre_tokenizer["add_prefix_space"] or config["normalizer"] or any(extra_options)
    )


def _get_separator_id(model_config: dict) -> int | None:
    """Return the token id of ``_SEPARATOR_BYTE``, or ``None`` if joining words with it could change their encoding."""
    separator = _BYTE_ALPHABET[_SEPARATOR_BYTE]
    uses_merges = "merges" in model_config and not model_config.get("ignore_merges")
    return (
        model_config["vocab"][separator]
        if uses_merges
        and [token for token in model_config["vocab"] if separator in token]
        == [separator]
        else None
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer always splits, regardless of context.

    These boundaries lie between an ASCII letter and an ASCII non-letter, and between a known non-whitespace character
    and a space or line feed.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_non_space = data - np.uint8(0x21) < 0x5E
    # Include two-byte characters from U+00C0 upward, none of which is whitespace.
    is_non_space[1:] |= data[:-1] - np.uint8(0xC3) < 0x1D
    next_byte = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (
        next_byte < 0x80
    ) | is_non_space[:-1] & ((next_byte == 0x20) | (next_byte == 0x0A))
    return is_boundary
