"""Normalise and tokenise lines for comparison: lowercase them and strip accents, punctuation and extra whitespace.

Texts are stored as one array of code points, so normalisation is a table lookup and hashing is a prefix sum.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from voltmart.llm.arrays import lengths_to_offsets

# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_IGNORED_CHAR_PATTERN = r"[^\pL\pN\pM]|[\x{0300}-\x{036F}\x{FE00}-\x{FE0F}]"
_DROPPED = 0
_LINE_END = ord("\n")
_SPACE = ord(" ")
# Lookup table sentinels above the Unicode range: an uncached character, and the first multi-character expansion.
_UNSEEN = sys.maxunicode + 1
_SPELLED_OUT = sys.maxunicode + 2
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class LineWords:
    """Normalised ``characters``, each word's end offset, length and 32-bit hash, and the word count per line."""

    characters: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def joined(self) -> pa.Array:
        """Return each line's words joined by single spaces."""
        keep_mask = self.characters != _SPACE
        keep_mask[
            np.delete(
                self.ends, lengths_to_offsets(self.counts)[1:][self.counts > 0] - 1
            )
        ] = True
        return pa.array(
            str(self.characters[keep_mask].data, "utf-32-le").split("\n")[:-1],
            pa.string(),
        )

    def pair_hashes(self) -> np.ndarray:
        """Return a hash for every word bigram. Each line is padded at both ends, giving ``count + 1`` bigrams."""
        padded = self._padded(self.hashes).astype(np.uint64)
        return padded[:-1] << 32 | padded[1:]

    def pair_bytes(self) -> np.ndarray:
        """Return the size in UTF-8 bytes of each bigram's words, aligned with ``pair_hashes``."""
        multibyte_indices = np.flatnonzero(self.characters >= 0x80)
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], self.characters[multibyte_indices], "right"
        )
        word_bytes = self.lengths.copy()
        np.add.at(
            word_bytes,
            np.searchsorted(self.ends, multibyte_indices),
            continuation_bytes,
        )
        padded = self._padded(word_bytes)
        return padded[:-1] + padded[1:]

    def _padded(self, word_values: np.ndarray) -> np.ndarray:
        return np.insert(word_values, lengths_to_offsets(self.counts), 0)


class Normaliser:
    """Text normaliser that caches the result for each character, so a task should reuse one instance."""

    def __init__(self):
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, "<u4")
        self._table[_LINE_END] = _LINE_END
        self._spellings = pa.array([], pa.list_(pa.uint32()))
        self._powers = self._inverse_powers = np.empty(0, np.uint32)

    def words(self, texts: pa.Array) -> LineWords:
        """Normalise and tokenise every line of ``texts``, which must not contain nulls. Invalid UTF-8 is dropped."""
        return self._split(self._normalised(_code_points(texts)))

    def worded(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the lines in ``texts`` that contain at least one word."""
        characters = self._normalised(_code_points(texts))
        line_starts = np.append(0, np.flatnonzero(characters == _LINE_END) + 1)[:-1]
        return np.maximum.reduceat(characters, line_starts) > _SPACE

    def split(self, lines: pa.Array) -> LineWords:
        """Tokenise lines that are already normalised."""
        return self._split(_code_points(lines))

    def _split(self, characters: np.ndarray) -> LineWords:
        separator_indices = np.flatnonzero(characters <= _SPACE)
        lengths = np.diff(separator_indices, prepend=-1) - 1
        nonempty_indices = np.flatnonzero(lengths > 0)
        ends = separator_indices[nonempty_indices]
        lengths = lengths[nonempty_indices]
        counts = np.diff(
            np.searchsorted(ends, np.flatnonzero(characters == _LINE_END), "right"),
            prepend=0,
        )
        return LineWords(
            characters,
            ends,
            lengths,
            self._hashes(characters, ends - lengths, ends),
            counts,
        )

    def _normalised(self, code_points: np.ndarray) -> np.ndarray:
        entries = self._table.take(code_points)
        sentinel_indices = np.flatnonzero(entries >= _UNSEEN)
        if len(
            unseen := np.unique(
                code_points[sentinel_indices[entries[sentinel_indices] == _UNSEEN]]
            )
        ):
            self._learn(unseen.tolist())
            return self._normalised(code_points)
        if len(sentinel_indices):
            expansions = self._spellings.take(entries[sentinel_indices] - _SPELLED_OUT)
            entries[sentinel_indices] = _DROPPED
            entries = np.insert(
                entries,
                sentinel_indices.repeat(expansions.value_lengths()),
                expansions.flatten().to_numpy(),
            )
        return entries[entries != _DROPPED]

    def _learn(self, code_points: list[int]) -> None:
        characters = pa.array(map(chr, code_points))
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(pc.utf8_normalize(characters, "NFKD")),
            _IGNORED_CHAR_PATTERN,
            "",
        )
        boundary_mask = pc.match_substring_regex(
            characters, rf"{_UNSPACED_SCRIPT_PATTERN}|[\pZ\t-\r]"
        )
        expansions = []
        for code_point, replacement, is_boundary in zip(
            code_points, normalised.to_pylist(), boundary_mask.to_pylist()
        ):
            if is_boundary:
                replacement = f" {replacement} " if replacement else " "
            if len(replacement) > 1:
                self._table[code_point] = (
                    _SPELLED_OUT + len(self._spellings) + len(expansions)
                )
                expansions.append(list(map(ord, replacement)))
            else:
                self._table[code_point] = ord(replacement) if replacement else _DROPPED
        self._spellings = pa.concat_arrays(
            [self._spellings, pa.array(expansions, self._spellings.type)]
        )

    def _hashes(
        self, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute each span's polynomial hash: a difference of prefix sums, divided by the power at its start."""
        if len(self._powers) < len(characters):
            factors = (
                np.full(len(characters) * 5 // 4, base, np.uint32)
                for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**32))
            )
            self._powers, self._inverse_powers = (
                np.cumprod(factor, out=factor) for factor in factors
            )
        prefix_sums = np.zeros(len(characters) + 1, np.uint32)
        np.cumsum(
            characters * self._powers[: len(characters)],
            dtype=np.uint32,
            out=prefix_sums[1:],
        )
        return (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]


def _code_points(texts: pa.Array) -> np.ndarray:
    """Return the concatenated code points of all texts, with a line feed after each text."""
    lines = b"\n".join(
        [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    return np.frombuffer(lines.decode(errors="ignore").encode("utf-32-le"), "<u4")
