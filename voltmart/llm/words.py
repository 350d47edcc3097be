"""Split a chunk of texts into words, processing each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from voltmart.llm.arrays import lengths_to_offsets


class WordTokenizer:
    """Splits texts into words on ASCII whitespace. A null text yields no words.

    ``normalize`` transforms an array of words; those left empty are dropped. ``counts`` holds the word count per text.
    """

    def __init__(self, texts: pa.Array, normalize: Callable[[pa.Array], pa.Array]):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        self._distinct = normalize(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        is_non_empty = (pc.binary_length(self._distinct).to_numpy() > 0)[indices]
        self._indices = indices[is_non_empty]
        self.counts = np.diff(
            lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        )

    def gram_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every word n-gram and the index of the n-gram starting at each text's first word.

        Texts are padded with ``n - 1`` zeros on both sides, so an n-gram may include padding but never spans two texts.
        """
        distinct_words = self._distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        padded = np.insert(
            word_hashes.take(self._indices),
            np.repeat(lengths_to_offsets(self.counts), n - 1),
            0,
        )
        ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for position in range(n):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += padded[position : position + len(ngram_hashes)]
        return ngram_hashes, lengths_to_offsets(self.counts + n - 1)[:-1] + n - 1
