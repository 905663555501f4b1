"""Rabin-Karp fingerprints of all word n-grams in a block of texts, with exact counting to resolve collisions.

Let h(j) be the hash of word j and P(i) the sum of h(j) * BASE ** j over j < i. The n-gram starting at i
has the fingerprint (P(i + n) - P(i)) / BASE ** i, modulo 2 ** 64, so one prefix sum gives all fingerprints
(Karp and Rabin, "Efficient randomized pattern-matching algorithms", 1987).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendmart.llm.words import TokenizedTexts

# N-grams never span a segment delimiter; word separators only split tokens.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

# Has well-mixed bits, and is odd so that it is invertible modulo 2 ** 64.
HASH_BASE = 0x9E3779B97F4A7C15


class NGrams:
    """The word n-grams of a table's `text` column. N-grams with different `lang` values are distinct."""

    def __init__(self, block: pa.Table) -> None:
        words = TokenizedTexts(block["text"], SEGMENT_DELIMITERS + WORD_SEPARATORS)
        self._words = words.lowered().dictionary_encode()
        self._langs = block["lang"].combine_chunks()
        self._owners = words.owners
        self._counts = words.counts
        segment_ends = np.searchsorted(
            words.starts, np.flatnonzero(words.marks(SEGMENT_DELIMITERS))
        )
        self._words_left = np.repeat(
            segment_ends, np.diff(segment_ends, prepend=0)
        ) - np.arange(len(words))

        hashes = (
            _hash_values(self._words)
            ^ _hash_values(self._langs.cast(pa.binary()).dictionary_encode())[
                self._owners
            ]
        )
        self._prefixes = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(hashes * _compute_powers(HASH_BASE, len(words))),
            ]
        )
        self._inverse_powers = _compute_powers(pow(HASH_BASE, -1, 1 << 64), len(words))

    def fingerprints(self, size: int) -> np.ndarray:
        """Return the fingerprint of every n-gram of `size` words that lies within one segment."""
        return self._fingerprints_at(np.flatnonzero(self._words_left >= size), size)

    def phrases(
        self, max_size: int, is_candidate: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.Table]:
        """Yield the `lang`, `phrase`, `fingerprint` and `count` of n-grams that pass `is_candidate`, as do all their prefixes.

        Occurrences are grouped by their words, so n-grams with colliding fingerprints are counted
        separately. The empty phrase holds the total word count of its language.
        """
        totals = (
            pa.table({"lang": self._langs, "count": self._counts})
            .group_by("lang")
            .aggregate([("count", "sum")])
        )
        empty_phrase_columns = pa.repeat(b"", len(totals)), np.zeros(
            len(totals), np.uint64
        )
        yield _build_count_table(
            totals["lang"], *empty_phrase_columns, totals["count_sum"]
        )

        word_ids = self._words.indices.to_numpy()
        vocabulary = self._words.dictionary.cast(pa.binary())
        positions = np.arange(len(word_ids))
        ngram_ids = self._langs.dictionary_encode().indices.to_numpy()[self._owners]
        for size in range(1, max_size + 1):
            fits_segment = self._words_left[positions] >= size
            positions = positions[fits_segment]
            # Two occurrences share an n-gram id if they have the same prefix id and the same next word.
            ngram_keys = (
                ngram_ids[fits_segment].astype(np.int64) * len(vocabulary)
                + word_ids[positions + size - 1]
            )
            ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
            counts = np.bincount(ngram_ids)
            representatives = np.empty(len(counts), np.int64)
            representatives[ngram_ids] = positions
            fingerprints = self._fingerprints_at(representatives, size)
            selected = is_candidate(fingerprints)
            representatives, positions, ngram_ids = (
                representatives[selected],
                positions[selected[ngram_ids]],
                ngram_ids[selected[ngram_ids]],
            )
            word_columns = (
                vocabulary.take(word_ids[representatives + offset])
                for offset in range(size)
            )
            phrases = pc.binary_join_element_wise(*word_columns, b" ")
            yield _build_count_table(
                self._langs.take(self._owners[representatives]),
                phrases,
                fingerprints[selected],
                counts[selected],
            )

    def _fingerprints_at(self, positions: np.ndarray, size: int) -> np.ndarray:
        return (
            self._prefixes[size:][positions] - self._prefixes[positions]
        ) * self._inverse_powers[positions]


def _hash_values(values: pa.DictionaryArray) -> np.ndarray:
    distinct_values = values.dictionary.to_pylist()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_values), np.uint64, len(distinct_values)
    )[values.indices.to_numpy()]


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _build_count_table(*columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(list(columns), ["lang", "phrase", "fingerprint", "count"])
