"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix.

The distinct words in each batch of texts are encoded together. Words with the same number of symbols
share a matrix, with a second matrix holding the merge ranks of adjacent pairs. Each step merges the
lowest-ranked pair in every row and recomputes the two neighbouring ranks; the row then moves to the
matrix of the next smaller width. Long words are rare and use an equivalent heap-based algorithm.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from lendmart.llm.batches import to_str_list, map_column

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

SHORT_WORD_BYTES = 96
NO_MERGE = np.iinfo(np.int32).max

# The only supported normalizer sequence, in tokenizer file format.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Matches anything outside Latin, Greek, Cyrillic, common punctuation, kana, Han and Hangul. Handling of
# these characters depends on a library's Unicode version, so such texts are pre-tokenized by `tokenizers`.
NORMALIZATION_UNSAFE_PATTERN = regex.compile(
    "[^\x00-\u052f\u1e00-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)


@dataclass(frozen=True)
class WordBpe:
    """Byte-level BPE tokenizer with an end-of-word suffix, loaded from a `tokenizers` JSON file."""

    spellings: pa.Array
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merge_pairs: np.ndarray
    merged_ids: np.ndarray
    special_ids: dict[str, int]
    word_pattern: str

    @classmethod
    def load(cls, path: str | None = None) -> WordBpe:
        """Load a tokenizer file on the driver. Defaults to `DEFAULT_TOKENIZER_FILE` in $TOKENIZER_DIR."""
        config = json.loads(
            Path(
                path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE)
            ).read_text("utf-8")
        )
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or config["decoder"]
            or (config["normalizer"] or {}).get("normalizers") != NORMALIZERS
        ):
            raise ValueError(
                "expected a lower-casing byte-level BPE with word ends and no decoder"
            )
        vocab = model["vocab"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in {**vocab, **special_ids}.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            spellings=pa.array(
                [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
                pa.string(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in _build_byte_alphabet()], np.int32
            ),
            final_byte_ids=np.array(
                [vocab[char + suffix] for char in _build_byte_alphabet()], np.int32
            ),
            merge_pairs=np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            word_pattern=config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
                "Regex"
            ],
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as token ids. Special token strings in the text map to their special token ids."""
        words, offsets = [], [0]
        for text in texts:
            words += self._words(text)
            offsets.append(len(words))
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        tokens = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each row by joining its token strings with spaces. Null and unknown ids are skipped."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets = np.cumsum(
            np.append(0, pc.list_value_length(token_ids).fill_null(0).to_numpy())
        )
        if tokens.null_count:
            offsets = np.cumsum(
                np.append(0, tokens.is_valid().to_numpy(zero_copy_only=False))
            )[offsets]
            tokens = tokens.drop_null()
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens), " "
        )

    @cached_property
    def _patterns(self) -> tuple[regex.Pattern, regex.Pattern]:
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        return regex.compile(f"({special_pattern})"), regex.compile(self.word_pattern)

    @cached_property
    def _rank_index(self) -> pd.Index:
        return pd.Index(self.merge_pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.merge_pairs.tolist())}

    def _words(self, text: str) -> list[str]:
        special_re, word_re = self._patterns
        words = []
        for i, segment in enumerate(special_re.split(text)):
            if i % 2:
                words.append(segment)
            elif not segment.isascii() and NORMALIZATION_UNSAFE_PATTERN.search(segment):
                words += _pre_tokenize_with_library(segment, self.word_pattern)
            else:
                # Match per-character lowercasing, which never produces a final sigma.
                words += word_re.findall(
                    unicodedata.normalize("NFC", segment).replace("Σ", "σ").lower()
                )
        return words

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as token ids. Merges run in place, since a word never has more tokens than bytes."""
        lengths = pc.binary_length(words).to_numpy()
        starts = np.cumsum(lengths) - lengths
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        last_idx = starts + lengths - 1
        tokens = self.byte_ids[word_bytes]
        tokens[last_idx] = self.final_byte_ids[word_bytes[last_idx]]
        counts = lengths.copy()
        for special_token, token_id in self.special_ids.items():
            if (idx := pc.index(words, special_token).as_py()) >= 0:
                tokens[starts[idx]], counts[idx] = token_id, 1
        long_word_indices = np.flatnonzero(counts > SHORT_WORD_BYTES)
        self._merge_short_words(tokens, starts, counts)
        for idx in long_word_indices:
            merged = self._merge_long_word(
                tokens[starts[idx] : starts[idx] + counts[idx]].tolist()
            )
            tokens[starts[idx] : starts[idx] + len(merged)], counts[idx] = merged, len(
                merged
            )
        valid_mask = np.arange(len(tokens)) < np.repeat(starts + counts, lengths)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), tokens[valid_mask]
        )

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Apply BPE merges to all short words in place, in descending order of symbol count."""
        lengths = counts.copy()
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=1))
        word_idx = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_word_idx = np.flatnonzero(lengths == width)
            new_symbols = tokens[starts[new_word_idx, None] + np.arange(width)]
            word_idx = np.concatenate([word_idx, new_word_idx])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(word_idx)), merge_pos]
            done = min_rank == NO_MERGE
            (
                tokens[starts[word_idx[done], None] + np.arange(width)],
                counts[word_idx[done]],
            ) = (symbols[done], width)

            keep_mask = ~done[:, None] & (np.arange(width) != merge_pos[:, None])
            word_idx = word_idx[~done]
            merge_pos = merge_pos[~done]
            min_rank = min_rank[~done]
            symbols = symbols[keep_mask].reshape(len(word_idx), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_idx), width - 2)
            symbols[np.arange(len(word_idx)), merge_pos] = self.merged_ids[min_rank]
            for neighbour in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((neighbour >= 0) & (neighbour < width - 2))
                left = neighbour[rows]
                ranks[rows, left] = self._ranks(
                    symbols[rows, left], symbols[rows, left + 1]
                )
        tokens[starts[word_idx]], counts[word_idx] = symbols[:, 0], 1

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._rank_index.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return np.where(ranks < 0, NO_MERGE, ranks).astype(np.int32).reshape(left.shape)

    def _merge_long_word(self, symbols: list[int | None]) -> list[int]:
        """Apply BPE merges to one word in O(n log n), using a heap and a linked list of symbols."""
        end = len(symbols)
        prev_pos = list(range(-1, end - 1))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(end)
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos], next_pos[pos] = (
                int(self.merged_ids[rank]),
                None,
                next_pos[right_pos],
            )
            if next_pos[pos] < end:
                prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_pair_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return [symbol for symbol in symbols if symbol is not None]


def encode(
    documents: DataFrame,
    tokenizer: WordBpe,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Tokenize each row without truncation, returning the `keep` columns (default: all) and `token_ids`.

    The ids match the `tokenizers` library with `add_special_tokens=False`. Null, empty or blank text
    yields an empty array. Duplicate rows are preserved, and empty input returns no rows.
    """
    return map_column(
        documents,
        text_column,
        lambda texts: [tokenizer.encode(to_str_list(texts))],
        "token_ids array<int>",
        keep,
    )


def decode(
    encoded_df: DataFrame,
    tokenizer: WordBpe,
    ids_column: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids, including special tokens, returning the `keep` columns (default: all) and `decoded`.

    Rows without ids decode to an empty string. The tokenizer file defines no decoder, so token strings
    are joined with spaces, as in the `tokenizers` library.
    """
    return map_column(
        encoded_df,
        ids_column,
        lambda ids: [tokenizer.decode(ids)],
        "decoded string",
        keep,
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-character table: visible bytes map to themselves, the rest to U+0100 onwards."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _pre_tokenize_with_library(text: str, word_pattern: str) -> list[str]:
    normalized = tokenizers.normalizers.Lowercase().normalize_str(
        tokenizers.normalizers.NFC().normalize_str(text)
    )
    pre_tokenizer = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(word_pattern), "removed", invert=True
    )
    return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]
