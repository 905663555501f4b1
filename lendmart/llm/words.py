"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from lendmart.llm.batches import to_bytes_list

# All ASCII characters except letters and digits.
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class TokenizedTexts:
    """A batch of texts split on `separators`, with words indexed across the batch. A null text has no words.

    The separators must be ASCII and include the newline. `data` holds the concatenated texts with a newline
    around each, `starts` and `ends` are the words' byte offsets in it, and `counts` is the word count per text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = ASCII_NON_ALPHANUMERIC,
    ) -> None:
        encoded = to_bytes_list(texts)
        self._separators = separators
        self.data = b"\n".join([b"", *encoded, b""])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        is_separator = self.marks(separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first_words = np.searchsorted(boundaries, self.text_starts) // 2
        self.counts = np.diff(self.first_words)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def lowered(self) -> pa.Array:
        """Return the words as a binary array, lowercasing ASCII letters only."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self.data.translate(LOWERCASE_TABLE, self._separators)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def marks(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask over `data` that is true where the byte is in `byte_values`."""
        return np.frombuffer(
            self.data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    def code_points_before(
        self, byte_offsets: np.ndarray, texts: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the texts indexed by `texts`."""
        continuations = np.flatnonzero(self.marks(bytes(range(0x80, 0xC0))))
        text_starts = self.text_starts[texts]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, text_starts)
            )
        )


def word_lists(texts: pa.Array) -> list[pa.Array]:
    """Return a single field for `map_column` containing each text's lowercased words as binary values."""
    words = TokenizedTexts(texts)
    return [
        pa.ListArray.from_arrays(words.first_words, words.lowered().cast(pa.binary()))
    ]
