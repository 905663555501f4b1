"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over a window's
byte embeddings, max-pooled, and passed to a softmax layer that outputs language probabilities (Kim,
"Convolutional neural networks for sentence classification", 2014). A text's probabilities are the
mean over all its windows, weighted by byte count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.adam import Adam
from lendmart.llm.batches import to_bytes_list, to_str_list, map_column
from lendmart.runtime import materialize_with_count

UNDETERMINED_LANGUAGE = "und"

WINDOW_BYTES = 96
FILTER_WIDTHS = (1, 2, 3, 5)
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
EMBEDDING_SIZE = 8
PADDING_ID = 256

WINDOWS_PER_BATCH = 64
LEARNING_RATE = 0.02

LETTER_PATTERN = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class ByteConvNet:
    """Byte-level CNN classifier. All filters are stored in one `kernel`, with narrower filters zero-padded."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def identify(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each full text and its probability."""
        predictions = [UNDETERMINED_LANGUAGE] * len(texts)
        scores = np.zeros(len(texts))
        valid_indices = [
            i for i, text in enumerate(texts) if LETTER_PATTERN.search(text)
        ]
        if not valid_indices or not self.languages:
            return predictions, scores
        windows, text_indices, byte_counts = _extract_windows(
            [texts[i].encode() for i in valid_indices]
        )
        weighted_sums = np.zeros((len(valid_indices), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            probabilities = self._chances(
                self._activated(self._responses(windows[batch]).max(axis=0))
            )
            np.add.at(
                weighted_sums,
                text_indices[batch],
                probabilities * byte_counts[batch, None],
            )
        scores[valid_indices] = weighted_sums.max(axis=1) / weighted_sums.sum(axis=1)
        for i, language_index in zip(valid_indices, weighted_sums.argmax(axis=1)):
            predictions[i] = self.languages[language_index]
        return predictions, scores

    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.kernel,
            self.kernel_bias,
            self.dense,
            self.dense_bias,
        ]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss over `windows`, in `parameters` order."""
        feature_maps = self._responses(windows)
        pooled = self._activated(feature_maps.max(axis=0))
        logit_grad = self._chances(pooled)
        logit_grad[np.arange(len(targets)), targets] -= 1
        logit_grad /= len(targets)
        filter_grad = (logit_grad @ self.dense.T) * (pooled > 0)

        # Max pooling propagates gradients only to the bytes under each filter's maximum activation.
        max_positions = feature_maps.argmax(axis=0)[:, :, None] + np.arange(
            MAX_FILTER_WIDTH
        )
        byte_ids = windows[np.arange(len(windows))[:, None, None], max_positions]
        filter_weights = self.kernel.T.reshape(-1, MAX_FILTER_WIDTH, EMBEDDING_SIZE)
        kernel_grad = np.einsum(
            "nf,nfse->sef", filter_grad, self.embedding[byte_ids]
        ).reshape(self.kernel.shape)
        patch_grad = (filter_grad[:, :, None, None] * filter_weights).reshape(
            -1, EMBEDDING_SIZE
        )
        embedding_grad = np.column_stack(
            [
                np.bincount(byte_ids.ravel(), column, PADDING_ID + 1)
                for column in patch_grad.T
            ]
        )
        kernel_mask = _build_kernel_mask(len(self.kernel_bias) // len(FILTER_WIDTHS))
        return [
            embedding_grad,
            kernel_grad * kernel_mask,
            filter_grad.sum(axis=0),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (position, window, filter)."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return (patches.reshape(-1, len(self.kernel)) @ self.kernel).reshape(
            WINDOW_BYTES, len(windows), -1
        )

    def _activated(self, max_pooled: np.ndarray) -> np.ndarray:
        return np.maximum(max_pooled + self.kernel_bias, 0)

    def _chances(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.dense_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_documents: int = 20_000,
    filters_per_width: int = 12,
    steps: int = 1_000,
    seed: int = 0,
) -> ByteConvNet:
    """Train on the driver using a sample of at most `max_documents` labelled rows that contain a letter.

    The sample and the training windows are balanced across languages. Executors sample windows from
    anywhere in the full texts, roughly as many as `steps` will consume. Sampling depends only on text
    content, not row order. If there are no eligible rows, the model has no languages.
    """
    labelled = documents.selectExpr(
        f"{quoted(text_column)} AS text", f"string({quoted(language_column)}) AS lang"
    )
    labelled = labelled.filter("lang IS NOT NULL")
    sample = _sample_training_data(
        labelled, max_documents, steps * WINDOWS_PER_BATCH, seed
    )
    windows = sample["windows"].combine_chunks()
    labels = sample["lang"].take(windows.value_parent_indices()).to_pylist()
    return train(
        to_bytes_list(windows.flatten()), labels, filters_per_width, steps, seed
    )


def train(
    texts: Sequence[bytes],
    labels: Sequence[str],
    filters_per_width: int,
    steps: int,
    seed: int,
) -> ByteConvNet:
    """Train a model on random windows of the texts, truncating some to simulate short inputs."""
    rng = np.random.default_rng(seed)
    languages = tuple(sorted(set(labels)))
    mask = _build_kernel_mask(filters_per_width)
    num_filters = mask.shape[1]
    model = ByteConvNet(
        languages,
        embedding=rng.normal(size=(PADDING_ID + 1, EMBEDDING_SIZE)).astype(np.float32),
        kernel=(rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0))).astype(
            np.float32
        ),
        kernel_bias=np.zeros(num_filters, np.float32),
        dense=np.zeros((num_filters, len(languages)), np.float32),
        dense_bias=np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model
    texts_by_language = [
        [text for text, label in zip(texts, labels) if label == language]
        for language in languages
    ]
    optimiser = Adam(model.parameters())
    for step in range(steps):
        targets = rng.integers(len(languages), size=WINDOWS_PER_BATCH)
        lengths = np.minimum(
            rng.integers(8, 3 * WINDOW_BYTES, size=len(targets)), WINDOW_BYTES
        )
        excerpts = []
        for target, length, (text_fraction, offset_fraction) in zip(
            targets, lengths, rng.random((len(targets), 2))
        ):
            text = texts_by_language[target][
                int(text_fraction * len(texts_by_language[target]))
            ]
            start = int(offset_fraction * max(0, len(text) - length + 1))
            excerpts.append(text[start : start + length])
        optimiser.step(
            model.gradients(_extract_windows(excerpts)[0], targets),
            LEARNING_RATE * (1 - step / steps),
        )
    return model


def identify(
    documents: DataFrame,
    model: ByteConvNet,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `lang_pred` and its `score`, computed over the full text.

    Null texts and texts with no letters get `und` with a score of 0, as do all texts if the model
    has no languages. Ties resolve to the first language in sort order. Duplicate rows are preserved,
    and empty input yields no rows. No shuffle is required.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        predictions, scores = model.identify(to_str_list(texts))
        return [pa.array(predictions, pa.string()), pa.array(scores)]

    return map_column(
        documents, text_column, predict_batch, "lang_pred string, score double", keep
    )


def _sample_training_data(
    labelled: DataFrame, max_documents: int, num_windows: int, seed: int
) -> pa.Table:
    """Sample `lang` and `windows` from at most `max_documents` distinct texts.

    Rows beyond a language's quota are filtered out during the scan.
    """
    language_counts, num_languages = materialize_with_count(
        labelled.groupBy("lang").count(), "languages"
    )
    texts_per_language, windows_per_language = (
        f"{total / max(num_languages, 1)}D" for total in (max_documents, num_windows)
    )
    candidates_df = labelled.join(language_counts, "lang").selectExpr(
        "*",
        f"xxhash64({seed}, text) AS draw",
        f"pmod(draw, {1 << 40}) / {1 << 40} * count / {texts_per_language} AS turn",
        f"greatest(1, octet_length(text) - {WINDOW_BYTES - 1}) AS places",
        f"least(places, ceil({windows_per_language} / least(count, {texts_per_language}))) AS wanted",
    )
    window_sql = f"substring(binary(text), int(1 + pmod(xxhash64(draw, number), places)), {WINDOW_BYTES})"
    sampled_df = candidates_df.filter(
        (F.col("turn") < 1) & F.col("text").rlike(r"\p{L}")
    )
    windows_df = sampled_df.selectExpr(
        "turn",
        "lang",
        f"transform(sequence(1, wanted), number -> {window_sql}) AS windows",
    )
    return windows_df.distinct().orderBy("turn", "lang").limit(max_documents).toArrow()


def _build_kernel_mask(filters_per_width: int) -> np.ndarray:
    offsets = np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)
    return offsets[:, None] < np.repeat(FILTER_WIDTHS, filters_per_width)


def _extract_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty texts into windows, returning the windows, their text indices and their byte counts.

    Each window overlaps the start of the next so that filters cover every position. Byte counts
    exclude overlap and padding.
    """
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // WINDOW_BYTES)
    padded_lengths = window_counts * WINDOW_BYTES + MAX_FILTER_WIDTH - 1
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.full(padded_lengths.sum(), PADDING_ID, np.int16)
    for start, text in zip(starts, texts):
        padded[start : start + len(text)] = np.frombuffer(text, np.uint8)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    offsets = (
        np.arange(len(text_indices))
        - (np.cumsum(window_counts) - window_counts)[text_indices]
    ) * WINDOW_BYTES
    windows = sliding_window_view(padded, WINDOW_BYTES + MAX_FILTER_WIDTH - 1)[
        starts[text_indices] + offsets
    ]
    return (
        windows,
        text_indices,
        np.minimum(lengths[text_indices] - offsets, WINDOW_BYTES),
    )
