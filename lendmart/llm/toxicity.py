"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Each text is represented as the set of its hashed, lower-cased n-grams. Each n-gram is scaled by the
log ratio of its frequency in toxic and non-toxic texts (Wang and Manning, "Baselines and bigrams",
2012). An insult spans only a few characters of a long text, so only n-grams with a statistically
significant ratio are selected; noise from the thousands of others would overwhelm the signal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.batches import (
    to_list_array,
    to_matrix,
    to_str_list,
    map_batches,
    map_column,
    slice_batches,
    sum_batches,
)
from lendmart.llm.lbfgs import minimise
from lendmart.llm.packing import decode_varints, find_run_bounds, encode_varints
from lendmart.runtime import materialize

TOXICITY_THRESHOLD = 0.5
NGRAM_SIZES = range(3, 8)
HASH_BITS = 21
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHUNK_CHARACTERS = 1 << 18

# Minimum likelihood-ratio (G-test) statistic for selecting an n-gram; a p-value of about 1e-4.
MIN_EVIDENCE = 15.0
FIT_PASSES = 40
FIT_TOLERANCE = 1e-3

# On every pass, each task sends the driver one gradient of at most 2 ** HASH_BITS values.
NGRAMS_PER_FIT_TASK = 10_000_000
MAX_FIT_TASKS = 16

# Indexed by code point. Keeps letters and digits, and maps the rest of the Basic Multilingual Plane to a space.
CHARACTER_NORMALIZATION_TABLE = np.array(
    [
        code_point if chr(code_point).isalnum() else ord(" ")
        for code_point in range(1 << 16)
    ],
    np.uint32,
)


def hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams in chunks, after padding the text with a space at each end."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), CHUNK_CHARACTERS):
        chunk = padded[start : start + CHUNK_CHARACTERS + NGRAM_SIZES[-1] - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        code_points = np.where(
            code_points < len(CHARACTER_NORMALIZATION_TABLE),
            CHARACTER_NORMALIZATION_TABLE.take(code_points, mode="clip"),
            code_points,
        )
        hashes = code_points * HASH_MULTIPLIER
        for size in range(2, NGRAM_SIZES[-1] + 1):
            hashes = hashes[:-1]
            hashes = (
                hashes ^ (hashes >> np.uint32(15)) ^ code_points[size - 1 :]
            ) * HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                yield hashes >> np.uint32(32 - HASH_BITS)


@dataclass(frozen=True)
class Vocabulary:
    """The hashes of the selected n-grams, in ascending order."""

    hashes: np.ndarray

    @cached_property
    def _is_kept(self) -> np.ndarray:
        mask = np.zeros(1 << HASH_BITS, bool)
        mask[self.hashes] = True
        return mask

    @cached_property
    def _places(self) -> np.ndarray:
        return np.cumsum(self._is_kept, dtype=np.int32) - 1

    def found_in(self, text: str) -> np.ndarray:
        """Return the sorted, distinct indices of the vocabulary n-grams that occur in the text."""
        matches = np.sort(
            np.concatenate(
                [
                    hashes.compress(self._is_kept.take(hashes))
                    for hashes in hash_ngrams(text)
                ]
            )
        )
        return self._places.take(matches.take(find_run_bounds(matches)[:-1]))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose log odds are `intercept` plus ratio times weight for each vocabulary n-gram in the text."""

    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def chances(self, texts: Sequence[str]) -> np.ndarray:
        coefficients = self.ratios * self.weights
        return _sigmoid(
            self.intercept
            + np.array(
                [coefficients[self.vocabulary.found_in(text)].sum() for text in texts]
            )
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_labels: int = 40_000,
    penalty: float = 3.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full texts of a random sample of at most `max_labels` ids labelled 0 or 1.

    The cap allows the labels to be broadcast, so no text is shuffled. Every n-gram that reaches
    `MIN_EVIDENCE` is a feature, and gradients are aggregated on the executors. Null text is treated as
    empty. An id with both labels counts as toxic. With no labelled documents every text scores close
    to 0; if only one class is present, every text scores close to that class.
    """
    labels_df = labels.selectExpr(
        f"{quoted(id_column)} AS id", f"double({quoted(label_column)}) AS label"
    )
    labels_df = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample_df = materialize(
        labels_df.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_labels),
        "labels",
    )
    texts_df = documents.selectExpr(
        f"{quoted(id_column)} AS id", f"{quoted(text_column)} AS text"
    )
    examples = texts_df.join(F.broadcast(sample_df), "id")

    counts = sum_batches(
        examples.select("text", "label"),
        (2, (1 << HASH_BITS) + 1),
        _update_document_frequencies,
    )
    hashes, ratios = _select_informative_ngrams(counts[:, :-1], counts[:, -1])
    vocabulary = Vocabulary(hashes)

    def encode_features(column: pa.Array) -> list[pa.Array]:
        deltas = [
            np.diff(vocabulary.found_in(text), prepend=0)
            for text in to_str_list(column)
        ]
        sizes = [len(text_deltas) for text_deltas in deltas]
        return [
            encode_varints(np.concatenate(deltas), np.cumsum([0, *sizes])),
            pa.array(sizes),
        ]

    # Every pass reads the features, so store each text's n-gram indices compactly as delta-encoded varints.
    encoded_df = map_column(
        examples, "text", encode_features, "gaps binary, ngrams bigint", ["label"]
    )
    num_tasks = min(
        int(counts[:, hashes].sum()) // NGRAMS_PER_FIT_TASK + 1, MAX_FIT_TASKS
    )
    training_df = materialize(encoded_df.repartition(num_tasks), "examples").coalesce(
        num_tasks
    )
    params = _fit_logistic_regression(
        training_df, ratios, counts[:, [*hashes, -1]], penalty
    )
    return ToxicityModel(vocabulary, ratios, params[:-1], float(params[-1]))


def score(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) and `score`, the probability that the full text is toxic.

    Null or empty text scores the same as any text with no vocabulary n-grams. Duplicate rows are
    preserved, and empty input returns no rows. Requires no shuffle.
    """
    return map_column(
        documents,
        text_column,
        lambda texts: [pa.array(model.chances(to_str_list(texts)))],
        "score double",
        keep,
    )


def _update_document_frequencies(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add the batch's per-label n-gram document frequencies to `counts`. The last column holds the label totals."""
    for chunk in slice_batches([batch], "text"):
        for text, label in zip(
            to_str_list(chunk["text"]), chunk["label"].to_numpy().astype(int)
        ):
            # NumPy increments a repeated index only once, so each n-gram counts once per text.
            counts[label, np.concatenate(list(hash_ngrams(text)))] += 1
            counts[label, -1] += 1


def _select_informative_ngrams(
    counts: np.ndarray, label_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams significantly associated with a label, and their naive Bayes log-count ratios."""
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, candidates]
    observed = np.stack([counts, label_totals[:, None] - counts])
    expected = (
        observed.sum(axis=1, keepdims=True)
        * label_totals[:, None]
        / max(label_totals.sum(), 1)
    )
    g_statistics = 2 * (
        observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-12))
    ).sum(axis=(0, 1))
    selected = np.flatnonzero(g_statistics >= MIN_EVIDENCE)
    clean_rate, toxic_rate = (counts[:, selected] + 1) / (label_totals[:, None] + 2)
    return candidates[selected], np.log(toxic_rate / clean_rate)


def _fit_logistic_regression(
    examples: DataFrame, ratios: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise log loss plus `penalty` times half the squared weights. Return the weights followed by the intercept.

    `counts` holds, for each label, the document frequency of each n-gram followed by the total document count.
    """
    penalties = np.append(np.full(len(ratios), penalty), 0)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = ratios * params[:-1]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(params) + 1)
            for chunk in slice_batches(batches, "gaps"):
                sizes = chunk["ngrams"].to_numpy()
                labels = chunk["label"].to_numpy()
                deltas = decode_varints(chunk["gaps"])
                starts = (np.cumsum(sizes) - sizes)[sizes > 0]
                # Each text's deltas start from 0, so reset the cumulative sum at each text boundary.
                deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
                indices = np.cumsum(deltas)
                log_odds = np.full(len(sizes), params[-1])
                log_odds[sizes > 0] += np.add.reduceat(
                    coefficients.take(indices), starts
                )
                errors = _sigmoid(log_odds) - labels
                sums[:-2] += ratios * np.bincount(
                    indices, np.repeat(errors, sizes), len(ratios)
                )
                sums[-2:] += (
                    errors.sum(),
                    np.logaddexp(0, log_odds).sum() - labels @ log_odds,
                )
            yield pa.RecordBatch.from_pydict({"sums": to_list_array(sums[None])})

        partition_sums = (
            map_batches(examples, aggregate_partition, "sums array<double>")
            .toArrow()["sums"]
            .combine_chunks()
        )
        sums = to_matrix(partition_sums, len(params) + 1).sum(axis=0)
        return sums[-1] + penalties @ params**2 / 2, sums[:-1] + penalties * params

    num_clean, num_toxic = counts[:, -1]
    initial_params = np.append(
        np.zeros(len(ratios)), np.log((num_toxic + 1e-3) / (num_clean + 1))
    )
    if not len(ratios):
        return (
            initial_params if num_clean or not num_toxic else np.log([1e3 * num_toxic])
        )
    # Near convergence most texts are classified confidently, so only about 1% contribute to the Hessian.
    hessian_diagonal = penalties + np.append(ratios, 1) ** 2 * counts.sum(axis=0) / 100
    return minimise(
        compute_loss_and_gradient,
        initial_params,
        1 / hessian_diagonal,
        FIT_PASSES,
        FIT_TOLERANCE,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
