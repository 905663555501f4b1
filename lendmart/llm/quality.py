"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so the fit is
linear. Each task accumulates the normal equations of its labelled rows per fold. Cross-validation
then gives out-of-fold scores, which are used for calibration. All labelled rows are used, and
only fixed-size aggregates are collected to the driver.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted
from lendmart.llm.batches import (
    to_list_array,
    to_matrix,
    to_str_list,
    map_column,
    sum_batches,
)
from lendmart.runtime import coalesce_for_iteration, materialize_with_count

QUALITY_THRESHOLD = 0.7
NUM_FOLDS = 4
CALIBRATION_BINS = 400

# The regression targets are 0 and 1; the rare scores outside this range fall into the outermost bins.
SCORE_RANGE = (-0.5, 1.5)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "upper_case",
    "digits",
    "sentence_marks",
    "symbols",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "finished_lines",
)

LOWER, UPPER, DIGIT, SPACE, SENTENCE_MARK, SYMBOL = range(6)
SENTENCE_MARKS = ".,;:?'\"’“”。，、"
SENTENCE_ENDS = tuple('.!?"”。')


def _classify_character(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return UPPER if character.isupper() else LOWER
    if character.isspace():
        return SPACE
    return (
        DIGIT
        if character.isdigit()
        else SENTENCE_MARK if character in SENTENCE_MARKS else SYMBOL
    )


# Indexed by code point. Lookups beyond the Basic Multilingual Plane clip to the last entry, a symbol.
CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def compute_text_statistics(text: str) -> list[float]:
    """Compute the statistics in `STATISTIC_NAMES` over the full text, or all zeros if it has no words.

    Ratios are square-root transformed to spread out small values.
    """
    words = text.lower().split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        CHARACTER_CLASSES.take(code_points, mode="clip"), minlength=6
    )
    num_non_space = len(code_points) - class_counts[SPACE]
    word_counts = Counter(words)
    num_trigrams = max(1, len(words) - 2)
    ratios = (
        *(class_counts[[UPPER, DIGIT, SENTENCE_MARK, SYMBOL]] / num_non_space),
        sum(count for word, count in word_counts.items() if len(word) <= 3)
        / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(str.__eq__, words, words[1:])) / len(words),
        1 - max(1, len(set(zip(words, words[1:], words[2:])))) / num_trigrams,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(SENTENCE_ENDS) for line in lines) / len(lines),
    )
    return [
        *np.log1p([len(words), num_non_space / len(words), len(words) / len(lines)]),
        *np.sqrt(ratios),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map that approximates a Gaussian kernel, with a bias column appended."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the isotonic calibration curve that maps raw scores to the probability of label 1."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_chances: np.ndarray

    def chances(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights,
            self.curve_scores,
            self.curve_chances,
        )


def compute_document_statistics(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id and `statistics` array of each row. Null text is treated as empty."""
    return map_column(
        documents,
        text_column,
        lambda texts: [to_list_array(_compute_statistics_matrix(texts))],
        "statistics array<double>",
        [id_column],
    )


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    label_column: str = "quality",
    num_features: int = 256,
    bandwidth: float = 5.0,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on the `compute_document_statistics` output of all documents labelled 0 or 1.

    The kernel `bandwidth` is in standard deviations of the statistics. Rows are not deduplicated.
    With no labelled documents there is no evidence of low quality, so every text scores 1. If only
    one class is present, every text scores as that class.
    """
    labels_df = labels.selectExpr(
        f"{quoted(id_column)} AS id", f"double({quoted(label_column)}) AS label"
    )
    examples = statistics.selectExpr(f"{quoted(id_column)} AS id", "statistics").filter(
        "id IS NOT NULL"
    )
    examples = examples.join(labels_df.filter("label IN (0, 1)"), "id")
    examples, num_examples = materialize_with_count(
        examples.selectExpr(
            "statistics", "label", f"pmod(xxhash64(id), {NUM_FOLDS}) AS fold"
        ),
        "examples",
    )
    examples = coalesce_for_iteration(examples, num_examples)

    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTIC_NAMES), num_features)) / (
        bandwidth * _compute_stddevs(examples)[:, None]
    )
    feature_map = FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, num_features))
    if not num_examples:
        return QualityModel(
            feature_map, np.zeros(num_features + 1), np.zeros(1), np.ones(1)
        )

    fold_grams = _build_normal_equations(examples, feature_map)
    total_gram = fold_grams.sum(axis=0)
    cv_weights = np.stack(
        [_solve_ridge(total_gram - fold_gram, penalty) for fold_gram in fold_grams]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total_gram, penalty),
        *fit_isotonic_regression(
            *_bin_out_of_fold_scores(examples, feature_map, cv_weights)
        ),
    )


def score_statistics(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `statistics` column from `compute_document_statistics` with `score`, the probability of label 1."""
    passthrough_columns = [name for name in statistics.columns if name != "statistics"]

    def score_batch(column: pa.Array) -> list[pa.Array]:
        return [pa.array(model.chances(to_matrix(column, len(STATISTIC_NAMES))))]

    return map_column(
        statistics, "statistics", score_batch, "score double", passthrough_columns
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving the input schema. Requires no shuffle.

    Each row is scored independently on its full text, with null treated as empty. Empty input returns no rows.
    """
    nested_df = documents.select(
        F.struct("*").alias("document"), F.col(quoted(text_column)).alias("text")
    )

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.chances(_compute_statistics_matrix(texts)))]

    scored_df = map_column(nested_df, "text", score_batch, "score double", ["document"])
    return scored_df.filter(F.col("score") >= threshold).select("document.*")


def fit_isotonic_regression(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an increasing curve to the per-bin positive rates with the pool adjacent violators algorithm.

    Bins must be sorted by ascending score. The curve has one point per pool, at its mean score.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, positives, scores * counts]):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sizes, pool_positives, score_sums = np.array(pools).T
    return score_sums / pool_sizes, pool_positives / pool_sizes


def _compute_statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([compute_text_statistics(text) for text in to_str_list(texts)])


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        to_matrix(batch["statistics"], len(STATISTIC_NAMES)),
        batch["label"].to_numpy(),
        batch["fold"].to_numpy(),
    )


def _compute_stddevs(examples: DataFrame) -> np.ndarray:
    """Return each statistic's standard deviation, with a lower bound so that a near-constant one can't dominate."""
    stddevs = examples.select(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    return np.array([max(stddev or 0, 0.05) for stddev in stddevs])


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the upper triangle of each fold's Gram matrix of the features, with the label as the last column."""
    num_columns = len(feature_map.phases) + 2

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        statistics, labels, folds = _unpack_batch(batch)
        for fold in range(NUM_FOLDS):
            augmented = np.column_stack(
                [feature_map(statistics[folds == fold]), labels[folds == fold]]
            )
            sums[fold] += np.triu(augmented.T @ augmented)

    return sum_batches(examples, (NUM_FOLDS, num_columns, num_columns), accumulate)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    upper = gram[:-1, :-1]
    return np.linalg.solve(
        upper + np.triu(upper, 1).T + penalty * np.eye(len(upper)), gram[:-1, -1]
    )


def _bin_out_of_fold_scores(
    examples: DataFrame, feature_map: FourierFeatures, cv_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bin the out-of-fold scores and return the mean score, row count and positive count of each non-empty bin."""
    edges = np.linspace(*SCORE_RANGE, CALIBRATION_BINS - 1)

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        statistics, labels, folds = _unpack_batch(batch)
        scores = np.einsum("ij,ij->i", feature_map(statistics), cv_weights[folds])
        bins = np.searchsorted(edges, scores)
        sums += [
            np.bincount(bins, values, CALIBRATION_BINS)
            for values in (scores, None, labels)
        ]

    score_sums, counts, positives = sum_batches(
        examples, (3, CALIBRATION_BINS), accumulate
    )
    return (
        score_sums[counts > 0] / counts[counts > 0],
        counts[counts > 0],
        positives[counts > 0],
    )
