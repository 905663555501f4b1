"""Tests for the quality, toxicity and language classifiers: held-out accuracy, numerical correctness and edge cases."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendmart.llm import jobs, language, quality, toxicity
from lendmart.llm.lbfgs import minimise
from lendmart.runtime import create_local_dataframe
from tests.llm.corpus import documents, make_edge_case_documents, generate_prose
from tests.support import data_dir, collect_sorted_tuples

# Synthetic test data: placeholder insults and the syllables of two invented languages.
INSULTS = ("grubwit", "snorkfang", "blightface")
LANGUAGE_SYLLABLES = {
    "north": ("sk", "ørn", "hv", "eid", "ju", "kk"),
    "south": ("lla", "ño", "ci", "ra", "que", "u"),
}


def make_labels_df(spark, values, label_col):
    return create_local_dataframe(
        spark, list(enumerate(values)), f"doc_id bigint, {label_col} int"
    )


def collect_held_out_with_labels(spark, scored_df, table_name):
    return (
        scored_df.where("held_out")
        .join(jobs.table(spark, data_dir("sf0.01"), table_name), "doc_id")
        .toPandas()
    )


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_jobs_predict_held_out_labels(spark, job, label):
    scored_df = job(spark, data_dir("sf0.01"))
    assert collect_sorted_tuples(
        scored_df.select(F.count_if(F.col("score").between(0, 1)))
    ) == [(1_000,)]
    holdout_pdf = collect_held_out_with_labels(spark, scored_df, "labels")
    recalls = (
        (holdout_pdf.predicted == holdout_pdf[label]).groupby(holdout_pdf[label]).mean()
    )
    assert (
        recalls.mean() > 0.8
        and (holdout_pdf.predicted == holdout_pdf[label]).mean() > 0.93
    )


def test_job_predicts_held_out_languages(spark):
    holdout_pdf = collect_held_out_with_labels(
        spark, jobs.language_predictions(spark, data_dir("sf0.01")), "documents"
    )
    assert (holdout_pdf.lang_pred == holdout_pdf.lang).mean() > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    tables = {
        name: jobs.table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    }
    holdouts = {"quality": jobs.QUALITY_HOLDOUT, "toxic": jobs.TOXICITY_HOLDOUT}
    flipped_labels = {
        name: F.abs(jobs.held_out(*fold).cast("int") - F.col(name))
        for name, fold in holdouts.items()
    }
    tables["labels"].withColumns(flipped_labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corrupted_lang = F.when(jobs.held_out(*jobs.LANGUAGE_HOLDOUT), "leak").otherwise(
        F.col("lang")
    )
    tables["documents"].withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for job in (jobs.quality_scores, jobs.toxicity_scores, jobs.language_predictions):
        results = job(spark, data_dir("sf0.001")), job(spark, str(tmp_path))
        before, after = (
            dict(collect_sorted_tuples(scored_df, "doc_id", "score"))
            for scored_df in results
        )
        assert after == pytest.approx(before, abs=1e-6)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    feature_map = quality.FourierFeatures(
        rng.normal(size=(3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.normal(size=(6, 3))
    features = feature_map(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_aggregated_normal_equations_match_ridge_solution(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_prose(rng)
            if n % 3
            else generate_prose(rng).upper().replace(" ", " ### ")
        )
        for n in range(120)
    ]
    labels = [int(n % 3 > 0) for n in range(120)]
    corpus = documents(spark, list(enumerate(texts))).repartition(4)
    model = quality.fit(
        quality.compute_document_statistics(corpus),
        make_labels_df(spark, labels[:90], "quality"),
        penalty=0.5,
    )
    design = model.features(
        np.array([quality.compute_text_statistics(text) for text in texts[:90]])
    )
    assert model.weights == pytest.approx(
        np.linalg.solve(design.T @ design + 0.5 * np.eye(257), design.T @ labels[:90])
    )
    assert collect_sorted_tuples(
        quality.filter_by_quality(corpus, model), "doc_id"
    ) == [(n,) for n in range(120) if labels[n]]


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = quality.fit_isotonic_regression(
        np.arange(5.0), np.array([2, 2, 6, 1, 1]), np.array([0, 2, 2, 1, 1])
    )
    assert (list(scores), list(probabilities)) == ([0, 1.75, 3.5], [0, 0.5, 1])


def test_detects_insult_anywhere_in_long_text(spark):
    rng = random.Random(2)
    labels = [int(n % 5 == 0) for n in range(300)]
    texts = [
        f"{generate_prose(rng)} {rng.choice(INSULTS) if label else ''} {generate_prose(rng)}"
        for label in labels
    ]
    model = toxicity.fit(
        documents(spark, list(enumerate(texts))),
        make_labels_df(spark, labels, "toxic"),
        max_labels=250,
    )
    filler = "ka " * (toxicity.CHUNK_CHARACTERS // 3)
    test_texts = [generate_prose(rng), "", filler]
    test_texts += [
        f"{generate_prose(rng)} GRUBWIT!",
        f"{filler[:-3]} snorkfang",
        f"{filler * 3}blightface",
    ]
    assert (
        list(model.chances(test_texts) >= toxicity.TOXICITY_THRESHOLD)
        == [False] * 3 + [True] * 3
    )
    assert model.ratios.max() > 3


def test_significant_ngrams_match_reference_log_count_ratios(spark):
    rng = random.Random(5)
    labels = np.arange(200) % 4 == 0
    # Half of the toxic texts share a long synthetic passage, so thousands of n-grams are significant.
    shared_passage = "".join(rng.choices("qwxyjh ", k=900))
    texts = [
        f"{generate_prose(rng, 2)} {(shared_passage, 'Grubwit!')[n % 8 > 0] if label else ''}"
        for n, label in enumerate(labels)
    ]
    model = toxicity.fit(
        documents(spark, list(enumerate(texts))),
        make_labels_df(spark, map(int, labels), "toxic"),
    )

    def hash_ngram(ngram: str) -> int:
        value = 0
        for character in ngram:
            value = (
                (value ^ value >> 15 ^ ord(character))
                * int(toxicity.HASH_MULTIPLIER)
                % 2**32
            )
        return value >> 32 - toxicity.HASH_BITS

    def extract_ngram_hashes(text: str) -> set[int]:
        normalized = "".join(
            character if character.isalnum() else " "
            for character in f" {text.lower()} "
        )
        return {
            hash_ngram(normalized[n : n + size])
            for size in range(3, 8)
            for n in range(len(normalized) - size + 1)
        }

    ngram_sets = [extract_ngram_hashes(text) for text in texts]
    counts = Counter(
        (ngram, label)
        for doc_ngrams, label in zip(ngram_sets, labels)
        for ngram in doc_ngrams
    )
    ratios = {}
    for ngram in sorted(set().union(*ngram_sets)):
        observed = np.array(
            [
                [counts[ngram, n], size - counts[ngram, n]]
                for n, size in ((False, 150), (True, 50))
            ]
        )
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / 200
        if (
            2
            * observed[observed > 0]
            @ np.log(observed[observed > 0] / expected[observed > 0])
            >= toxicity.MIN_EVIDENCE
        ):
            ratios[ngram] = np.log(
                (observed[1, 0] + 1) / 52 / ((observed[0, 0] + 1) / 152)
            )
    assert len(ratios) > 3_000 and dict(
        zip(model.vocabulary.hashes, model.ratios)
    ) == pytest.approx(ratios)

    design = np.array(
        [
            [ratio * (ngram in doc_ngrams) for ngram, ratio in ratios.items()]
            for doc_ngrams in ngram_sets
        ]
    )
    assert model.chances(texts) == pytest.approx(
        1 / (1 + np.exp(-model.intercept - design @ model.weights))
    )
    assert list(model.chances(texts) >= toxicity.TOXICITY_THRESHOLD) == list(labels)


def test_lbfgs_converges_to_least_squares_solution():
    rng = np.random.default_rng(6)
    design = rng.normal(size=(40, 8)) * np.geomspace(1, 30, 8)
    target = rng.normal(size=40)

    def compute_loss_and_gradient(weights):
        residuals = design @ weights - target
        return residuals @ residuals / 2, residuals @ design

    solution = minimise(
        compute_loss_and_gradient, np.zeros(8), np.ones(8), passes=80, tolerance=1e-14
    )
    assert solution == pytest.approx(np.linalg.lstsq(design, target)[0], abs=1e-5)


def test_network_probabilities_match_naive_windowed_convolution():
    network = language.train(
        [b"abcabc cab", "xyzzy é".encode()],
        ["a", "x"],
        filters_per_width=2,
        steps=9,
        seed=0,
    )
    text = "abc " * 30 + "xyzzy é " * 11
    window_size = language.WINDOW_BYTES
    byte_ids = [*text.encode(), *[language.PADDING_ID] * 2 * window_size]
    weighted_probs = np.zeros(2)
    for start in range(0, len(text.encode()), window_size):
        pooled = []
        for filter_index, width in enumerate(np.repeat(language.FILTER_WIDTHS, 2)):
            kernel = network.kernel[:, filter_index].reshape(
                language.MAX_FILTER_WIDTH, -1
            )[:width]
            responses = [
                (network.embedding[byte_ids[n : n + width]] * kernel).sum()
                for n in range(start, start + window_size)
            ]
            pooled.append(max(0, max(responses) + network.kernel_bias[filter_index]))
        exp_logits = np.exp(np.array(pooled) @ network.dense + network.dense_bias)
        weighted_probs += (
            exp_logits / exp_logits.sum() * min(window_size, len(text.encode()) - start)
        )
    (prediction,), (score,) = network.identify([text])
    assert prediction == network.languages[
        weighted_probs.argmax()
    ] and score == pytest.approx(weighted_probs.max() / weighted_probs.sum(), abs=1e-5)


def test_training_windows_are_sampled_across_long_text(spark):
    rng = random.Random(7)
    passages = {
        lang: [generate_prose(rng, 40, (syllable,)) for syllable in syllables]
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }
    corpus = create_local_dataframe(
        spark,
        [(" ".join(texts), lang) for lang, texts in passages.items()],
        "text string, lang string",
    )
    predictions, scores = language.fit(corpus, steps=150).identify(
        [*passages["north"], *passages["south"]]
    )
    assert predictions == ["north"] * 6 + ["south"] * 6 and min(scores) > 0.9


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = language.train(
        [b"abcabc", b"xyzzy"], ["a", "x"], filters_per_width=2, steps=3, seed=0
    )
    param_names = ("embedding", "kernel", "kernel_bias", "dense", "dense_bias")
    network = replace(
        network, **{name: getattr(network, name).astype(float) for name in param_names}
    )
    windows = rng.integers(
        256, size=(4, language.WINDOW_BYTES + language.MAX_FILTER_WIDTH - 1)
    )
    targets = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        probabilities = network._chances(
            network._activated(network._responses(windows).max(axis=0))
        )
        return -np.log(probabilities[np.arange(4), targets]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, targets)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        param[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )


def test_language_prediction_uses_whole_text(spark):
    rng = random.Random(4)
    rows = [
        (generate_prose(rng, 3, LANGUAGE_SYLLABLES[lang]), lang)
        for lang in ["north"] * 300 + ["south"] * 20
    ]
    corpus = create_local_dataframe(
        spark,
        [*rows, (None, "north"), ("123", "digits"), ("ka", None)],
        "text string, lang string",
    )
    network = language.fit(corpus, max_documents=90, steps=150)
    mostly_south = generate_prose(
        rng, 10, LANGUAGE_SYLLABLES["north"]
    ) + generate_prose(rng, 40, LANGUAGE_SYLLABLES["south"])
    predictions, scores = network.identify(
        [generate_prose(rng, 1, LANGUAGE_SYLLABLES["north"]), mostly_south, "12 !", ""]
    )
    assert predictions == ["north", "south", "und", "und"] and network.languages == (
        "north",
        "south",
    )
    assert scores[0] > 0.9 and 0.6 < scores[1] < 0.9 and list(scores[2:]) == [0, 0]


@pytest.mark.parametrize(
    "known", [[], [None, 7], [1, 1, 1], [0, 0], [0, 1, None, 1, 0, 1]]
)
def test_quality_and_toxicity_handle_edge_case_rows_and_labels(spark, known):
    corpus = make_edge_case_documents(spark).withColumnRenamed("key", "Score")
    labels_df = make_labels_df(spark, known, "quality").withColumn(
        "toxic", F.col("quality")
    )
    labels_df = labels_df.union(labels_df)
    statistics_df = quality.compute_document_statistics(corpus)
    quality_model = quality.fit(statistics_df, labels_df)
    toxicity_model = toxicity.fit(corpus, labels_df)
    classes = set(known) & {0, 1}
    for scored_df, default_score in (
        (quality.score_statistics(statistics_df, quality_model), 1),
        (toxicity.score(corpus, toxicity_model), 0),
    ):
        scores = [score for (score,) in collect_sorted_tuples(scored_df, "score")]
        assert len(scores) == 13 and 0 <= scores[0] <= scores[-1] <= 1
        if len(classes) < 2:
            assert scores == pytest.approx(
                [max(classes, default=default_score)] * 13, abs=0.05
            )
    assert quality.filter_by_quality(corpus, quality_model).dtypes == corpus.dtypes
    assert (
        quality.filter_by_quality(corpus.limit(0), quality_model).isEmpty()
        and toxicity.score(corpus.limit(0), toxicity_model).isEmpty()
    )


@pytest.mark.parametrize("only_language", [None, "one"])
def test_language_identification_handles_edge_case_rows_and_labels(
    spark, only_language
):
    corpus = make_edge_case_documents(spark).withColumn(
        "lang", F.lit(only_language).cast("string")
    )
    network = language.fit(corpus)
    counts_df = language.identify(corpus, network).groupBy("lang_pred", "score").count()
    assert collect_sorted_tuples(counts_df) == (
        [("one", 1.0, 8), ("und", 0.0, 5)] if only_language else [("und", 0.0, 13)]
    )
    assert language.identify(corpus.limit(0), language.fit(corpus.limit(0))).isEmpty()
