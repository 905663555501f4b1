"""Model tests: holdout accuracy, agreement with brute-force reference results, and data leakage checks."""

from __future__ import annotations

import json
import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendmart.definitions import definition
from lendmart.models import anomalies, behaviour, early_warning, fairness
from lendmart.plans.views import DerivedViews
from lendmart.runtime import create_local_dataframe, materialize
from lendmart.schemas import (
    CLICK_MEASURES,
    CLICKSTREAM,
)
from tests.support import data_dir, collect_sorted_tuples

CUTOFF = date(2024, 7, 1)


@pytest.fixture(scope="module")
def views(spark):
    return DerivedViews.of_archive(spark, data_dir("sf0.01")).with_stored_features()


@pytest.fixture(scope="module")
def labelled(views):
    return views.training_rows()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    positive_scores = scores[labels == 1].to_numpy()
    negative_scores = scores[labels == 0].to_numpy()
    return float(np.mean(np.sign(positive_scores[:, None] - negative_scores) + 1) / 2)


def make_training_df(spark, rows):
    return create_local_dataframe(spark, rows, "x double, kind string, label int")


def test_approval_rates_by_age(spark):
    rows = [
        (0.1, 0, 29),
        (0.2, 1, 18),
        (0.7, 0, 30),
        (0.7, 0, 44),
        (0.9, 0, 30),
        (0.8, 1, None),
    ]
    scored_df = create_local_dataframe(
        spark, [*rows, *[(0.3, 1, 121)] * 4], "score double, label int, age int"
    )
    assert collect_sorted_tuples(
        fairness.compute_approval_rates_by_age(scored_df, 70).drop("mean_score")
    ) == [
        ("18-29", 2, 1, 2, 1.0, 0.0, 1.0),
        ("30-44", 3, 0, 2, 2 / 3, 1 / 3, 2 / 3),
        ("unknown", 5, 5, 4, 0.8, None, 0.8),
    ]
    assert fairness.compute_approval_rates_by_age(scored_df.limit(0)).isEmpty()


def test_early_warning_scores_meet_auc_threshold_without_future_leakage(views):
    ledger_df = materialize(views.validated_ledger(), "ledger")
    features_df = views.validated_features()
    scored_pdf = early_warning.compute_early_warning_scores(
        ledger_df, features_df, CUTOFF
    ).toPandas()
    labelled_pdf = scored_pdf.dropna()
    assert auc(labelled_pdf.score, labelled_pdf.outcome) > 0.72
    assert (
        len(scored_pdf)
        == ledger_df.where(F.col("snapshot_date") >= CUTOFF)
        .where("overdue_amt <= 0")
        .count()
    )

    through_august = F.col("snapshot_date") <= date(2024, 8, 1)
    truncated_pdf = early_warning.compute_early_warning_scores(
        ledger_df.where(through_august), features_df.where(through_august), CUTOFF
    ).toPandas()
    joined_pdf = truncated_pdf.merge(scored_pdf, on=["loan_id", "snapshot_date"])
    assert len(joined_pdf) == len(truncated_pdf) and np.allclose(
        joined_pdf.score_x, joined_pdf.score_y, atol=1e-6
    )


def test_segmentation_converges_to_nearest_centroid_assignments(views):
    clicks_df = views.silver(CLICKSTREAM)
    segments_pdf = (
        behaviour.segment_customers(clicks_df)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    points = (
        clicks_df.toPandas()
        .groupby("customer_id")[list(CLICK_MEASURES)]
        .mean()
        .dropna()
        .sort_index()
    )
    centroids = points.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(segments_pdf.index) == list(points.index) and list(centroids.index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert np.allclose(
        segments_pdf.distance,
        distances[np.arange(len(segments_pdf)), segments_pdf.segment - 1],
    )
    assert np.allclose(segments_pdf.distance, distances.min(axis=1))
    assert (segments_pdf.distance**2).sum() <= 0.5 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("levels", "segments"),
    [([], 0), ([3], 1), ([1, 1, 2], 2), ([0] * 300 + [1, 2, 3, 1_000], 5)],
)
def test_segmentation_uses_as_many_segments_as_distinct_points_allow(
    spark, levels, segments
):
    schema = "customer_id string, " + ", ".join(
        f"{name} int" for name in CLICK_MEASURES
    )
    rows = [(f"C{index}", *[level] * 20) for index, level in enumerate(levels)] + [
        ("incomplete", None, *[1] * 19)
    ]
    assignments = behaviour.segment_customers(
        create_local_dataframe(spark, rows, schema)
    ).collect()
    assert len(assignments) == len(levels) and {
        row.segment for row in assignments
    } == set(range(1, segments + 1))
    assert all(row.distance == 0 for row in assignments)


def test_principal_components_match_leading_eigenvectors(views):
    clicks_df = views.silver(CLICKSTREAM)
    measures = clicks_df.toPandas()[list(CLICK_MEASURES)].dropna().to_numpy()
    _, singular_values, vectors = np.linalg.svd(
        measures - measures.mean(axis=0), full_matrices=False
    )
    components_pdf = behaviour.compute_principal_components(clicks_df).toPandas()
    for number, component in components_pdf.groupby("component"):
        vector = vectors[number - 1] * np.sign(
            vectors[number - 1][np.abs(vectors[number - 1]).argmax()]
        )
        assert np.allclose(
            component.set_index("feature").loading[list(CLICK_MEASURES)], vector
        )
        assert np.allclose(
            component.variance, singular_values[number - 1] ** 2 / (len(measures) - 1)
        )
        assert np.allclose(
            component.variance_share,
            singular_values[number - 1] ** 2 / (singular_values**2).sum(),
        )
    assert len(components_pdf) == 60 and set(components_pdf.rows_used) == {
        len(measures)
    }
    assert (
        behaviour.compute_principal_components(
            clicks_df.withColumns(dict.fromkeys(CLICK_MEASURES, F.lit(7)))
        ).count()
        == 0
    )


def test_detects_univariate_and_multivariate_anomalies(spark):
    rng = np.random.default_rng(3)
    incomes = rng.lognormal(11, 0.5, size=500)
    inliers = {
        f"C{index}": (20 + index % 40, income, income / 12 * rng.normal(1, 0.03))
        for index, income in enumerate(incomes)
    }
    outliers = {
        "old": (4_107, 6e4, 5e3),
        "endless": (30, math.inf, 5e3),
        "mismatched": (30, 1.2e5, 2.5e3),
    }
    rows = [
        (customer_id, date(2023, 1, 1), *values)
        for customer_id, values in {
            **inliers,
            **outliers,
            "blank": (None, math.nan, None),
        }.items()
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "customer_id string, snapshot_date date, age int, annual_income float, monthly_inhand_salary float",
    )
    df = df.withColumns(
        {
            name: F.lit(None).cast("float")
            for name in anomalies.FINANCIAL_COLUMNS
            if name not in df.columns
        }
    )
    scored_pdf = (
        anomalies.score_financial_anomalies(df, df).toPandas().set_index("customer_id")
    )
    assert (
        set(scored_pdf.index[scored_pdf.is_anomaly]) == set(outliers)
        and scored_pdf.score["blank"] == 0
    )
    assert list(scored_pdf.single_feature[["old", "endless"]]) == [
        "age",
        "annual_income",
    ]
    assert scored_pdf.single_score["mismatched"] < 3
    assert (
        scored_pdf.joint_features["mismatched"]
        == "annual_income and monthly_inhand_salary"
    )
