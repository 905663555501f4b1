"""Classic credit scorecard: logistic regression on weight of evidence (WoE) features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendmart.operators.regression import fit_logistic
from lendmart.runtime import coalesce_for_iteration, create_local_dataframe, materialize
from lendmart.schemas import NUMERIC_FEATURES
from lendmart.stats.binning import Bins, compute_weight_of_evidence

SCHEMA = "term string, coefficient double, train_rows bigint"


def fit_scorecard(
    labelled_df: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit the scorecard and return the intercept and coefficients, or no rows unless both classes are present.

    Each value is encoded as the WoE of its decile bin. The fit minimises the mean log loss plus
    `l2_penalty` times the sum of squared coefficients, without standardising the encoded features.
    """
    spark = labelled_df.sparkSession
    bins = Bins.from_deciles(labelled_df, features)
    woe_rows = (
        compute_weight_of_evidence(labelled_df, bins)
        .filter("woe IS NOT NULL")
        .collect()
    )
    if not woe_rows:
        return create_local_dataframe(spark, [], SCHEMA)

    woe_by_feature = {
        name: {row.bin: row.woe for row in woe_rows if row.feature == name}
        for name in features
    }
    encoded_df = labelled_df.select(
        "label",
        *(bins.encode(name, woe_by_feature[name]).alias(name) for name in features),
    )
    train_row_count = sum(
        row.goods + row.bads for row in woe_rows if row.feature == features[0]
    )
    coefficients = fit_logistic(
        coalesce_for_iteration(materialize(encoded_df, "evidence"), train_row_count),
        features,
        l2_penalty,
    )
    terms = dict(zip(["intercept", *features], coefficients))
    return create_local_dataframe(
        spark,
        [(term, float(value), train_row_count) for term, value in terms.items()],
        SCHEMA,
    )
