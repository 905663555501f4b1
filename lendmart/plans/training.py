"""Point-in-time join of the label and feature stores, to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendmart.operators.joins import as_of_join
from lendmart.plans.gold import (
    DEFAULT_LABEL_DEFINITION,
    LabelDefinition,
    filter_by_mob,
    label_store,
)
from lendmart.plans.validation import validated_ledger
from lendmart.schemas import FEATURES, SNAPSHOT_DATE


def labels_with_features(
    ledger: DataFrame,
    validated_features: DataFrame,
    definition: LabelDefinition = DEFAULT_LABEL_DEFINITION,
) -> DataFrame:
    """Join the silver ledger's validated labels to customer features as of the loan start date.

    A label is dated when its outcome was observed, so joining the stores on `snapshot_date` would
    leak post-default information into the model. Instead the features come from the latest row on
    or before `loan_start_date`, whose date is returned as `feature_date`. Labels with no such row
    are kept with null features. Names and SSNs are excluded.
    """
    labels_df = label_store(validated_ledger(ledger, definition.mob), definition)
    feature_history_df = validated_features.selectExpr(
        "customer_id", f"{SNAPSHOT_DATE} AS feature_date", *FEATURES
    )
    ledger_at_mob_df = filter_by_mob(ledger, definition.mob)
    return as_of_join(
        labels_df,
        feature_history_df,
        "customer_id",
        "loan_start_date",
        "feature_date",
        key_rows=ledger_at_mob_df,
    )
