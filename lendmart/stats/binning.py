"""Decile binning of numeric features, and the metrics based on it: drift (PSI) and weight of evidence (WoE)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendmart.functions.sqltext import finite_or_null, literal, quoted
from lendmart.months import Months
from lendmart.operators.conform import is_one_of
from lendmart.operators.quantiles import exact_quantiles
from lendmart.operators.reshape import feature_values
from lendmart.runtime import create_local_dataframe
from lendmart.schemas import NUMERIC_FEATURES, SNAPSHOT_DATE

NUM_BINS = 10
MISSING_BIN = -1

# Additive smoothing applied to every count, to avoid log(0) for empty bins.
SMOOTHING = "0.5D"


@dataclass(frozen=True)
class Bins:
    """Bin edges per feature. A value's bin index is the number of edges below it, or -1 if it is missing."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def from_deciles(cls, df: DataFrame, features: Sequence[str]) -> Bins:
        """Build bins from the distinct exact deciles of each feature. Scans the input twice."""
        deciles = exact_quantiles(
            feature_values(df, features), ["feature"], NUM_BINS, range(1, NUM_BINS)
        ).collect()
        return cls(
            {
                name: sorted({row.value for row in deciles if row.feature == name})
                for name in features
            }
        )

    def assign(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Assign bins, returning one row per input row and feature with `keep_columns`, `feature` and `bin`."""
        edge_columns = [f"edge_{index}" for index in range(NUM_BINS - 1)]
        padded_edges = [
            (name, *edges, *[float("inf")] * (len(edge_columns) - len(edges)))
            for name, edges in self.edges.items()
        ]
        schema = ", ".join(
            ["feature string", *(f"{column} double" for column in edge_columns)]
        )
        bin_index_sql = " + ".join(f"int({column} < value)" for column in edge_columns)
        return (
            feature_values(df, tuple(self.edges), keep_columns)
            .join(
                F.broadcast(
                    create_local_dataframe(df.sparkSession, padded_edges, schema)
                ),
                "feature",
            )
            .selectExpr(
                *keep_columns,
                "feature",
                f"coalesce({bin_index_sql}, {MISSING_BIN}) AS bin",
            )
        )

    def edges_of(self, feature_column: str) -> Column:
        """Look up the array of bin edges for the feature named in `feature_column`."""
        map_entries = (
            f"{literal(name)}, CAST(array({', '.join(map(literal, edges))}) AS ARRAY<DOUBLE>)"
            for name, edges in self.edges.items()
        )
        return F.expr(f"map({', '.join(map_entries)})[{feature_column}]")

    def encode(self, feature: str, bin_values: Mapping[int, float]) -> Column:
        """Map each value of the feature to its bin's entry in `bin_values`, defaulting to 0."""
        edges = self.edges[feature]
        column = quoted(feature)
        encodings = [
            literal(float(bin_values.get(index, 0)))
            for index in range(MISSING_BIN, len(edges) + 1)
        ]
        branches = (
            f"WHEN {column} <= {literal(edge)} THEN {encoding}"
            for edge, encoding in zip(edges, encodings[1:])
        )
        missing_branch = f"WHEN {finite_or_null(column)} IS NULL THEN {encodings[0]}"
        return F.expr(
            f"CASE {missing_branch} {' '.join(branches)} ELSE {encodings[-1]} END"
        )


def compute_feature_drift(
    features_df: DataFrame,
    baseline_months: Months,
    monitored_months: Months,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature per monitored month against the baseline.

    Uses the baseline's decile bins plus one bin for missing values. Scans the input three times.
    """
    in_baseline = is_one_of(SNAPSHOT_DATE, baseline_months)
    bins = Bins.from_deciles(features_df.filter(in_baseline), features)
    bin_counts_sql = ", ".join(
        f"coalesce(sum(size) FILTER (WHERE bin = {index}), 0)"
        for index in range(MISSING_BIN, NUM_BINS)
    )

    def build_histograms(df: DataFrame, alias: str, *group_keys: str) -> DataFrame:
        return df.groupBy("feature", *group_keys).agg(
            F.expr(f"array({bin_counts_sql}) AS {alias}")
        )

    def build_share_sql(histogram: str) -> str:
        total_sql = f"aggregate({histogram}, 0L, (total, size) -> total + size)"
        return f"(coalesce({histogram}[bin], 0) + {SMOOTHING}) / (coalesce({total_sql}, 0) + {SMOOTHING} * bins)"

    counts_df = (
        bins.assign(
            features_df.filter(
                in_baseline | is_one_of(SNAPSHOT_DATE, monitored_months)
            ),
            [SNAPSHOT_DATE],
        )
        .groupBy("feature", SNAPSHOT_DATE, "bin")
        .agg(F.expr("count(*) AS size"))
    )
    current_share = build_share_sql("now")
    baseline_share = build_share_sql("before")
    psi_term = f"({current_share} - {baseline_share}) * ln({current_share} / ({baseline_share}))"
    return (
        build_histograms(
            counts_df.filter(is_one_of(SNAPSHOT_DATE, monitored_months)),
            "now",
            SNAPSHOT_DATE,
        )
        .join(
            build_histograms(counts_df.filter(in_baseline), "before"), "feature", "left"
        )
        .withColumn("bins", F.size(bins.edges_of("feature")) + 2)
        .selectExpr(
            "feature",
            SNAPSHOT_DATE,
            "bins",
            f"aggregate(sequence(0, bins - 1), 0D, (psi, bin) -> psi + {psi_term}) AS psi",
        )
    )


def compute_weight_of_evidence(labelled_df: DataFrame, bins: Bins) -> DataFrame:
    """Compute good and bad loan counts and WoE for each non-empty bin, plus each feature's information value.

    A positive `woe` indicates lower-than-average risk. `woe` and `information_value` are null
    unless both labels are present.
    """
    feature_window = Window.partitionBy("feature")
    share_columns = {
        f"{name}_share": F.try_divide(
            F.expr(f"{name} + {SMOOTHING}"), F.sum(name).over(feature_window)
        )
        for name in ("goods", "bads")
    }
    return (
        bins.assign(labelled_df, ["label"])
        .groupBy("feature", "bin")
        .agg(
            F.expr("count_if(label = 0) AS goods"),
            F.expr("count_if(label = 1) AS bads"),
        )
        .withColumns(
            {"upper_edge": F.get(bins.edges_of("feature"), "bin"), **share_columns}
        )
        .withColumn("woe", F.expr("ln(goods_share / bads_share)"))
        .withColumn(
            "information_value",
            F.sum(F.expr("(goods_share - bads_share) * woe")).over(feature_window),
        )
        .select(
            "feature", "bin", "upper_edge", "goods", "bads", "woe", "information_value"
        )
    )
