"""Detect duplicate or synthetic identities by clustering customers that share social security numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.operators.components import connected_components
from lendmart.operators.joins import lookup_join
from lendmart.plans.silver import MISSING_MARKER
from lendmart.runtime import materialize

# Many unrelated customers share these values, so they are excluded from matching.
PLACEHOLDER_SSNS = (MISSING_MARKER, "000-00-0000")


def find_identity_clusters(attributes_df: DataFrame) -> DataFrame:
    """Assign each customer to a cluster of customers transitively linked by shared SSNs, across all months.

    Graph vertices are SSNs, with an edge when one customer has used both. Most customers have a
    single SSN and add no edge, regardless of how many others share it. The cluster ID is the
    smallest customer ID in the cluster.
    """
    valid_ssn = F.when(~F.col("ssn").isin(*PLACEHOLDER_SSNS), F.col("ssn"))
    customer_ssns_df = (
        attributes_df.filter("customer_id IS NOT NULL")
        .select("customer_id", valid_ssn.alias("ssn"))
        .distinct()
    )
    customer_ssns_df = materialize(customer_ssns_df, "ssn-uses")
    customers_df = customer_ssns_df.groupBy("customer_id").agg(
        F.min("ssn").alias("first_ssn")
    )
    customers_df = materialize(customers_df, "customers")

    edges_df = lookup_join(customer_ssns_df, customers_df, ["customer_id"]).selectExpr(
        "first_ssn AS a", "ssn AS b"
    )
    components_df = materialize(connected_components(edges_df), "linked-ssns")
    members_df = lookup_join(
        customers_df, components_df.toDF("first_ssn", "component"), ["first_ssn"]
    )
    members_df = materialize(
        members_df.selectExpr(
            "customer_id", "coalesce(component, first_ssn) AS component"
        ),
        "members",
    )

    clusters_df = (
        members_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("cluster_id"), F.count("*").alias("cluster_size")
        )
        .join(
            components_df.groupBy("component").agg(F.count("*").alias("linked")),
            "component",
            "left",
        )
    )
    return lookup_join(members_df, clusters_df, ["component"]).selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "IF(component IS NULL, 0, coalesce(linked, 1)) AS cluster_ssns",
    )
