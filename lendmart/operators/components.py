"""Connected components by iterative graph contraction.

Each iteration relabels every node with the first node, in hash order, among itself and its neighbours,
and drops the resulting self-loops. The graph shrinks by a constant fraction per iteration, so even long
chains take a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.runtime import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component`, given edges `a`, `b` between distinct non-null nodes.

    A component is identified by one of its nodes. Every iteration is materialized, which lets Spark
    broadcast small tables and split the skewed join partitions of high-degree nodes.
    """
    edges, edge_count = materialize_with_count(_deduplicate_edges(edges), "edges")
    components_df = edges.selectExpr("a AS node", "a AS component").limit(0)
    label_dfs = []
    while edge_count:
        # Each seed is used twice: a hub first takes the lowest-hash label nearby, then absorbs its neighbours.
        labels_df = materialize(
            _first_neighbours(edges, seed=len(label_dfs) // 2), "names"
        )
        label_dfs.append(labels_df)
        relabelled_df = edges.join(labels_df.toDF("a", "name_a"), "a").join(
            labels_df.toDF("b", "name_b"), "b"
        )
        edges, edge_count = materialize_with_count(
            _deduplicate_edges(relabelled_df.selectExpr("name_a AS a", "name_b AS b")),
            "edges",
        )

    # Propagate labels from the smallest graph back to the original, so only the last join is full size.
    for labels_df in reversed(label_dfs):
        components_df = labels_df.join(
            components_df.toDF("name", "component"), "name", "left"
        ).selectExpr("node", "coalesce(component, name) AS component")
    return components_df


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _first_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_expr = f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"{min_hash_node_expr} AS candidate"
        )
        .groupBy("node")
        .agg(
            F.expr(
                f"min_by(candidate, struct(xxhash64({seed}, candidate), candidate)) AS name"
            )
        )
    )
