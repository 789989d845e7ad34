"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.operators.skew import lookup_join
from riskpanel.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest id in its connected component.

    ``edges`` has id columns ``a`` and ``b``. It is scanned repeatedly, so it should be cheap to read.

    Each iteration merges every node into its first neighbour, itself included, in a random ordering.
    The graph shrinks by a constant factor, so even a long chain takes O(log n) iterations.
    """
    endpoints = F.explode(F.array("a", "b")).alias("node")
    components, iteration = None, 0
    while not edges.isEmpty():
        # Use each ordering for two iterations, which a star graph needs in order to collapse.
        seed = F.lit(iteration // 2)
        ranked = (
            F.struct(F.xxhash64(endpoint, seed), F.col(endpoint).alias("id"))
            for endpoint in "ab"
        )
        candidates = edges.select(endpoints, F.least(*ranked).alias("first"))
        parents = materialize(
            candidates.groupBy("node").agg(F.min("first")["id"].alias("group"))
        )
        components = (
            parents if components is None else _merged(components, "group", parents)
        )
        contracted = _merged(_merged(edges, "a", parents), "b", parents).filter(
            "a <> b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        iteration += 1
    if components is None:
        return edges.selectExpr("a AS node", "b AS root")
    components = materialize(components)
    roots = components.groupBy("group").agg(F.min("node").alias("root"))
    return lookup_join(components, roots, ["group"], "inner").select("node", "root")


def _merged(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = lookup_join(df, parents.toDF(column, "parent"), [column], "left")
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")
