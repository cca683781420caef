"""Connected components of an edge DataFrame, using local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from cohortline.llm.exchange import salted_join, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given integer edge endpoints ``a`` and ``b``. Ignores self-loops.

    A component's id is one of its node ids. Each iteration merges every node into the highest-priority node among
    itself and its neighbours. Priorities are rehashed each time, so even a long chain takes O(log n) iterations.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        priority = (
            xxhash64("choice", lit(len(contractions)))
            if contractions
            else col("choice")
        )
        candidates = adjacency.select(
            "node", explode(array("node", "other")).alias("choice")
        ).groupBy("node")
        parents = checkpoint(
            candidates.agg(
                min_by("choice", priority).alias("parent"), count("*").alias("weight")
            )
        )
        contractions.append(parents.drop("weight"))
        for endpoint, other_endpoint in ("ab", "ba"):
            edges = salted_join(
                edges,
                parents.withColumnRenamed("node", endpoint),
                [endpoint],
                other_endpoint,
                count="weight",
            )
            edges = edges.select(col("parent").alias(endpoint), other_endpoint)
        edges = _normalize_edges(edges)

    labels = (contractions.pop() if contractions else edges).toDF("node", "component")
    for parents in reversed(contractions):
        joined_df = salted_join(
            parents,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            "node",
            "left",
        )
        labels = checkpoint(
            joined_df.select("node", coalesce("component", "parent").alias("component"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
