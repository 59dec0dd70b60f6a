"""Connected components of the document graph, computed by hooking and pointer jumping.

*Edges* are id pairs with ``low`` < ``high``. *Labels* map a ``doc_id`` to its ``component_id``,
the smallest id in its component. The root document, which has that id, has no label row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least

from tripmill.llm.runtime import materialize_and_count
from tripmill.sources.frames import create_literal_df


def empty_labels(spark: SparkSession) -> DataFrame:
    """Return empty labels, meaning that every document is its own component."""
    return create_literal_df(spark, [], "doc_id long, component_id long")


def with_component(
    df: DataFrame,
    labels: DataFrame,
    of: str = "doc_id",
    output_col: str = "component_id",
) -> DataFrame:
    """Set ``output_col`` to the component id of the document whose id is in the column ``of``."""
    joined_df = df.join(labels.toDF(of, "_label"), of, "left")
    return joined_df.withColumn(output_col, coalesce("_label", of)).drop("_label")


def ordered_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return the distinct pairs from two id columns, ordered so that ``low`` < ``high``."""
    pairs_df = df.select(
        least(left_col, right_col).alias("low"),
        greatest(left_col, right_col).alias("high"),
    )
    return pairs_df.filter(col("low") != col("high")).distinct()


def merged(labels: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the labels after merging the components connected by ``edges_df``.

    In each iteration, every component hooks onto its smallest neighbour with a lower id. Any two
    iterations eliminate at least half of the components that still have an edge.
    """
    while True:
        for endpoint in ("low", "high"):
            edges_df = with_component(edges_df, labels, endpoint, endpoint)
        edges_df, edge_count = materialize_and_count(
            ordered_pairs(edges_df, "low", "high")
        )
        if not edge_count:
            return labels
        labels = _compress_paths(labels.union(edges_df.groupBy("high").min("low")))


def _compress_paths(parents_df: DataFrame) -> DataFrame:
    """Point each document directly at its root. Each iteration divides the depth by four."""
    while True:
        ancestors_df = parents_df
        for _ in range(3):
            ancestors_df = ancestors_df.withColumn("below", col("component_id"))
            ancestors_df = with_component(ancestors_df, parents_df, of="below")
        ancestors_df, _ = materialize_and_count(ancestors_df)
        parents_df = ancestors_df.select("doc_id", "component_id")
        if ancestors_df.filter(col("below") != col("component_id")).isEmpty():
            return parents_df
