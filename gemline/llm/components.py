"""Connected components of links that never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gemline.llm.stored import stored


def _roots(parents: DataFrame) -> DataFrame:
    """Follows (node, parent) upwards until every parent is a root; parents have smaller ids."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        higher = parents.join(above, "parent", "left")
        parents = stored(
            higher.select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")),
            "parents",
        )
        if parents.filter("moved").isEmpty():
            return parents.select("node", "parent")
        parents = parents.drop("moved")


def _moved(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Links between the roots of their ends; those within a component go."""
    for end in ("a", "b"):
        up = parents.select(F.col("node").alias(end), F.col("parent").alias("root"))
        links = links.join(up, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    return links.filter("a != b").distinct()


def joined_components(labels: DataFrame | None, links: DataFrame) -> DataFrame:
    """Adds links (a, b) to components (node, component) and returns the new components.

    A component is named by its least node. Nodes without any link have no
    row. Every pass hangs each component under its least neighbour, unless it
    is the least itself, and moves the links to the new roots.
    """
    spark = links.sparkSession
    if labels is None:
        labels = spark.createDataFrame([], "node long, component long")
    links = _moved(links, labels.withColumnRenamed("component", "parent"))
    while True:
        links = stored(links, "component-links")
        if links.isEmpty():
            return labels
        ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        parents = _roots(ends.groupBy("node").agg(F.min("parent").alias("parent")))
        before = labels.withColumnRenamed("component", "parent")
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        moved = before.join(up, "parent", "left").select("node", F.coalesce("root", "parent").alias("component"))
        known = before.select("node")
        added = parents.join(known, "node", "left_anti").withColumnRenamed("parent", "component")
        labels = stored(moved.unionByName(added), "components")
        links = _moved(links, parents)
