"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import scratch_path


def pointed_at_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    ``links`` hold (a, b) with b < a. Looking both ways moves larger neighbours
    only; looking down moves the node and its smaller neighbours.
    """
    around = links.union(links.select("b", "a")) if both_ways else links
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(smallest, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of ``links`` (a, b).

    Alternates two kinds of rewiring until every node points at the root of
    its component, a number of rounds logarithmic in the graph's size. Each
    round is one aggregate and one join per kind, written to the shared folder;
    only a row count and a checksum reach the driver. Links to null or to the
    node itself are ignored; an empty table has no nodes.
    """
    spark = links.sparkSession
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        path = scratch_path(spark, "components")
        current.write.parquet(path)
        current = spark.read.schema("a long, b long").parquet(path)
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        current = pointed_at_smallest(pointed_at_smallest(current, True), False)
