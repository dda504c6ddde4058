"""Connected rows: who belongs together when links lead through any number of others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.storage import scratch_dir


def _written(df: DataFrame) -> DataFrame:
    """``df`` read back from a new folder beside the session's checkpoints, in a third of a checkpoint's space."""
    path = scratch_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for every node of links ``a``-``b``.

    Distributed union-find: in turns, every node hands its smallest neighbour to its larger and to
    its smaller neighbours, until all links lead straight to the smallest node.
    """
    def with_smallest(edges: DataFrame) -> DataFrame:
        """``edges`` with the smallest ``v`` of each ``u`` as ``m``."""
        return edges.withColumn("m", F.min("v").over(Window.partitionBy("u")))

    def settled(edges: DataFrame) -> bool:
        """Whether every node has one link at most to a smaller node, which has none itself."""
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
            edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        return not nodes.agg(F.count_if(F.expr("up > 1 OR up = 1 AND down = 1"))).first()[0]

    edges = _written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .filter("u <> v").distinct())
    while not settled(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        small = with_smallest(large).select("m", F.explode(F.array("u", "v")).alias("u"))
        edges = _written(small.filter("u <> m").select("u", F.col("m").alias("v")).distinct())
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
