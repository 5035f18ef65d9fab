"""Connected components of a link table that may hold hubs with very many links.

Each round points every node at its smallest neighbour in a random but fixed
order and merges along those pointers, which removes a constant share of the
remaining nodes, so few rounds are needed whatever the shape of the graph. Each
round is one aggregation and joins on the remaining links; its result is
written to the shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there."""
    spark: SparkSession = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder.

    For results that loops feed back into joins: Spark estimates a checkpoint's
    size from the plan behind it, and that estimate multiplies with every join
    until planning takes minutes. A written table has its true size.
    """
    path = f"{shared_dir(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that ``links`` names in ``a`` or ``b``.

    ``component`` is one node of the component, the same for all its nodes.
    Nulls and links of a node to itself are allowed and connect nothing.
    """
    place = lambda c: F.struct(F.xxhash64(c).alias("order"), F.col(c).alias("id"))
    both = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    left = written(both.select(place(a).alias("a"), place(b).alias("b")).where("a != b").distinct())
    found = None
    while not left.isEmpty():
        ends = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        to = written(to.select("node", F.least("node", "least").alias("to")))
        if found is None:
            found = to
        else:
            onward = to.select(F.col("node").alias("to"), F.col("to").alias("next"))
            found = found.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
            found = written(found)
        moved = left.join(to.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
        moved = moved.join(to.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
        left = written(moved.select(F.col("a2").alias("a"), F.col("b2").alias("b")).where("a != b").distinct())
    if found is None:
        return links.select(F.col(a).alias("node"), F.col(a).alias("component")).limit(0)
    return found.select(F.col("node.id").alias("node"), F.col("to.id").alias("component"))
