"""Tables that several operators share: raw inputs, staged results, connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from optrisk.session import shared_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that all executors share."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage, survives lost executors, and tells Spark the
    table's true size, so that it broadcasts only what is small.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root``: for each node that a link to another node names, the smallest node it reaches.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour.
    The number of links never grows and the number of rounds is logarithmic.
    Links with a null end are ignored.
    """
    child, parent = F.col("child"), F.col("parent")
    stars = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")
    )
    seen = None
    while True:
        both = stars.union(stars.select(parent, child))
        lowest = both.groupBy("child").agg(F.least("child", F.min("parent")).alias("low"))
        large = (
            both.join(lowest, "child")
            .where(parent > child)
            .select(parent.alias("child"), F.col("low").alias("parent"))
            .distinct()
        )
        lowest = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "child").select(
            F.explode(
                F.array(
                    F.struct(child, F.col("low").alias("parent")),
                    F.struct(parent.alias("child"), F.col("low").alias("parent")),
                )
            ).alias("link")
        )
        now = Observation()
        stars = written(
            small.select("link.*")
            .where(child != parent)
            .distinct()
            .observe(now, F.count(F.lit(1)).alias("n"), F.sum(F.hash("child", "parent").cast("long")).alias("h")),
            "components",
        )
        if now.get == seen:
            return stars.select(child.alias("node"), parent.alias("root"))
        seen = now.get
