"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.session import new_run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node with a link.

    ``links`` has two columns of identifiers.  Every round hangs the larger
    neighbours of a node on its smallest neighbour, then does the same with the
    smaller ones, until each component is a star around its smallest node; the
    number of rounds grows with the logarithm of the longest path.  Links stay in
    the shared work folder, and the driver sees two numbers per round.
    """
    spark = links.sparkSession
    folder = new_run_folder(spark, "components")
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    state = None
    for step in range(100):
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
        # Larger neighbours go to the smallest node of the neighbourhood.
        both = links.select("high", "low").union(links.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # The node and its smaller neighbours go to the smallest of them.
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        links = (
            hung.join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .where("high != low")
            .union(least.select("high", F.col("least").alias("low")))
            .distinct()
        )
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
