"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewin.scratch import fresh_folder


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One step over (a, b) links. Every node finds the smallest of itself and its
    neighbours; the large step ties larger neighbours to it, the small step the rest."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = around.join(least, "a")
    if large:
        found = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        found = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return found.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node that has a
    link in ``links(a, b)``. Each step is written to the shared folder, so that a lost
    executor costs one step."""
    spark = links.sparkSession
    folder, state, step = fresh_folder(spark, "components"), None, 0
    links = links.where("a <> b").select("a", "b")
    while True:
        links = _stars(_stars(links, large=True), large=False)
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state, step = now, step + 1
