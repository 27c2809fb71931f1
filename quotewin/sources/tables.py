"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads ``<folder>/<name>.parquet``. Column pruning and filters in the caller's
    plan reach the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spreads a batch input over every core before CPU-heavy parsing when the scan
    yields fewer splits than the cluster has task slots, as a small file does. A
    large input already has more splits than slots and is left alone, unshuffled."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API leave the plan to the adaptive planner.
        return df
    return df.repartition(slots) if splits < slots else df
