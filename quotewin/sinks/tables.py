"""Partitioned Parquet tables: re-runnable backfills and keyed upserts.

Both rely on dynamic partition overwrite, so a write replaces only the partitions it
holds rows for. An upsert reads the partitions it touches, merges them with the new
rows, checkpoints the merge to the shared checkpoint folder (cutting the lineage to
the files about to be replaced) and overwrites those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from quotewin.functions import utc_text
from quotewin.operators.bars import REVISION_ORDER, latest_revision
from quotewin.scratch import shared_root


def utc_day(col: str):
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(utc_text(col, "yyyy-MM-dd"))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it
    holds rows for. Rows are clustered by partition first, so each partition holds few
    files; a large partition is split over several tasks."""
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # No folder, or one that no row was ever written to.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def merge_latest(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: Sequence[str] = ("symbol", "ts"),
    order: Sequence[str] = REVISION_ORDER,
    partition_col: str = "ts_day",
    partition_of: str = "ts",
) -> None:
    """Upserts ``rows`` into the table at ``path``: per key the stored row becomes the
    one greatest in ``order`` among the stored and the new rows. Merging rows that are
    not newer, or the same rows again, leaves the table unchanged.

    Only the partitions (UTC days of ``partition_of``) that the new rows touch are read
    and rewritten: the list of those days, short by nature, prunes the other partitions.
    """
    cols = list(rows.columns)
    new = rows.withColumn(partition_col, utc_day(partition_of))
    stored = read_or_none(spark, path)
    if stored is None:
        merged = latest_revision(new, key=[partition_col, *key], order=order, columns=[*cols, partition_col])
        overwrite_partitions(merged, path, [partition_col])
        return
    shared_root(spark)
    days = [r[0] for r in new.select(partition_col).distinct().collect()]
    in_days = F.col(partition_col).isin([d for d in days if d is not None])
    if None in days:
        in_days = in_days | F.col(partition_col).isNull()
    touched = stored.where(in_days).select(*cols, partition_col)
    both = touched.unionByName(new)
    merged = latest_revision(both, key=[partition_col, *key], order=order, columns=[*cols, partition_col])
    merged = merged.checkpoint(eager=True)
    overwrite_partitions(merged, path, [partition_col])


def read_merged(spark: SparkSession, path: str, partition_col: str = "ts_day") -> DataFrame:
    """The stored upsert table without its partition column."""
    return spark.read.parquet(path).drop(partition_col)
