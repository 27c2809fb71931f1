"""Ranking symbols inside each window and taking the top rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def window_order(metric: str):
    """Metric descending with NULL last, then symbol ascending in code-point order with
    NULL first: the tie-break every ranking uses."""
    return Window.partitionBy("window_start").orderBy(
        F.col(metric).desc_nulls_last(), F.col("symbol").asc_nulls_first()
    )


def rank_symbols(df: DataFrame, metric: str, out: str = "rank") -> DataFrame:
    """Numbers each window's rows from 1 in ranking order. ``row_number``, not ``rank``:
    ties get distinct numbers, decided by the symbol."""
    return df.withColumn(out, F.row_number().over(window_order(metric)))


def top_symbols(ranked: DataFrame, k: int = 1, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ranked window. Spark plans the filter on a
    row number as a window group limit, which also trims rows before the shuffle."""
    return ranked.where(F.col(rank_col) <= k)
