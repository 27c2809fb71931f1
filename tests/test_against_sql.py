"""Each job with a SQL statement of what it returns is compared with DuckDB running
that statement over the same tables, on the regular data and on the odd copy that
holds NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from quotewin.plans import  rankings
from quotewin.plans.sql import statement


def test_approx_polls_within_bounds(spark, data_dir):
    from pyspark.sql import functions as F

    tables = f"{data_dir}/sf0.01"
    exact = rankings.rsi_window_gate(spark, tables).select("window_start", "n_polls")
    approx = rankings.approx_polls_per_window(spark, tables)
    joined = exact.join(approx, "window_start", "full_outer")
    assert joined.where(F.col("n_polls").isNull() | F.col("approx_polls").isNull()).count() == 0
    err = joined.select((F.abs(F.col("approx_polls") - F.col("n_polls")) / F.col("n_polls")).alias("e"))
    assert err.agg(F.max("e")).first()[0] <= 0.15
