"""Physical plans: every job stays in the JVM (no Python UDF) and never gathers all
rows into one task (every window is partitioned, nothing is sorted globally)."""

from __future__ import annotations

import re

import pytest

from quotewin.plans import  rankings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sma_reads_only_the_needed_columns(spark, data_dir):
    plan = plan_text(rankings.sma_ranking(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["close", "symbol", "ts"]
