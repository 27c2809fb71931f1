"""Windows put together from one row per symbol and step of time."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotewin.operators import indicators as ind
from quotewin.operators.windows import by_symbol, common_step, windows_of_steps, with_windows
from tests import sessions as S

MINUTE = common_step("1 minute")


def seconds_of(df, *columns):
    return [F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes if c in columns]


@pytest.mark.parametrize("length,slide", [("10 minutes", "1 minute"), ("10 minutes", "5 minutes"), ("10 minutes", None), ("6 minutes", "4 minutes")])
def test_each_window_comes_up_once_with_its_steps(spark, length, slide):
    minutes = [("A", m) for m in (-3, 0, 1, 9, 10, 11, 40)] + [(None, 2), (None, 12)]
    steps = spark.createDataFrame(minutes, "symbol string, step long")
    got = windows_of_steps(by_symbol(steps), MINUTE, length, slide)
    got = got.select(*seconds_of(got, "window_start", "window_end", "symbol"), F.col("held.step").alias("held")).collect()
    timed = steps.withColumn("ts", F.timestamp_seconds(F.col("step") * 60))
    copies = with_windows(timed, length, slide).groupBy("window_start", "window_end", "symbol")
    want = copies.agg(F.sort_array(F.collect_list("step")).alias("held"))
    want = want.select(*seconds_of(want, "window_start", "window_end", "symbol"), "held").collect()
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_relative_strength_does_not_copy_bars_into_their_windows(spark):
    ranked = ind.relative_strength(S.golden(spark))
    plan = spark._jvm.PythonSQLUtils.explainString(ranked._jdf.queryExecution(), "simple")
    assert "Expand" not in plan
