"""Scalar functions: lenient number parsing, wall time, RSI arithmetic, text rows."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quotewin.functions import checked_sum, rsi_score, rsi_signal, row_text, to_price, to_volume, utc_text, wall_time


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("12.7", 12), ("-12.7", -12), (" 12 ", 12), (".5", 0), ("1e3", None), ("", None), ("-12", -12),
     ("4e3", None), ("n/a", None), (None, None), ("99999999999999999999", None), ("12\r", 12), ("+7", 7)],
)
def test_to_volume(spark, text, expected):
    assert one(spark, to_volume("v"), text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("101.2300", 101.23), (" 1.5 ", 1.5), ("1.5", 1.5), ("n/a", None), ("", None), (None, None),
     ("NaN", None), ("Infinity", None), ("-3", -3.0), ("2e2", None), ("12.", 12.0)],
)
def test_to_price(spark, text, expected):
    assert one(spark, to_price("v"), text) == expected


def test_wall_time_reads_exchange_time(spark):
    got = one(spark, F.unix_micros(wall_time("v")), "2024-04-02 09:31:00")
    want = datetime(2024, 4, 2, 13, 31, tzinfo=timezone.utc).timestamp() * 1e6
    assert got == want
    winter = one(spark, F.unix_micros(wall_time("v")), "2024-01-02 09:30:00")
    assert winter == datetime(2024, 1, 2, 14, 30, tzinfo=timezone.utc).timestamp() * 1e6


@pytest.mark.parametrize("text", ["2024-04-02T09:31:00", "2024-04-02 09:31", " 2024-04-02 09:31:00", "2024-02-30 09:31:00", "x", None])
def test_wall_time_rejects_other_forms(spark, text):
    assert one(spark, wall_time("v"), text) is None


def test_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(datetime(2024, 1, 2, 9, 40, tzinfo=timezone.utc),)], "t timestamp")
        assert df.select(utc_text("t", "yyyy-MM-dd_HH-mm-ss")).first()[0] == "2024-01-02_09-40-00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "gain,loss,expected",
    [(0.0, 0.0, 0.0), (0.0, 3.0, 0.0), (2.0, 0.0, 100.0), (1.0, 0.25, 80.0), (7 / 3, 1.0, 70.0)],
)
def test_rsi_score_branches(spark, gain, loss, expected):
    df = spark.createDataFrame([(gain, loss)], "g double, l double")
    assert df.select(rsi_score("g", "l")).first()[0] == pytest.approx(expected)


@pytest.mark.parametrize("rsi,label", [(70.0, "neutral"), (30.0, "neutral"), (70.1, "overbought"), (0.0, "oversold"), (29.9, "oversold")])
def test_rsi_signal(spark, rsi, label):
    assert one(spark, rsi_signal("v"), rsi, "v double") == label


def test_row_text(spark):
    df = spark.createDataFrame([("MSFT", 107.5, None, 100.0)], "s string, a double, b double, c double")
    assert df.select(row_text("s", "a", "b", "c")).first()[0] == "[MSFT,107.5,null,100.0]"


def test_checked_sum_fails_on_overflow(spark):
    df = spark.createDataFrame([(9223372036854775807,), (1,)], "v bigint")
    with pytest.raises(Exception, match="overflow"):
        df.agg(checked_sum("v")).collect()
    nulls = spark.createDataFrame([(None,), (None,)], "v bigint")
    assert nulls.agg(checked_sum("v")).first()[0] is None
