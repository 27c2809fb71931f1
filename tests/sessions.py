"""Small bar sessions built by the tests; all values are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from quotewin.schemas import QUOTE_BARS

START = datetime(2024, 1, 2, 9, 30, tzinfo=timezone.utc)

# Closes of the ten-poll golden session, one per minute from 09:30.
CLOSES = {
    "UP": [10, 11, 12, 13, 14, 15, 16, 17, 18, 19],
    "DOWN": [30, 29, 28, 27, 26, 25, 24, 23, 22, 21],
    "FLAT": [20] * 10,
    "ZIG": [20, 22, 21, 23, 22, 24, 23, 25, 24, 26],
}
OPEN_SHIFT = {"UP": -0.5, "DOWN": 0.5, "FLAT": 0.0, "ZIG": -0.5}
VOLUME = {"UP": 100, "DOWN": 200, "FLAT": 300, "ZIG": 300}


def golden_rows() -> list[tuple]:
    rows = []
    qid = 0
    for minute in range(10):
        ts = START + timedelta(minutes=minute)
        for sym in ["UP", "DOWN", "FLAT", "ZIG"]:
            qid += 1
            close = float(CLOSES[sym][minute])
            open_ = close + OPEN_SHIFT[sym]
            rows.append(
                (qid, minute + 1, "pull-test", sym, ts, open_, max(open_, close), min(open_, close), close,
                 VOLUME[sym], ts + timedelta(seconds=20))
            )
    return rows


def bars(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, QUOTE_BARS)


def golden(spark: SparkSession) -> DataFrame:
    return bars(spark, golden_rows())


def series(symbol, closes, polls=None, minutes=None, qid0=1000) -> list[tuple]:
    """One symbol's bars, a minute apart unless ``minutes`` says otherwise."""
    rows = []
    for i, c in enumerate(closes):
        m = minutes[i] if minutes else i
        ts = START + timedelta(minutes=m)
        p = polls[i] if polls else i + 1
        close = None if c is None else float(c)
        rows.append((qid0 + i, p, "pull-test", symbol, ts, close, close, close, close, 10, ts + timedelta(seconds=5)))
    return rows
