"""Landed-bar hygiene: revisions, repeats, lateness, contradictions, watchlists."""

from __future__ import annotations

from datetime import timedelta

from quotewin.operators import bars as ops
from tests import sessions as S


def test_latest_revision_keeps_whole_rows(spark):
    rows = S.series("ABC", [1, 2, 3], polls=[1, 2, 3], minutes=[0, 0, 0])
    rows[1] = rows[1][:10] + (rows[2][10] + timedelta(minutes=1),)
    got = ops.dedupe_bars(S.bars(spark, rows)).collect()
    assert len(got) == 1 and got[0]["close"] == 2.0 and got[0]["poll_id"] == 2


def test_repeated_bars_counts_versions(spark):
    rows = S.series("ABC", [1, 1, 2], polls=[1, 2, 2], minutes=[0, 0, 0])
    rows.append(rows[0])
    got = ops.repeated_bars(S.bars(spark, rows)).first()
    assert (got["n_rows"], got["n_polls"], got["n_versions"]) == (4, 2, 2)


def test_late_bars(spark):
    rows = S.series("ABC", [1, 2], minutes=[0, 1])
    rows[1] = rows[1][:10] + (S.START + timedelta(minutes=12, seconds=1),)
    got = ops.late_bars(S.bars(spark, rows)).collect()
    assert len(got) == 1 and got[0]["delay_seconds"] == 121.0


def test_inconsistent_bars_rules(spark):
    base = S.series("ABC", [10])[0]
    bad = (2, 1, "c", "ABC", base[4], 5.0, 4.0, 6.0, 500.0, -1, base[10])
    nulls = (3, 1, "c", "ABC", base[4], None, None, 6.0, 7.0, None, base[10])
    got = {r["quote_id"]: list(r["problems"]) for r in ops.inconsistent_bars(S.bars(spark, [base, bad, nulls])).collect()}
    assert got == {2: ["low_above_high", "open_outside", "close_outside", "negative_volume"]}


def test_watchlist_bars_never_multiply_rows(spark):
    rows = S.series("ABC", [1, 2]) + S.series("abc", [3])
    rows.append(rows[0])
    watch = spark.createDataFrame([("ABC",), ("ABC",), (" ABC",), (None,)], "symbol string")
    got = ops.watchlist_bars(S.bars(spark, rows), watch)
    assert got.count() == 3 and {r["symbol"] for r in got.collect()} == {"ABC"}


def test_unlisted_symbols(spark):
    rows = S.series("ABC", [1, 2]) + S.series("abc", [3]) + S.series(None, [4])
    listings = spark.createDataFrame([("ABC",)], "symbol string")
    got = ops.unlisted_symbols(S.bars(spark, rows), listings).collect()
    assert [(r["symbol"], r["n_rows"]) for r in got] == [("abc", 1)]
