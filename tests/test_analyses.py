"""The four analyses on the golden session and on edge cases."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotewin.operators import indicators as ind
from quotewin.operators.windows import poll_gate
from tests import sessions as S


def by_window(df, metric):
    out = {}
    for r in df.orderBy("window_start", "rank").collect():
        key = (r["window_start"].strftime("%H:%M"), r["window_end"].strftime("%H:%M"))
        out.setdefault(key, []).append((r["symbol"], round(r[metric], 6) if r[metric] is not None else None))
    return out


def test_moving_average_golden(spark):
    got = by_window(ind.moving_average(S.golden(spark)), "avg_closing_price")
    assert got[("09:25", "09:35")] == [("DOWN", 28.0), ("ZIG", 21.6), ("FLAT", 20.0), ("UP", 12.0)]
    assert got[("09:30", "09:40")] == [("DOWN", 25.5), ("ZIG", 23.0), ("FLAT", 20.0), ("UP", 14.5)]
    assert got[("09:35", "09:45")] == [("ZIG", 24.4), ("DOWN", 23.0), ("FLAT", 20.0), ("UP", 17.0)]
    assert len(got) == 3


def test_max_profit_golden_ties_go_to_smaller_symbol(spark):
    got = by_window(ind.max_profit(S.golden(spark)), "profit")
    for rows in got.values():
        assert rows == [("UP", 0.5), ("ZIG", 0.5), ("FLAT", 0.0), ("DOWN", -0.5)]


def test_relative_strength_golden(spark):
    got = by_window(ind.relative_strength(S.golden(spark)), "rsi")
    assert got == {("09:30", "09:40"): [("UP", 100.0), ("ZIG", 71.428571), ("DOWN", 0.0), ("FLAT", 0.0)]}


def test_highest_volume_golden(spark):
    got = by_window(ind.highest_volume(S.golden(spark)), "total_volume")
    assert got == {("09:30", "09:40"): [("FLAT", 3000), ("ZIG", 3000), ("DOWN", 2000), ("UP", 1000)]}


def test_nine_polls_give_no_rsi(spark):
    nine = S.golden(spark).where(F.col("poll_id") <= 9)
    assert ind.relative_strength(nine).count() == 0


def rsi_both_ways(spark, rows, min_polls=0):
    """RSI by the one-pass predecessor and by ordering every window on its own."""
    bars = S.bars(spark, rows)
    fast = ind.relative_strength(bars, min_polls=min_polls)
    changes = ind.window_changes(bars.select("quote_id", "poll_id", "symbol", "ts", "close"))
    means = changes.groupBy(*ind.WINDOW_COLS).agg(F.avg("gain").alias("avg_gain"), F.avg("loss").alias("avg_loss"))
    gate = poll_gate(bars.select("ts", "poll_id"), min_polls=min_polls)
    slow = ind.finish_relative_strength(means, gate)
    return fast, slow


def rsi_of_window(df, start_minute=0):
    start = S.START + timedelta(minutes=start_minute) - timedelta(minutes=9)
    rows = df.where(F.col("window_start") == F.lit(start)).collect()
    return {r["symbol"]: r["rsi"] for r in rows}


@pytest.mark.parametrize(
    "closes,polls,minutes,expected",
    [
        ([10], None, None, 0.0),
        ([10, 12, None, 20, 19], None, None, 100 - 100 / 3),
        ([None, None], None, None, 0.0),
        ([10, 12, 11, 13], [1, 2, 3, 4], [0, 1, 1, 2], 80.0),
        ([10, 12, 11, 13], [1, 3, 2, 4], [0, 1, 1, 2], 100.0),
        ([10, 17, 14], None, None, 70.0),
        ([10, 13, 6], None, None, 30.0),
    ],
)
def test_rsi_edge_cases(spark, closes, polls, minutes, expected):
    last = max(minutes) if minutes else len(closes) - 1
    # The window that ends just after the last bar and starts before the first.
    for df in rsi_both_ways(spark, S.series("ABC", closes, polls, minutes)):
        got = rsi_of_window(df, last)
        assert got["ABC"] == pytest.approx(expected)


def test_rsi_out_of_order_arrival_uses_bar_time(spark):
    rows = S.series("ABC", [10, 11, 12])
    rows[2] = rows[2][:10] + (rows[0][10] - timedelta(seconds=30),)
    for df in rsi_both_ways(spark, rows):
        assert rsi_of_window(df, 2)["ABC"] == 100.0


def test_rsi_null_symbol_scores_zero(spark):
    for df in rsi_both_ways(spark, S.series(None, [1, 2, 3])):
        assert rsi_of_window(df, 2) == {None: 0.0}


def test_bar_at_window_end_is_outside(spark):
    rows = S.series("ABC", [1, 2], minutes=[0, 10])
    sma = ind.moving_average(S.bars(spark, rows))
    first = sma.where(F.col("window_start") == F.lit(S.START)).collect()
    assert [r["avg_closing_price"] for r in first] == [1.0]


def test_profit_is_difference_of_means(spark):
    base = S.series("ABC", [2, 10])
    rows = [base[0][:5] + (1.0,) + base[0][6:], base[1][:5] + (None,) + base[1][6:]]
    got = ind.max_profit(S.bars(spark, rows)).where(F.col("window_start") == F.lit(S.START)).first()
    assert got["profit"] == 5.0


def test_volume_null_symbol_totals_sort_last(spark):
    rows = S.golden_rows() + [r[:9] + (None,) + r[10:] for r in S.series("NUL", [1, 1], minutes=[3, 4])]
    got = ind.highest_volume(S.bars(spark, rows)).orderBy("rank").collect()
    assert [r["symbol"] for r in got] == ["FLAT", "ZIG", "DOWN", "UP", "NUL"]
    assert got[-1]["total_volume"] is None


def test_volume_overflow_fails(spark):
    rows = S.series("BIG", [1, 1])
    rows = [rows[0][:9] + (9223372036854775807,) + rows[0][10:], rows[1][:9] + (1,) + rows[1][10:]]
    with pytest.raises(Exception, match="overflow"):
        ind.highest_volume(S.bars(spark, rows)).collect()


def test_scorecard_agrees_with_the_rankings(spark):
    bars = S.golden(spark)
    card = {r["symbol"]: r for r in ind.window_scorecard(bars).where(F.col("window_start") == F.lit(S.START)).collect()}
    assert card["ZIG"]["avg_closing_price"] == 23.0 and card["UP"]["profit"] == 0.5
    assert card["ZIG"]["rsi"] == pytest.approx(100 - 100 / 3.5) and card["FLAT"]["total_volume"] == 3000


closes = st.one_of(st.none(), st.integers(1, 50))
bar = st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 25), st.integers(1, 6), closes)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(bar, min_size=1, max_size=40), st.integers(0, 500))
def test_rsi_one_pass_equals_per_window_order(spark, raw, shift):
    rows = []
    for i, (sym, minute, poll, c) in enumerate(raw):
        ts = S.START + timedelta(minutes=minute)
        close = None if c is None else float(c + shift)
        rows.append((i, poll, "c", sym, ts, close, close, close, close, 1, ts))
    fast, slow = rsi_both_ways(spark, rows, min_polls=2)
    key = lambda r: (r["window_start"], r["symbol"] or "")
    a = sorted(fast.collect(), key=key)
    b = sorted(slow.collect(), key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    for x, y in zip(a, b):
        assert 0.0 <= x["rsi"] <= 100.0
        assert x["rsi"] == pytest.approx(y["rsi"], rel=1e-9, abs=1e-9)
        assert x["rank"] == y["rank"] or x["rsi"] == pytest.approx(y["rsi"])


def test_volume_windows_add_up_to_the_total(spark, data_dir):
    from quotewin.sources.tables import read_table

    bars = read_table(spark, f"{data_dir}/sf0.01", "quote_bars")
    per_window = ind.highest_volume(bars).agg(F.sum("total_volume")).first()[0]
    assert per_window == bars.agg(F.sum("volume")).first()[0]


def test_lag_equals_the_self_join_on_row_numbers(spark, data_dir):
    """Pairing each row with the one numbered just before it, written as a left self
    join on (window, symbol, rn - 1), gives the same previous close as ``lag``."""
    from quotewin.sources.tables import read_table

    bars = read_table(spark, f"{data_dir}/odd", "quote_bars").select("quote_id", "poll_id", "symbol", "ts", "close")
    ch = ind.window_changes(bars).select("window_start", "symbol", "rn", "close", "prev_close")
    prev = ch.select(
        "window_start", "symbol", (F.col("rn") + 1).alias("rn"), F.col("close").alias("joined_prev")
    )
    joined = ch.join(prev, ["window_start", "symbol", "rn"], "left")
    differs = joined.where(~F.col("prev_close").eqNullSafe(F.col("joined_prev")))
    assert joined.count() == ch.count() > 0
    assert differs.where(F.col("symbol").isNotNull()).count() == 0
    assert ch.where(F.col("symbol").isNull() & F.col("prev_close").isNotNull()).count() == 0


gate_row = st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(1, 8)), st.integers(0, 59))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(gate_row, min_size=1, max_size=60), st.sampled_from([(10, 1), (10, 5), (10, None), (6, 2)]))
def test_gate_by_ranges_equals_counting_copies(spark, raw, spec):
    from quotewin.operators.windows import _poll_gate_by_copies

    length, slide = f"{spec[0]} minutes", (f"{spec[1]} minutes" if spec[1] else None)
    rows = [(S.START + timedelta(minutes=m, seconds=sec), p) for m, p, sec in raw]
    df = spark.createDataFrame(rows, "ts timestamp, poll_id bigint")
    fast = sorted(tuple(r) for r in poll_gate(df, length, slide, min_polls=3).collect())
    slow = sorted(tuple(r) for r in _poll_gate_by_copies(df, length, slide, "ts", ("poll_id",), 3).collect())
    assert fast == slow


def test_rsi_ignores_a_constant_price_shift(spark):
    shifted = [r[:5] + tuple(x + 1000.0 for x in r[5:9]) + r[9:] for r in S.golden_rows()]
    a = {(r["window_start"], r["symbol"]): (r["rsi"], r["rank"]) for r in ind.relative_strength(S.golden(spark)).collect()}
    b = {(r["window_start"], r["symbol"]): (r["rsi"], r["rank"]) for r in ind.relative_strength(S.bars(spark, shifted)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == pytest.approx(b[k][0], abs=1e-9) and a[k][1] == b[k][1]
