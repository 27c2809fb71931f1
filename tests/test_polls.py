"""Poll lines: splitting into quotes, quarantine reasons, typed bars, the landing reader."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from quotewin.schemas import POLL_LINES
from quotewin.sources import polls

T0 = datetime(2024, 4, 2, 13, 32, 5, 123456, tzinfo=timezone.utc)

# Made-up poll lines, some deliberately broken.
Q_UP = '{"symbol": "UP", "timestamp": "2024-04-02 09:31:00", "priceData": {"open": "9.5", "high": "10", "low": "9.5", "close": "10", "volume": "100"}}'
Q_NUM = '{"symbol": "up ", "timestamp": "2024-04-02T09:31:00", "priceData": {"open": 1.5, "close": "n/a", "volume": 12, "extra": 1}, "x": 2}'
LINES = [
    ("f1", 1, f"[{Q_UP}, 5, {Q_NUM}]"),
    ("f2", 1, Q_UP),
    ("f3", 1, "[]"),
    ("f4", 1, "  [ ]\r"),
    ("f5", 1, '[{"symbol": "UP", "timestamp": "2024-04-02 09:3'),
    ("f6", 1, '"just text"'),
    ("f7", 1, "[1, 2]"),
    ("f8", 1, f"[{Q_UP}]\r"),
    ("f8", 2, "<html>oops</html>"),
    ("f9", 1, '[{"symbol": null, "timestamp": "2024-04-02 09:31:00", "priceData": {"close": "10.25", "volume": ".5"}}]'),
]


def lines_df(spark):
    return spark.createDataFrame([(p, T0, n, v) for p, n, v in LINES], POLL_LINES).select(*polls.LINE_COLS)


def test_parse_keeps_text_and_positions(spark):
    got = {(r["file_path"], r["line_no"], r["position"]): r for r in polls.parse_poll_lines(lines_df(spark)).collect()}
    assert sorted(got) == [("f1", 1, 0), ("f1", 1, 2), ("f2", 1, 0), ("f8", 1, 0), ("f9", 1, 0)]
    assert got[("f1", 1, 2)]["symbol"] == "up "
    assert got[("f1", 1, 2)]["open"] == "1.5" and got[("f1", 1, 2)]["volume"] == "12"
    assert got[("f1", 1, 2)]["high"] is None and got[("f1", 1, 0)]["close"] == "10"


def test_bad_lines_and_reasons(spark):
    got = {(r["file_path"], r["line_no"]): r["reason"] for r in polls.bad_poll_lines(lines_df(spark)).collect()}
    assert got == {
        ("f3", 1): "empty",
        ("f4", 1): "empty",
        ("f5", 1): "invalid",
        ("f6", 1): "invalid",
        ("f7", 1): "invalid",
        ("f8", 2): "invalid",
    }


def test_every_line_is_parsed_or_set_aside(spark):
    lines = lines_df(spark)
    parsed = polls.parse_poll_lines(lines).select("file_path", "line_no").distinct()
    bad = polls.bad_poll_lines(lines).select("file_path", "line_no")
    assert parsed.join(bad, ["file_path", "line_no"]).count() == 0
    assert parsed.count() + bad.count() == lines.count()


def test_typed_bars(spark):
    got = {(r["file_path"], r["position"]): r for r in polls.poll_bars(lines_df(spark)).collect()}
    up = got[("f1", 0)]
    assert up["ts"] == datetime(2024, 4, 2, 13, 31) and up["close"] == 10.0 and up["volume"] == 100
    odd = got[("f1", 2)]
    assert odd["ts"] is None and odd["open"] == 1.5 and odd["close"] is None and odd["volume"] == 12
    assert got[("f9", 0)]["symbol"] is None and got[("f9", 0)]["volume"] == 0
    assert up["arrival_ts"] == datetime(2024, 4, 2, 13, 32, 5, 123456)


def test_landing_reader_numbers_lines(spark, tmp_path):
    folder = tmp_path / "landing" / "edge-1" / "2024-04-02"
    folder.mkdir(parents=True)
    first = folder / "stocks_price_1.json"
    first.write_text(f"[{Q_UP}]\r\n[]\n", newline="")
    second = folder / "stocks_price_2.json"
    second.write_text("", newline="")
    os.utime(first, (1712064725, 1712064725))
    got = polls.read_landing(spark, str(tmp_path / "landing")).orderBy("file_path", "line_no").collect()
    assert [(r["file_path"], r["line_no"]) for r in got] == [
        ("landing/edge-1/2024-04-02/stocks_price_1.json", 1),
        ("landing/edge-1/2024-04-02/stocks_price_1.json", 2),
    ]
    assert got[0]["value"].endswith("]\r") and got[1]["value"] == "[]"
    assert got[0]["modified_ts"] == datetime(2024, 4, 2, 13, 32, 5)
    bars = polls.poll_bars(polls.read_landing(spark, str(tmp_path / "landing")))
    assert bars.select("symbol").collect()[0]["symbol"] == "UP"


def test_stored_lines_parse_into_whole_files(spark, data_dir):
    from quotewin.plans import ingest

    lines = ingest.poll_lines(spark, f"{data_dir}/odd")
    parsed = polls.parse_poll_lines(lines).select("file_path", "line_no").distinct().count()
    bad = polls.bad_poll_lines(lines).count()
    assert parsed + bad == lines.select("file_path", "line_no").distinct().count()
    quotes, bars = polls.parse_poll_lines(lines), polls.poll_bars(lines)
    key = ["file_path", "line_no", "position"]
    assert bars.count() == quotes.count()
    undated = quotes.where(F.col("timestamp").isNull()).select(*key)
    assert undated.exceptAll(bars.where(F.col("ts").isNull()).select(*key)).count() == 0


def test_collector_poll_gaps_match_a_direct_computation(spark, data_dir):
    import pytest

    from quotewin.plans import ingest

    lines = ingest.poll_lines(spark, f"{data_dir}/odd")
    got = ingest.poll_gaps(lines).toPandas()
    pdf = lines.select("file_path", "modified_ts").toPandas()
    files = pdf.groupby("file_path", as_index=False)["modified_ts"].min()
    files["collector"] = files["file_path"].str.extract(r"landing/([^/]+)/")[0]
    files = files.sort_values(["collector", "modified_ts", "file_path"])
    files["previous_ts"] = files.groupby("collector")["modified_ts"].shift()
    files["gap"] = (files["modified_ts"] - files["previous_ts"]).dt.total_seconds()
    want = files[files["gap"] > 120]
    assert len(got) == len(want) > 0
    assert sorted(got["file_path"]) == sorted(want["file_path"])
    assert got["gap_seconds"].sum() == pytest.approx(want["gap"].sum())


def test_off_watchlist_quotes_match_a_direct_computation(spark, data_dir):
    from quotewin.plans import ingest
    from quotewin.sources.tables import read_table

    folder = f"{data_dir}/sf0.01"
    got = ingest.poll_quotes_off_watchlist(spark, folder).toPandas()
    bars = polls.poll_bars(ingest.poll_lines(spark, folder)).toPandas()
    watch = read_table(spark, folder, "watchlists").toPandas()
    bars["collector"] = bars["file_path"].str.extract(r"landing/([^/]+)/")[0]
    watch["norm"] = watch["symbol"].str.strip().str.upper()

    def watched(row) -> bool:
        if row["symbol"] is None:
            return False
        w = watch[(watch["collector"] == row["collector"]) & (watch["norm"] == row["symbol"].strip().upper())]
        ok = (w["added_ts"] <= row["arrival_ts"]) & (w["removed_ts"].isna() | (row["arrival_ts"] < w["removed_ts"]))
        return bool(ok.any())

    want = bars[~bars.apply(watched, axis=1)]
    key = lambda df: sorted(zip(df["file_path"], df["line_no"], df["position"]))
    assert key(got) == key(want)
    assert 0 < len(got) < len(bars)


def test_only_strict_json_counts_and_numbers_keep_their_form(spark):
    # Made-up lines: text after the array, two arrays, single quotes, a text like an object.
    values = {
        "after": f"[{Q_UP}] oops", "two": f"[{Q_UP}] [{Q_UP}]", "comma": f"[{Q_UP}], [{Q_UP}]", "quotes": Q_UP.replace('"', "'"),
        "none": "[] oops", "text": '["{not an object"]',
        "numbers": '[{"symbol": "a: 1, b", "priceData": {"open": 1.50, "close": 12345678.5, "volume": 4e3}}]',
    }
    lines = spark.createDataFrame([(p, T0, 1, v) for p, v in values.items()], POLL_LINES).select(*polls.LINE_COLS)
    bad = {r["file_path"]: r["reason"] for r in polls.bad_poll_lines(lines).collect()}
    assert bad == dict.fromkeys(["after", "two", "comma", "quotes", "none", "text"], "invalid")
    (quote,) = polls.parse_poll_lines(lines).collect()
    assert (quote["symbol"], quote["open"], quote["close"], quote["volume"]) == ("a: 1, b", "1.50", "12345678.5", "4e3")
    (bar,) = polls.poll_bars(lines).collect()
    assert (bar["open"], bar["close"], bar["volume"]) == (1.5, 12345678.5, None)


def test_numbers_may_have_exponents_and_objects_repeated_keys(spark):
    # A made-up line: JSON allows both, while a text with an exponent is no price.
    value = '{"symbol": "X", "symbol": "UP", "priceData": {"open": 1.5E1, "high": "1.5E1", "low": 2, "volume": 4e3}}'
    lines = spark.createDataFrame([("f", T0, 1, value)], POLL_LINES).select(*polls.LINE_COLS)
    (bar,) = polls.poll_bars(lines).collect()
    assert (bar["symbol"], bar["open"], bar["high"], bar["low"], bar["volume"]) == ("UP", 15.0, None, 2.0, None)
    assert polls.bad_poll_lines(lines).count() == 0
    assert polls.parse_poll_lines(lines).first()["open"] == "1.5E1"


def test_fields_of_a_line_are_taken_out_together(spark):
    """Above the step that gives each quote its row, no quote is looked into again."""
    plan = polls.line_items(lines_df(spark))._jdf.queryExecution().optimizedPlan().toString()
    above, line = plan.split("Generate ", 1)
    assert "variant_get" in line and "variant_get" not in above
