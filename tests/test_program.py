"""The program's arguments, landing roots with repeated names, and stored days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotewin.__main__ import arguments
from quotewin.sinks.tables import merge_latest, read_merged
from quotewin.sources.polls import read_landing


def test_arguments():
    args = arguments(["in", "out", "--run-for", "5", "--replay"])
    assert (args.landing, args.out, args.run_for, args.replay, args.quiet) == ("in", "out", 5.0, True, False)


def test_landing_root_is_stripped_whole(spark, tmp_path):
    root = tmp_path / "landing" / "eu" / "landing"
    (root / "c1").mkdir(parents=True)
    (root / "c1" / "f1.json").write_text("[]\n")
    assert [r.file_path for r in read_landing(spark, str(root)).collect()] == ["landing/c1/f1.json"]


def test_upsert_reads_only_touched_days(spark, scratch):
    def bars(day: int, close: float, at: int):
        ts = dt.datetime(2024, 4, day, 14, 0)
        row = (day, 1, "c", "AB", ts, 1.0, 1.0, 1.0, close, 5, ts + dt.timedelta(minutes=at))
        return spark.createDataFrame([row], "quote_id long, poll_id long, collector string, symbol string, ts timestamp, open double, high double, low double, close double, volume long, arrival_ts timestamp")

    merge_latest(spark, bars(1, 1.0, 1), scratch)
    merge_latest(spark, bars(2, 2.0, 1), scratch)
    before = {r[0] for r in spark.read.parquet(scratch).where("ts_day = '2024-04-01'").select(F.input_file_name()).collect()}
    merge_latest(spark, bars(2, 3.0, 2), scratch)
    assert {(r.ts.day, r.close) for r in read_merged(spark, scratch).collect()} == {(1, 1.0), (2, 3.0)}
    assert {r[0] for r in spark.read.parquet(scratch).where("ts_day = '2024-04-01'").select(F.input_file_name()).collect()} == before
