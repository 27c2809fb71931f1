"""Streams equal batches: poll files replayed through the streaming jobs give what the
batch jobs compute over the same folder, and a restart emits nothing again."""

from __future__ import annotations

import json
import os
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotewin.plans.ingest import POLL_IDENTITY, POLL_ORDER, arrival_rankings
from quotewin.plans.rankings import METRIC, ranking_rows
from quotewin.schemas import POLL_LINES
from quotewin.sinks.text_rankings import read_ranked
from quotewin.sources import polls
from quotewin.sources.polls import bad_poll_lines, poll_bars, read_landing, stream_landing, stream_lines
from quotewin.streaming import analyses as sa
from quotewin.streaming import ingest as si
from quotewin.streaming.alerts import SignalAlerts, read_alerts
from quotewin.streaming.landed import follow, replay
from quotewin.streaming.lateness import LateArrivals, read_late_arrivals
from tests import sessions as S

EASTERN_OFFSET = timedelta(hours=5)  # January: US/Eastern is UTC-5


def poll_file(folder, minute: int, quotes: list[dict], name: str | None = None, arrival=None) -> None:
    """Writes one made-up poll file with its modification time set to its arrival."""
    path = folder / f"stocks_price_{name or minute}.json"
    path.write_text(json.dumps(quotes) + "\n")
    at = arrival or (S.START + timedelta(minutes=minute, seconds=10))
    os.utime(path, (at.timestamp(), at.timestamp()))


def quote(sym: str, minute: int, close: float, open_: float, volume: int) -> dict:
    wall = (S.START - EASTERN_OFFSET + timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    return {
        "symbol": sym,
        "timestamp": wall,
        "priceData": {"open": str(open_), "high": str(max(open_, close)), "low": str(min(open_, close)),
                      "close": str(close), "volume": str(volume)},
    }


def golden_files(folder, minutes=range(10)) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for m in minutes:
        qs = [quote(s, m, float(S.CLOSES[s][m % 10]), S.CLOSES[s][m % 10] + S.OPEN_SHIFT[s], S.VOLUME[s]) for s in S.CLOSES]
        poll_file(folder, m, qs)


def emitted(spark, out, analyses=sa.ANALYSES):
    rows = []
    for a in analyses:
        columns = [F.lit(a).alias("analysis"), "window_start", "symbol", F.col(METRIC[a]).cast("double").alias("value"), "rank"]
        rows += map(tuple, sa.read_results(spark, out, a).select(*columns).collect())
    return sorted(rows)


def assert_same_rankings(got, batch):
    want = sorted(map(tuple, batch.select("analysis", "window_start", "symbol", "value", "rank").collect()))
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a[:3] == b[:3] and a[4] == b[4] and a[3] == pytest.approx(b[3])


def test_arrival_stream_equals_batch_and_restart_emits_nothing(spark, tmp_path, scratch):
    landing = tmp_path / "landing" / "edge-1"
    golden_files(landing)
    # A made-up empty poll: it counts as a poll for the gate.
    poll_file(landing, 3, [], name="x", arrival=S.START + timedelta(minutes=3, seconds=30))
    root = str(tmp_path / "landing")
    sa.run_all(spark, root, scratch, replay=True, show=False, max_files=6)
    first = emitted(spark, scratch)
    assert_same_rankings(first, arrival_rankings(read_landing(spark, root)))
    editions = spark.read.parquet(f"{scratch}/results/sma").select("edition").distinct().count()
    sa.run_all(spark, root, scratch, replay=True, show=False)
    assert emitted(spark, scratch) == first
    assert spark.read.parquet(f"{scratch}/results/sma").select("edition").distinct().count() == editions
    assert {r[2] for r in first if r[0] == "rsi"} == {"UP", "ZIG", "DOWN", "FLAT"}


@pytest.mark.parametrize("time_col, delay", [("arrival_ts", "1 minute"), ("ts", "2 minutes"), ("ts", None)])
def test_late_files_correct_windows_after_a_restart(spark, tmp_path, scratch, time_col, delay):
    """Files land after later ones have closed their windows; every line ends up counted."""
    landing = tmp_path / "landing" / "edge-1"
    root = str(tmp_path / "landing")

    def run():
        sa.run_all(spark, root, scratch, replay=True, time_col=time_col, delay=delay, analyses=("rsi", "hvt"), show=False)

    golden_files(landing, [0, 1, 2, 4, 5, 6, 7, 8, 9, 40, 41])
    run()
    golden_files(landing, [3, 12])
    # Made up: a quote that lands two days after its minute.
    poll_file(landing, 5, [quote("LATE", 5, 9.0, 9.0, 7)], name="late", arrival=S.START + timedelta(days=2))
    run()
    lines = read_landing(spark, root)
    if time_col == "ts":
        batch = ranking_rows(poll_bars(lines), "ts", POLL_ORDER, POLL_IDENTITY)
    else:
        batch = arrival_rankings(lines)
    assert_same_rankings(emitted(spark, scratch, ("rsi", "hvt")), batch.where("analysis in ('rsi', 'hvt')"))
    key = "2024-01-02_09-40-00"
    texts = read_ranked(spark, scratch, "hvt").where(F.col("window_key") == key)
    assert texts.where("symbol = 'LATE'").count() == (1 if time_col == "ts" else 0)


def test_windows_wait_until_they_close(spark, tmp_path, scratch):
    landing = tmp_path / "landing" / "edge-1"
    golden_files(landing, [0, 5, 12])
    follow(stream_landing(spark, str(tmp_path / "landing")), scratch, "arrival_ts", [sa.Rankings(["hvt"], "3 minutes", False)]).awaitTermination()
    assert emitted(spark, scratch, ("hvt",)) == []
    golden_files(landing, [13])
    follow(stream_landing(spark, str(tmp_path / "landing")), scratch, "arrival_ts", [sa.Rankings(["hvt"], "3 minutes", False)]).awaitTermination()
    assert {r[1].minute for r in emitted(spark, scratch, ("hvt",))} == {30}


def landed_in_turn(spark, folder, parts, steps, out):
    """Stores each part of the made-up lines as a file and takes it in by a run of its own."""
    for part in parts:
        spark.createDataFrame(part, POLL_LINES).coalesce(1).write.mode("append").parquet(folder)
        replay(stream_lines(spark, folder), out, "arrival_ts", steps)


def made_up_lines(seed, count=60):
    """Lines whose quotes are up to half an hour old, some landing at the same moment."""
    rng, lines = random.Random(seed), []
    for i in range(count):
        at = rng.randrange(0, 90)
        quotes = [quote(rng.choice(["A", "B", None]), at - rng.choice([0, 0, 1, 2, 9, 30]), rng.uniform(1, 9), 1.0, 1) for _ in range(rng.randint(0, 3))]
        lines.append((f"landing/c/{i}.json", S.START + timedelta(minutes=at), 1, json.dumps(quotes)))
    return lines


def test_ingest_parses_each_line_once(spark, scratch, monkeypatch):
    parsed, parse = [], polls.line_objects
    monkeypatch.setattr(polls, "line_objects", lambda lines: parsed.append(lines) or parse(lines))
    lines = spark.createDataFrame(made_up_lines(2), POLL_LINES)
    lines.coalesce(1).write.parquet(f"{scratch}/lines")
    si.ingest_lines(stream_lines(spark, f"{scratch}/lines"), f"{scratch}/out").awaitTermination()
    assert len(parsed) == 1
    for table, batch in (("bars", poll_bars(lines)), ("bad_lines", bad_poll_lines(lines))):
        got = si.read_epochs(spark, f"{scratch}/out/{table}").collect()
        assert sorted(map(str, got)) == sorted(map(str, batch.collect())) and got


@pytest.mark.parametrize("in_order", [True, False])
def test_each_late_quote_is_stored_once(spark, scratch, in_order):
    lines = made_up_lines(1)
    if in_order:
        lines.sort(key=lambda line: line[1])
    parts = [lines[:25], lines[25:26], lines[26:]]
    landed_in_turn(spark, f"{scratch}/lines", parts, [LateArrivals()], f"{scratch}/out")
    bars = [tuple(r) for r in poll_bars(spark.createDataFrame(lines, POLL_LINES)).select("file_path", "position", "ts", "arrival_ts").collect()]
    want = {}
    for path, position, ts, arrival in bars:
        before = [b[2] for b in bars if b[3] < arrival]
        if before:
            watermark = max(before) - timedelta(minutes=2)
            missed = sum(ts + timedelta(minutes=m) <= watermark for m in range(1, 11))
            if missed:
                want[path, position] = (watermark, missed)
    got = read_late_arrivals(spark, f"{scratch}/out").collect()
    assert {(r.file_path, r.position): (r.watermark, r.windows_missed) for r in got} == want and len(got) == len(want) > 5


@pytest.mark.parametrize("in_order", [True, False])
def test_alerts_form_a_chain(spark, scratch, in_order):
    lines = made_up_lines(2, 150)
    if in_order:
        lines.sort(key=lambda line: line[1])
    landed_in_turn(spark, f"{scratch}/lines", [lines[:70], lines[70:]], [sa.Rankings(["rsi"], show=False), SignalAlerts()], f"{scratch}/out")
    state, want = {}, []
    batch = arrival_rankings(spark.createDataFrame(lines, POLL_LINES)).where("analysis = 'rsi'")
    for r in sorted(batch.collect(), key=lambda r: r.window_start):
        signal = "overbought" if r.value > 70 else "oversold" if r.value < 30 else "neutral"
        if signal != state.get(r.symbol, "neutral"):
            want.append((r.window_start, r.symbol, state.get(r.symbol, "neutral"), signal))
        state[r.symbol] = signal
    got = [(r.window_start, r.symbol, r.previous_signal, r.signal) for r in read_alerts(spark, f"{scratch}/out").collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 5


def test_ingest_stream_stores_each_row_once(spark, tmp_path, scratch):
    landing = tmp_path / "landing" / "edge-1"
    golden_files(landing, range(5))
    (landing / "stocks_price_bad.json").write_text('[{"symbol": "UP", "timest\n')
    root = str(tmp_path / "landing")
    si.ingest_poll_files(spark, root, scratch, max_files=2).awaitTermination()
    golden_files(landing, range(5, 10))
    si.ingest_poll_files(spark, root, scratch, max_files=2).awaitTermination()
    si.ingest_poll_files(spark, root, scratch, max_files=2).awaitTermination()
    stored = si.read_epochs(spark, f"{scratch}/bars")
    lines = read_landing(spark, root)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, poll_bars(lines).collect()))
    assert stored.count() == 40
    bad = si.read_epochs(spark, f"{scratch}/bad_lines")
    assert sorted(map(tuple, bad.collect())) == sorted(map(tuple, bad_poll_lines(lines).collect()))


def test_upsert_stream_equals_batch_latest(spark, tmp_path, scratch):
    rows = S.golden_rows()
    revised = [r[:8] + (r[8] + 1,) + r[9:10] + (r[10] + timedelta(minutes=3),) for r in rows[:10]]
    folder = str(tmp_path / "bars")
    S.bars(spark, rows + revised).repartition(4).write.parquet(folder)
    ckpt = f"{scratch}/ckpt"
    for _ in range(2):
        si.upsert_stream(spark, si.stream_bars(spark, folder, max_files=1), f"{scratch}/t", ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").drop("ts_day").collect())
    assert len(got) == 40 and {r[0] for r in got} >= {r[0] for r in revised}


def test_dedupe_stream_passes_each_minute_once(spark, tmp_path, scratch):
    rows = S.golden_rows()
    folder = str(tmp_path / "bars")
    # Three files landing in arrival order; the first re-delivers two polls.
    for chunk in (rows[:16] + rows[:8], rows[16:28], rows[28:]):
        S.bars(spark, chunk).coalesce(1).write.mode("append").parquet(folder)
    si.write_deduped(si.stream_bars(spark, folder, max_files=1), f"{scratch}/d", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/d")
    assert got.count() == 40 and got.select("symbol", "ts").distinct().count() == 40


def test_live_run_stops_after_its_run_length(spark, tmp_path, scratch):
    import time

    landing = tmp_path / "landing" / "edge-1"
    golden_files(landing)
    poll_file(landing, 60, [])
    t0 = time.monotonic()
    sa.run_all(spark, str(tmp_path / "landing"), scratch, run_for=45, every="1 second", show=False, analyses=("hvt",))
    assert time.monotonic() - t0 < 90
    assert spark.streams.active == []
    got = emitted(spark, scratch, ("hvt",))
    assert [(r[2], r[3]) for r in sorted(got, key=lambda r: r[4])] == [
        ("FLAT", 3000.0), ("ZIG", 3000.0), ("DOWN", 2000.0), ("UP", 1000.0)
    ]


def test_console_shows_title_window_and_top_rows(spark, capsys):
    from quotewin.operators import indicators as ind
    from quotewin.sinks.console import show_ranked

    show_ranked(ind.highest_volume(S.golden(spark)), "Buy this Stock having Highest Volume Traded", 1, ["symbol", "total_volume"])
    out = capsys.readouterr().out.splitlines()
    assert out == ["Buy this Stock having Highest Volume Traded : 2024-01-02 09:40:00", "  FLAT  3000"]
