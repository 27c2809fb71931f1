"""Writers: ranking text files, the re-runnable backfill and the keyed upsert."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from quotewin.operators import indicators as ind
from quotewin.plans.outputs import read_backfill, rebuild_days, windowed_sql_view, write_backfill
from quotewin.plans.rankings import ranking_rows, sma_ranking
from quotewin.scratch import fresh_folder
from quotewin.sinks import tables, text_rankings
from tests import sessions as S


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_text_files_one_per_window_in_rank_order(spark, scratch):
    ranked = ind.highest_volume(S.golden(spark))
    for _ in range(2):
        text_rankings.write_ranked(ranked, scratch, "hvt")
    folder = local(f"{scratch}/hvt/window_key=2024-01-02_09-40-00")
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as f:
        assert f.read().splitlines() == ["[FLAT,3000]", "[ZIG,3000]", "[DOWN,2000]", "[UP,1000]"]
    back = text_rankings.read_ranked(spark, scratch, "hvt").orderBy("line_no").collect()
    assert [(r["line_no"], r["symbol"]) for r in back] == [(1, "FLAT"), (2, "ZIG"), (3, "DOWN"), (4, "UP")]


def test_first_sma_line(spark, scratch):
    text_rankings.write_ranked(ind.moving_average(S.golden(spark)), scratch, "sma")
    back = text_rankings.read_ranked(spark, scratch, "sma")
    first = back.where((F.col("window_key") == "2024-01-02_09-40-00") & (F.col("line_no") == 1)).first()
    assert first["line"] == "[DOWN,25.5]"


def test_backfill_rerun_keeps_rows_once(spark, scratch):
    ranks = ranking_rows(S.golden(spark))
    write_backfill(ranks, scratch)
    write_backfill(ranks, scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == ranks.count()
    assert {r["day"].isoformat() for r in back.select("day").distinct().collect()} == {"2024-01-02"}


def test_merge_is_order_free_and_idempotent(spark):
    rows = S.golden_rows()
    revised = [r[:8] + (r[8] + 100,) + r[9:10] + (r[10] + timedelta(minutes=5),) for r in rows[:8]]
    older = [r[:8] + (r[8] - 100,) + r[9:10] + (r[10] - timedelta(minutes=5),) for r in rows[:8]]
    a, b = fresh_folder(spark, "merge-a"), fresh_folder(spark, "merge-b")
    for batch in (rows, revised, older):
        tables.merge_latest(spark, S.bars(spark, batch), a)
    for batch in (older, revised, rows, revised):
        tables.merge_latest(spark, S.bars(spark, batch), b)
    ta = sorted(tuple(r) for r in tables.read_merged(spark, a).collect())
    tb = sorted(tuple(r) for r in tables.read_merged(spark, b).collect())
    assert ta == tb and len(ta) == 40
    closes = {r[0]: r[8] for r in ta}
    assert closes[1] == rows[0][8] + 100


def test_rebuilding_days_replaces_them_and_no_others(spark, scratch):
    first = S.golden_rows()
    second, third = [[(*r[:4], r[4] + timedelta(days=d), *r[5:]) for r in first] for d in (1, 2)]
    write_backfill(ranking_rows(S.bars(spark, first + second + third)), scratch)
    before = read_backfill(spark, scratch).collect()
    # The second day is corrected, the third has lost its bars, the first is not chosen.
    doubled = [(*r[:8], r[8] * 2, *r[9:]) for r in second]
    now = S.bars(spark, doubled)
    for _ in range(2):
        rebuild_days(now, scratch, date(2024, 1, 3), date(2024, 1, 4))
        after = read_backfill(spark, scratch).collect()
        kept = [r for r in before if r["day"] == date(2024, 1, 2)]
        rebuilt = {(r["analysis"], r["window_start"], r["symbol"], r["value"], r["rank"]) for r in ranking_rows(now).collect()}
        assert sorted(r for r in after if r["day"] == date(2024, 1, 2)) == sorted(kept)
        assert {(r["analysis"], r["window_start"], r["symbol"], r["value"], r["rank"]) for r in after if r["day"] == date(2024, 1, 3)} == rebuilt
        assert {r["day"] for r in after} == {date(2024, 1, 2), date(2024, 1, 3)}


def test_moving_average_as_sql_equals_the_ranking(spark, data_dir):
    columns = ["window_start", "window_end", "symbol", "avg_closing_price", "rank"]
    by_sql = windowed_sql_view(spark, f"{data_dir}/sf0.001").withColumn("avg_closing_price", F.round("avg_closing_price", 6))
    ranked = sma_ranking(spark, f"{data_dir}/sf0.001").withColumn("avg_closing_price", F.round("avg_closing_price", 6))
    assert by_sql.count() == ranked.count() > 0
    assert by_sql.select(*columns).exceptAll(ranked.select(*columns)).isEmpty()


def test_several_tasks_write_the_files_of_many_windows(spark, scratch):
    end = F.timestamp_seconds(F.col("id") * 300)
    ranked = spark.range(40).select(end.alias("window_end"), F.lit("UP").alias("symbol"), F.lit(1).alias("rank"), F.lit(5).alias("total_volume"))
    path = text_rankings.write_ranked(ranked, scratch, "hvt")
    files = [r[0].rsplit("/", 1)[-1] for r in spark.read.text(path).select("_metadata.file_path").collect()]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 1
