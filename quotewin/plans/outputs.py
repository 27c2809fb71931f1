"""Jobs that write: the upserted bars table, the daily backfill, ranking text files,
and caller-supplied SQL over a view of windowed bars."""

from __future__ import annotations

from calendar import timegm
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.operators.windows import with_windows
from quotewin.plans.rankings import ANALYSES, BAR_COLS, all_rankings, four_analyses, quote_bars, ranking_rows
from quotewin.scratch import fresh_folder
from quotewin.schemas import QUOTE_BAR_COLUMNS
from quotewin.sinks import tables, text_rankings


def bars_upsert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the landed bars into a stored table keyed by symbol and minute, in two
    batches split by arrival day parity. The table ends at each bar's latest revision
    in whatever order they are merged."""
    path = fresh_folder(spark, "bars-latest")
    bars = quote_bars(spark, tables_dir).select(*QUOTE_BAR_COLUMNS)
    odd_day = F.dayofyear("arrival_ts") % 2 == 1
    first, second = bars.where(~odd_day), bars.where(odd_day)
    tables.merge_latest(spark, second, path)
    tables.merge_latest(spark, first, path)
    return tables.read_merged(spark, path)


BACKFILL_COLUMNS = ["analysis", "day", "window_start", "window_end", "symbol", "value", "rank"]


def write_backfill(rankings: DataFrame, path: str) -> None:
    """Stores rankings partitioned by analysis and UTC day of the window start; a
    re-run replaces the days it rebuilds and leaves the others."""
    rows = rankings.withColumn("day", tables.utc_day("window_start"))
    tables.overwrite_partitions(rows, path, ["analysis", "day"])


def rebuild_days(bars: DataFrame, path: str, first_day: date, last_day: date) -> None:
    """Rebuilds the stored rankings of the UTC days from ``first_day`` to ``last_day``, both
    included, reading only the bars that their windows can hold. Other days stay as they
    are. A day that no longer gives rows is overwritten with one row without a window,
    which :func:`read_backfill` leaves out."""
    # Midnight UTC as an instant, whatever the session time zone.
    start, end = [F.timestamp_seconds(F.lit(timegm(d.timetuple()))) for d in (first_day, last_day + timedelta(days=1))]
    held = bars.where((F.col("ts") >= start) & (F.col("ts") < end + F.expr("INTERVAL 10 MINUTES")))
    ranked = ranking_rows(held.select(*BAR_COLS))
    rows = ranked.where((F.col("window_start") >= start) & (F.col("window_start") < end)).withColumn("day", tables.utc_day("window_start"))
    days = bars.sparkSession.range((last_day - first_day).days + 1).select(
        F.explode(F.array(*[F.lit(a) for a in ANALYSES])).alias("analysis"),
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"),
    )
    tables.overwrite_partitions(rows.unionByName(days, allowMissingColumns=True), path, ["analysis", "day"])


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The stored rankings of all days."""
    return spark.read.parquet(path).where("window_start is not null").select(*BACKFILL_COLUMNS)


def daily_backfill_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four analyses over the landed bars, stored by analysis and day."""
    path = fresh_folder(spark, "backfill")
    write_backfill(all_rankings(spark, tables_dir), path)
    return read_backfill(spark, path)


def backfill_chosen_days(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2024, 4, 18),
    last_day: date = date(2024, 4, 19),
    landed_before: str = "2024-04-19 18:00:00Z",
) -> DataFrame:
    """Stores the rankings of the bars that had landed by a time, then rebuilds the chosen
    days from all bars, late and corrected ones included. Returns the whole stored table."""
    path = fresh_folder(spark, "backfill-days")
    bars = quote_bars(spark, tables_dir)
    early = bars.where(F.col("arrival_ts") < F.lit(landed_before).cast("timestamp"))
    write_backfill(ranking_rows(early.select(*BAR_COLS)), path)
    rebuild_days(bars, path, first_day, last_day)
    return read_backfill(spark, path)


def ranking_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window's whole ranking as one ordered text file per folder; returns the
    files read back."""
    out = fresh_folder(spark, "ranking-text")
    rankings = four_analyses(quote_bars(spark, tables_dir).select(*BAR_COLS))
    for a in ANALYSES:
        text_rankings.write_ranked(rankings[a], out, a)
    parts = [text_rankings.read_ranked(spark, out, a) for a in ANALYSES]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def windowed_view(
    bars: DataFrame, view: str, length: str = "10 minutes", slide: str | None = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Registers the windowed bars as a temporary view whose rows carry
    ``window_start`` and ``window_end``, one row per window holding the bar."""
    win = with_windows(bars, length, slide, time_col)
    win.createOrReplaceTempView(view)
    return win


def sql_over_windows(
    bars: DataFrame,
    sql: str,
    view: str = "windowed_bars",
    length: str = "10 minutes",
    slide: str | None = "5 minutes",
    time_col: str = "ts",
) -> DataFrame:
    """Runs caller-supplied SQL against a named view of windowed bars."""
    windowed_view(bars, view, length, slide, time_col)
    return bars.sparkSession.sql(sql)


# The moving-average analysis phrased as SQL over the windowed view.
SMA_OVER_VIEW = """
SELECT window_start, window_end, symbol, avg(close) AS avg_closing_price,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY avg(close) DESC NULLS LAST, symbol ASC NULLS FIRST) AS rank
FROM windowed_bars
GROUP BY window_start, window_end, symbol
"""


def windowed_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving average written as SQL over the view of 10/5-minute windowed bars."""
    return sql_over_windows(quote_bars(spark, tables_dir).select("symbol", "ts", "close"), SMA_OVER_VIEW)
