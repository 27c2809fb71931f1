"""Jobs over the history of bars: one merged table, its checks against the vendor and the
trading calendar, daily candles and unusual volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.operators import history
from quotewin.operators.bars import dedupe_bars
from quotewin.plans.ingest import POLL_ORDER, poll_lines
from quotewin.plans.rankings import quote_bars
from quotewin.plans.vendor_jobs import flatten_vendor_responses, vendor_bar_history
from quotewin.scratch import fresh_folder
from quotewin.sinks.tables import overwrite_partitions, utc_day
from quotewin.sources.polls import poll_bars
from quotewin.sources.tables import read_table


def merged_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one history that analyses should read: table landings, poll files and vendor replies
    merged, stored by day. Each symbol minute stands there once, at its latest revision."""
    path = fresh_folder(spark, "bar-history")
    vendor = flatten_vendor_responses(spark, tables_dir).withColumn("arrival_ts", F.col("requested_ts"))
    merged = history.merge_sources(
        history.candidates(quote_bars(spark, tables_dir), "table", "poll_id", "quote_id"),
        history.candidates(poll_bars(poll_lines(spark, tables_dir)), "file", *POLL_ORDER),
        history.candidates(vendor, "vendor", "response_id"),
    )
    overwrite_partitions(merged.withColumn("day", utc_day("ts")), path, ["day"])
    return spark.read.parquet(path).drop("day")


def bars_vendor_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed bars against the vendor's own history, by stock and day: missing minutes, and
    bars that landed unfinished and were never corrected."""
    return history.reconcile(dedupe_bars(quote_bars(spark, tables_dir)), vendor_bar_history(spark, tables_dir))


def listing_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How completely each listed stock was collected on each trading day."""
    return history.day_coverage(read_table(spark, tables_dir, "listings"), quote_bars(spark, tables_dir))


def daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price candle for each stock and trading day."""
    return history.daily_candles(dedupe_bars(quote_bars(spark, tables_dir)))


def unusual_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's volume against its usual volume at that time of day."""
    return history.unusual_volume(dedupe_bars(quote_bars(spark, tables_dir)))
