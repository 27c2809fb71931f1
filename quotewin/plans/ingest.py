"""Jobs over the landing folder's lines: parsing, quarantine, bars, lateness, replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewin.operators.bars import late_rows
from quotewin.operators.windows import duration_us
from quotewin.plans.rankings import ranking_rows
from quotewin.scratch import fresh_folder, stored_once
from quotewin.sinks.tables import utc_day
from quotewin.sources import polls
from quotewin.sources.tables import read_table, spread

# Row order and poll identity of bars parsed from poll files.
POLL_ORDER = ("file_path", "line_no", "position")
POLL_IDENTITY = ("file_path", "line_no")


def poll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing folder as stored lines: file_path, line_no, modified_ts, value."""
    return spread(read_table(spark, tables_dir, "poll_lines").select(*polls.LINE_COLS))


def parse_poll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every poll line split into one row per quote, each field's text untouched."""
    return polls.parse_poll_lines(poll_lines(spark, tables_dir)).drop("modified_ts")


def bad_poll_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll lines that give no quote, with the reason."""
    return polls.bad_poll_lines(poll_lines(spark, tables_dir))


def write_bars_table(lines: DataFrame, out: str) -> tuple[str, str]:
    """Parses lines into the bars table and the quarantine table under ``out``; both
    are Parquet, the bars partitioned by the UTC day of arrival."""
    bars_path, bad_path = f"{out}/bars", f"{out}/bad_lines"
    bars = polls.poll_bars(lines).withColumn("arrival_day", utc_day("arrival_ts"))
    bars.write.mode("overwrite").partitionBy("arrival_day").parquet(bars_path)
    polls.bad_poll_lines(lines).write.mode("overwrite").parquet(bad_path)
    return bars_path, bad_path


def poll_files_to_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest: lines to typed bars written as a table, bad lines set aside; returns the
    bars table read back."""
    out = fresh_folder(spark, "poll-bars")
    bars_path, _ = write_bars_table(poll_lines(spark, tables_dir), out)
    return spark.read.parquet(bars_path).drop("arrival_day")


def late_poll_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll quotes that landed more than 2 minutes after their bar's tumbling
    10-minute window ended."""
    bars = polls.poll_bars(poll_lines(spark, tables_dir))
    cols = ["file_path", "line_no", "position", "symbol", "ts", "arrival_ts"]
    return late_rows(bars.select(*cols)).select(*cols, "window_end", "delay_seconds")


def poll_files_event_time_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four analyses over the bars of the poll files, windowed by bar time; a poll
    is a line."""
    bars = stored_once(polls.poll_bars(poll_lines(spark, tables_dir)), "parsed-bars")
    return ranking_rows(bars, "ts", POLL_ORDER, POLL_IDENTITY)


def arrival_rankings(lines: DataFrame) -> DataFrame:
    """The four analyses over the bars of poll lines with windows chosen by arrival
    time, the gate counting every arrived line, bars or not: what the arrival-time
    stream emits, computed as one batch."""
    bars = stored_once(polls.poll_bars(lines), "parsed-bars")
    arrived = lines.select("file_path", "line_no", F.col("modified_ts").alias("arrival_ts"))
    return ranking_rows(bars, "arrival_ts", POLL_ORDER, POLL_IDENTITY, arrived)


def poll_files_arrival_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill of the arrival-time stream: the four analyses over the stored poll
    lines, each bar in the windows holding its line's arrival."""
    return arrival_rankings(poll_lines(spark, tables_dir))


def collector_of(path_col: str = "file_path"):
    """The collector a landed file belongs to: the folder after ``landing/``."""
    return F.regexp_extract(F.col(path_col), r"(?:^|/)landing/([^/]+)/", 1)


def poll_gaps(lines: DataFrame, min_gap: str = "2 minutes") -> DataFrame:
    """Gaps between a collector's consecutive poll files longer than ``min_gap``:
    ``collector, previous_file, file_path, previous_ts, modified_ts, gap_seconds``.

    Files are reduced to one row each before ordering, and each collector's files are
    ordered on their own; a collector lands about one file a minute while it runs, so
    its partition grows with its running time, not with the size of its files."""
    files = lines.groupBy("file_path").agg(F.min("modified_ts").alias("modified_ts"))
    keyed = files.select(collector_of().alias("collector"), "file_path", "modified_ts")
    order = Window.partitionBy("collector").orderBy("modified_ts", "file_path")
    paired = keyed.select(
        "collector",
        F.lag("file_path").over(order).alias("previous_file"),
        "file_path",
        F.lag("modified_ts").over(order).alias("previous_ts"),
        "modified_ts",
    )
    gap = (F.unix_micros("modified_ts") - F.unix_micros("previous_ts")) / F.lit(1e6)
    limit = F.lit(duration_us(min_gap) / 1e6)
    return paired.where(F.col("previous_ts").isNotNull()).withColumn("gap_seconds", gap).where(F.col("gap_seconds") > limit)


def collector_poll_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitoring: every gap of more than two minutes between a collector's consecutive
    poll files, to find stalled collectors and the breaks between their sessions."""
    return poll_gaps(poll_lines(spark, tables_dir))


def normalized_symbol(col: str = "symbol"):
    """A ticker as an operator meant it: upper case, without surrounding spaces."""
    return F.upper(F.trim(F.col(col)))


def off_watchlist_quotes(lines: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Quotes of poll files whose symbol was on no active watchlist entry of the file's
    collector when the file landed (entry active in [added_ts, removed_ts), removed_ts
    NULL meaning still active); symbols compare upper-cased and trimmed.

    An anti join on (collector, symbol) with the time range as its condition; Spark sends
    the watchlist around when it measures it as small."""
    bars = polls.poll_bars(lines).select(
        collector_of().alias("collector"), "file_path", "line_no", "position", "symbol", "ts", "arrival_ts"
    )
    entries = watchlists.select(
        F.col("collector").alias("w_collector"),
        normalized_symbol().alias("w_symbol"),
        "added_ts",
        "removed_ts",
    )
    active = (
        (F.col("collector") == F.col("w_collector"))
        & (normalized_symbol() == F.col("w_symbol"))
        & (F.col("added_ts") <= F.col("arrival_ts"))
        & (F.col("removed_ts").isNull() | (F.col("arrival_ts") < F.col("removed_ts")))
    )
    return bars.join(entries, active, "left_anti")


def poll_quotes_off_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation: poll-file quotes for symbols their collector was not watching at the
    time, such as typos, removed entries or stray fetches."""
    return off_watchlist_quotes(poll_lines(spark, tables_dir), read_table(spark, tables_dir, "watchlists"))
