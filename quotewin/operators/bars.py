"""Hygiene of landed bars: repeats, revisions, lateness, contradictions, symbols.

Landed tables repeat bars: whole polls are re-delivered and the same symbol minute
is fetched by many polls and collectors, sometimes revised. Everything here is an
aggregate with a map-side partial step or a join against a small, size-checked
side, so a hot symbol does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewin.operators.windows import LENGTH, bucket, duration_us, with_windows
from quotewin.schemas import QUOTE_BAR_COLUMNS

# Revision order of a landed bar: the latest arrival wins, then the latest poll,
# then the greatest landing id.
REVISION_ORDER = ("arrival_ts", "poll_id", "quote_id")


def latest_revision(
    bars: DataFrame,
    key: Sequence[str] = ("symbol", "ts"),
    order: Sequence[str] = REVISION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the whole row that is greatest in ``order``. ``max_by`` over a
    struct keeps the values of one row together and runs as a partial aggregate, so
    repeated bars collapse before the shuffle. NULL keys form one group."""
    cols = list(columns or bars.columns)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    picked = bars.groupBy(*key).agg(best.alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def dedupe_bars(bars: DataFrame) -> DataFrame:
    """One landed row per (symbol, ts), the latest revision, every column from that row."""
    return latest_revision(bars, columns=QUOTE_BAR_COLUMNS)


def repeated_bars(bars: DataFrame) -> DataFrame:
    """Symbol minutes landed more than once: rows, distinct polls, distinct versions of
    the values (NULL equal to NULL) and the first and last arrival."""
    version = F.struct("open", "high", "low", "close", "volume")
    agg = bars.groupBy("symbol", "ts").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.count_distinct(version).alias("n_versions"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
    return agg.where(F.col("n_rows") > 1)


def late_rows(
    rows: DataFrame, delay: str = "2 minutes", length: str = LENGTH, time_col: str = "ts"
) -> DataFrame:
    """Rows arriving more than ``delay`` after the end of the tumbling window holding
    their bar time: those a watermark of that delay would drop. Adds ``window_end``
    and ``delay_seconds`` (microsecond fraction kept)."""
    win = with_windows(rows, length, None, time_col).drop("window_start")
    late = F.col("arrival_ts") > F.col("window_end") + F.expr(f"INTERVAL {delay}")
    seconds = (F.unix_micros("arrival_ts") - F.unix_micros("window_end")) / F.lit(1e6)
    return win.where(late).withColumn("delay_seconds", seconds)


def late_bars(bars: DataFrame, delay: str = "2 minutes", length: str = LENGTH) -> DataFrame:
    """Landed bars too late for a streamed window closed by a watermark of ``delay``,
    one row per landing id (copies of a row share it)."""
    cols = ["quote_id", "symbol", "ts", "arrival_ts"]
    late = late_rows(bars.select(*cols), delay, length)
    return late.dropDuplicates(["quote_id"]).select(*cols, "window_end", "delay_seconds")


def behind_watermark(
    bars: DataFrame, delay: str = "2 minutes", known: int | None = None, length: str = LENGTH, slide: str = "1 minute"
) -> DataFrame:
    """Bars that arrive when a window they belong to is closed, with their ``watermark`` and the
    number ``windows_missed`` of such windows.

    A bar's watermark is the greatest ``ts`` of all bars that arrived before it, less ``delay``;
    ``known`` is the greatest one of earlier bars, in microseconds. Bars that arrive together
    do not count for each other. The running maximum is taken within each minute of arrival
    and then over one row a minute, so no task orders all bars."""
    minute = duration_us("1 minute")
    timed = bars.where(F.col("ts").isNotNull()).withColumn("_minute", bucket("arrival_ts", minute))
    earlier = Window.partitionBy("_minute").orderBy(F.unix_micros("arrival_ts")).rangeBetween(Window.unboundedPreceding, -1)
    within = timed.withColumn("_within", F.max(F.unix_micros("ts")).over(earlier))
    minutes = timed.groupBy("_minute").agg(F.max(F.unix_micros("ts")).alias("_high"))
    before = F.max("_high").over(Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1))
    highs = minutes.select("_minute", before.alias("_before"))
    high = F.greatest("_within", "_before", F.lit(known).cast("long"))
    watermark, step = F.timestamp_micros(high - duration_us(delay)), duration_us(slide)
    # The first of the bar's windows to end does so one step after the start of its own step.
    closed = bucket(watermark, step) - bucket("ts", step)
    missed = F.when(closed > 0, F.least(closed, F.lit(duration_us(length) // step))).cast("int")
    judged = within.join(highs, "_minute").withColumn("watermark", watermark).withColumn("windows_missed", missed)
    return judged.where(F.col("windows_missed").isNotNull()).drop("_minute", "_within", "_before")


# Names of the consistency rules, in reporting order.
RULES = ["low_above_high", "open_outside", "close_outside", "nonpositive_price", "negative_volume"]


def inconsistent_bars(bars: DataFrame) -> DataFrame:
    """Bars whose own values contradict each other, with the broken rules in order.
    A rule is judged only when every value it uses is present."""
    o, h, lo, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    prices = [o, h, lo, c]
    checks = {
        "low_above_high": lo > h,
        "open_outside": (o < lo) | (o > h),
        "close_outside": (c < lo) | (c > h),
        "nonpositive_price": F.greatest(*[F.when(p.isNotNull() & (p <= 0), True) for p in prices]),
        "negative_volume": v < 0,
    }
    needs = {
        "low_above_high": [lo, h],
        "open_outside": [o, lo, h],
        "close_outside": [c, lo, h],
        "nonpositive_price": [],
        "negative_volume": [v],
    }
    flags = []
    for name in RULES:
        present = F.lit(True)
        for x in needs[name]:
            present = present & x.isNotNull()
        flags.append(F.when(present & F.coalesce(checks[name], F.lit(False)), F.lit(name)))
    problems = F.filter(F.array(*flags), lambda x: x.isNotNull())
    found = bars.select("quote_id", "symbol", "ts", problems.alias("problems"))
    return found.where(F.size("problems") > 0).dropDuplicates(["quote_id"])


def watchlist_bars(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Bars whose symbol equals, exactly, some watchlist symbol, each kept as often as
    it was landed. A semi join never multiplies rows, and a NULL symbol never matches."""
    symbols = watchlists.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return bars.join(symbols, "symbol", "left_semi").select(*bars.columns)


def unlisted_symbols(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Symbol texts of the bars that match no listed symbol exactly, with their row
    count and first and last bar time. Bars are reduced to one row per symbol first,
    so the anti join only sees distinct symbols."""
    per_symbol = (
        bars.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    listed = listings.select("symbol").distinct()
    return per_symbol.join(listed, "symbol", "left_anti")
