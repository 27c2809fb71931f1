"""The history of bars over days and sources: merging, comparing, coverage, candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewin.functions import checked_sum, exchange_day, exchange_time, trimmed
from quotewin.operators.windows import LENGTH, with_windows
from quotewin.schemas import PRICE_FIELDS

#: The sources of bars; of two that arrived together the greater number counts.
SOURCES = {"file": 1, "table": 2, "vendor": 4}
SESSION_START, SESSION_MINUTES = 9 * 60 + 30, 390


def candidates(bars: DataFrame, source: str, *ids: str) -> DataFrame:
    """Bars of one source in the form that :func:`merge_sources` takes. ``ids`` are up to three
    columns; of bars that arrived together, the greatest ids count."""
    order = [F.col(c) for c in ids] + [F.lit(None)] * (3 - len(ids))
    path = order.pop(0) if source == "file" else F.lit(None)
    return bars.select(
        F.upper(trimmed("symbol")).alias("symbol"), "ts", *PRICE_FIELDS, "arrival_ts", F.lit(SOURCES[source]).alias("source"),
        path.cast("string").alias("path"), *[c.cast("long").alias(f"id{i}") for i, c in enumerate(order[:2])],
    )


def merge_sources(*parts: DataFrame) -> DataFrame:
    """One bar for each symbol and minute: of all sources' bars the one that arrived last, its
    values kept together. ``n_sources`` tells how many sources hold the minute. Bars without
    a time or symbol are left out."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    best = F.max_by(F.struct(*PRICE_FIELDS, "arrival_ts", "source"), F.struct("arrival_ts", "source", "path", "id0", "id1"))
    merged = rows.where(F.col("ts").isNotNull() & (F.col("symbol") != "")).groupBy("symbol", "ts").agg(
        best.alias("bar"), F.bit_count(F.bit_or("source")).cast("int").alias("n_sources")
    )
    names = F.create_map(*[F.lit(x) for name, number in SOURCES.items() for x in (number, name)])
    return merged.select("symbol", "ts", "bar.*", "n_sources").withColumn("source", names[F.col("source")])


def reconcile(landed: DataFrame, vendor: DataFrame) -> DataFrame:
    """Compares two histories, each with a minute once, by symbol and exchange day: minutes in
    both or in one of them, and matched bars whose values differ. A bar without a symbol
    matches none."""
    sides = [bars.select(F.struct("symbol", "ts", *PRICE_FIELDS).alias(side)) for side, bars in (("a", landed), ("b", vendor))]
    same = (F.col("a.symbol") == F.col("b.symbol")) & (F.col("a.ts") == F.col("b.ts"))
    joined = sides[0].join(sides[1], same, "full_outer")
    a, b = F.col("a").isNotNull(), F.col("b").isNotNull()
    equal = F.lit(True)
    for field in PRICE_FIELDS:
        equal = equal & F.col(f"a.{field}").eqNullSafe(F.col(f"b.{field}"))
    day = exchange_day(F.coalesce("a.ts", "b.ts"))
    return joined.groupBy(F.coalesce("a.symbol", "b.symbol").alias("symbol"), day.alias("day")).agg(
        F.count_if(a & b).alias("n_both"),
        F.count_if(a & ~b).alias("n_landed_only"),
        F.count_if(~a & b).alias("n_vendor_only"),
        F.count_if(a & b & ~equal).alias("n_differing"),
        F.max(F.abs(F.col("a.close") - F.col("b.close"))).alias("max_close_gap"),
    )


def day_coverage(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """The share of each trading day's session minutes that landed, for every listing and day
    since it was listed. A trading day is one with any bar in the session, Monday to Friday.
    The days are joined to the listings as a whole: one short row a date."""
    time = exchange_time("ts")
    minute = F.hour(time) * 60 + F.minute(time) - SESSION_START
    timed = bars.select("symbol", time.cast("date").alias("day"), minute.alias("minute"))
    session = timed.where(F.col("minute").between(0, SESSION_MINUTES - 1) & (F.weekday("day") < 5)).distinct()
    landed = session.groupBy("symbol", "day").agg(F.count("*").cast("int").alias("minutes_landed"))
    days = session.select("day").distinct()
    due = listings.select("symbol", "listed_on", "delisted_on").join(F.broadcast(days), F.col("day") >= F.col("listed_on"))
    rows = due.join(landed, ["symbol", "day"], "left").withColumn("minutes_landed", F.coalesce("minutes_landed", F.lit(0)))
    after = F.coalesce(F.col("day") > F.col("delisted_on"), F.lit(False)) & (F.col("minutes_landed") > 0)
    return rows.select("symbol", "day", "minutes_landed", (F.col("minutes_landed") / SESSION_MINUTES).alias("coverage"), after.alias("landed_after_delisting"))


def daily_candles(bars: DataFrame) -> DataFrame:
    """One candle for each symbol and exchange day from bars that hold each minute once, with the
    change since the symbol's last day before it. Prices come from the bars that have them."""
    candles = bars.groupBy("symbol", exchange_day("ts").alias("day")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("close"),
        checked_sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    )
    previous = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    change = 100 * (F.try_divide(F.col("close"), F.col("previous_close")) - 1)
    return candles.withColumn("previous_close", previous).withColumn("change_pct", change)


def unusual_volume(bars: DataFrame, length: str = LENGTH) -> DataFrame:
    """Each symbol's mean volume a minute in a window, against the mean of its windows at the
    same time of day on earlier days. ``bars`` hold each minute once."""
    rows = with_windows(bars.select("symbol", "ts", "volume"), length)
    means = rows.groupBy("window_start", "window_end", "symbol").agg(F.avg("volume").alias("minute_volume")).where("minute_volume is not null")
    time = exchange_time("window_start")
    timed = means.withColumn("clock", F.date_format(time, "HH:mm:ss")).withColumn("date", F.unix_date(time.cast("date")))
    earlier = Window.partitionBy("symbol", "clock").orderBy("date").rangeBetween(Window.unboundedPreceding, -1)
    usual = timed.withColumn("n_earlier", F.count("minute_volume").over(earlier)).withColumn("usual_volume", F.avg("minute_volume").over(earlier))
    return usual.withColumn("relative_volume", F.try_divide(F.col("minute_volume"), F.col("usual_volume"))).drop("clock", "date")
