"""The four analyses: moving average, maximum profit, relative strength, volume.

Each analysis has two halves. The *aggregate* groups by window and symbol and is
legal on a stream; the *finish* (gate, score, rank) needs every symbol of a window
and runs on a batch, or inside ``foreachBatch`` for streams. Batch functions chain
the two.

Inputs are bars with ``symbol, ts, open, close, volume`` and the columns that order
rows and identify polls. Window times are UTC instants aligned to the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewin.functions import checked_sum, gain_loss, rsi_score, rsi_signal
from quotewin.operators.ranking import rank_symbols
from quotewin.operators.windows import LENGTH, bucket, by_symbol, common_step, keep_passing, poll_gate, total, windows_of_steps, with_windows

WINDOW_COLS = ["window_start", "window_end", "symbol"]

# Row order and poll identity of the landed quote table.
QUOTE_ORDER = ("poll_id", "quote_id")
QUOTE_POLL = ("poll_id",)


# ---------------------------------------------------------------- aggregates


def close_open_means(
    bars: DataFrame, length: str = LENGTH, slide: str | None = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Mean close and mean open per window and symbol, each over its own non-NULL
    values. One aggregate feeds both the moving average and the profit ranking."""
    cols = {"symbol", "open", "close", time_col}
    win = with_windows(bars.select(*sorted(cols)), length, slide, time_col)
    return win.groupBy(*WINDOW_COLS).agg(
        F.avg("close").alias("avg_close"), F.avg("open").alias("avg_open")
    )


def volume_totals(
    bars: DataFrame, length: str = LENGTH, slide: str | None = None, time_col: str = "ts"
) -> DataFrame:
    """Total volume per window and symbol, failing on bigint overflow."""
    cols = {"symbol", "volume", time_col}
    win = with_windows(bars.select(*sorted(cols)), length, slide, time_col)
    return win.groupBy(*WINDOW_COLS).agg(checked_sum("volume").alias("total_volume"))


# ---------------------------------------------------------------- finished analyses


def moving_average(
    bars: DataFrame, length: str = LENGTH, slide: str | None = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Simple moving average: mean close per window and symbol, ranked highest first."""
    means = close_open_means(bars, length, slide, time_col)
    return finish_moving_average(means)


def finish_moving_average(means: DataFrame) -> DataFrame:
    out = means.select(*WINDOW_COLS, F.col("avg_close").alias("avg_closing_price"))
    return rank_symbols(out, "avg_closing_price")


def max_profit(
    bars: DataFrame, length: str = LENGTH, slide: str | None = "5 minutes", time_col: str = "ts"
) -> DataFrame:
    """Maximum profit: mean close minus mean open per window and symbol, ranked; the
    difference of two separate means, never the mean of differences."""
    return finish_max_profit(close_open_means(bars, length, slide, time_col))


def finish_max_profit(means: DataFrame) -> DataFrame:
    out = means.select(
        *WINDOW_COLS,
        "avg_close",
        "avg_open",
        (F.col("avg_close") - F.col("avg_open")).alias("profit"),
    )
    return rank_symbols(out, "profit")


def highest_volume(
    bars: DataFrame, length: str = LENGTH, slide: str | None = None, time_col: str = "ts"
) -> DataFrame:
    """Traded volume per tumbling window and symbol, ranked; rank 1 is the one to buy."""
    return rank_symbols(volume_totals(bars, length, slide, time_col), "total_volume")


# ---------------------------------------------------------------- relative strength


def bar_changes(
    bars: DataFrame, order_cols: Sequence[str] = QUOTE_ORDER, time_col: str = "ts"
) -> DataFrame:
    """Pairs every bar with the bar before it in its symbol's order (``time_col``, then
    ``order_cols``) and adds ``prev_close``, ``prev_ts``, ``gain`` and ``loss``.

    The predecessor is found without putting a whole symbol in one task. Rows are
    ordered inside each (symbol, bar time) group, which also yields the group's last
    close; the first row of a group takes the last close of the symbol's previous bar
    time from a per-minute summary. The summary has one row per symbol and distinct
    bar time, so its size follows the time span, not the number of landed copies, and
    joining it back does not move the bars again. NULL-symbol rows get no predecessor.
    """
    t = F.col(time_col)
    order = [F.col(c) for c in order_cols]
    inside = Window.partitionBy("symbol", time_col).orderBy(*order)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stepped = bars.where(t.isNotNull()).select(
        *bars.columns,
        F.row_number().over(inside).alias("_rn"),
        F.lag("close").over(inside).alias("_lag"),
        F.last("close").over(whole).alias("_last"),
    )
    minutes = stepped.where((F.col("_rn") == 1) & F.col("symbol").isNotNull()).select("symbol", time_col, "_last")
    by_minute = Window.partitionBy("symbol").orderBy(time_col)
    prev_minute = minutes.select(
        "symbol",
        time_col,
        F.lag("_last").over(by_minute).alias("_pm_close"),
        F.lag(t).over(by_minute).alias("_pm_ts"),
    )
    joined = stepped.join(prev_minute, ["symbol", time_col], "left")
    first = F.col("_rn") == 1
    no_symbol = F.col("symbol").isNull()
    prev_close = (
        F.when(no_symbol, F.lit(None).cast("double")).when(first, F.col("_pm_close")).otherwise(F.col("_lag"))
    )
    prev_ts = F.when(no_symbol, F.lit(None).cast("timestamp")).when(first, F.col("_pm_ts")).otherwise(t)
    out = joined.withColumn("prev_close", prev_close).withColumn("prev_ts", prev_ts)
    gain, loss = gain_loss("close", "prev_close")
    return (
        out.withColumn("gain", gain)
        .withColumn("loss", loss)
        .drop("_rn", "_lag", "_last", "_pm_close", "_pm_ts")
    )


def step_changes(bars: DataFrame, step_us: int, order_cols: Sequence[str] = QUOTE_ORDER) -> DataFrame:
    """One row per symbol and step of bar time: its number of rows ``n``, the sums ``gain`` and
    ``loss`` of the changes between them, and the change ``gain_before`` and ``loss_before``
    from the symbol's step before. Rows without a symbol count, but do not change."""
    timed = bars.where(F.col("ts").isNotNull()).withColumn("step", bucket("ts", step_us))
    inside = Window.partitionBy("symbol", "step").orderBy("ts", *order_cols)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = F.col("symbol").isNotNull()
    rows = timed.select(
        "symbol",
        "step",
        "ts",
        *order_cols,
        F.row_number().over(inside).alias("_rn"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.when(named, F.col("close")).alias("_first"),
        F.when(named, F.last("close").over(whole)).alias("_last"),
        *[c.alias(n) for n, c in zip(("gain", "loss"), gain_loss("close", F.when(named, F.lag("close").over(inside))))],
    )
    sums = [F.sum(c).over(whole).alias(c) for c in ("gain", "loss")]
    steps = by_symbol(rows.select("symbol", "step", "_rn", "n", "_first", "_last", *sums).where("_rn = 1"))
    before = F.lag("_last").over(Window.partitionBy("symbol").orderBy("step"))
    changes = zip(("gain_before", "loss_before"), gain_loss("_first", before))
    return steps.select("symbol", "step", "n", "gain", "loss", *[c.alias(n) for n, c in changes])


def gain_loss_means(steps: DataFrame, step_us: int, length: str = LENGTH, slide: str | None = "1 minute") -> DataFrame:
    """Mean gain and loss per window and symbol from :func:`step_changes`. A window's first row
    has no row before it there, so the change into its first step does not count."""

    def mean(name: str):
        later = F.slice("held", F.lit(2), F.size("held"))
        inside = total("held", lambda s: s[name], F.lit(0.0))
        between = total(later, lambda s: s[f"{name}_before"], F.lit(0.0))
        return (inside + between) / total("held", lambda s: s["n"], F.lit(0).cast("long"))

    windows = windows_of_steps(steps, step_us, length, slide)
    return windows.select(*WINDOW_COLS, mean("gain").alias("avg_gain"), mean("loss").alias("avg_loss"))


def window_changes(
    bars: DataFrame,
    length: str = LENGTH,
    slide: str | None = "1 minute",
    time_col: str = "ts",
    order_cols: Sequence[str] = QUOTE_ORDER,
) -> DataFrame:
    """Copies each bar into its windows, then numbers a symbol's rows inside every
    window (``rn``) by ``ts`` (NULL first) and ``order_cols`` and pairs each row with
    the one numbered ``rn - 1``. Works for any window clock, including arrival time,
    where a window's rows need not be neighbours in bar time."""
    win = with_windows(bars, length, slide, time_col)
    w = Window.partitionBy("window_start", "symbol").orderBy(
        F.col("ts").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_cols]
    )
    prev = F.when(F.col("symbol").isNotNull(), F.lag("close").over(w))
    out = win.withColumn("rn", F.row_number().over(w)).withColumn("prev_close", prev)
    gain, loss = gain_loss("close", "prev_close")
    return out.withColumn("gain", gain).withColumn("loss", loss)


def finish_relative_strength(means: DataFrame, gate: DataFrame) -> DataFrame:
    """Gate, score and rank the mean gains and losses of each window and symbol."""
    kept = keep_passing(means, gate)
    scored = kept.select(*WINDOW_COLS, rsi_score("avg_gain", "avg_loss").alias("rsi"))
    return rank_symbols(scored, "rsi")


def relative_strength(
    bars: DataFrame,
    length: str = LENGTH,
    slide: str | None = "1 minute",
    time_col: str = "ts",
    order_cols: Sequence[str] = QUOTE_ORDER,
    poll_cols: Sequence[str] = QUOTE_POLL,
    min_polls: int = 10,
    gate_rows: DataFrame | None = None,
) -> DataFrame:
    """Relative strength index per window and symbol, for windows holding at least
    ``min_polls`` distinct polls over all symbols, ranked highest first.

    With windows over bar time (``time_col="ts"``) the predecessor of each bar is
    found once, before windowing (:func:`step_changes`); with any other clock each
    window is ordered on its own (:func:`window_changes`). ``gate_rows`` counts
    polls from other rows than the bars, such as every arrived line of a poll file.
    """
    if time_col == "ts":
        step_us = common_step(length, slide or length)
        steps = step_changes(bars.select("symbol", "ts", "close", *order_cols), step_us, order_cols)
        means = gain_loss_means(steps, step_us, length, slide)
    else:
        cols = ["symbol", "ts", "close", time_col, *order_cols]
        changes = window_changes(bars.select(*dict.fromkeys(cols)), length, slide, time_col, order_cols)
        means = changes.groupBy(*WINDOW_COLS).agg(
            F.avg("gain").alias("avg_gain"), F.avg("loss").alias("avg_loss")
        )
    gate_src = bars if gate_rows is None else gate_rows
    gate = poll_gate(gate_src.select(time_col, *poll_cols), length, slide, time_col, poll_cols, min_polls)
    return finish_relative_strength(means, gate)


def rsi_signals(ranked: DataFrame) -> DataFrame:
    """Labels each RSI as overbought (above 70), oversold (below 30) or neutral."""
    return ranked.select(*WINDOW_COLS, "rsi", rsi_signal("rsi").alias("signal"))


# ---------------------------------------------------------------- one-pass scorecard


def window_scorecard(
    bars: DataFrame,
    length: str = LENGTH,
    order_cols: Sequence[str] = QUOTE_ORDER,
    poll_cols: Sequence[str] = QUOTE_POLL,
    min_polls: int = 10,
) -> DataFrame:
    """All four metrics of each tumbling window and symbol from one aggregate over the
    bars; RSI is NULL where the window fails the poll gate."""
    cols = ["symbol", "ts", "open", "close", "volume", *order_cols]
    changes = bar_changes(bars.select(*dict.fromkeys(cols)), order_cols)
    win = with_windows(changes, length, None)
    inside = F.col("prev_ts") >= F.col("window_start")
    agg = win.groupBy(*WINDOW_COLS).agg(
        F.avg("close").alias("avg_closing_price"),
        F.avg("open").alias("_avg_open"),
        checked_sum("volume").alias("total_volume"),
        F.avg(F.when(inside, F.col("gain")).otherwise(F.lit(0.0))).alias("_avg_gain"),
        F.avg(F.when(inside, F.col("loss")).otherwise(F.lit(0.0))).alias("_avg_loss"),
    )
    gate = poll_gate(bars.select("ts", *poll_cols), length, None, "ts", poll_cols, min_polls)
    passing = gate.select("window_start", "passes")
    rsi = F.when(F.col("passes"), rsi_score("_avg_gain", "_avg_loss"))
    return agg.join(passing, "window_start", "left").select(
        *WINDOW_COLS,
        "avg_closing_price",
        (F.col("avg_closing_price") - F.col("_avg_open")).alias("profit"),
        rsi.alias("rsi"),
        "total_volume",
    )
