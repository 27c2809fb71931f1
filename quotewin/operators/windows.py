"""Window assignment and the per-window poll gate.

A window is a grouping key, ``[window_start, window_end)`` aligned to the Unix
epoch, so one plan covers every window and symbol with no loop on the driver.
Sliding windows are planned by Spark as an ``Expand`` that copies each row into
the ``length / slide`` windows that contain it; project before calling these so
that only the needed columns are copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = "10 minutes"


def with_windows(
    df: DataFrame, length: str = LENGTH, slide: str | None = None, time_col: str = "ts"
) -> DataFrame:
    """Adds ``window_start`` and ``window_end``: one output row per window that holds
    the row's ``time_col``. ``slide=None`` gives tumbling windows. Rows whose time is
    NULL fall in no window."""
    t = F.col(time_col)
    w = F.window(t, length, slide) if slide else F.window(t, length)
    return (
        df.where(t.isNotNull())
        .withColumn("_window", w)
        .withColumn("window_start", F.col("_window.start"))
        .withColumn("window_end", F.col("_window.end"))
        .drop("_window")
    )


_UNIT_US = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_us(text: str) -> int:
    """Microseconds of a duration written as ``<n> <unit>``, such as ``10 minutes``."""
    number, unit = text.split()
    return int(number) * _UNIT_US[unit.lower().rstrip("s")]


def bucket(col: str | Column, step_us: int) -> Column:
    """Index of the epoch-aligned step holding an instant: floor(micros / step)."""
    c = F.col(col) if isinstance(col, str) else col
    us = F.unix_micros(c)
    return ((us - F.pmod(us, F.lit(step_us))) / F.lit(step_us)).cast("long")


def bounds(k: str, step_us: int, length_us: int) -> list[Column]:
    """``window_start`` and ``window_end`` of the window starting at step ``k``."""
    start = F.timestamp_micros(F.col(k) * F.lit(step_us))
    return [start.alias("window_start"), F.timestamp_micros(F.col(k) * F.lit(step_us) + F.lit(length_us)).alias("window_end")]


def common_step(*durations: str) -> int:
    """The longest step, in microseconds, that all durations are whole multiples of."""
    return gcd(*[duration_us(d) for d in durations])


def by_symbol(steps: DataFrame) -> DataFrame:
    """Brings the steps of each symbol together. They are few, but give many windows; a fixed
    number of partitions keeps Spark from joining them into a few large tasks."""
    return steps.repartition(int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")


def windows_of_steps(steps: DataFrame, step_us: int, length: str = LENGTH, slide: str | None = None) -> DataFrame:
    """One row per symbol and window from one row per symbol and ``step``, the :func:`bucket` of
    its time; ``step_us`` divides the window's length and slide. ``held`` lists the steps in the
    window, in order, with all their columns.

    Each step answers for the windows in which it is the symbol's first, so every window comes
    up once and nothing is copied and aggregated again. A symbol has at most one row a step,
    so following it in one task stays small."""
    n, every = duration_us(length) // step_us, duration_us(slide or length) // step_us
    order = Window.partitionBy("symbol").orderBy("step")
    values = F.struct(*[c for c in steps.columns if c != "symbol"])
    first = F.greatest(F.lag("step").over(order) + 1, F.col("step") - (n - 1))
    ahead = F.collect_list(values).over(order.rangeBetween(0, n - 1))
    starts = steps.select("symbol", "step", first.alias("_first"), ahead.alias("_ahead")).select(
        "symbol", "_ahead", F.explode(F.sequence("_first", "step")).alias("_k")
    )
    starts = starts.where(F.pmod("_k", F.lit(every)) == 0)
    held = F.filter("_ahead", lambda s: s["step"] < F.col("_k") + n)
    return starts.select(*bounds("_k", step_us, n * step_us), "symbol", held.alias("held"))


def total(held: str | Column, value: Callable[[Column], Column], zero: Column) -> Column:
    """Adds up a value of the listed steps, in their order."""
    return F.aggregate(held, zero, lambda acc, s: acc + value(s))


def poll_gate(
    rows: DataFrame,
    length: str = LENGTH,
    slide: str | None = "1 minute",
    time_col: str = "ts",
    poll_cols: Sequence[str] = ("poll_id",),
    min_polls: int = 10,
) -> DataFrame:
    """Counts, per window, the distinct polls and the rows, all symbols together, and
    says whether the window holds at least ``min_polls`` polls.

    A distinct count over sliding windows would copy every (poll, step) pair into each
    of its windows. Instead each pair answers for the window starts after its poll's
    previous step and no earlier than ``length`` before it; these ranges are disjoint
    within a poll and cover exactly the windows the poll is in, so the per-window count
    becomes a sum over (step, range) groups, of which there are at most a few per step.
    The only shuffle of the data is of the distinct pairs, grouped by poll.
    """
    length_us = duration_us(length)
    step_us = duration_us(slide) if slide else length_us
    if length_us % step_us:
        return _poll_gate_by_copies(rows, length, slide, time_col, poll_cols, min_polls)
    n = length_us // step_us
    timed = rows.where(F.col(time_col).isNotNull())
    m = bucket(time_col, step_us).alias("_m")
    # A NULL poll id is no poll, as in a distinct count; a key of several columns is a
    # struct, which is never NULL.
    keyed = timed.where(F.col(poll_cols[0]).isNotNull()) if len(poll_cols) == 1 else timed
    pairs = keyed.select(*poll_cols, m).distinct()
    by_poll = Window.partitionBy(*poll_cols).orderBy("_m")
    lo = F.greatest(F.lag("_m").over(by_poll) + 1, F.col("_m") - (n - 1))
    spans = pairs.select("_m", lo.alias("_lo")).groupBy("_m", "_lo").agg(F.count(F.lit(1)).alias("_c"))
    polls = (
        spans.select(F.explode(F.sequence("_lo", "_m")).alias("_k"), "_c")
        .groupBy("_k")
        .agg(F.sum("_c").alias("n_polls"))
    )
    per_step = timed.groupBy(m).agg(F.count(F.lit(1)).alias("_r"))
    counts = (
        per_step.select(F.explode(F.sequence(F.col("_m") - (n - 1), F.col("_m"))).alias("_k"), "_r")
        .groupBy("_k")
        .agg(F.sum("_r").alias("n_rows"))
    )
    out = counts.join(polls, "_k", "left").select(
        *bounds("_k", step_us, length_us),
        F.coalesce(F.col("n_polls"), F.lit(0)).cast("long").alias("n_polls"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )
    return out.withColumn("passes", F.col("n_polls") >= F.lit(min_polls))


def _poll_gate_by_copies(
    rows: DataFrame, length: str, slide: str | None, time_col: str, poll_cols: Sequence[str], min_polls: int
) -> DataFrame:
    """The gate for windows whose length is not a whole number of slides: each distinct
    (time, poll) pair is copied into its windows and counted there."""
    polls = [F.col(c) for c in poll_cols]
    per_poll = rows.groupBy(time_col, *poll_cols).agg(F.count(F.lit(1)).alias("_n"))
    windowed = with_windows(per_poll, length, slide, time_col)
    poll_key = F.struct(*polls) if len(polls) > 1 else polls[0]
    return windowed.groupBy("window_start", "window_end").agg(
        F.count_distinct(poll_key).alias("n_polls"),
        F.sum("_n").alias("n_rows"),
    ).withColumn("passes", F.col("n_polls") >= F.lit(min_polls))


def keep_passing(df: DataFrame, gate: DataFrame) -> DataFrame:
    """Keeps the rows of windows that pass the gate. The gate holds one row per window,
    so it is small next to the data; Spark's adaptive planner broadcasts it when its
    measured size allows and shuffles otherwise."""
    passing = gate.where(F.col("passes")).select("window_start")
    return df.join(passing, "window_start", "left_semi")
