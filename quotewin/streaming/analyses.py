"""The four analyses on a stream of poll files.

The rankings of a window are stored when it closes: when a line has landed that is later
than the window's end by more than a delay, or when a replay's input ends. A line that
belongs to a window already stored has it ranked and stored anew, so nothing is lost to
lateness. Without a delay, windows are stored from their first quote on and renewed with
each further one.

Each time, the batch analyses run over the landed lines of just the windows concerned, so
streams and batches agree. A ranking goes to three places: a results table, whose latest
edition of a window counts; one ordered text file per window; and the console.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.operators import indicators as ind
from quotewin.operators.windows import bucket, duration_us, with_windows
from quotewin.plans.ingest import POLL_IDENTITY, POLL_ORDER
from quotewin.plans.rankings import ANALYSES, CONSOLE_ROWS, TITLE, four_analyses
from quotewin.sinks.console import show_ranked
from quotewin.sinks.text_rankings import LINE_COLUMNS, write_ranked
from quotewin.sources.polls import stream_landing
from quotewin.streaming.landed import DAY, Landed, replay as replay_lines, watch, write_partitions

LENGTH = duration_us(ind.LENGTH)
MINUTE = duration_us("1 minute")
#: Before and after all times, in microseconds.
NEVER, ALWAYS = -(1 << 62), 1 << 62
RESULT_SCHEMA = {
    "sma": "avg_closing_price double",
    "mps": "avg_close double, avg_open double, profit double",
    "rsi": "rsi double",
    "hvt": "total_volume long",
}


class Rankings:
    """Keeps the rankings of all windows over the stream's clock under ``<out>``.
    ``delay=None`` stores windows before they close."""

    def __init__(self, analyses: Sequence[str] = ANALYSES, delay: str | None = "1 minute", show: bool = True) -> None:
        self.analyses, self.show = tuple(analyses), show
        self.delay = None if delay is None else duration_us(delay)

    def update(self, landed: Landed, epoch: int) -> None:
        # Editions are even for micro-batches and odd for the ends of replays.
        edition = 2 * epoch
        kept = landed.noted("rankings", edition - 1) or landed.noted("rankings", edition - 2)
        before = kept.closed if kept else NEVER
        latest = landed.batch(epoch).agg(F.max(F.unix_micros(landed.clock))).first()[0]
        if self.delay is None:
            before = closed = ALWAYS
        else:
            closed = max(before, NEVER if latest is None else latest - self.delay)
        self._store(landed, edition, before, closed, landed.batch(epoch).where(F.unix_micros(landed.clock) < before))
        landed.note("rankings", edition, closed=closed)

    def finish(self, landed: Landed, epoch: int) -> None:
        if self.delay is None:
            return
        edition = 2 * epoch + 1
        before = (landed.noted("rankings", edition) or landed.noted("rankings", edition - 1)).closed
        latest = landed.items().where(self._since(landed, before)).agg(F.max(F.unix_micros(landed.clock))).first()[0]
        closed = before if latest is None else latest // MINUTE * MINUTE + LENGTH
        if closed > before:
            self._store(landed, edition, before, closed, None)
            landed.note("rankings", edition, closed=closed)

    @staticmethod
    def _since(landed: Landed, before: int):
        """Lines that a window ending after ``before`` can hold."""
        start = max(before - LENGTH, NEVER)
        return (F.col("day") >= start // DAY) & (F.unix_micros(landed.clock) >= start)

    def _store(self, landed: Landed, edition: int, before: int, closed: int, late: DataFrame | None) -> None:
        """Ranks and stores the windows that end after ``before`` and not after ``closed``, and
        those up to ``closed`` that hold a ``late`` line."""
        slots = [] if late is None else [r[0] for r in late.select(bucket(landed.clock, LENGTH)).distinct().collect()]
        near = {s + i for s in slots for i in (-1, 0, 1)}
        days = {s * LENGTH // DAY for s in near}
        wanted = self._since(landed, before) | (F.col("day").isin(days) & bucket(landed.clock, LENGTH).isin(near))
        items = landed.items().where(wanted)
        end = F.unix_micros("window_end")
        due = (end > before) & (end <= closed)
        if slots:
            touched = with_windows(late.select(landed.clock).distinct(), ind.LENGTH, "1 minute", landed.clock)
            touched = touched.select("window_start", F.lit(True).alias("touched")).distinct()
            due = due | (F.col("touched") & (end <= closed))
        rankings = four_analyses(items.where("is_bar"), landed.clock, POLL_ORDER, POLL_IDENTITY, gate_rows=items)
        for analysis in self.analyses:
            ranked = rankings[analysis]
            if slots:
                ranked = ranked.join(touched, "window_start", "left")
            rows = ranked.where(due).drop("touched").withColumns(
                {"day": bucket("window_start", DAY).cast("int"), "edition": F.lit(edition)}
            )
            write_partitions(rows, f"{landed.out}/results/{analysis}", "day", "edition")
            stored = read_edition(landed.spark, landed.out, analysis, edition)
            write_ranked(stored, landed.out, analysis)
            if self.show:
                show_ranked(stored, TITLE[analysis], CONSOLE_ROWS[analysis], ["symbol", *LINE_COLUMNS[analysis]])


def _results(spark: SparkSession, out: str, analysis: str) -> DataFrame:
    schema = f"window_start timestamp, window_end timestamp, symbol string, {RESULT_SCHEMA[analysis]}, rank int, day int, edition int"
    return spark.read.schema(schema).parquet(f"{out.rstrip('/')}/results/{analysis}")


def read_edition(spark: SparkSession, out: str, analysis: str, edition: int) -> DataFrame:
    """What one micro-batch, or the end of a replay, has ranked."""
    return _results(spark, out, analysis).where(F.col("edition") == edition)


def read_results(spark: SparkSession, out: str, analysis: str, since: int = NEVER) -> DataFrame:
    """The stored ranking of every window that starts at ``since`` (in microseconds) or later,
    as its latest edition gives it."""
    rows = _results(spark, out, analysis)
    if since > NEVER:
        rows = rows.where((F.col("day") >= since // DAY) & (F.unix_micros("window_start") >= since))
    latest = rows.groupBy("day", "window_start").agg(F.max("edition").alias("edition"))
    return rows.join(latest, ["day", "window_start", "edition"], "left_semi").drop("day", "edition")


def run_all(
    spark: SparkSession,
    landing: str,
    out: str,
    run_for: float = 1810,
    replay: bool = False,
    time_col: str = "arrival_ts",
    delay: str | None = "1 minute",
    analyses: Sequence[str] = ANALYSES,
    show: bool = True,
    max_files: int | None = None,
    every: str = "60 seconds",
) -> None:
    """Ranks the quotes of a landing folder as its files come in, for ``run_for`` seconds, or
    all that are present when ``replay`` is set."""
    lines, steps = stream_landing(spark, landing, max_files), [Rankings(analyses, delay, show)]
    if replay:
        replay_lines(lines, out, time_col, steps)
    else:
        watch(lines, out, time_col, steps, run_for, every)
