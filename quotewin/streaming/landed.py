"""The stored lines of a poll-file stream, and the jobs that follow it.

A stream reads and parses each file once and adds its quotes to a stored table. The steps of
a job then bring their own tables up to date from it: window rankings, late arrivals,
alerts. The stored quotes are the only state there is. They are held once each, and nothing
is ever too late for them, since a step can always read an old window again.

Every micro-batch writes partitions of its own number. A batch that is repeated after a
failure overwrites them with the same rows, so each row is stored once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotewin.operators.windows import bucket
from quotewin.sinks.tables import read_or_none
from quotewin.sources.polls import line_items

DAY = 86_400_000_000
SCHEMA = (
    "file_path string, line_no int, position int, is_bar boolean, symbol string, ts timestamp, open double, "
    "close double, volume long, arrival_ts timestamp, day int, epoch int"
)


def write_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replaces the partitions that ``rows`` has rows for."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


class Landed:
    """All lines that have landed so far, under ``out``. ``clock`` is the time that prunes
    reads: ``arrival_ts`` or ``ts``."""

    def __init__(self, spark: SparkSession, out: str, clock: str) -> None:
        self.spark, self.out, self.clock = spark, out.rstrip("/"), clock

    def append(self, lines: DataFrame, epoch: int) -> None:
        day = bucket(self.clock, DAY).cast("int")
        items = line_items(lines).withColumn("day", day).withColumn("epoch", F.lit(epoch))
        write_partitions(items, f"{self.out}/landed", "day", "epoch")

    def items(self) -> DataFrame:
        """A row for each quote, and one with ``is_bar`` false for a line without quotes."""
        return self.spark.read.schema(SCHEMA).parquet(f"{self.out}/landed")

    def batch(self, epoch: int) -> DataFrame:
        return self.items().where(F.col("epoch") == epoch)

    def last_epoch(self) -> int | None:
        return self.items().agg(F.max("epoch")).first()[0]

    def note(self, name: str, number: int, **values: Any) -> None:
        """Keeps a few values of a step for its next batches."""
        row = self.spark.createDataFrame([Row(**values)], ", ".join(f"{v} long" for v in values))
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.out}/notes/{name}/{number}")

    def noted(self, name: str, number: int) -> Row | None:
        kept = read_or_none(self.spark, f"{self.out}/notes/{name}/{number}") if number >= 0 else None
        return None if kept is None else kept.first()


class Step(Protocol):
    """Keeps one result up to date with the landed lines."""

    def update(self, landed: Landed, epoch: int) -> None:
        """Takes in the lines of one micro-batch. A repeated batch changes nothing."""

    def finish(self, landed: Landed, epoch: int) -> None:
        """Takes note that no line follows those of ``epoch`` for now."""


def follow(lines: DataFrame, out: str, clock: str, steps: Sequence[Step], every: str | None = None) -> StreamingQuery:
    """Starts a stream of lines that updates all steps after each micro-batch. Its progress is
    kept under ``<out>/checkpoint_dir`` and resumes from there. ``every=None`` processes what
    is present now and ends."""
    landed = Landed(lines.sparkSession, out, clock)

    def take(batch: DataFrame, epoch: int) -> None:
        landed.append(batch, epoch)
        for step in steps:
            step.update(landed, epoch)

    writer = lines.writeStream.option("checkpointLocation", f"{landed.out}/checkpoint_dir").foreachBatch(take)
    return (writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)).start()


def replay(lines: DataFrame, out: str, clock: str, steps: Sequence[Step]) -> None:
    """Processes the lines present now, then lets the steps finish: the end of the input
    closes what further lines would have closed."""
    follow(lines, out, clock, steps).awaitTermination()
    landed = Landed(lines.sparkSession, out, clock)
    last = landed.last_epoch()
    if last is not None:
        for step in steps:
            step.finish(landed, last)


def watch(lines: DataFrame, out: str, clock: str, steps: Sequence[Step], run_for: float, every: str) -> None:
    """Follows the lines for ``run_for`` seconds. Windows that are still open then wait for the
    next run."""
    query = follow(lines, out, clock, steps, every)
    try:
        query.awaitTermination(int(run_for))
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


class Series:
    """A stored table in the order of one of its time columns. An edition holds the rows from
    some time on. As long as lines land in order, it starts where the one before ended; an
    older line starts an edition further back, which then replaces what stood from there on."""

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str) -> None:
        self.spark, self.path, self.schema, self.column = spark, path, schema, column

    def write(self, rows: DataFrame, edition: int, since: int) -> None:
        if not self.read(edition).where(F.unix_micros(self.column) >= since).isEmpty():
            start = self.spark.createDataFrame([(since, edition)], "since long, edition int")
            write_partitions(start.coalesce(1), f"{self.path}/restarts", "edition")
        write_partitions(rows.withColumn("edition", F.lit(edition)), f"{self.path}/rows", "edition")

    def read(self, until: int | None = None) -> DataFrame:
        """The rows that count, or those that counted before edition ``until``."""
        if read_or_none(self.spark, f"{self.path}/rows") is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(f"{self.schema}, edition int").parquet(f"{self.path}/rows")
        restarts = read_or_none(self.spark, f"{self.path}/restarts")
        if until is not None:
            rows = rows.where(F.col("edition") < until)
            restarts = None if restarts is None else restarts.where(F.col("edition") < until)
        if restarts is not None:
            # One row for each time that lines came out of order.
            later = (restarts["edition"] > rows["edition"]) & (F.unix_micros(rows[self.column]) >= restarts["since"])
            rows = rows.join(restarts, later, "left_anti")
        return rows.drop("edition")
