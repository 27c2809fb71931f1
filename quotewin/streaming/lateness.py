"""Quotes that land behind the event-time watermark, reported as they come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.operators.bars import behind_watermark
from quotewin.streaming.landed import DAY, Landed, Series

SCHEMA = (
    "file_path string, line_no int, position int, symbol string, ts timestamp, arrival_ts timestamp, "
    "watermark timestamp, windows_missed int"
)
BEFORE_ALL = -(1 << 62)


class LateArrivals:
    """Stores every quote that lands too late for a window it belongs to. The greatest bar time
    so far is carried from batch to batch. When files come out of order, the quotes that landed
    after the oldest of them are judged again, so batches and restarts do not matter."""

    def __init__(self, delay: str = "2 minutes") -> None:
        self.delay = delay

    def update(self, landed: Landed, epoch: int) -> None:
        arrival, time = F.unix_micros("arrival_ts"), F.unix_micros("ts")
        items = landed.items().where(F.col("is_bar") & F.col("ts").isNotNull())
        first, last, high = items.where(F.col("epoch") == epoch).agg(F.min(arrival), F.max(arrival), F.max(time)).first()
        kept = landed.noted("lateness", epoch - 1)
        if first is not None:
            # The last batch that ended before this one's first arrival knows the time so far,
            # but for what landed before that arrival since.
            before, number = kept, epoch - 1
            while before is not None and before.last >= first:
                number -= 1
                before = landed.noted("lateness", number)
            since = items.where((F.col("epoch") > number) & (arrival < first)).agg(F.max(time)).first()[0]
            known = max((t for t in (since, before and before.high) if t is not None), default=BEFORE_ALL)
            bars = items.where((F.col("day") >= first // DAY) & (arrival >= first))
            late = behind_watermark(bars, self.delay, None if known == BEFORE_ALL else known)
            self.table(landed.spark, landed.out).write(late.select(*late_columns()), epoch, first)
        seen = [(last, high)] if first is not None else []
        seen += [(kept.last, kept.high)] if kept else []
        landed.note("lateness", epoch, **{n: max((s[i] for s in seen), default=BEFORE_ALL) for i, n in enumerate(("last", "high"))})

    def finish(self, landed: Landed, epoch: int) -> None:
        """The end of the input makes no quote late."""

    @staticmethod
    def table(spark: SparkSession, out: str) -> Series:
        return Series(spark, f"{out.rstrip('/')}/late_arrivals", SCHEMA, "arrival_ts")


def late_columns() -> list[str]:
    return [field.split()[0] for field in SCHEMA.split(", ")]


def read_late_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """All late quotes of the stream that writes to ``out``, each once."""
    return LateArrivals.table(spark, out).read()
