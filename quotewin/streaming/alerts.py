"""Alerts when a stock turns overbought, oversold or neutral again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewin.functions import rsi_signal
from quotewin.streaming.analyses import read_edition, read_results
from quotewin.streaming.landed import Landed, Series

SCHEMA = "window_start timestamp, window_end timestamp, symbol string, rsi double, previous_signal string, signal string"


def signal_changes(strengths: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The rows of an RSI ranking whose signal differs from that of the symbol's row before, a
    first row's from ``neutral``. ``known`` holds each symbol's last alert before these rows.
    NULL is a symbol of its own."""
    rows = strengths.select("window_start", "window_end", "symbol", "rsi", rsi_signal("rsi").alias("signal"), F.lit(True).alias("new"))
    if known is not None:
        rows = rows.unionByName(known.select("window_start", "window_end", "symbol", "rsi", "signal", F.lit(False).alias("new")))
    order = Window.partitionBy("symbol").orderBy("window_start")
    changes = rows.withColumn("previous_signal", F.coalesce(F.lag("signal").over(order), F.lit("neutral")))
    return changes.where(F.col("new") & (F.col("signal") != F.col("previous_signal"))).select(
        "window_start", "window_end", "symbol", "rsi", "previous_signal", "signal"
    )


class SignalAlerts:
    """Adds the alerts of newly ranked windows; comes after ``Rankings`` with ``rsi``. A symbol's
    last alert tells its signal, so the stored alerts are all that needs remembering. If an old
    window was ranked anew, the alerts from there on are worked out again."""

    def update(self, landed: Landed, epoch: int) -> None:
        self._take(landed, 2 * epoch)

    def finish(self, landed: Landed, epoch: int) -> None:
        self._take(landed, 2 * epoch + 1)

    def _take(self, landed: Landed, edition: int) -> None:
        since = read_edition(landed.spark, landed.out, "rsi", edition).agg(F.min(F.unix_micros("window_start"))).first()[0]
        if since is None:
            return
        table = self.table(landed.spark, landed.out)
        earlier = table.read(edition).where(F.unix_micros("window_start") < since)
        row = F.struct("window_start", "window_end", "rsi", "signal")
        known = earlier.groupBy("symbol").agg(F.max_by(row, "window_start").alias("last")).select("symbol", "last.*")
        table.write(signal_changes(read_results(landed.spark, landed.out, "rsi", since), known), edition, since)

    @staticmethod
    def table(spark: SparkSession, out: str) -> Series:
        return Series(spark, f"{out.rstrip('/')}/alerts", SCHEMA, "window_start")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts of the stream that writes to ``out``, each once."""
    return SignalAlerts.table(spark, out).read()
