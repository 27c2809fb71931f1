"""Continuous ingest of poll files, a streaming upsert of landed bars, and
watermark-bounded de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.schemas import POLL_BAR_COLUMNS, QUOTE_BARS
from quotewin.sinks.tables import merge_latest
from quotewin.sources.polls import NO_FILE_TOO_OLD, quotes_and_bad_lines, quotes_to_bars, stream_landing


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Writes one micro-batch's rows into its own partition; a replayed batch
    overwrites its partition with the same rows, so each row is stored once."""
    (
        df.withColumn("epoch", F.lit(epoch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(path)
    )


def ingest_poll_files(
    spark: SparkSession, landing: str, out: str, max_files: int | None = None, every: str | None = None
):
    """Ingests the poll files of a landing folder; see :func:`ingest_lines`."""
    return ingest_lines(stream_landing(spark, landing, max_files), out, every)


def ingest_lines(lines: DataFrame, out: str, every: str | None = None):
    """Appends the typed bars of newly landed poll lines to ``<out>/bars`` and lines
    without bars to ``<out>/bad_lines``, exactly once across stops and restarts.
    ``every=None`` processes what is present now and stops."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed = quotes_and_bad_lines(batch).persist()
        try:
            bars = quotes_to_bars(parsed.where("reason is null")).select(*POLL_BAR_COLUMNS)
            _write_epoch(bars, f"{out}/bars", epoch_id)
            bad = parsed.where("reason is not null").select("file_path", "line_no", "modified_ts", "reason", "value")
            _write_epoch(bad, f"{out}/bad_lines", epoch_id)
        finally:
            parsed.unpersist()

    writer = (
        lines.writeStream.option("checkpointLocation", f"{out}/checkpoint_dir/ingest")
        .queryName("poll_ingest")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("epoch")


def stream_bars(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Landed bars as a stream of Parquet files, oldest first."""
    reader = spark.readStream.schema(QUOTE_BARS).option("maxFileAge", NO_FILE_TOO_OLD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def upsert_stream(spark: SparkSession, bars: DataFrame, table: str, checkpoint: str, every: str | None = None):
    """Merges every micro-batch into the stored table keyed by (symbol, ts), keeping
    each bar's latest revision. Merging is idempotent, so a replayed batch changes
    nothing."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        merge_latest(spark, batch, table)

    writer = bars.writeStream.option("checkpointLocation", checkpoint).queryName("bars_upsert").foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def dedupe_stream(bars: DataFrame, delay: str = "2 minutes") -> DataFrame:
    """Passes each (symbol, ts) once among the rows that land within ``delay`` of its
    first arrival. The watermark is on arrival time, which a landing stream follows,
    so a bar seen for the first time is never dropped however old its minute; the
    state holds a key only until the watermark passes its first arrival plus the delay."""
    return bars.withWatermark("arrival_ts", delay).dropDuplicatesWithinWatermark(["symbol", "ts"])


def write_deduped(bars: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Writes the de-duplicated stream to Parquet with the exactly-once file sink."""
    writer = (
        dedupe_stream(bars)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("bars_dedupe")
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()
