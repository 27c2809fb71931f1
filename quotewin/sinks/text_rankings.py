"""Each window's whole ranking as one ordered text file in its own folder.

Layout: ``<out>/<analysis>/window_key=<window end, yyyy-MM-dd_HH-mm-ss UTC>/part-*``.
Lines are ``[symbol,metric,...]`` in rank order. Rows are hash-partitioned by the
window key so that one task writes one window's file, and sorted by (key, rank)
inside the task, which the partitioned writer keeps. Dynamic partition overwrite
replaces only the windows being written, so a rewrite leaves one file per folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.functions import row_text, utc_text

# The columns of each analysis's text lines, after the symbol.
LINE_COLUMNS = {
    "sma": ["avg_closing_price"],
    "mps": ["avg_close", "avg_open", "profit"],
    "rsi": ["rsi"],
    "hvt": ["total_volume"],
}

KEY_FORMAT = "yyyy-MM-dd_HH-mm-ss"


def window_key(col: str = "window_end"):
    """Folder key of a window: its end as UTC text."""
    return utc_text(col, KEY_FORMAT)


def ranking_lines(ranked: DataFrame, analysis: str) -> DataFrame:
    """A ranking as ``window_key, rank, line`` rows."""
    return ranked.select(
        window_key().alias("window_key"),
        "rank",
        row_text("symbol", *LINE_COLUMNS[analysis]).alias("line"),
    )


def write_ranked(ranked: DataFrame, out: str, analysis: str) -> str:
    """Writes one ordered text file per window of one analysis under ``<out>/<analysis>``."""
    path = f"{out.rstrip('/')}/{analysis}"
    lines = ranking_lines(ranked, analysis)
    # Opening the files takes longer than filling them. A fixed number of partitions keeps Spark
    # from joining them into a few tasks that open thousands of files each.
    tasks = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartition(tasks, "window_key")
        .sortWithinPartitions("window_key", "rank")
        .select("window_key", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_key")
        .text(path)
    )
    return path


def read_ranked(spark: SparkSession, out: str, analysis: str) -> DataFrame:
    """Reads the files of one analysis back as ``analysis, window_key, line_no, symbol,
    line``, numbering the lines of each file from 1."""
    path = f"{out.rstrip('/')}/{analysis}"
    files = spark.read.text(path, wholetext=True)
    parts = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    rows = files.select("window_key", F.posexplode(parts).alias("_pos", "line"))
    first = F.regexp_extract("line", r"^\[([^,\]]*)", 1)
    return rows.select(
        F.lit(analysis).alias("analysis"),
        F.col("window_key").cast("string").alias("window_key"),
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.when(first != "null", first).alias("symbol"),
        "line",
    )
