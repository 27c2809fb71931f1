"""Poll files: one JSON line per poll, an array of quotes, landed in a folder.

The landing folder is read as whole files with their path and modification time,
split into numbered lines, then parsed as strict JSON. A line that is an
array gives one quote per object element; a bare object gives one quote; anything
else (``[]``, truncated text, a non-object) gives none and is set aside with a reason.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewin.functions import allow_repeated_keys, strict_json, to_price, to_volume, unmarked, wall_time
from quotewin.schemas import POLL_BAR_COLUMNS, POLL_LINES, PRICE_FIELDS

#: Longer than any file can be older than the newest one, so that none is passed over.
NO_FILE_TOO_OLD = "100000d"

LINE_COLS = ["file_path", "line_no", "modified_ts", "value"]
#: The fields that are read of a quote, all as text.
QUOTE = f"struct<symbol:string,timestamp:string,priceData:struct<{','.join(f'{name}:string' for name in PRICE_FIELDS)}>>"
QUOTE_TEXT_COLS = ["symbol", "timestamp", *PRICE_FIELDS]


def _file_lines(files: DataFrame, root: str | None) -> DataFrame:
    """Whole-file rows (``value``, ``_metadata``) to one row per line, numbered from 1.
    A final line break does not start another line."""
    path = F.col("_metadata.file_path")
    if root is not None:
        base = root.rstrip("/")
        name = base.rsplit("/", 1)[-1]
        # Paths are reported relative to the landing folder's parent: <name>/... The whole
        # root is matched, since its last name may occur above or below it as well.
        whole = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", base).strip("/")
        rel = F.regexp_extract(path, r"^.*?/" + _quote_re(whole) + r"/(.*)$", 1)
        path = F.concat(F.lit(name + "/"), rel)
    parts = F.split(F.col("value"), "\n")
    body = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select(
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.posexplode(body).alias("_pos", "value"),
    )
    return lines.select("file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "modified_ts", "value")


def _quote_re(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_landing(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """Reads every file under ``folder`` (recursively) as numbered lines with path and
    modification time; paths come back relative to the folder's parent."""
    files = (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("value", "_metadata")
    )
    return _file_lines(files, folder)


def stream_landing(
    spark: SparkSession, folder: str, max_files: int | None = None, pattern: str = "*.json"
) -> DataFrame:
    """The landing folder as a stream of new files, oldest modification first, split
    into numbered lines. ``max_files`` bounds the files of one micro-batch."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", NO_FILE_TOO_OLD)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.load(folder).select("value", "_metadata")
    return _file_lines(files, folder)


def stream_lines(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines that were stored as Parquet files, as a stream: the same columns as
    :func:`stream_landing` gives, with arrival times as they were stored."""
    reader = spark.readStream.schema(POLL_LINES).option("maxFileAge", NO_FILE_TOO_OLD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder).select(*LINE_COLS)


def line_objects(lines: DataFrame) -> DataFrame:
    """Adds ``_n``, the number of elements when the line is an array, and ``_objects``, the
    quotes of its object elements with their 0-based position; a bare object is the single
    element at position 0. Each text is parsed once, in its own projection: Spark keeps a
    projection whose costly output is used more than once. All fields of a line are taken out
    together, without a copy of each element."""
    allow_repeated_keys(lines.sparkSession)
    keep = list(lines.columns)
    parsed = lines.select(*keep, strict_json("value").alias("_json"))
    # An element that is no object gives NULL, and so does a field that is missing.
    split = parsed.select(*keep, "_json", F.try_variant_get("_json", "$", f"array<{QUOTE}>").alias("_arr"))
    quotes = F.when(F.col("_arr").isNotNull(), F.col("_arr")).otherwise(F.array(F.try_variant_get("_json", "$", QUOTE)))
    indexed = F.transform(quotes, lambda e, i: F.struct(i.alias("pos"), e.alias("quote")))
    objects = F.filter(indexed, lambda x: x["quote"].isNotNull())
    return split.select(*keep, F.size("_arr").alias("_n"), objects.alias("_objects"))


def quote_texts(quote: str, marked: bool = False) -> dict[str, Column]:
    """The fields of a quote as text, by column name. ``marked`` prices tell numbers from
    text, as :func:`json_value` does."""
    texts = {name: unmarked(f"{quote}.{name}") for name in ("symbol", "timestamp")}
    prices = {name: F.col(f"{quote}.priceData.{name}") for name in PRICE_FIELDS}
    return texts | {name: price if marked and name != "volume" else unmarked(price) for name, price in prices.items()}


def parse_poll_lines(lines: DataFrame, marked: bool = False) -> DataFrame:
    """One row per quote of every line, each field kept as text: a JSON string as is,
    a JSON number as its literal, null or a missing field as NULL. Columns
    ``file_path, line_no, position, symbol, timestamp, open .. volume`` plus the
    line's ``modified_ts``."""
    keep = ["file_path", "line_no", "modified_ts"]
    # explode_outer and a filter on its output: with a plain explode Spark infers a
    # non-empty-array filter and pushes it, with the whole parse, below the shuffle.
    elems = (
        line_objects(lines.select(*keep, "value"))
        .select(*keep, F.explode_outer("_objects").alias("_x"))
        .where(F.col("_x").isNotNull())
    )
    return elems.select(
        "file_path",
        "line_no",
        F.col("_x.pos").cast("int").alias("position"),
        *[text.alias(name) for name, text in quote_texts("_x.quote", marked).items()],
        "modified_ts",
    )


def bad_poll_lines(lines: DataFrame) -> DataFrame:
    """The lines that give no quote, with reason ``empty`` for ``[]`` and ``invalid``
    for everything else: broken or truncated text, JSON that is neither array nor
    object, or an array without an object element."""
    staged = line_objects(lines.select(*LINE_COLS))
    # A line without object elements is the one row explode_outer gives it with a NULL
    # element, so one pass over the parsed lines finds them.
    rows = staged.select(*LINE_COLS, "_n", F.explode_outer("_objects").alias("_x"))
    reason = F.when(F.col("_n") == 0, "empty").otherwise("invalid")
    return rows.where(F.col("_x").isNull()).select("file_path", "line_no", "modified_ts", reason.alias("reason"), "value")


def quotes_and_bad_lines(lines: DataFrame) -> DataFrame:
    """The quotes of every line as text, and the lines that give none, from one parse. Only the
    latter have a ``reason`` and ``value``, which are those of :func:`bad_poll_lines`."""
    staged = line_objects(lines.select(*LINE_COLS))
    rows = staged.select(*LINE_COLS, "_n", F.explode_outer("_objects").alias("_x"))
    bad = F.col("_x").isNull()
    return rows.select(
        "file_path",
        "line_no",
        F.col("_x.pos").cast("int").alias("position"),
        *[text.alias(name) for name, text in quote_texts("_x.quote", marked=True).items()],
        "modified_ts",
        F.when(bad & (F.col("_n") == 0), "empty").when(bad, "invalid").alias("reason"),
        F.when(bad, F.col("value")).alias("value"),
    )


def quotes_to_bars(quotes: DataFrame) -> DataFrame:
    """Typed bars from text quotes: prices to double, volume to its integer part,
    the time text read as exchange wall time, arrival time from the line."""
    return quotes.select(
        "file_path",
        "line_no",
        "position",
        "symbol",
        wall_time("timestamp").alias("ts"),
        *[to_price(f).alias(f) for f in ["open", "high", "low", "close"]],
        to_volume("volume").alias("volume"),
        F.col("modified_ts").alias("arrival_ts"),
    )


def poll_bars(lines: DataFrame) -> DataFrame:
    """Lines to typed bars keyed by (file_path, line_no, position)."""
    return quotes_to_bars(parse_poll_lines(lines, marked=True)).select(*POLL_BAR_COLUMNS)


def line_items(lines: DataFrame) -> DataFrame:
    """Every line as rows: one per object element, parsed to a typed bar with
    ``is_bar`` true, or a single row with ``is_bar`` false when the line holds no
    object. Columns ``file_path, line_no, position, is_bar, symbol, ts, open, close,
    volume, arrival_ts``."""
    keep = ["file_path", "line_no", "modified_ts"]
    staged = line_objects(lines.select(*keep, "value"))
    rows = staged.select(*keep, F.explode_outer("_objects").alias("_x"))
    quote = quote_texts("_x.quote", marked=True)
    parsed = rows.select(
        *keep,
        F.col("_x.pos").cast("int").alias("position"),
        F.col("_x").isNotNull().alias("is_bar"),
        *[quote[name].alias(name) for name in ("symbol", "timestamp", "open", "close", "volume")],
    )
    return parsed.select(
        "file_path",
        "line_no",
        "position",
        "is_bar",
        "symbol",
        wall_time("timestamp").alias("ts"),
        to_price("open").alias("open"),
        to_price("close").alias("close"),
        to_volume("volume").alias("volume"),
        F.col("modified_ts").alias("arrival_ts"),
    )
