"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its lower-case words. It goes when an earlier line, in order of
document and line number, shares at least four fifths of their union. Words are ordered by
rarity, rarest first. Two such lines must share a word in their short prefixes, and the
first one that they share must leave enough words behind it; a small sketch of each whole
set rules out nearly all other pairs before full sets are compared. Everything here is
built from Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewin.scratch import fresh_folder, shuffles_removed
from quotewin.sources.tables import read_table

#: Word frequencies are kept for this many hash groups; they only set the order of words.
GROUPS = 1 << 16
PLACE = ["doc_id", "line_no"]
SKETCH = ["n", "bits_0", "bits_1"]


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line as ``doc_id, line_no, line`` in lower case. Null texts have no lines."""
    return docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))


def word_hashes(line: str) -> Column:
    """The line's distinct words, as hashes."""
    hashed = F.transform(F.split(line, "[ \\t\\r\\f\\x0B]+"), lambda w: F.xxhash64(w))
    return F.array_distinct(F.array_remove(hashed, F.xxhash64(F.lit(""))))


def rarity(docs: DataFrame) -> Column:
    """A step for each hash group that rises with the frequency of its words, as an array
    constant of fixed size."""
    every = docs.select(F.explode(F.split(F.lower("text"), "[ \\t\\r\\n\\f\\x0B]+")).alias("word"))
    counts = every.groupBy(F.xxhash64("word").bitwiseAND(GROUPS - 1).alias("g")).count().collect()
    steps = ["0"] * GROUPS
    for group, n in counts:
        steps[group] = str(int(4 * math.log2(n + 1)))
    return F.split(F.lit(",".join(steps)), ",").cast("array<long>")


def measured(lines: DataFrame, steps: Column) -> DataFrame:
    """Each line that has words, with their number ``n``, the rarest ones that any line at
    least 0.8 alike must share one of, its smallest and largest hash, and a sketch: for each
    of 128 bits whether an odd number of words falls on it. Two sketches differ in no more
    bits than the sets do in words."""
    by_rarity = F.transform("words", lambda h: F.shiftleft(F.get(steps, h.bitwiseAND(GROUPS - 1).cast("int")), 32).bitwiseOR(h.bitwiseAND((1 << 32) - 1)))
    bits = [F.expr(f"aggregate(words, 0L, (a, h) -> if((h & 64) = {64 * i}, a ^ shiftleft(1L, cast(h & 63 as int)), a))").alias(f"bits_{i}") for i in (0, 1)]
    return (
        lines.where(F.col("line").rlike("[^ \\t\\r\\f\\x0B]"))
        .select(*PLACE, F.xxhash64("line").alias("copy"), F.length("line").alias("length"), word_hashes("line").alias("words"))
        .withColumn("n", F.size("words"))
        .select(
            *PLACE, "copy", "length", "n", F.array_min("words").alias("low"), F.array_max("words").alias("high"), *bits,
            F.slice(F.sort_array(by_rarity), F.lit(1), F.expr("n - (4 * n + 4) div 5 + 1").cast("int")).alias("prefix"),
        )
    )


def possible(a: str, b: str) -> str:
    """A condition: whether two lines can be 0.8 alike by their lengths and sketches."""
    shared = f"((4 * ({a}.n + {b}.n) + 8) div 9)"
    differ = f"bit_count({a}.bits_0 ^ {b}.bits_0) + bit_count({a}.bits_1 ^ {b}.bits_1)"
    return f"least({a}.n, {b}.n) >= {shared} and {differ} <= {a}.n + {b}.n - 2 * {shared}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes a table and reads it back. A later join then knows its size, and leaves the
    texts where they are when Spark finds it small enough to send around."""
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def confirmed(pairs: DataFrame, docs: DataFrame, path: str) -> DataFrame:
    """The later lines of the pairs whose whole sets are at least 0.8 alike."""
    pairs = stored(pairs, f"{path}-pairs")
    used = pairs.select(*PLACE).union(pairs.select("first_doc", "first_line"))
    used = stored(used.groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted")), f"{path}-wanted")
    lines = docs.select("doc_id", "text").join(used, "doc_id").select("doc_id", "wanted", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    lines = lines.where(F.array_contains("wanted", F.col("line_no"))).select(*PLACE, "line")
    firsts = lines.select(F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_line"), F.col("line").alias("other"))
    sets = pairs.join(lines, PLACE).join(firsts, ["first_doc", "first_line"]).select(*PLACE, word_hashes("line").alias("words"), word_hashes("other").alias("others"))
    shared = F.size(F.array_intersect("words", "others"))
    return sets.where(9 * shared >= 4 * (F.size("words") + F.size("others"))).select(*PLACE).distinct()


def near_neighbours(lines: DataFrame) -> DataFrame:
    """Pairs of lines with the same smallest or largest word hash, as most pairs of near
    copies have. Each line meets the first of its list and the three before it, so a large
    group of near copies is settled without comparing all its pairs."""
    key = F.explode(F.array("low", F.bitwise_not("high"))).alias("key")
    by_key = Window.partitionBy("key").orderBy(*PLACE)
    row = F.struct(*PLACE, *SKETCH)
    before = F.array(F.first(row).over(by_key), *[F.lag(row, i).over(by_key) for i in (1, 2, 3)])
    met = lines.select(*PLACE, *SKETCH, key).select(row.alias("x"), before.alias("before")).select("x", F.explode("before").alias("y"))
    return met.where(f"(y.doc_id <> x.doc_id or y.line_no <> x.line_no) and {possible('x', 'y')}").select(*_places()).distinct()


def sharing_rare(lines: DataFrame) -> DataFrame:
    """Pairs of a line that is not ``settled`` and an earlier one that can be 0.8 alike,
    found where they share a word of both prefixes."""
    posted = lines.select(*PLACE, *SKETCH, "settled", F.posexplode("prefix").alias("pos", "word"))
    # The first condition says that x is not settled. It names both sides, so that it is not
    # pushed below the shuffle and both sides can read the same one.
    return posted.alias("x").join(posted.alias("y"), F.expr(
        "x.word = y.word and 2 * x.settled + y.settled < 2"
        " and (y.doc_id < x.doc_id or y.doc_id = x.doc_id and y.line_no < x.line_no)"
        " and least(x.n - x.pos, y.n - y.pos) >= (4 * (x.n + y.n) + 8) div 9 and " + possible("x", "y")
    )).select(*_places()).distinct()


def _places() -> list[Column]:
    names = {"x.doc_id": "doc_id", "x.line_no": "line_no", "y.doc_id": "first_doc", "y.line_no": "first_line"}
    return [F.col(column).alias(name) for column, name in names.items()]


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no`` of every line that an earlier one repeats."""
    folder = fresh_folder(docs.sparkSession, "lines")
    lines = stored(measured(lines_of(docs), rarity(docs)), f"{folder}/lines")
    # Equal lines first: one common line may make up much of the table.
    firsts = lines.groupBy("copy", "length").agg(F.min(F.struct(*PLACE)).alias("at")).select("at.*")
    firsts = stored(firsts, f"{folder}/firsts")
    distinct = lines.join(firsts, PLACE, "left_semi")
    copies = lines.select(*PLACE).join(firsts, PLACE, "left_anti")
    settled = stored(confirmed(near_neighbours(distinct), docs, f"{folder}/near"), f"{folder}/settled")
    marked = distinct.join(settled.withColumn("settled", F.lit(1)), PLACE, "left").withColumn("settled", F.coalesce("settled", F.lit(0)))
    rest = confirmed(sharing_rare(marked), docs, f"{folder}/rare")
    return copies.unionByName(settled).unionByName(rest).distinct()


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, its text without repeated lines, with
    ``n_lines`` and ``n_removed``. Blank lines stay, null texts stay null."""
    gone = repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))
    gone = stored(gone, fresh_folder(docs.sparkSession, "repeated-lines"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(gone, "doc_id", "left")
    lines, some = F.split("row.text", "\n"), F.col("gone").isNotNull()
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("gone", i)), "\n")
    return rows.select(
        F.col("row").withField("text", F.when(some, kept).otherwise(F.col("row.text"))).alias("row"),
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.when(some, F.size("gone")).otherwise(0).alias("n_removed"),
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_removed``: every document without its repeated lines."""
    return without_repeated_lines(docs.select("doc_id", "text")).select("row.*", "n_lines", "n_removed")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier line repeats."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents"))
