"""Mixes sources to target weights along a curriculum.

Every source has a weight and a ramp: its share of the mix may rise or fall while training
goes on. The source's schedule, integrated over time, tells how many of its words are
wanted by any moment. Its documents stand in a fixed random order, so the words before a
document are a demand too, and inverting the integral gives the moment at which the
document is due. Sorted by that moment, all documents form the order of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

#: A word is a run without the white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words; null text has none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(measured: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, most: float) -> DataFrame:
    """Size, ramp and target of each source. Weights and ramps are dealt to the sources in
    code-point order, null last, and repeat. The targets add up to ``share`` of all words and
    follow the weights, but none is above ``most`` times its source; what a full source
    leaves over goes to the others by weight. The windows run over one row a source."""
    nth = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("nth", nth)
    dealt = sources.select(
        "source", "source_size", (most * F.col("source_size")).alias("room"),
        *[F.element_at(F.array(*map(F.lit, map(float, v))), F.col("nth")).alias(c) for c, v in (("weight", weights), ("ramp", ramps))],
    )
    # Sources fill up in the order of their room for each unit of weight. While the first
    # few are full, the others share the rest at one level; the highest such level holds.
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = dealt.withColumn("level", (share * F.sum("source_size").over(everything) - before) / sharing)
    level = F.max("level").over(everything)
    return levels.select("source", "source_size", "ramp", F.least(level * F.col("weight"), "room").alias("target"))


def due(demand: Column, ramp: Column) -> Column:
    """The moment, from 0 to 1, by which a source has given the share ``demand`` of its target.
    Its rate at time t is 1 + ramp * (2t - 1), so that it has given t + ramp * (t * t - t)."""
    root = F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * demand)
    return F.coalesce(F.try_divide(2 * demand, 1 - ramp + root), F.lit(0.0))


def mix(
    docs: DataFrame,
    folder: str,
    weights: Sequence[float] = (5, 2, 1),
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """One row for each document: ``doc_id, source, size, source_size, target`` and ``uses``,
    an array of ``position`` (when it is due, from 0 to 1) and ``words`` (how many are taken).

    A source is read from its start again when its target is above its size. Where its
    target ends, the last document is cut short, so each source gives its target to the
    word. Documents of null source are a source of their own; equal rows are each mixed;
    a document without words has no uses. Ramps lie between -1 and 1. ``folder`` takes the
    measured sizes."""
    measure(docs).write.parquet(f"{folder}/measured")
    measured = docs.sparkSession.read.parquet(f"{folder}/measured")
    # A source's order is by hash; its documents are summed up within 65,536 ranges of it.
    mark = F.xxhash64("doc_id", "size")
    placed = measured.select("*", mark.alias("mark"), F.shiftrightunsigned(mark, 48).alias("part"))
    in_part = Window.partitionBy("source", "part").orderBy("mark", "doc_id")
    placed = placed.withColumn("within", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    parts = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    by_part = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("before", F.sum("part_size").over(by_part) - F.col("part_size"))
    targets = source_targets(measured, weights, ramps, share, most)
    parts = _join(parts.drop("part_size"), targets, "source")
    rows = _join(placed, parts, "source", "part")

    def use(nth: int) -> Column:
        start = F.col("before") + F.col("within") + nth * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        return F.struct(due(F.try_divide(start, F.col("target")), F.col("ramp")).alias("position"), words.alias("words"))

    uses = F.filter(F.array(*[use(n) for n in range(-int(-most // 1))]), lambda u: u["words"] > 0)
    return rows.select("doc_id", "source", "size", "source_size", "target", uses.alias("uses"))


def _join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Joins on keys whose nulls are equal, keeping the left side's."""
    right = right.select(*[F.col(c).alias(f"right_{c}" if c in keys else c) for c in right.columns])
    same = [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys]
    return left.join(right, same).drop(*[f"right_{k}" for k in keys])


def training_order(mixed: DataFrame) -> DataFrame:
    """The uses of all documents, range-sorted by the moment at which they are due."""
    uses = mixed.select("doc_id", "source", F.inline("uses"))
    return uses.orderBy("position", "source", "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of each document, in the order in which documents first come up."""
    mixed = mix(read_table(spark, tables_dir, "documents"), fresh_folder(spark, "mixing"))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, use: total + use["words"])
    first = F.try_element_at("uses", F.lit(1))["position"]
    return mixed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", first.alias("position"),
        F.size("uses").alias("n_uses"),
    ).orderBy(F.col("position").asc_nulls_last(), "source", "doc_id")
