"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of thousands of slots, for good. A small versioned map says
which shard holds each slot. Rebalancing edits that map: whole slots move from full
shards to empty ones, so most records stay where they are.
"""

from __future__ import annotations

from bisect import bisect_right, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quotewin.scratch import fresh_folder
from quotewin.sources.tables import read_table

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, first_position long"


def measure(docs: DataFrame, slots: int) -> DataFrame:
    """Size, checksum and virtual slot of each document. The size is the text's UTF-8
    bytes plus one, so that empty documents count too; null text has no bytes."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.length(data).cast("long") + 1).alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def rebalance(slot_bytes: list[int], shard_of: list[int], shards: int) -> list[int]:
    """Edits a slot-to-shard map until no move of one slot to the emptiest shard, from the
    fullest one that has a fitting slot, brings the two closer. Slots of shards that no longer exist go to the
    emptiest ones first."""
    shard_of = list(shard_of)
    load = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]

    def put(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        load[shard] += slot_bytes[slot]
        insort(held[shard], (slot_bytes[slot], slot))

    homeless = [s for s, shard in enumerate(shard_of) if not 0 <= shard < shards]
    for slot, shard in enumerate(shard_of):
        if 0 <= shard < shards:
            put(slot, shard)
    for slot in sorted(homeless, key=lambda s: -slot_bytes[s]):
        put(slot, load.index(min(load)))
    while True:
        by_load = sorted(range(shards), key=load.__getitem__)
        empty = by_load[0]
        for full in reversed(by_load):
            gap = load[full] - load[empty]
            at = bisect_right(held[full], (gap // 2, len(slot_bytes)))
            choices = [x for x in held[full][max(0, at - 1) : at + 1] if 0 < x[0] < gap]
            if choices:
                break
        else:
            return shard_of
        size, slot = min(choices, key=lambda x: abs(gap - 2 * x[0]))
        held[full].remove((size, slot))
        load[full] -= size
        put(slot, empty)


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One stored version of the slot-to-shard map."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/v{version}")


def edit_map(measured: DataFrame, folder: str, version: int, slots: int, shards: int) -> DataFrame:
    """Stores the next version of the map for the measured records, edited from version
    ``version - 1``; version 1 starts from slots dealt in turn. The driver handles one
    total per slot, however many records there are."""
    spark = measured.sparkSession
    totals = {r[0]: (r[1], r[2]) for r in measured.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    before = [s % shards for s in range(slots)]
    if version > 1:
        for row in read_map(spark, folder, version - 1).collect():
            before[row.virtual_slot] = row.shard
    after = rebalance([totals.get(s, (0, 0))[0] for s in range(slots)], before, shards)
    filled, rows = [0] * shards, []
    for slot, shard in enumerate(after):
        size, count = totals.get(slot, (0, 0))
        rows.append((version, slot, shard, size, filled[shard]))
        filled[shard] += count
    spark.createDataFrame(rows, T.StructType.fromDDL(MAP_SCHEMA)).coalesce(1).write.parquet(f"{folder}/v{version}")
    return read_map(spark, folder, version)


def assign(measured: DataFrame, shard_map: DataFrame) -> DataFrame:
    """Shard of each record and its position in the shard, counted from 0 without gaps.
    Positions are counted within each slot, so no task sorts a whole shard."""
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        measured.withColumn("nth", F.row_number().over(in_slot))
        .join(F.broadcast(shard_map), "virtual_slot")
        .withColumn("position", F.col("first_position") + F.col("nth") - 1)
        .drop("nth", "first_position", "bytes")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 8, slots: int = 4096) -> DataFrame:
    """Puts every document into one of eight shards whose byte sizes are nearly equal."""
    folder = fresh_folder(spark, "sharding")
    measure(read_table(spark, tables_dir, "documents"), slots).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    placed = assign(measured, edit_map(measured, f"{folder}/map", 1, slots, shards))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )
