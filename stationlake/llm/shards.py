"""Dealing records out to weighted shards by rendezvous hashing.

Every shard bids for a record with a number that only the record's key, the shard and its weight decide,
and the highest bid wins. A new shard therefore takes records only into itself, about its share of each
other shard, and a removed one gives up only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake._util import as_col
from stationlake.session import scratch_folder

#: Records of consecutive places that are numbered together.
BLOCK_RECORDS = 1 << 16


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that holds a record key, when shard ``i`` has ``weights[i]``.

    Shards get records in proportion to their weights; one of weight 0 gets none. Equal keys share a shard,
    and so do all null keys. On equal bids the lower shard wins.
    """
    if not weights or min(weights) < 0 or not max(weights) > 0:
        raise ValueError("shards need weights of 0 or more, one of them above 0")
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights) if w))

    def bid(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(as_col(key), shard["shard"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-shard["weight"] / F.ln(draw)).alias("bid"), (-shard["shard"]).alias("order"))

    return -F.array_max(F.transform(shards, bid))["order"]


def with_slots(records: DataFrame, shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """Number each shard's records from 0 without gaps, in the order in which the input is read.

    The records are written to a scratch table with their places first, so that a task that runs again
    numbers them alike. Blocks of consecutive places are counted by shard; a record's slot is the count of
    the blocks before, and its rank in its own. No group is larger than a block, however large a shard is
    and whatever keys repeat. Pass only the columns that are needed: all of them are written and shuffled.
    """
    spark, path = records.sparkSession, scratch_folder(records.sparkSession, "shards")
    columns = [F.col(f"record.{name}").alias(name) for name in records.columns]
    placed = records.select(F.struct(*records.columns).alias("record"), F.col(shard_col).alias("shard"), F.monotonically_increasing_id().alias("place"))
    placed.write.parquet(path)
    placed = spark.read.parquet(path).withColumn("block", F.shiftright("place", BLOCK_RECORDS.bit_length() - 1))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("shard", "block").orderBy("place"))
    ranked = placed.withColumn("rank", rank).join(earlier, ["shard", "block"])
    return ranked.select(*columns, (F.col("earlier") + F.col("rank") - 1).alias(slot_col))
