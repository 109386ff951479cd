"""Stable shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table. Appending a shard moves only the rows that the new shard receives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.common import running_starts, staged


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    going = np.arange(len(state))
    while len(going):
        shard[going] = ahead[going]
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[going] = ((shard[going] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        going = going[ahead[going] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key of any type. All null keys share one."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    udf = F.pandas_udf(lambda keys: pd.Series(jump_hash(keys.to_numpy(), shards)), "int")
    return udf(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) into a shard by its doc_id.

    Returns one row per row: doc_id, size (UTF-8 bytes of the text, none if it
    is null, plus 1), text_crc32, shard, slot (the row's place in its shard,
    gapless from 0, by doc_id) and grown_shard (its shard if one more is added).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.select("*", shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"))
    order = ["doc_id", "size", "text_crc32"]
    rows = staged(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sharding")
    starts = running_starts(rows.groupBy("part", "shard").agg(F.count("*").alias("n")), ["shard"])
    place = F.row_number().over(Window.partitionBy("part", "shard").orderBy(*order)) - 1
    rows = rows.withColumn("place", place).join(starts, ["part", "shard"])
    return rows.select(*order, "shard", (F.col("start") + F.col("place")).alias("slot"), "grown_shard")
