"""Results of a stream that can be merged: counts, sums, minima and the like.

Each micro-batch leaves a partial result. Partial results are merged as a counter
carries its digits: eight of one level make one of the next. The number of folders thus
grows with the logarithm of the number of batches, and so does the number of times that
a row is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.streaming.io import read_or_empty

#: Partial results of one level that make one of the next.
FAN = 8


class MergeLog:
    """``foreachBatch`` sink that keeps partial results.

    ``reduce`` turns the rows of a batch into a partial result; ``merge`` reduces the
    rows of several to those of one, in the columns of ``schema``. Rows count however
    late they arrive, and no state has to be held for them.

    Every level has twice as many slots as it needs, and a batch writes one slot. What it
    replaces there was merged into the next level long before, so a batch that stopped
    half-way finds all it needs when it runs again, and replaces its own output.
    """

    def __init__(self, path: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]):
        self.path, self.schema, self.reduce, self.merge = path.rstrip("/"), schema, reduce, merge

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        #: Partial results are named by the number of batches up to their end.
        until, level = batch_id + 1, 0
        while until % FAN ** (level + 1) == 0:
            level += 1
        rows = self.reduce(batch).select(*self.schema.names)
        if level:
            older = self._valid(batch.sparkSession, batch_id).where(F.col("until") > until - FAN**level)
            rows = self.merge(rows.unionByName(older.select(*self.schema.names)))
        slot = until // FAN**level % (2 * FAN)
        rows.withColumn("until", F.lit(until)).write.mode("overwrite").partitionBy("until").parquet(f"{self.path}/level={level}/slot={slot}")

    def _rows(self, spark: SparkSession) -> DataFrame:
        places = StructType.fromDDL("level int, slot int, until int")
        return read_or_empty(spark, self.path, StructType([*self.schema.fields, *places.fields]))

    def _valid(self, spark: SparkSession, batches: int) -> DataFrame:
        """Partial results of the first ``batches`` that no other one contains."""
        merged = F.lit(batches) - F.lit(batches) % F.pow(F.lit(FAN), F.col("level") + 1)
        return self._rows(spark).where((F.col("until") <= batches) & (F.col("until") > merged))

    def read(self, spark: SparkSession) -> DataFrame:
        """The result over all batches."""
        last = self._rows(spark).agg(F.max("until")).first()[0]
        return self.merge(self._valid(spark, last or 0).select(*self.schema.names))


def sums(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Merges counts: ``value`` is added up for each combination of ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value)).select(*rows.columns)
