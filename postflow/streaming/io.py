"""Streaming sources and sinks.

Sources read Parquet files as they land in a folder. Sinks are either
Spark's file sinks (exactly-once through their commit log) or
``foreachBatch`` writers that overwrite one folder per micro-batch id, so a
replayed batch replaces its own output instead of adding a copy.
Counts and other results that can be merged go to a ``merge_log``.
"""

from __future__ import annotations

import threading
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from postflow.runtime import table_path
from postflow.sources.csv import LOSSLESS_WRITE


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet`` as its files land.

    A table is a directory of part files, as Spark writes it, or one file. Spark
    streams directories only, so a single file is picked by name from its folder.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return parquet_stream(spark, path, schema, None, max_files_per_trigger)
    return parquet_stream(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the posts of UTF-8 text files, one per line, as ``tweet_text``.

    Only a newline ends a post: Spark would otherwise also cut at the carriage returns
    that posts hold. Blanks and empty posts stay as they are.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("value").alias("tweet_text"))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def read_sink(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Contents of a file sink, read with the stream's schema so that a sink
    that received no rows reads as an empty table."""
    return spark.read.schema(schema).format(fmt).load(path)


class BatchFolderWriter:
    """``foreachBatch`` sink: each micro-batch overwrites ``<path>/batch_id=<id>``.

    ``transform(batch_df, batch_id)`` shapes the batch (it may run SQL on a
    view of the batch); empty results write nothing. ``partition_by`` names
    columns of which each combination gets one file.
    """

    def __init__(self, path: str, fmt: str = "parquet", files: int | None = None, transform=None, partition_by=None):
        self.path = path.rstrip("/")
        self.fmt = fmt
        self.files = files
        self.transform = transform
        self.partition_by = partition_by

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch, batch_id) if self.transform else batch
        # Read twice (emptiness check, write): compute it once.
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not out.isEmpty():
                self._write(out, batch_id)
        finally:
            out.unpersist()

    def _write(self, out: DataFrame, batch_id: int) -> None:
        if self.files:
            out = out.repartition(self.files)
        elif self.partition_by:
            out = out.repartition(*self.partition_by)
        writer = out.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        target = f"{self.path}/batch_id={batch_id}"
        if self.fmt == "csv":
            writer.options(**LOSSLESS_WRITE).option("header", "true").csv(target)
        else:
            writer.format(self.fmt).save(target)


def read_or_empty(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    """The files under ``path``, read with ``schema``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).options(**options).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class StopSignal:
    """Lets a ``foreachBatch`` function ask the waiting thread to stop its query."""

    def __init__(self):
        self._event = threading.Event()

    def set(self) -> None:
        self._event.set()

    def is_set(self) -> bool:
        return self._event.is_set()

    def wait_or_finish(self, query: StreamingQuery, poll_s: float = 0.5, timeout_s: float | None = None) -> None:
        """Wait until the query ends by itself or the signal asks to stop it."""
        waited = 0.0
        while query.isActive:
            if self._event.is_set():
                # Let the batch that raised the signal commit before stopping,
                # so no write is interrupted half-way.
                while query.isActive and query.status.get("isTriggerActive"):
                    query.awaitTermination(poll_s)
                query.stop()
                break
            query.awaitTermination(poll_s)
            waited += poll_s
            if timeout_s is not None and waited > timeout_s:
                query.stop()
                raise TimeoutError("stream did not finish in time")
        if query.exception() is not None:
            raise RuntimeError(f"stream failed: {query.exception()}")


def start(
    df: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    fmt: str = "parquet",
    mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream into a ``foreachBatch`` sink or a file sink at ``path``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    if fmt == "csv":
        writer = writer.options(**LOSSLESS_WRITE).option("header", "true")
    return writer.format(fmt).option("path", path).start()
