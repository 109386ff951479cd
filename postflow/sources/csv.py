"""Delimited files: headerless corpora, headed result files, exports and
compaction.

Two dialects are used:

* ``LOSSLESS`` - for files this library writes and reads back. Every field
  is quoted, a quote inside a field is doubled, and null is written as a NUL
  character, so commas, quotes, backslashes, CR, LF, leading and trailing
  blanks and empty strings all survive a round trip, and an empty string
  stays distinct from null. Readers use ``multiLine`` so embedded line breaks
  stay inside their field.
* ``LEGACY`` - headed files with quotes escaped by a backslash, as earlier
  labelling runs wrote them; read only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARK = "\u0000"
# Timestamps keep their microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LOSSLESS_WRITE = {
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_FORMAT,
}
LOSSLESS_READ = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
}
LEGACY_READ = {"quote": '"', "escape": "\\", "multiLine": "false", "encoding": "UTF-8"}


def read_headerless(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read headerless CSV; columns are ``_c0``, ``_c1``, ... .

    Without ``schema`` the types are inferred, which costs an extra pass over
    the files; pass a schema for large inputs.
    """
    #: Otherwise a carriage return in the first text would be taken for the line separator.
    reader = spark.read.options(**LOSSLESS_READ).option("header", "false").option("lineSep", "\n")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headed(spark: SparkSession, path: str, schema: StructType | str | None = None, dialect: dict | None = None) -> DataFrame:
    """Read headed CSV files (a folder or glob); the header line of each file is dropped."""
    reader = spark.read.options(**(dialect or LOSSLESS_READ)).option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    header: bool = True,
    files: int | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write CSV in the lossless dialect.

    ``files`` repartitions just before the write, after all upstream work, so
    only the final write runs in that many tasks; ``None`` keeps the existing
    partitioning.
    """
    out = df.repartition(files) if files else df
    writer = out.write.mode(mode).options(**LOSSLESS_WRITE).option("header", "true" if header else "false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def compact(spark: SparkSession, source: str, target: str, schema: StructType | str, files: int = 1, mode: str = "append") -> None:
    """Merge many small headed CSV files into ``files`` files, keeping every row.

    In append mode a rerun adds another full copy, as a plain append does.
    """
    write_csv(read_headed(spark, source, schema), target, mode=mode, files=files)


def read_result_files(spark: SparkSession, path: str, dialect: dict | None = None) -> DataFrame:
    """Rows of labelled-output files: source_file, written_at, line_no,
    tweet_text, prediction (all text as written).

    Files are read with their header (legacy dialect by default, one record
    per line as the files were read back before). ``written_at`` is the
    file's modification time and ``line_no`` the row's position in its file;
    each file is small and read by one task, so the position follows the
    file's order.
    """
    rows = (
        spark.read.options(**(dialect or LEGACY_READ))
        .option("header", "true")
        .schema("tweet_text string, prediction string")
        .csv(path)
        .select(
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.monotonically_increasing_id().alias("_pos"),
            "tweet_text",
            "prediction",
        )
    )
    order = Window.partitionBy("source_file").orderBy("_pos")
    return rows.select(
        "source_file", "written_at", F.row_number().over(order).cast("int").alias("line_no"), "tweet_text", "prediction"
    )
