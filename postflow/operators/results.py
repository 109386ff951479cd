"""Profiling and repair of labelled-output files read back as rows.

Each output file holds one 20 s window sliding by 10 s, so a post appears in
two consecutive files of a run. Texts with a carriage return were split
into a leading fragment (null prediction) and the remainder on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALID_PREDICTIONS = ("0.0", "2.0", "4.0")


def valid_prediction(col: str = "prediction") -> F.Column:
    return F.coalesce(F.col(col).isin(*VALID_PREDICTIONS), F.lit(False))


def prediction_counts(rows: DataFrame) -> DataFrame:
    """Rows per prediction as written (null is a group) and their share."""
    counts = rows.groupBy("prediction").agg(F.count("*").alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", share).orderBy(F.col("rows").desc(), F.col("prediction").asc_nulls_first())


def rows_per_file(rows: DataFrame) -> DataFrame:
    """Per file: latest write time, rows and rows without a valid prediction."""
    return rows.groupBy("source_file").agg(
        F.max("written_at").alias("written_at"),
        F.count("*").alias("rows"),
        F.count(F.when(~valid_prediction(), 1)).alias("bad_rows"),
    )


def broken_rows(rows: DataFrame) -> DataFrame:
    """Rows whose prediction is null or not one of the labels."""
    return rows.where(~valid_prediction())


def good_rows(rows: DataFrame) -> DataFrame:
    return rows.where(valid_prediction())


def dedupe_labelled_texts(rows: DataFrame) -> DataFrame:
    """Distinct (text, prediction) pairs with copies and the files holding them.

    Counted in two steps, per file first, so no distinct aggregate is needed.
    """
    valid = rows.where(F.col("tweet_text").isNotNull() & valid_prediction())
    per_file = valid.groupBy("tweet_text", "prediction", "source_file").agg(F.count("*").alias("n"))
    return per_file.groupBy("tweet_text", F.col("prediction").cast("double").alias("prediction")).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count("*").alias("files")
    )


def output_volume(rows: DataFrame) -> DataFrame:
    """One row: rows, distinct non-null texts, null texts and files."""
    return rows.agg(
        F.count("*").alias("rows"),
        F.count_distinct("tweet_text").alias("distinct_texts"),
        F.count(F.when(F.col("tweet_text").isNull(), 1)).alias("null_texts"),
        F.count_distinct("source_file").alias("files"),
    )


#: Lines of a file whose pieces are joined together; a longer file has several blocks.
BLOCK_LINES = 10_000


def mend_split_posts(rows: DataFrame) -> DataFrame:
    """Join the pieces of posts that a carriage return split: source_file, line_no,
    tweet_text, prediction and whole.

    A row without a prediction is a leading piece of the next row of its file that has one.
    The post stands at that row's line. Pieces without such a row make up one that isn't
    ``whole``, at the line of the last of them. Null texts count as empty.

    Rows look for the end of their post within blocks of lines; what a block leaves open
    goes to the first end in a later one, so a very long file isn't ordered as a whole.
    """
    block = F.floor(F.col("line_no") / BLOCK_LINES).alias("block")
    ends = F.when(F.col("prediction").isNotNull(), F.col("line_no"))
    rows = rows.select("source_file", "line_no", "tweet_text", "prediction", block)
    ahead = Window.partitionBy("source_file", "block").orderBy("line_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    blocks = rows.groupBy("source_file", "block").agg(F.min(ends).alias("first_end"), F.max("line_no").alias("last"))
    later = Window.partitionBy("source_file").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select("source_file", "block", F.min("first_end").over(later).alias("later_end"), F.max("last").over(Window.partitionBy("source_file")).alias("last"))
    rows = rows.withColumn("end", F.min(ends).over(ahead)).join(blocks, ["source_file", "block"])
    rows = rows.withColumn("end", F.coalesce("end", "later_end", "last"))
    piece = F.struct("line_no", F.coalesce("tweet_text", F.lit("")).alias("text"))
    text = F.array_join(F.transform(F.sort_array(F.collect_list(piece)), lambda p: p["text"]), "\r")
    posts = rows.groupBy("source_file", F.col("end").alias("line_no")).agg(text.alias("tweet_text"), F.max("prediction").alias("prediction"))
    return posts.withColumn("whole", F.col("prediction").isNotNull())


def _running(rows: DataFrame, part: str, value: str, name: str) -> DataFrame:
    """(part, name): the sum of ``value`` over all lower parts; a row for each part."""
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(part).agg(F.sum(value).alias("n")).select(part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(name))


def recover_arrivals(rows: DataFrame, gap_seconds: int = 15) -> DataFrame:
    """Per result file: its run, batch number and the posts that arrived in its batch.

    A run is a sequence of files written at most ``gap_seconds`` apart. File
    ``i`` of a run holds the arrivals of batches ``i-1`` and ``i``, so with
    ``n_i`` posts in file ``i`` the arrivals are ``a_1 = n_1`` and
    ``a_i = n_i - a_(i-1)``, an alternating running sum. A post is a row with
    a valid prediction (the leading fragment of a split text has none).

    Files are ordered day by day. What a day needs of the days before it (the last file's
    time, the number of runs, and a run's files and sum so far) comes from a row per day,
    or per run and day.
    """
    files = rows.groupBy("source_file").agg(
        F.max("written_at").alias("written_at"),
        F.count("*").alias("rows"),
        F.count(F.when(valid_prediction(), 1)).alias("posts"),
    )
    files = files.withColumn("day", F.floor(F.unix_seconds("written_at") / 86_400)).checkpoint()
    order = ["written_at", "source_file"]
    in_day = Window.partitionBy("day").orderBy(*order)
    days = files.groupBy("day").agg(F.max("written_at").alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("day_before"))
    files = files.join(days, "day")
    before = F.coalesce(F.lag("written_at").over(in_day), "day_before")
    gap = F.unix_micros("written_at") - F.unix_micros(before)
    files = files.withColumn("new_run", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    files = files.join(_running(files, "day", "new_run", "runs"), "day")
    files = files.withColumn("run", F.col("runs") + F.sum("new_run").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))

    in_piece = Window.partitionBy("run", "day").orderBy(*order)
    files = files.withColumn("place", F.row_number().over(in_piece))
    sign = lambda n: F.when(n % 2 == 0, 1).otherwise(-1)
    files = files.withColumn("sum", F.sum(sign(F.col("place")) * F.col("posts")).over(in_piece.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = files.groupBy("run", "day").agg(F.count("*").alias("n"), F.max_by("sum", "place").alias("total"), F.min("written_at").alias("start"))
    earlier = Window.partitionBy("run").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("files_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    pieces = pieces.withColumn("sum_before", F.coalesce(F.sum(sign(F.col("files_before")) * F.col("total")).over(earlier), F.lit(0)))
    pieces = pieces.select("run", "day", "files_before", "sum_before", F.min("start").over(Window.partitionBy("run")).alias("run_start"))

    out = files.join(pieces, ["run", "day"]).withColumn("batch", F.col("files_before") + F.col("place"))
    total = F.col("sum_before") + sign(F.col("files_before")) * F.col("sum")
    out = out.withColumn("arrivals", (sign(F.col("batch")) * total).cast("bigint"))
    return out.select("run_start", F.col("batch").cast("int"), "source_file", "written_at", "rows", "posts", "arrivals", (F.col("posts") - F.col("arrivals")).alias("repeated"))
