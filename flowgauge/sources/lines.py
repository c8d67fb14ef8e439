"""Read text files with line numbers that are independent of input splits."""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from flowgauge.storage import spool

FILES_PER_RUN = 10_000


def file_position() -> Column:
    """Return a struct that sorts rows by file path, then line. Select it directly on a file scan."""
    return struct(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
    )


def add_line_numbers(
    df: DataFrame, position_col: str, output_col: str, per_file: bool
) -> DataFrame:
    """Number rows from 1 in :func:`file_position` order, per file or across all files.

    A large file is read by many tasks. Each numbers the rows of its own block, and the row counts
    of the preceding blocks give the offset to add. The input is read once and materialized.
    """
    spooled_df = spool(df.select("*", f"{position_col}.*").drop(position_col))
    blocks = spooled_df.groupBy("file_name", "block").agg(
        F.max("serial").alias("last"), count("*").alias("size")
    )
    partition_key = col("file_name") if per_file else col("size") > 0
    running_total = F.sum("size").over(
        Window.partitionBy(partition_key).orderBy("file_name", "block")
    )
    offsets = blocks.select(
        "file_name", "block", (running_total - col("last")).alias("shift")
    )
    joined_df = spooled_df.join(spool(offsets), ["file_name", "block"])
    return joined_df.withColumn(output_col, col("serial") + col("shift"))


def read_lines(
    spark: SparkSession, location: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Read every line at ``location`` with its ``line_id``, ``file_name`` and ``line_no``.

    If ``only`` is given, files not listed in it are pruned without being opened.
    """
    text_df = spark.read.text(location)
    if only is not None:
        text_df = text_df.filter(col("_metadata.file_path").isin(only))
    positioned_df = text_df.select(
        file_position().alias("place"), col("value").alias("line_text")
    )
    lines = add_line_numbers(positioned_df, "place", "line_no", per_file=True)
    return lines.select(
        col("serial").alias("line_id"), "file_name", "line_no", "line_text"
    )


def discover_new_files(
    spark: SparkSession, location: str, known_files: DataFrame
) -> Iterator[list[str]]:
    """Yield paths not in ``known_files.file_name``, in chunks of up to :data:`FILES_PER_RUN`."""
    listing = spark.read.format("binaryFile").load(location)
    file_names = listing.select(col("_metadata.file_path").alias("file_name"))
    new_files = file_names.join(known_files, "file_name", "left_anti").toLocalIterator()
    while chunk := [name for (name,) in islice(new_files, FILES_PER_RUN)]:
        yield chunk
