"""Line feeds: the landing table of raw lines, and plain text files.

A line feed is a frame with ``line_id``, ``received_at`` and ``line``. The
landing table already has that shape; plain text files are read with a fixed
one-column schema (``line string``), stamped on arrival and numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from keyflow.sources.batches import write_batch
from keyflow.sources.tables import RAW_LINES

LINE_SCHEMA = StructType([StructField("line", StringType())])
#: More lines than a micro-batch can have; leaves room for 2 ** 27 micro-batches.
BATCH_LINES = 1 << 36


def feed_lines(raw_lines: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed from the landing table (the filter reaches the scan)."""
    return raw_lines.where(F.col("feed") == feed)


def read_landing(spark: SparkSession, path: str, streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing-table files (``line_id, feed, received_at, line``) from a folder."""
    if not streaming:
        return spark.read.schema(RAW_LINES).parquet(path)
    reader = spark.readStream.schema(RAW_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def number_lines(text: DataFrame, feed: str, first: int = 0) -> DataFrame:
    """Landing rows of a frame with ``line``, ``received_at`` and the ``block`` of each line.

    ``line_id`` counts the lines from ``first`` in the order of the blocks and of the
    lines within them. Only one row per block is ordered as a whole.
    """
    rows = text.withColumn("_row", F.monotonically_increasing_id())
    blocks = rows.groupBy("block").agg(F.count("*").alias("n"), F.min("_row").alias("start"))
    before = F.sum("n").over(Window.orderBy("block")) - F.col("n")
    shifts = blocks.select(F.col("block").alias("_block"), (before - F.col("start") + first).alias("_shift"))
    return (rows.join(shifts, F.col("block") == F.col("_block"))
            .select((F.col("_row") + F.col("_shift")).alias("line_id"), F.lit(feed).alias("feed"), "received_at", "line"))


def _text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines with their arrival and their block: part of a file, files by age and then by name."""
    block = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start")
    return reader.schema(LINE_SCHEMA).text(path).select("line", F.current_timestamp().alias("received_at"), block.alias("block"))


def read_text_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Text files, one record per line, as a line feed with ids in the order of the lines."""
    return number_lines(_text(spark.read, path), feed)


def land_text(spark: SparkSession, path: str, landing: str, feed: str, checkpoint: str, trigger: dict,
              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start a stream that turns arriving text files into landing files below ``landing``.

    Ids follow the order of arrival and of the lines. They start at a multiple of
    ``BATCH_LINES`` in each micro-batch, so one that is retried gives the same ids.
    Read the result with ``landed_files(landing)`` as the path.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(number_lines(batch, feed, batch_id * BATCH_LINES), landing, batch_id)

    return (_text(reader, path).writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .queryName(f"land_{feed}").foreachBatch(land).start())


def landed_files(landing: str) -> str:
    """The pattern of the folders that :func:`land_text` writes."""
    return f"{landing.rstrip('/')}/batch=*"


def read_feed(spark: SparkSession, path: str, feed: str, streaming: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """One feed from a landing folder."""
    return feed_lines(read_landing(spark, path, streaming, max_files_per_trigger), feed)
