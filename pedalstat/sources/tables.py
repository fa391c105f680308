"""The raw line tables, as delivered: Parquet copies of extract and station files.

A tables folder holds ``journey_lines.parquet``, ``station_lines.parquet`` and
``extract_files.parquet`` (each a file or a folder of part files):

- ``journey_lines``: ``line_id BIGINT`` (unique, consecutive within a file),
  ``file_name``, ``line_no`` (1-based), ``value`` (the line verbatim) and
  ``received_at TIMESTAMP_NTZ`` (arrival time of the line);
- ``station_lines``: ``line_id``, ``file_name``, ``line_no``, ``value``;
- ``extract_files``: the delivery manifest, one row per extract file with
  ``file_name``, ``depot``, ``period_start``, ``period_end``, ``delivered_at``.

Every ``value`` frame here works wherever a text source's lines do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pedalstat.sources.lines import spread

JOURNEY_LINES = "journey_lines"
STATION_LINES = "station_lines"
EXTRACT_FILES = "extract_files"

JOURNEY_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of one named table inside a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table of a tables folder."""
    return spark.read.parquet(table_path(folder, name))


def journey_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The journey extract lines of a tables folder, spread over all cores when small."""
    return spread(read_table(spark, folder, JOURNEY_LINES))


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The station file lines of a tables folder."""
    return read_table(spark, folder, STATION_LINES)


def extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest of a tables folder."""
    return read_table(spark, folder, EXTRACT_FILES)
