"""Line-oriented text sources and sinks.

Extract and station files are read as one row per physical line, and outputs are
written as sharded folders of text part files with no header, no quoting and no
defined order. Any Hadoop file system path works (local, HDFS, object stores),
with globs and compressed files handled by the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.session import path_exists


class OutputExistsError(FileExistsError):
    """An output folder already exists and overwriting was not asked for."""


def spread(lines: DataFrame) -> DataFrame:
    """Spread a small input over every core before CPU-heavy parsing.

    Splitting and typing lines costs far more than reading them, so an input
    that the scan cuts into fewer partitions than the cluster has cores would
    leave cores idle. Such an input is either small (a Parquet file of few row
    groups), so a round-robin repartition is cheap, or a few unsplittable
    files (gzip), where parsing on a handful of cores would cost far more than
    the shuffle. An input with at least as many partitions as cores is
    returned unchanged and never shuffled.
    """
    try:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        partitions = lines.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without direct access to the engine (Spark Connect) cannot
        # see the scan's partitions; the input is then used as it is.
        return lines
    return lines.repartition(cores) if partitions < cores else lines


def read_lines(spark: SparkSession, path: str | Sequence[str], parsed: bool = True) -> DataFrame:
    """One ``value STRING`` row per physical line of the text files at ``path``.

    Accepts a file, a folder, a glob or a list of them; LF, CRLF and CR endings
    and ``.gz`` files are handled. Lines are kept verbatim: headers, blanks and
    junk included. A UTF-8 byte-order mark at the very start of a file is
    taken as file metadata, not as part of the first line (the line reader
    drops it). Lines that won't be ``parsed``, only copied, are not spread.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = spark.read.text(paths)
    return spread(lines) if parsed else lines


def read_extracts(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Lines of text extracts with the ``file_name`` each came from; ``line_id`` is null.

    A filter on ``file_name`` keeps Spark from opening other files.
    """
    lines = spark.read.text([path] if isinstance(path, str) else list(path))
    return lines.select("value", F.col("_metadata.file_name").alias("file_name"), F.lit(None).cast("long").alias("line_id"))


def refuse_existing(spark: SparkSession, *paths: str, overwrite: bool = False) -> None:
    """Fail before any work when an output folder exists, unless overwriting."""
    if overwrite:
        return
    taken = [p for p in paths if path_exists(spark, p)]
    if taken:
        raise OutputExistsError(f"output already exists: {', '.join(taken)}")


def write_lines(lines: DataFrame, path: str, column: str = "value", overwrite: bool = False) -> None:
    """Write one text line per row of ``column`` as a sharded folder.

    Refuses an existing folder unless ``overwrite`` is set, in which case
    Spark's overwrite mode replaces it.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    lines.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_rejects(rejects: DataFrame, path: str, overwrite: bool = False) -> None:
    """Dead-letter sink: each invalid line verbatim, no reason attached."""
    write_lines(rejects, path, "value", overwrite)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_lines` as ``line STRING`` rows.

    The writer ends every line with ``\n``, so only ``\n`` separates lines
    here: a carriage return inside a value comes back as written. A
    byte-order mark that begins a part file does not come back, so this suits
    lines that cannot start with one (counts, reports).
    """
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))
