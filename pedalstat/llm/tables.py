"""Reading the corpus tables, and the word rule that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.session import checkpoint_root, new_work_folder

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACES = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space.

    A null text has no words.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def pinned(df: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so nothing is computed twice and a lost
    executor costs only its own running tasks.
    """
    checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The frame, written once as Parquet in the shared work folder.

    For many or long rows, which take far less room there than as a checkpoint.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
