"""Shards of equal size, cut at splitters sampled from the records."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table

# Bytes that a record takes in a shard beside its text.
RECORD_BYTES = 8
# Ranges are far smaller than shards, so that one task can put a range in order.
RANGES_PER_SHARD = 8
RANGE_BYTES = 1 << 30
SAMPLES_PER_RANGE = 16
# A range is split again if it holds over twice its share.
OVERFULL = 2.0
# Equal texts stay in one shard unless they take more than this part of it.
WHOLE_GROUP = 0.05


def _in_range(splitters: list[tuple[int, int, int]]):
    """A column function: the number of splitters at or before a record's key."""
    heads = np.array([s[0] for s in splitters], dtype=np.int64)

    @F.pandas_udf("int")
    def of(key: pd.Series, doc_id: pd.Series, row: pd.Series) -> pd.Series:
        first = np.searchsorted(heads, key, side="left")
        last = np.searchsorted(heads, key, side="right")
        # Only keys that are splitters themselves need the rest of the key compared.
        for i in np.flatnonzero(first != last):
            full = (int(key[i]), int(doc_id[i]), int(row[i]))
            last[i] = bisect_right(splitters, full, int(first[i]), int(last[i]))
        return pd.Series(last.astype("int32"))

    return of


def _sampled(records: DataFrame, per_byte: float, seed: int) -> list[tuple[int, int, int]]:
    """Keys drawn with a chance in proportion to their size, sorted."""
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row", "doc_id"), 11) / float(1 << 53)
    drawn = records.where(chance < F.col("size") * per_byte).select("key", "doc_id", "row")
    return sorted(tuple(r) for r in drawn.toLocalIterator())


def _ranges(records: DataFrame, total: int, count: int) -> DataFrame:
    """Add each record's ``range``, numbered in key order, none of them overfull.

    The driver holds ``SAMPLES_PER_RANGE`` keys for each range, a few bytes for each
    megabyte of text.
    """
    drawn = _sampled(records, count * SAMPLES_PER_RANGE / total, 0)
    splitters = sorted({drawn[i * len(drawn) // count] for i in range(1, count)}) if drawn else []
    for seed in range(1, 20):
        ranged = records.withColumn("range", _in_range(splitters)("key", "doc_id", "row"))
        most = OVERFULL * total / count
        sizes = ranged.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        overfull = {r.range: r.size for r in sizes.where((F.col("size") > most) & (F.col("n") > 1)).collect()}
        if not overfull:
            break
        inside = ranged.where(F.col("range").isin([*overfull]))
        more: dict[int, list] = {}
        for key in _sampled(inside, 4 * count * SAMPLES_PER_RANGE / total, seed):
            more.setdefault(bisect_right(splitters, key), []).append(key)
        added = set()
        for number, keys in more.items():
            parts = int(np.ceil(overfull[number] * count / total))
            added |= {keys[i * len(keys) // parts] for i in range(1, parts)}
        if added <= set(splitters):
            break
        splitters = sorted({*splitters, *added})
    return ranged


def _moved_groups(placed: DataFrame, most: float) -> dict[int, int]:
    """The shard for each group of equal texts that a shard's edge would cut.

    Only groups of up to ``most`` bytes are moved, each to the shard that holds more of it.
    Two keys per shard come to the driver.
    """
    edges = placed.groupBy("shard").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    cut = {r.first for r in edges} & {r.last for r in edges}
    parts: dict[int, dict[int, int]] = {}
    for r in placed.where(F.col("key").isin([*cut])).groupBy("key", "shard").agg(F.sum("size").alias("bytes")).collect():
        parts.setdefault(r.key, {})[r.shard] = r.bytes
    return {
        key: max(held, key=lambda shard: (held[shard], -shard))
        for key, held in parts.items()
        if len(held) > 1 and sum(held.values()) <= most
    }


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents into shards of nearly equal size.

    Records are ordered by a hash of their text, so equal texts lie together. A group of them
    is divided between shards only if it takes over ``WHOLE_GROUP`` of a shard; sizes differ
    by about that part, or by a document, at most. Splitters from a size-weighted sample cut that order
    into ranges; ranges that turn out overfull, such as one with very many copies, are
    cut again. With each range's exact size known, its records take their places, and
    each shard gets an equal stretch of all bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``size`` (UTF-8 bytes of the text, none if null, and 8),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the place in the shard from 0. An empty table
    gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    records = pinned(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = records.agg(F.sum("size")).first()[0] or 1
    ranged = _ranges(records, total, max(shards * RANGES_PER_SHARD, total // RANGE_BYTES))

    inside = Window.partitionBy("range").orderBy("key", "doc_id", "row")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy().orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, so one task can add them up.
    starts = (
        ranged.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        )
    )
    middle = F.col("bytes_before") + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    placed = pinned(
        ranged.join(starts, "range").select(
            "doc_id", "size", "text_crc32", "key",
            F.floor(middle * shards / total).cast("int").alias("shard"),
            (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
        )
    )
    moved = _moved_groups(placed, WHOLE_GROUP * total / shards)
    if moved:
        to = F.create_map(*(F.lit(x) for pair in moved.items() for x in pair))
        placed = placed.withColumn("shard", F.coalesce(F.try_element_at(to, "key"), "shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of equal bytes."""
    return shard_documents(read_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
