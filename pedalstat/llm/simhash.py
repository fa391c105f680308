"""Near-duplicate documents by SimHash fingerprints, compared at covering anchors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components
from pedalstat.llm.tables import pinned, read_table

SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space. Shingles count as
    often as they occur; a shorter text is one shingle. A text without words has
    fingerprint zero. A bit is set if over half of the shingle hashes set it.
    """
    found = text.lower().split()
    if not found:
        return 0
    n = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(n)), strict=False))
    digest = xxhash.xxh64_intdigest
    total, counts = 0, np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), dtype="<u8")
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE]
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column; null counts as a text without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


# The anchors are the words of the perfect Hamming code of length 31. Bit i of a
# half-fingerprint (i from 1 to 31) has the number i as its syndrome; bit 0 is left
# out. Every 31-bit word lies within 1 bit of exactly one anchor.
COVERING_RADIUS = 1
MAX_BITS = 3


def _syndrome(half: Column) -> Column:
    """The exclusive-or of the numbers of the set bits; zero for an anchor."""
    out = F.lit(0)
    for k in range(5):
        mask = sum(1 << i for i in range(1, 32) if i >> k & 1)
        parity = F.bit_count(half.bitwiseAND(F.lit(mask))) % 2
        out = out + parity * (1 << k)
    return out.cast("int")


def _half_rows(fingerprints: DataFrame) -> DataFrame:
    """Both 32-bit halves of each fingerprint, without their lowest bit."""
    fp, low = F.col("fingerprint"), F.lit((1 << 32) - 2)
    halves = F.array(fp.bitwiseAND(low), F.shiftrightunsigned(fp, 32).bitwiseAND(low))
    rows = fingerprints.select("fingerprint", F.posexplode(halves).alias("side", "half"))
    return rows.withColumn("syndrome", _syndrome(F.col("half")))


def close_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of distinct fingerprints that differ in at most ``max_bits`` bits.

    Two such fingerprints agree, but for one bit at most, in one of their halves
    (so ``max_bits`` is 3 at most). There, the anchor nearest to the one lies within
    the covering radius plus one of the other. So each fingerprint lives at its
    nearest anchor and also visits all anchors within 2 bits, 16 at most, and
    residents are compared with visitors at each anchor.

    ``fingerprints`` has one distinct ``fingerprint`` (long) per row. Returns
    ``(a, b)`` with ``a < b``.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    halves = _half_rows(fingerprints)
    nearest = F.expr("half ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome))")
    residents = halves.select(F.col("fingerprint").alias("a"), "side", nearest.alias("anchor"))
    within_two = F.expr(
        """if(syndrome = 0, array(half),
              transform(filter(sequence(0, 31), i -> i < (i ^ syndrome)),
                        i -> half ^ if(i = 0, 0L, shiftleft(1L, i)) ^ shiftleft(1L, i ^ syndrome)))"""
    )
    visitors = halves.select(F.col("fingerprint").alias("b"), "side", F.explode(within_two).alias("anchor"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    same_anchor = (residents.side == visitors.side) & (residents.anchor == visitors.anchor)
    close = residents.join(visitors, same_anchor & (F.col("a") < F.col("b")) & (differing <= max_bits))
    return close.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``(doc_id, fingerprint, component_id)`` with one row per input row:
    ``fingerprint`` as 16 hexadecimal digits, ``component_id`` the smallest doc_id
    of the group. Null and empty texts share fingerprint zero and are linked like
    any other. Copies are compared once, by their shared fingerprint.
    """
    marked = pinned(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = close_fingerprints(distinct.select("fingerprint"), max_bits)
    reached = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(reached, "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 2 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
