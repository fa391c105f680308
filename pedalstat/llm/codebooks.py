"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The nearest entry is found by walking a list of the other entries, sorted by their
distance from the best one so far. A better entry found on the way brings its own list.
Entries further from the best one than twice its distance from the part can't be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.tables import read_table, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Vectors are rounded down to whole multiples of 1 / SCALE.
SCALE = 256
# Squared distances of vectors with larger components don't fit in 64 bits.
LARGEST = 1 << 18


class Codebook:
    """The entries for one part of the vectors, each with all entries sorted by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.near, axis=1)
        self.by_first = np.argsort(entries[:, 0], kind="stable")

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the lower index.

        All parts are looked up side by side, each with its own place in its own list.
        """
        size = len(self.entries)
        firsts = self.entries[self.by_first, 0]
        best = self.by_first[np.minimum(np.searchsorted(firsts, parts[:, 0]), size - 1)]
        error = ((parts - self.entries[best]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), size), dtype=bool)
        seen[np.arange(len(parts)), best] = True
        place = np.zeros(len(parts), dtype="int64")
        going = np.arange(len(parts))
        while len(going):
            # Twice the distance is four times its square.
            going = going[self.gaps[best[going], place[going]] <= 4 * error[going]]
            found = self.near[best[going], place[going]]
            place[going] += 1
            new = ~seen[going, found]
            at, entry = going[new], found[new]
            seen[at, entry] = True
            distance = ((parts[at] - self.entries[entry]) ** 2).sum(axis=1)
            better = (distance < error[at]) | ((distance == error[at]) & (entry < best[at]))
            at = at[better]
            best[at], error[at], place[at] = entry[better], distance[better], 0
            going = going[place[going] < size]
        return best, error


def assigned(vectors: np.ndarray, codebooks: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """The entry that each part of each vector gets, and the vectors' squared errors."""
    parts = np.split(vectors, len(codebooks), axis=1)
    found = [book.nearest(part) for book, part in zip(codebooks, parts, strict=True)]
    return np.stack([entry for entry, _ in found], axis=1), sum(error for _, error in found)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype("int64")


def _summed_parts(codebooks: list[Codebook]):
    """Per partition, the sum and the number of the components that each entry was given."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, width = codebooks[0].entries.shape
        totals = np.zeros((len(codebooks), width, size), dtype="int64")
        counts = np.zeros((len(codebooks), size), dtype="int64")
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch["vector"])
            codes, _ = assigned(vectors, codebooks)
            for part, code in enumerate(codes.T):
                counts[part] += np.bincount(code, minlength=size)
                for i in range(width):
                    column = vectors[:, part * width + i]
                    totals[part, i] += np.bincount(code, column, minlength=size).astype("int64")
        part, i, entry = np.nonzero(np.broadcast_to(counts[:, None], totals.shape))
        yield pd.DataFrame(
            {"part": part, "entry": entry, "i": i, "total": totals[part, i, entry], "n": counts[part, entry]}
        )

    return add_up


def whole_numbers(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """Add ``vector``: the components of ``embedding`` times 256, rounded down.

    Rows go whose embedding is null or holds a null, undefined or infinite number, or one
    of ``LARGEST`` or more, whose squares 64 bits can't hold. Vectors are
    filled up with zeros to the longest one's length, and that to a multiple of ``parts``.
    """
    usable = F.expr(f"forall(embedding, x -> x is not null and not isnan(x) and abs(x) < {LARGEST})")
    kept = vectors.where(F.col("embedding").isNotNull() & usable)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // parts)) * parts
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("embedding")))
    return kept.withColumn("vector", filled)


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> list[Codebook]:
    """Codebooks for each of ``parts`` equal parts of the vectors, by k-means.

    ``vectors`` has ``vec_id`` and ``vector``, as :func:`whole_numbers` returns it. The
    vectors with the smallest ids are the first entries (equal ids by their components). In
    each round, every part of every vector goes to its nearest entry, and each entry becomes
    the mean of its parts, rounded down; entries without parts stay. Fewer vectors than
    ``entries`` give as many entries, and an empty table gives no codebooks.

    Each task sends one sum per entry and component, so the driver gets as many numbers as
    the codebooks hold, however many vectors there are.
    """
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()
    if not first:
        return []
    codebooks = [Codebook(part) for part in np.split(np.array([r.vector for r in first], dtype="int64"), parts, axis=1)]
    for _ in range(rounds):
        sums = vectors.select("vector").mapInPandas(
            _summed_parts(codebooks), "part int, entry int, i int, total long, n long"
        )
        means = [book.entries.copy() for book in codebooks]
        for r in sums.groupBy("part", "entry", "i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            means[r.part][r.entry, r.i] = r.total // r.n
        codebooks = [Codebook(mean) for mean in means]
    return codebooks


def codes_of(vector: Column | str, codebooks: list[Codebook]) -> Column:
    """A vector's ``code``, two hexadecimal digits per part, and its squared ``error``."""

    def look_up(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        codes, errors = assigned(_matrix(vectors), codebooks)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes.astype("uint8")], "error": errors})

    return F.pandas_udf(look_up, "code string, error long")(vector)


def digest(codebooks: list[Codebook]) -> str:
    """SHA-256 of all entries' components, in order, joined by commas."""
    numbers = (str(x) for book in codebooks for x in book.entries.ravel().tolist())
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Code every vector with codebooks learned from all of them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. For
    which rows take part, see :func:`whole_numbers`; an empty table gives an empty result,
    and repeated rows are coded each on their own. Returns ``vec_id``, ``code``, ``error``
    (the squared distance between vector and code), ``label_error`` (the errors of all
    vectors with the same label, or without one, added up) and ``codebooks_sha256``.
    """
    whole = whole_numbers(vectors.select("vec_id", "embedding", "label"))
    codebooks = learn_codebooks(whole)
    coded = stored(
        whole.select("vec_id", "label", codes_of("vector", codebooks).alias("coded")).select("vec_id", "label", "coded.*"),
        "codes",
    )
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with how far the codes are off."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
