"""Nearest vectors by inner product, through one-bit codes of rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table

# Vectors and queries meet block by block; a task holds one block of each.
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4_096
QUERIES_AT_ONCE = 64
# Bits to which a rotated query is rounded, so that codes are compared bit by bit.
QUERY_BITS = 6
# Vectors scored at first, for each one wanted.
LIKELIEST = 4
# Standard errors that an estimate may be off. Wider bounds rerank more vectors.
ERRORS = 2.5

INDEX = "row long, vec_id long, vector array<double>, code array<long>, norm double, fit double"
FOUND = "query_row long, query_id long, vec_id long, score double"


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """The random rotation for vectors of one length, the same in every task."""
    square = np.random.default_rng(dims).standard_normal((dims, dims))
    q, r = np.linalg.qr(square)
    return q * np.sign(np.diag(r))


def packed_bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words, signed as Spark's integers are."""
    padded = np.zeros((len(signs), -(-signs.shape[1] // 64) * 64), dtype=bool)
    padded[:, : signs.shape[1]] = signs
    return np.packbits(padded, axis=1, bitorder="little").view("<i8")


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each vector's code, norm, and the fit of the code to the vector."""
    for batch in batches:
        for dims, part in batch.groupby(batch["vector"].map(len)):
            vectors = np.stack(part["vector"].to_numpy()).astype("float64")
            # Scaling first keeps the norm of very large or small numbers finite.
            largest = np.abs(vectors).max(axis=1)
            scaled = vectors / largest[:, None]
            norms = np.sqrt((scaled**2).sum(axis=1))
            turned = (scaled / norms[:, None]) @ rotation(dims)
            yield part.assign(
                code=list(packed_bits(turned > 0)),
                norm=norms * largest,
                fit=np.abs(turned).sum(axis=1) / np.sqrt(dims),
            )


def estimates(codes: np.ndarray, fits: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of unit vectors with unit queries, and their errors.

    A code stands for the corner of a cube nearest to its vector. Its product with a
    query, divided by the fit of code and vector, estimates the vector's product.
    Queries are rounded to a few bits, so a product is a weighted count of common bits.
    """
    dims = queries.shape[1]
    turned = queries @ rotation(dims)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype("int64")
    codes = codes.view("uint64")  # the bits of a negative number are counted without its sign
    ones = np.bitwise_count(codes).sum(axis=1, dtype="int64")
    common = np.zeros((len(queries), len(codes)))
    for bit in range(QUERY_BITS):
        plane = packed_bits(levels >> bit & 1 == 1).view("uint64")
        for word in range(codes.shape[1]):
            common += np.bitwise_count(plane[:, word, None] & codes[None, :, word]) * float(1 << bit)
    total = low[:, 0] * dims + step[:, 0] * levels.sum(axis=1)
    products = (2 * (low * ones + step * common) - total[:, None]) / np.sqrt(dims)
    spread = np.sqrt(np.maximum(1 - fits**2, 0) / max(dims - 1, 1)) + step / np.sqrt(12)
    return products / fits, ERRORS * spread / fits


def _nearest_in_block(k: int):
    """Each query's ``k`` nearest vectors of one block, with exact scores."""

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found: list[pd.DataFrame] = []
        if len(queries) and len(vectors):
            data = np.stack(vectors["vector"].to_numpy())
            codes = np.stack(vectors["code"].to_numpy())
            ids, rows = vectors["vec_id"].to_numpy(), vectors["row"].to_numpy()
            norms, fits = vectors["norm"].to_numpy(), vectors["fit"].to_numpy()
            asked = np.stack(queries["vector"].to_numpy())
            units = asked / queries["norm"].to_numpy()[:, None]
        for first in range(0, len(queries) if len(vectors) else 0, QUERIES_AT_ONCE):
            near, error = estimates(codes, fits, units[first : first + QUERIES_AT_ONCE])
            for i, (likely, most) in enumerate(zip(near * norms, (near + error) * norms, strict=True), start=first):
                own = rows == queries["row"].iat[i]
                likely[own] = most[own] = -np.inf
                # The exact scores of the likeliest vectors set the bar; whatever may
                # reach it is scored too.
                bar = -np.inf
                if len(likely) > LIKELIEST * k:
                    likeliest = np.argpartition(likely, -LIKELIEST * k)[-LIKELIEST * k :]
                    bar = np.partition((data[likeliest] * units[i]).sum(axis=1), -k)[-k]
                    most[likeliest] = np.inf
                chosen = np.flatnonzero((most >= bar) & ~own)
                scores = (data[chosen] * asked[i]).sum(axis=1)
                best = np.lexsort((ids[chosen], -scores))[:k]
                found.append(
                    pd.DataFrame(
                        {
                            "query_row": queries["row"].iat[i],
                            "query_id": queries["vec_id"].iat[i],
                            "vec_id": ids[chosen][best],
                            "score": scores[best],
                        }
                    )
                )
        return pd.concat(found) if found else pd.DataFrame(columns=["query_row", "query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows for
    which ``is_query`` holds are queries, and all rows but the query's own are its
    candidates. Vectors that are null, empty or zero, or hold a null, infinite or
    undefined number, take no part; vectors of different lengths are never compared.
    Repeated rows are queries and candidates each on their own.

    Returns ``(query_id, rank, vec_id, score)``, nearest first from rank 1, ties to the
    smaller vec_id. Scores are exact. A vector is missed only if its estimate was off by
    more than its error bound.
    """
    usable = F.expr(
        """size(embedding) > 0 and exists(embedding, x -> x <> 0)
           and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""
    )
    rows = vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    )
    index = pinned(rows.mapInPandas(_indexed, f"{INDEX}, is_query boolean"))
    count, asked = index.agg(F.count("*"), F.count_if("is_query")).first()
    vector_blocks, query_blocks = -(-count // VECTOR_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    length = F.size("vector").alias("dims")
    held = index.drop("is_query").select("*", length, block(vector_blocks).alias("v"), every(query_blocks).alias("q"))
    queries = index.where("is_query").select(
        "row", "vec_id", "vector", "norm", length, every(vector_blocks).alias("v"), block(query_blocks).alias("q")
    )
    keys = ["dims", "v", "q"]
    near = queries.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(_nearest_in_block(k), FOUND)
    ranked = Window.partitionBy("query_row", "query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.select("*", F.row_number().over(ranked).alias("rank"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of each one whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
