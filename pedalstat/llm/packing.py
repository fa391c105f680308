"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalstat.llm.tables import read_table, stored

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 50_000
END_OF_DOCUMENT = 0
LENGTH = 1024
OPEN_WINDOWS = 64
# Pieces left over at the ends of partitions that one task packs together.
LEFTOVERS_PER_TASK = 200_000

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("leftover", pa.bool_()),
        ("ids", pa.binary()),
    ]
)
SPARK_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, leftover boolean, ids binary"
)


class Windows:
    """Sequences being filled, each with its free places, the fullest first."""

    def __init__(self, length: int, first_id: int):
        self.length = length
        self.next_id = first_id
        self.free: list[tuple[int, int]] = []

    def open(self) -> None:
        insort(self.free, (self.length, self.next_id))
        self.next_id += 1

    def place(self, size: int) -> tuple[int, int] | None:
        """Put a piece where it leaves the least room: its sequence and offset."""
        at = bisect_left(self.free, (size,))
        if at == len(self.free):
            return None
        free, window = self.free.pop(at)
        if free > size:
            insort(self.free, (free - size, window))
        return window, self.length - free


class Encoder:
    """The ids that a tokenizer gives a text, computed the fastest way that can take it."""

    def __init__(self, ranks: bytes, tokenizer: bytes):
        lines = (line.split() for line in ranks.splitlines() if line)
        self.any_text = Tokenizer.from_buffer(tokenizer)
        self.most_texts = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT,
            mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines},
            special_tokens={t.content: i for i, t in self.any_text.get_added_tokens_decoder().items()},
        )

    def ids(self, text: str) -> list[int]:
        # White space of very great length overflows the stack of the faster way.
        if len(text) >= LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
            return self.any_text.encode(text, add_special_tokens=False).ids
        return self.most_texts.encode(text, allowed_special="all")


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, tokenizer: bytes) -> Encoder:
    return Encoder(ranks, tokenizer)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([] for _ in PIECES)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES
    )


def _packed_partition(batches: Iterator[pa.RecordBatch], vocabulary, length: int, open_windows: int):
    """Pack one partition's documents with a fixed number of open windows.

    Whole sequences are cut off a document first. Its last piece goes where it fits
    best; if it fits nowhere, the fullest window is closed and a new one opened. The
    pieces of windows that are open at the end are marked as left over.
    """
    encoder = _encoder(*vocabulary.value)
    # Sequence numbers of different partitions never meet.
    windows = Windows(length, TaskContext.get().partitionId() << 32)
    held: dict[int, list[tuple]] = {}
    for batch in batches:
        done: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids = np.array([*encoder.ids(text or ""), END_OF_DOCUMENT], dtype="<u4")
            whole = len(ids) - len(ids) % length
            for start in range(0, whole, length):
                piece = ids[start : start + length].tobytes()
                done.append((doc_id, start, length, len(ids), windows.next_id, 0, False, piece))
                windows.next_id += 1
            size = len(ids) - whole
            if not size:
                continue
            if (at := windows.place(size)) is None:
                if len(windows.free) == open_windows:
                    done += held.pop(windows.free.pop(0)[1])
                windows.open()
                at = windows.place(size)
            window, offset = at
            held.setdefault(window, []).append(
                (doc_id, whole, size, len(ids), window, offset, False, ids[whole:].tobytes())
            )
            if offset + size == length:
                done += held.pop(window)
        yield _batch(done)
    yield _batch([(*row[:6], True, row[7]) for rows in held.values() for row in rows])


def _merged_leftovers(batches: Iterator[pa.RecordBatch], length: int):
    """Pack pieces that come longest first, with all windows kept open."""
    windows = Windows(length, (1 << 62) + (TaskContext.get().partitionId() << 32))
    for batch in batches:
        rows = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (at := windows.place(row[2])) is None:
                windows.open()
                at = windows.place(row[2])
            rows.append((*row[:4], *at, True, row[7]))
        yield _batch(rows)


def pack_documents(
    docs: DataFrame, vocabulary: str, length: int = LENGTH, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Pack whole documents into sequences of at most ``length`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is the
    path of a byte-level vocabulary without its ending; ``.json`` (the tokenizer) and
    ``.tiktoken`` (its ranks) are both read where this is called. Each document
    is its token ids and then id 0; a null or empty text is that id alone, and control
    tokens in a text count as such. A text of any length is tokenised whole in one task. An
    empty table gives an empty result. Returns one
    row per piece of a document: ``doc_id``, ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``ids``
    (little-endian unsigned 32-bit numbers) and ``ids_crc32``. The pieces of a sequence
    follow on each other from offset 0; what they leave free is padding.

    Each partition keeps ``open_windows`` sequences open at a time, whatever its size.
    What is left in them is packed once more across partitions. The pieces are kept in
    the shared work folder, so texts are tokenised once.
    """
    spark = docs.sparkSession
    files = tuple(Path(vocabulary + ending).read_bytes() for ending in (".tiktoken", ".json"))
    shared = spark.sparkContext.broadcast(files)
    packed = docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(
        lambda batches: _packed_partition(batches, shared, length, open_windows), SPARK_PIECES
    )
    pieces = stored(packed.withColumn("ids_crc32", F.crc32("ids")), "packed")
    left = pieces.where("leftover")
    tasks = -(-left.count() // LEFTOVERS_PER_TASK) or 1
    names = PIECES.names
    merged = (
        left.select(names)
        .repartition(tasks, F.xxhash64("doc_id", "start") if tasks > 1 else F.lit(0))
        .sortWithinPartitions(F.desc("length"), "doc_id", "start", "sequence_id")
        .mapInArrow(lambda batches: _merged_leftovers(batches, length), SPARK_PIECES)
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    return pieces.where("not leftover").unionByName(merged).drop("leftover")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, without the ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return pack_documents(read_table(spark, folder, "documents"), vocabulary).drop("ids")
