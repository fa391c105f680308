"""Fill-in-the-middle training texts, cut out of seekable compressed documents.

A text is kept as independent Zstandard frames, each with the number of units (words
with the white space before them) and characters up to its end. To move the middle of a
text to its end, only the frames that hold a cut are opened; all others are passed on as
they are. Frames in a row are a valid Zstandard file of the whole text.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from pedalstat.llm.tables import read_table

UNIT = rb"(?:[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
FRAME_UNITS = 1024
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Texts that are rearranged, and those of them that start with the suffix, in percent.
REARRANGED = 50
SUFFIX_FIRST = 80
# So many texts are worked on at once, so that a batch of long texts is never held twice.
TEXTS_AT_ONCE = 200
# No frame of more bytes than this holds a marker alone.
MARKER_FRAME = 24

_unit = re.compile(UNIT)
_frame = re.compile(UNIT + rb"{1,%d}" % FRAME_UNITS)
_compress = zstandard.ZstdCompressor().compress
_decompress = zstandard.ZstdDecompressor().decompress
_LATER_BYTES = bytes(range(0x80, 0xC0))


def _characters(text: bytes) -> int:
    """Code points of UTF-8 text: bytes that don't go on with an earlier one."""
    return len(text.translate(None, _LATER_BYTES))


FRAMED = {"units": pa.list_(pa.int64()), "chars": pa.list_(pa.int64()), "frames": pa.list_(pa.binary())}


def _framed(text: bytes) -> tuple[list[int], list[int], list[bytes]]:
    units, chars, frames = [0], [0], []
    for part in _frame.findall(text):
        units.append(units[-1] + len(part.split()) + part[-1:].isspace())
        chars.append(chars[-1] + _characters(part))
        frames.append(_compress(part))
    return units[1:], chars[1:], frames


def _framed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            framed = zip(*(_framed(text.as_py()) for text in part["text"]), strict=True)
            columns = [pa.array(c, kind) for c, kind in zip(framed, FRAMED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["marked"], *columns], ["doc_id", "marked", *FRAMED])


def compressed_texts(docs: DataFrame) -> DataFrame:
    """Documents as compressed frames that can be opened one by one.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``frames`` of 1024 units each, the ``units`` and ``chars`` from the start of the text
    to the end of each frame, and ``marked``: whether the text holds a marker itself. A
    null or empty text has no frames, and an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    given = docs.select("doc_id", text.rlike("<[PSM]>").alias("marked"), text.cast("binary").alias("text"))
    schema = StructType(given.schema.fields[:2])
    for name, kind in {"units": LongType(), "chars": LongType(), "frames": BinaryType()}.items():
        schema.add(name, ArrayType(kind))
    return given.mapInArrow(_framed_batches, schema)


def cut(frames: list[bytes], units: list[int], chars: list[int], at: int) -> tuple[list[bytes], list[bytes], int]:
    """The frames before and after a text's first ``at`` units, and the characters before.

    At most one frame is opened: the one that the cut goes through.
    """
    n = bisect_right(units, at)
    inside = at - (units[n - 1] if n else 0)
    before = chars[n - 1] if n else 0
    if not inside:
        return frames[:n], frames[n:], before
    text = _decompress(frames[n])
    place = next(islice(_unit.finditer(text), inside - 1, None)).end()
    rest = [_compress(text[place:])] if place < len(text) else []
    return [*frames[:n], _compress(text[:place])], rest + frames[n + 1 :], before + _characters(text[:place])


def _rearranged(
    form: pd.Series, first: pd.Series, last: pd.Series, frames: pd.Series, units: pd.Series, chars: pd.Series
) -> pd.DataFrame:
    rows = []
    for how, low, high, held, *ends in zip(form, first, last, frames, units, chars, strict=True):
        held = list(held)
        if how == "plain":
            rows.append((None, None, held))
            continue
        before, suffix, up_to_middle = cut(held, *ends, high)
        prefix, middle, up_to_prefix = cut(before, *ends, low)
        p, s, m = ([_compress(marker)] for marker in (PREFIX, SUFFIX, MIDDLE))
        start = s + suffix + p + prefix if how == "spm" else p + prefix + s + suffix
        rows.append((up_to_prefix, up_to_middle - up_to_prefix, start + m + middle))
    out = pd.DataFrame(rows, columns=["prefix_chars", "middle_chars", "output"])
    return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})


def _rearranged_batches(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch[0]), TEXTS_AT_ONCE):
            yield _rearranged(*(column.iloc[start : start + TEXTS_AT_ONCE] for column in batch))


def fill_in_middle(texts: DataFrame, seed: int = 42) -> DataFrame:
    """Move the middle of some texts to their end, so that a model learns to fill gaps.

    ``texts`` is as :func:`compressed_texts` returns it. Two cuts between units, the form
    and the share of rearranged texts depend on ``seed`` and ``doc_id`` alone, so reruns
    agree and rows with one id and text come out alike; a null id counts as empty. Forms:
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle), both with a marker
    before each part, and ``plain``, which leaves a text as it is. Empty texts and those
    that hold a marker themselves are plain.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output``, the new text in compressed frames. A text of any length
    is rearranged with one or two frames open, but has to fit in a row with its frames.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]
    n = F.coalesce(F.try_element_at("units", F.lit(-1)), F.lit(0))
    plain = F.col("marked") | (F.col("n") == 0) | (F.col("draws")[2] % 100 >= REARRANGED)
    cuts = [F.col("draws")[i] % (F.col("n") + 1) for i in (0, 1)]
    drawn = texts.select("*", n.alias("n"), F.array(draws).alias("draws")).select(
        "*",
        F.when(plain, "plain").when(F.col("draws")[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm").alias("form"),
        F.least(*cuts).alias("first"),
        F.greatest(*cuts).alias("last"),
    )
    rearranged = F.pandas_udf(_rearranged_batches, "prefix_chars long, middle_chars long, output array<binary>")
    moved = rearranged("form", "first", "last", "frames", "units", "chars")
    return drawn.select("doc_id", "n", "form", moved.alias("moved")).select("doc_id", "n", "form", "moved.*")


def _in_first_order(output: pd.Series, form: pd.Series) -> pd.Series:
    found = []
    for frames, how in zip(output, form, strict=True):
        parts: dict[bytes, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
        part = PREFIX
        for frame in frames:
            marker = _decompress(frame) if how != "plain" and len(frame) <= MARKER_FRAME else b""
            if marker in parts:
                part = marker
            else:
                parts[part].append(frame)
        found.append([frame for frames in parts.values() for frame in frames])
    return pd.Series(found)


def _joined(frames: pd.Series) -> pd.Series:
    return frames.map(lambda held: b"".join(map(_decompress, held)))


def _digests(frames: pd.Series) -> pd.Series:
    def digest(held: list[bytes]) -> str:
        found = hashlib.sha256()
        for frame in held:
            found.update(_decompress(frame))
        return found.hexdigest()

    return frames.map(digest)


def original_frames(output: str, form: str) -> Column:
    """The frames of rearranged texts in their first order, without the markers."""
    return F.pandas_udf(_in_first_order, "array<binary>")(output, form)


def whole_text(frames: Column | str) -> Column:
    """The text that frames hold, as UTF-8 bytes."""
    return F.pandas_udf(_joined, "binary")(frames)


def text_sha256(frames: Column | str) -> Column:
    """SHA-256 of the text that frames hold, in hexadecimal, with one frame open at a time."""
    return F.pandas_udf(_digests, "string")(frames)


def infilling_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged, with digests of the output and of the text rebuilt from it."""
    rearranged = fill_in_middle(compressed_texts(read_table(spark, folder, "documents")))
    return rearranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        text_sha256("output").alias("output_sha256"),
        text_sha256(original_frames("output", "form")).alias("restored_sha256"),
    )
