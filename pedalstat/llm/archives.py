"""WARC archives of web pages, and an index of every page's captures.

Archives are written and read with Spark's text format, whose record separator is
the blank line that ends each WARC record, so they can lie in any store that Spark
reaches.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.tables import pinned, read_table
from pedalstat.session import new_work_folder

BREAK = "\r\n\r\n"
GAP = BREAK.encode()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A merging task holds the captures of one range, and the driver a few keys of each.
CAPTURES_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 8
CAPTURES_PER_BLOCK = 1_000

CAPTURES = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("archive", pa.string()),
    ]
)
SPARK_CAPTURES = (
    "url_key string, captured string, page_id long, url string, record_type string, "
    "refers_to long, payload_bytes long, payload_digest string, archive string"
)
KEY = 3
# Other records, such as requests and notes on the crawl, hold no capture.
CAPTURE_TYPES = ("response", "resource", "revisit")
PAGE_ID = "<urn:page:"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32, as WARC headers state it."""
    groups = [
        F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)
    ]
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(pages: DataFrame, folder: str, captured: Column) -> None:
    """Write one WARC record per page into compressed archives in ``folder``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Payloads are
    the html in UTF-8, empty if null. Among equal payloads, the page with the largest
    page_id is stored as a response; the others are revisits of it, without the payload.
    ``captured`` gives each record's time. Each task writes one archive.
    """
    html = F.coalesce("html", F.lit(""))
    marked = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("bytes"),
        base32_sha1(html.cast("binary")).alias("digest"),
        F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    # Only repeated payloads need looking up, so pages mostly stay where they are.
    stored = (
        marked.groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("same"), "stored")
    )
    records = marked.join(stored, marked.digest == stored.same, "left")
    revisit = F.coalesce(F.col("stored") > F.col("page_id"), F.lit(False))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit(BREAK),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    # Each header ends its own line; a header without a value is left out.
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "stored", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    lines = records.select(F.concat(headers, F.lit(BREAK), block).alias("value"))
    lines.write.option("lineSep", BREAK).option("compression", "gzip").text(folder)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def url_key(url: str) -> str:
    """A URL's sort key: host parts from the last to the first, then the path."""
    rest = url.partition("://")[2] or url
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + (slash + path or "/")


def _page_number(record_id: str | None) -> int | None:
    """The page_id in a record id; ids of other writers give a number of their own."""
    if not record_id:
        return None
    if record_id.startswith(PAGE_ID):
        return int(record_id.removeprefix(PAGE_ID).rstrip(">"))
    return int.from_bytes(hashlib.sha1(record_id.encode()).digest()[:8]) >> 1


def _records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[str, dict[str, str], bytes]]:
    """Put records together from an archive's pieces between blank lines.

    Payloads may hold blank lines themselves; the stated length tells where they end.
    """
    held, headers, archive = bytearray(), None, None
    for name, piece in pieces:
        if name != archive:
            held, headers, archive = bytearray(), None, name
        held += piece
        held += GAP
        while True:
            if headers is None:
                if (end := held.find(GAP)) < 0:
                    break
                headers = _headers(bytes(held[:end]))
                del held[: end + len(GAP)]
            size = int(headers["content-length"])
            if len(held) < size + len(GAP):
                break
            yield archive, headers, bytes(held[:size])
            del held[: size + len(GAP)]
            headers = None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    rows: list[tuple] = []
    for archive, headers, block in _records(pieces):
        if headers["warc-type"] not in CAPTURE_TYPES:
            continue
        is_http = headers.get("content-type", "").startswith("application/http")
        http, _, payload = block.partition(GAP) if is_http else (b"", b"", block)
        if headers["warc-type"] == "revisit":
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            stated = _headers(http).get("content-length")
            size = int(stated) if stated else None
        else:
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        url = headers.get("warc-target-uri")
        rows.append(
            (
                url_key(url or ""),
                headers["warc-date"],
                _page_number(headers.get("warc-record-id")),
                url,
                headers["warc-type"],
                _page_number(headers.get("warc-refers-to")),
                size,
                digest,
                archive,
            )
        )
        if len(rows) == CAPTURES_PER_BLOCK:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([] for _ in CAPTURES)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), f.type) for c, f in zip(columns, CAPTURES, strict=True)], schema=CAPTURES
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns), strict=True)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture in the WARC archives in ``folder``, whoever wrote them.

    The digests of stored payloads are computed anew; revisits state that of the payload
    that they refer to, and its size, null if they don't. Records that hold no capture are
    left out. An empty folder gives an empty result. A record is held in memory whole, an archive isn't.
    """
    pieces = spark.read.option("lineSep", BREAK).text(folder)
    return pieces.select(F.col("_metadata.file_name"), F.col("value").cast("binary")).mapInArrow(
        _captures, SPARK_CAPTURES
    )


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the loser of its match. When the overall winner is taken, its
    run's next row only replays the matches on its way up: one comparison per level.
    """
    count = len(runs)
    if not count:
        return
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a][:KEY], a) < (heads[b][:KEY], b)

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _blocks(splitters: list[tuple]):
    """Cut one sorted run into blocks, none of them across two ranges."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = list(_rows(batch))
            at, out = 0, []
            while at < len(rows):
                place = bisect_right(splitters, rows[at][:KEY])
                limit = min(len(rows), at + CAPTURES_PER_BLOCK)
                end = limit
                if place < len(splitters):
                    end = bisect_right(rows, False, at, limit, key=lambda r: r[:KEY] >= splitters[place])
                out.append((place, run, number, _batch(rows[at:end]).serialize().to_pybytes()))
                number += 1
                at = end
            names = ["range", "run", "number", "captures"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
            columns = zip(*out, strict=True) if out else ([] for _ in names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names
            )

    return cut


def _merged_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each range; blocks come by range, run and number."""

    def read(blocks: list[bytes]) -> Iterator[tuple]:
        for block in blocks:
            yield from _rows(pa.ipc.read_record_batch(pa.py_buffer(block), CAPTURES))

    def emptied(runs: dict[int, list[bytes]]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in merged([read(blocks) for blocks in runs.values()]):
            rows.append(row)
            if len(rows) == CAPTURES_PER_BLOCK:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    current, runs = None, {}
    for batch in batches:
        for place, run, _, block in _rows(batch):
            if place != current:
                yield from emptied(runs)
                current, runs = place, {}
            runs.setdefault(run, []).append(block)
    yield from emptied(runs)


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page_id, partition by partition.

    Each partition of ``captures`` (as from :func:`read_archives`) is sorted into a run.
    Sampled keys divide the order into ranges; since keys hold the time and page_id, a
    URL with very many captures is divided too. Each range's parts of all runs are
    merged in one task.
    """
    kept = pinned(captures)
    count = kept.count()
    key = CAPTURES.names[:KEY]
    chance = F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)
    drawn = kept.where(chance < SAMPLES_PER_RANGE / CAPTURES_PER_RANGE).select(key)
    sample = sorted(tuple(r) for r in drawn.toLocalIterator())
    ranges = -(-count // CAPTURES_PER_RANGE) or 1
    splitters = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    runs = kept.sortWithinPartitions(*key).mapInArrow(
        _blocks(splitters), "range int, run int, number long, captures binary"
    )
    return (
        runs.repartitionByRange(len(splitters) + 1, "range")
        .sortWithinPartitions("range", "run", "number")
        .mapInArrow(_merged_ranges, SPARK_CAPTURES)
    )


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives, and return their captures as read back."""
    archives = new_work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives, F.current_timestamp())
    return capture_histories(read_archives(spark, archives))
