"""Archives read back, and capture histories in order."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

from pyspark.sql import functions as F

from pedalstat.llm import archives
from pedalstat.llm.archives import capture_histories, merged, read_archives, url_key, write_archives

SCHEMA = "page_id long, url string, html string, digest string, seen timestamp"


def test_archives_read_back(spark, tmp_path):
    # Made-up pages, some with the archive's own marks inside.
    gap = "\r\n\r\n"
    htmls = [None, "", "<p>é😀</p>", f"a{gap}", f"{gap}WARC/1.1\r\nContent-Length: 3{gap}", "x\r\n", "\r\n", "x\r\n\r", "same", "same", "same"]
    htmls += [f"{gap}".join("ab" * i) for i in range(30)] + ["long " * 200_000]
    rows = [(i * 7, f"http://a.example.org/{i % 5} x", h, "clash", None) for i, h in enumerate(htmls)]
    rows += [(9000, None, "no url", "clash", None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    folder = str(tmp_path / "warc")
    write_archives(frame, folder, F.timestamp_seconds(F.col("page_id")))
    got = {r.page_id: r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(rows)
    latest: dict = {}
    for page_id, _, html, *_ in rows:
        latest[html or ""] = max(page_id, latest.get(html or "", page_id))
    for page_id, url, html, *_ in rows:
        r, payload = got[page_id], (html or "").encode()
        stored = latest[html or ""]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected = ("response", None) if stored == page_id else ("revisit", stored)
        assert (r.record_type, r.refers_to) == expected
        assert r.url == (url and url.replace(" ", "%20"))
    first = next(f for f in (tmp_path / "warc").glob("part-*") if f.stat().st_size > 100)
    assert gzip.open(first).read(10) == b"WARC/1.1\r\n"


def test_histories_are_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(archives, "CAPTURES_PER_RANGE", 500)
    rng = random.Random(7)
    rows = []
    for i in range(5000):
        # One page holds a third of all captures.
        key = "org,example)/hot" if i % 3 == 0 else f"org,example)/{rng.randrange(900)}"
        rows.append((key, f"2024-01-{rng.randint(1, 28):02}", i, "u", "response", None, 1, "d", "f"))
    rows += rows[:20]
    captures = spark.createDataFrame(rows, archives.SPARK_CAPTURES).repartition(7)
    got = [tuple(r) for r in capture_histories(captures).collect()]
    assert [r[:3] for r in got] == sorted(r[:3] for r in rows)
    empty = spark.createDataFrame([], archives.SPARK_CAPTURES)
    assert capture_histories(empty).collect() == []


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted((rng.randrange(9), 0, i) for i in range(rng.randrange(6))) for _ in range(count)]
        assert list(merged([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


def test_url_keys_put_hosts_of_one_domain_together():
    assert url_key("http://News.Example.org/a?b=1") == "org,example,news)/a?b=1"
    assert url_key("example.org") == "org,example)/"


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up records of a crawler, each compressed on its own.
    def record(kind: str, number: int, content: str, block: bytes, *more: str) -> bytes:
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", "WARC-Date: 2024-01-01T00:00:00Z", *more]
        head += [f"Content-Type: {content}", f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(["WARC/1.0", *head, "\r\n"]).encode() + block + b"\r\n\r\n")

    http, url = "application/http; msgtype=response", "WARC-Target-URI: http://example.org/"
    body = b"a\xff\r\n\r\nb"
    records = [
        record("warcinfo", 1, "application/warc-fields", b"software: crawler\r\n"),
        record("request", 2, "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n", url),
        record("response", 3, http, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body, url),
        record("revisit", 4, http, b"HTTP/1.1 304 Not Modified\r\n\r\n", url, "WARC-Refers-To: <urn:uuid:3>"),
        record("resource", 5, "text/plain", b"x\r\n\r\ny", url),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records))
    response, revisit, resource = read_archives(spark, str(tmp_path)).collect()
    assert response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert (response.payload_bytes, revisit.payload_bytes, resource.payload_bytes) == (len(body), None, 6)
    assert revisit.refers_to == response.page_id != resource.page_id
