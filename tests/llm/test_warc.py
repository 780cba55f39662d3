"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime
from pathlib import Path

import pytest

from funnelmart.llm.warc import WarcConfig, read_warc, resolve_revisits, write_warc
from funnelmart.llm.warc_records import compress_record, read_records
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import collect_by_key, make_df, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def member(block):
    return compress_record({"WARC-Type": "resource"}, block, 6)


def read_archive_contents(archive):
    records = list(read_records(io.BytesIO(archive), len(archive)))
    assert b"".join(archive[r.offset : r.offset + r.length] for r in records) == archive
    return [record.problem or record.payload.content for record in records]


def test_pages_round_trip_as_separate_gzip_members(spark, tmp_path):
    warc_like_text = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        prose("long", 300_000),
        *map(prose, range(20)),
    ]
    url = "http://é.example/a b\r\nX: y"
    pages = make_df(
        spark, PAGES_SCHEMA, [(i, url, text) for i, text in enumerate(texts)]
    )
    warc_dir = str(tmp_path / "my 100% crawl")
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    files = write_warc(
        pages.coalesce(2),
        warc_dir,
        WarcConfig(file_bytes=3000),
        captured_at=captured_at,
    )
    assert files.count() > 4 and sum(
        n for (n,) in collect_sorted_rows(files, "records")
    ) == len(texts)

    records = collect_by_key(read_warc(spark, warc_dir), "page_id")
    assert len(records) == len(texts)
    for i, text in enumerate(texts):
        record = records[i]
        payload = (text or "").encode()
        assert (record["payload"], record["problem"]) == (payload, None)
        assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert record["url"] == "http://%C3%A9.example/a%20b%0D%0AX:%20y"
        assert record["date"] == "2024-05-06T00:00:00Z"
        compressed = Path(record["file"].removeprefix("file:")).read_bytes()[
            record["offset"] :
        ]
        assert gzip.decompress(compressed[: record["length"]]).endswith(
            payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(pages, warc_dir)


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, output_dir
):
    large, small = "é" * 50, "x" * 99
    rows = [(7, large), (3, large), (3, large), (None, large), (1, small), (2, small)]
    write_warc(
        make_df(spark, PAGES_SCHEMA, [(key, None, html) for key, html in rows]),
        output_dir,
    )
    records = read_warc(spark, output_dir)
    assert collect_sorted_rows(records.where("record_type = 'revisit'"), "payload") == [
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(
        resolve_revisits(records), "page_id", "record_type", "refers_to", "payload"
    ) == [
        (None, "revisit", 3, large.encode()),
        (1, "response", None, small.encode()),
        (2, "response", None, small.encode()),
        (3, "response", None, large.encode()),
        (3, "response", None, large.encode()),
        (7, "revisit", 3, large.encode()),
    ]
    orphan = resolve_revisits(records.where("page_id = 7"))
    assert collect_sorted_rows(orphan, "problem") == [("response not found",)]


def test_reader_recovers_after_corrupt_member():
    first, incompressible, last = map(
        member, (b"first", random.Random(0).randbytes(50_000), b"last")
    )
    corrupted = incompressible[:20_000] + b"\x1f\x8b\x08" + incompressible[20_003:]
    error = "damaged member"
    assert read_archive_contents(first + corrupted + last) == [b"first", error, b"last"]
    assert read_archive_contents(first + incompressible[:30_000] + last) == [
        b"first",
        error,
        b"last",
    ]
    assert read_archive_contents(b"junk" + first + last[:-3]) == [
        error,
        b"first",
        error,
    ]
    assert read_archive_contents(b"") == []


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"body", b"bodY", "wrong block digest"),
        (b"Length: 4", b"Length: 3", "wrong content length"),
        (b"Length: 4", b"Length: four", "wrong content length"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: sha1:AAAA\r\nWARC-Type",
            "wrong payload digest",
        ),
        (b"WARC/1.1", b"HTTP/1.1", "not a record"),
    ],
)
def test_reports_malformed_record(old, new, problem):
    malformed = gzip.compress(gzip.decompress(member(b"body")).replace(old, new))
    assert read_archive_contents(malformed + member(b"next")) == [problem, b"next"]


def test_reads_records_from_third_party_writers():
    block = b"HTTP/1.0 200 OK\r\n\r\nhello"
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nCONTENT-LENGTH:%d\r\n\r\n%s\r\n\r\n"
    )
    assert read_archive_contents(
        gzip.compress(record % (digest, len(block), block))
    ) == [b"hello"]


@pytest.mark.parametrize("chunk_bytes", [4, 5, 7, 64])
def test_framing_is_independent_of_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr("funnelmart.llm.warc_records._CHUNK_BYTES", chunk_bytes)
    payloads = [b"", b"\r\n", b"a\r\n\r\nb"]
    headers = {"Content-Type": "application/http"}
    blocks = [
        b"H" * size + b"\r\n\r\n" + payload for size in range(8) for payload in payloads
    ]
    assert (
        read_archive_contents(
            b"".join(compress_record(headers, block, 0) for block in blocks)
        )
        == payloads * 8
    )


def test_verifies_large_record_with_bounded_memory(spark, tmp_path):
    megabyte = bytes(range(256)) * 4096
    digest = hashlib.sha256()
    for _ in range(300):
        digest.update(megabyte)
    header = f"WARC/1.1\r\nWARC-Page-ID: 7\r\nWARC-Block-Digest: sha256:{digest.hexdigest()}\r\n"
    with gzip.open(path := tmp_path / "huge.warc.gz", "wb", 1) as archive:
        archive.write(f"{header}Content-Length: {300 << 20}\r\n\r\n".encode())
        archive.writelines([*[megabyte] * 300, b"\r\n\r\n"])

    tracemalloc.start()
    with path.open("rb") as stream:
        assert (
            len(list(read_records(stream, path.stat().st_size, with_content=False)))
            == 1
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30 << 20

    records = read_warc(spark, str(tmp_path), with_payload=False)
    metadata = collect_sorted_rows(
        records, "page_id", "payload_bytes", "payload_digest", "problem"
    )
    assert metadata == [(7, 300 << 20, digest.hexdigest(), None)]
