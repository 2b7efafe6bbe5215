"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from rxmirror.llm import sieve, warc
from tests.helpers import collect_dicts, make_df, query, collect_tuples
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def record(name, block, *fields):
    header_lines = [
        "WARC/1.0",
        f"warc-record-id: <{name}>",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def rewrite_and_read_warc(chunks_df, output_dir):
    warc.write_archives(chunks_df, str(output_dir))
    return b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(output_dir.glob("*.warc.gz"))
    )


def test_writes_each_page_as_standard_record_in_separate_gzip_member(spark, tmp_path):
    url = "http://a.example/x y\r\nWARC-Type: evil"
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, url, "é"), (2, None, "")])
    fetched_at = datetime(2025, 6, 30, 12, tzinfo=UTC)
    warc.write_archives(
        warc.build_page_records(pages_df.coalesce(1), fetched_at=fetched_at),
        f"{tmp_path}/out",
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    decompressor = zlib.decompressobj(31)
    header, _, block = decompressor.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Type"]) == ("WARC/1.1", "response")
    assert fields["WARC-Target-URI"] == "http://a.example/x%20y%0D%0AWARC-Type:%20evil"
    assert fields["WARC-Date"] == "2025-06-30T12:00:00Z"
    assert int(fields["Content-Length"]) == len(block) - 4
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert b"about:blank" in gzip.decompress(decompressor.unused_data)
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.build_page_records(pages_df), f"{tmp_path}/out")


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    payload = bytes(range(256)) * 4
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = "Content-Type: application/http", f"WARC-Payload-Digest: sha1:{digest}"
    expected = record("big", b"HTTP/1.1 200 OK\r\n\r\n" + payload, *fields) + record(
        "empty", b""
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(
        record("info", b"software: none") + expected
    )

    chunks_df = warc.read_chunks(spark, f"{tmp_path}/in", chunk_bytes=300)
    columns = ["chunk_no", "is_last", "data", "bytes_so_far", "sha1_so_far", "error"]
    assert collect_tuples(chunks_df.where("record_id = '<big>'"), *columns) == [
        (n, end == 1024, payload[300 * n : end], end, sha1(payload[:end]), None)
        for n, end in enumerate([300, 600, 900, 1024])
    ]
    warc.write_archives(chunks_df.where("record_id != '<info>'"), f"{tmp_path}/out")
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()) == expected
    with pytest.raises(Exception, match="chunk 1 of <big> is missing"):
        warc.write_archives(chunks_df.where("chunk_no != 1"), f"{tmp_path}/gaps")
    assert not list((tmp_path / "gaps").glob("*.warc.gz"))


def test_splits_page_into_chunks_without_changing_archive(spark, tmp_path):
    rows = [(1, None, "aéé🙂"), (2, None, "12345678"), (3, None, None)]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).coalesce(1)
    fetched_at = datetime(2025, 6, 30, tzinfo=UTC)
    chunked_df, unchunked_df = (
        warc.build_page_records(pages_df, fetched_at=fetched_at, chunk_bytes=n)
        for n in (4, 100)
    )
    assert collect_tuples(
        chunked_df.select(
            warc.parse_page_id("record_id"), "chunk_no", "is_last", "data"
        )
    ) == [
        (1, 0, False, b"a\xc3\xa9\xc3"),
        (1, 1, False, b"\xa9\xf0\x9f\x99"),
        (1, 2, True, b"\x82"),
        (2, 0, False, b"1234"),
        (2, 1, True, b"5678"),
        (3, 0, True, b""),
    ]
    assert rewrite_and_read_warc(chunked_df, tmp_path / "cut") == rewrite_and_read_warc(
        unchunked_df, tmp_path / "whole"
    )


def test_parses_revisit_digest_in_base32_or_hex(spark, tmp_path):
    digests = [bytes(20), b"\xff" * 20, hashlib.sha1(b"payload").digest()]
    expected = {
        f"sha1:{base64.b32encode(digest).decode()}": digest.hex() for digest in digests
    }
    expected |= {
        f"SHA1:{digests[2].hex().upper()}": digests[2].hex(),
        f"md5:{'a' * 32}": None,
    }
    fields = ((value, f"WARC-Payload-Digest: {value}") for value in expected)
    revisits = (
        record(name, b"", "WARC-Type: revisit", digest_header)
        for name, digest_header in fields
    )
    (tmp_path / "revisits.warc").write_bytes(b"".join(revisits))
    actual = collect_dicts(warc.records(warc.read_chunks(spark, str(tmp_path))))
    assert {
        row["record_id"].strip("<>"): row["payload_digest"] for row in actual
    } == expected


def test_copies_valid_records_from_corrupt_archive(
    spark, either_scale, monkeypatch, tmp_path
):
    monkeypatch.setattr(sieve, "SLOTS", 4)
    valid_records = [record(f"sound{n}", b"%025d" % n) for n in range(20)]
    bad_digest_record = record("wrong", b"x" * 25, "WARC-Payload-Digest: sha1:00")
    (tmp_path / "in").mkdir()
    content = b"".join(
        [bad_digest_record, *valid_records, record("cut", b"y" * 50)[:-20]]
    )
    (tmp_path / "in" / "damaged.warc").write_bytes(content)
    chunks_df = warc.read_chunks(spark, f"{tmp_path}/in", chunk_bytes=10)
    with pytest.raises(Exception, match="belongs to no record"):
        warc.write_archives(chunks_df, f"{tmp_path}/all")
    copied_bytes = rewrite_and_read_warc(warc.intact(chunks_df), tmp_path / "intact")
    assert sorted(copied_bytes.split(b"WARC/")) == sorted(
        b"".join(valid_records).split(b"WARC/")
    )


def test_streams_large_record_with_bounded_memory(tmp_path):
    payload = b"0123456789abcdef" * (4 << 20)
    (file := tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(record("huge", payload), 1)
    )
    tracemalloc.start()
    digests = [
        chunk["sha1_so_far"]
        for chunk in warc.iter_archive_chunks(file.as_uri(), 1 << 16)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (len(digests), digests[-1]) == (1024, sha1(payload))
    assert peak_bytes < len(payload) / 4


def test_reports_corruption_without_affecting_earlier_records(spark, tmp_path):
    valid_record = record("sound", b"fine")
    bad_digest_record = record("wrong", b"x", "WARC-Payload-Digest: sha1:00")
    (tmp_path / "cut.warc").write_bytes(valid_record + record("cut", b"y" * 50)[:-30])
    (tmp_path / "junk.warc").write_bytes(
        valid_record + bad_digest_record + b"no record\r\n\r\n"
    )
    (tmp_path / "torn.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(bad_digest_record)[:30]
    )
    actual = collect_tuples(
        warc.records(warc.read_chunks(spark, str(tmp_path))), "record_id", "error"
    )
    assert Counter((record_id, error is None) for record_id, error in actual) == {
        ("<sound>", True): 3,
        ("<wrong>", False): 1,
        (None, False): 3,
    }
