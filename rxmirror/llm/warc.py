"""Read and write web archives (WARC 1.1) in chunks, so that no record has to fit in memory.

A record is one or more rows with the same ``record_id``, numbered from 0 by ``chunk_no``. Each row
has the record's ``warc_head`` and ``http_head`` and a payload chunk in ``data``. Reading adds the
cumulative payload length and SHA-1, so the ``is_last`` row describes the full payload.

Executors stream the files through Arrow's file systems: local or mounted, HDFS, S3, GCS or Azure.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    posexplode,
    regexp_extract,
    replace,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxmirror.files import Folder
from rxmirror.functions.json_text import let
from rxmirror.llm.documents import text_or_empty
from rxmirror.llm.sieve import prefiltered_join, split_by_key
from rxmirror.llm.workers import configure_workers
from rxmirror.operators.joins import lookup_join
from rxmirror.scratch import written

CHUNK_BYTES = 1 << 16
_CHUNK_SCHEMA = """
    archive string, record_no long, record_id string, chunk_no int, is_last boolean,
    warc_head string, http_head binary, data binary, bytes_so_far long, sha1_so_far string,
    error string
"""
_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31
_MAX_HEADER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
# The WARC profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by RFC 4648 and by Spark's conv, respectively.
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def _field_pattern(name: str) -> str:
    return rf"(?i)\n{name}:[ \t]*([^\r\n]*)"


def header_field(name: str, header: Column | str = "warc_head") -> Column:
    """Extract the first value of a header field, or null if it is missing or empty."""
    header = col(header) if isinstance(header, str) else header
    return nullif(
        regexp_extract(header.cast("string"), _field_pattern(name), 1), lit("")
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id created by ``build_page_records``, or null."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_id(key: Column) -> Column:
    page_id = coalesce(key["page_id"].cast("string"), lit("none"))
    return concat(lit("<urn:page:"), page_id, lit(":"), F.hex(key["content"]), lit(">"))


def _split_into_chunks(records_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each record's ``data`` into rows without a shuffle. An empty payload yields one row."""
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")

    def split_payload(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, chunk_bytes))

    # Compute the size before exploding to avoid copying the full payload into every chunk.
    sized_df = records_df.withColumn("size", length("data"))
    chunk_columns = posexplode(let(col("data"), split_payload)).alias(
        "chunk_no", "data"
    )
    chunks = sized_df.select(
        "record_id", "warc_head", "http_head", "size", chunk_columns
    )
    is_last = ((col("chunk_no").cast("long") + 1) * chunk_bytes >= col("size")).alias(
        "is_last"
    )
    return chunks.select(
        "record_id", "chunk_no", is_last, "warc_head", "http_head", "data"
    )


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a record per row of ``pages`` (``page_id``, ``url``, ``html``) for ``write_archives``.

    The payload is the UTF-8 encoded HTML, of any length; null is treated as empty. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` becomes a
    response record and the others become revisit records that refer to it. Null ids sort lowest,
    duplicate rows produce duplicate records, and a null or empty URL becomes about:blank. Other
    columns are never read.

    Payloads larger than ``chunk_bytes`` span several rows, so the writer never holds one in full.
    """
    url = coalesce(nullif("url", lit("")), lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    key = struct("page_id", xxhash64("url", text_or_empty("html")).alias("content"))
    payloads = pages.select(
        key.alias("key"),
        url.alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )

    candidates = payloads.where(length("payload") >= min_revisit_bytes)
    digests = written(
        candidates.select("key", unhex(sha2("payload", 256)).alias("digest"))
    ).rows
    originals = (
        digests.groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = lookup_join(digests, originals, ["digest"], "key", "inner").where(
        "key != original"
    )
    revisits = written(duplicates.select("key", "original").distinct())

    is_revisit = col("original").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    warc_date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": col("url"),
            "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": _build_record_id(col("original")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length("http_head") + length("data"),
        },
    )
    records_df = prefiltered_join(payloads, revisits, "key", "left").withColumns(
        {
            "record_id": _build_record_id(col("key")),
            "http_head": http_header.cast("binary"),
            "data": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    return _split_into_chunks(
        records_df.withColumn("warc_head", warc_header), chunk_bytes
    )


def _compress_records(
    chunks: Iterable[dict], compression_level: int
) -> Iterator[bytes]:
    """Yield the bytes of an archive, compressing each record as a separate gzip member."""
    next_chunk_no = 0
    for chunk in chunks:
        if chunk["warc_head"] is None:
            raise ValueError(
                "a chunk belongs to no record; write only those that are intact"
            )
        if next_chunk_no == 0:
            record_id = chunk["record_id"]
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
            yield compressor.compress(chunk["warc_head"].encode() + chunk["http_head"])
        if (chunk["record_id"], chunk["chunk_no"]) != (record_id, next_chunk_no):
            raise ValueError(
                f"chunk {next_chunk_no} of {record_id} is missing or out of order"
            )
        yield compressor.compress(chunk["data"])
        next_chunk_no = 0 if chunk["is_last"] else next_chunk_no + 1
        if chunk["is_last"]:
            yield compressor.compress(_RECORD_END) + compressor.flush()
    if next_chunk_no:
        raise ValueError(
            f"chunk {next_chunk_no} of {record_id} is missing or out of order"
        )


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 3
) -> None:
    """Stream each partition of ``chunks`` to a ``.warc.gz`` file in a new ``output_dir``.

    A record's chunks must be contiguous and in order within one partition, as returned by
    ``build_page_records`` and ``read_chunks``; filtering whole records preserves this. Each file is
    written to a temporary path and renamed on completion, so a retried task replaces its earlier
    output. A ``_SUCCESS`` marker is written once all files are complete.
    """
    configure_workers(chunks.sparkSession)
    target = Folder(chunks.sparkSession, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = _compress_records(
            (row for batch in batches for row in batch.to_pylist()), compression_level
        )
        if (first_block := next(content, None)) is None:
            return
        task, (fs, path) = TaskContext.get(), FileSystem.from_uri(uri)
        name = f"part-{task.partitionId():05}.warc.gz"
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            stream.writelines(chain([first_block], content))
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"archive": [name]})

    output_df = chunks.select(
        "record_id", "chunk_no", "is_last", "warc_head", "http_head", "data"
    )
    output_df.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()
    target.put("_SUCCESS", b"")


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping at ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _iter_record_chunks(
    stream: BinaryIO, header: str, chunk_bytes: int
) -> Iterator[dict]:
    def get_field(name: str) -> str:
        return (
            match[1].strip()
            if (match := re.search(_field_pattern(name), header))
            else ""
        )

    if not (header.startswith("WARC/") and get_field("Content-Length").isdecimal()):
        raise ValueError("not a WARC record")
    remaining = int(get_field("Content-Length"))
    http_header = b""
    if get_field("Content-Type").lower().startswith("application/http"):
        http_header = _read_header(stream, min(remaining, _MAX_HEADER_BYTES))
    remaining -= len(http_header)
    record = {
        "record_id": get_field("WARC-Record-ID"),
        "warc_head": header,
        "http_head": http_header,
    }
    algorithm, _, expected_digest = (
        get_field("WARC-Payload-Digest").lower().partition(":")
    )
    verify_digest = algorithm == "sha1" and get_field("WARC-Type") != "revisit"
    digest = hashlib.sha1(usedforsecurity=False)
    payload_size = remaining
    for chunk_no in count():
        data = stream.read(min(remaining, chunk_bytes))
        if len(data) < min(remaining, chunk_bytes):
            raise EOFError(f"the archive ends within {record['record_id']}")
        digest.update(data)
        remaining -= len(data)
        encoded_digests = (
            digest.hexdigest(),
            base64.b32encode(digest.digest()).decode().lower(),
        )
        digest_mismatch = (
            verify_digest and not remaining and expected_digest not in encoded_digests
        )
        yield record | {
            "chunk_no": chunk_no,
            "is_last": not remaining,
            "data": data,
            "bytes_so_far": payload_size - remaining,
            "sha1_so_far": digest.hexdigest(),
            "error": (
                "the payload doesn't match its digest" if digest_mismatch else None
            ),
        }
        if not remaining:
            return


def iter_archive_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the rows of a plain or gzipped archive, holding one chunk in memory at a time."""
    fs, path = FileSystem.from_uri(uri)
    location = {"archive": uri, "record_no": 0}
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BATCH_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek().startswith(_GZIP_MAGIC) else raw
        )
        try:
            while header := _read_header(stream, _MAX_HEADER_BYTES):
                if header.strip():
                    for chunk in _iter_record_chunks(
                        stream, header.decode(errors="replace"), chunk_bytes
                    ):
                        yield location | chunk
                    location["record_no"] += 1
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            yield location | {"is_last": False, "error": str(exc)}


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives under ``input_dir`` into rows with at most ``chunk_bytes`` of payload.

    Each row includes its source ``archive`` and ``record_no``. An empty payload yields one row.
    Corruption is reported in ``error``: on the last chunk if a payload doesn't match its SHA-1
    header, or in a separate row with no record data if the rest of an archive is unreadable.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    configure_workers(spark)
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            for row in iter_archive_chunks(uri, chunk_bytes):
                rows.append(row)
                buffered_bytes += sum(
                    len(row.get(field, ""))
                    for field in ("warc_head", "http_head", "data")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark lists the files and partitions them by size. Column pruning skips reading their content.
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select("_metadata.file_path").mapInArrow(read_partition, schema)


def intact(chunks: DataFrame) -> DataFrame:
    """Drop corrupt records and return the remaining chunks in a valid order for ``write_archives``.

    Corruption is only detected at the end of a record, so this takes an extra scan of the archives.
    """
    keyed_chunks = chunks.withColumn("place", struct("archive", "record_no"))
    corrupt_keys = written(keyed_chunks.where("error IS NOT NULL").select("place"))
    if corrupt_keys.is_small:
        return keyed_chunks.join(corrupt_keys.join_side, "place", "left_anti").drop(
            "place"
        )
    candidates, unmatched = split_by_key(keyed_chunks, corrupt_keys, "place")
    valid_candidates = candidates.join(
        corrupt_keys.join_side, "place", "left_anti"
    ).repartition("place")
    return unmatched.unionByName(
        valid_candidates.sortWithinPartitions("place", "chunk_no")
    ).drop("place")


def _parse_header_sha1() -> Column:
    """Parse the SHA-1 in a record's header as hex. Most crawlers write it in base32."""
    digest = upper(
        regexp_extract(header_field("WARC-Payload-Digest"), r"(?i)^sha1:(\w+)", 1)
    )
    conv_digits = translate(digest, _BASE32_DIGITS, _CONV_DIGITS)
    # Each group of eight base32 digits converts to ten hex digits.
    hex_groups = (
        conv(substring(conv_digits, start, 8), 32, 16) for start in range(1, 32, 8)
    )
    hex_digest = concat(*(lpad(group, 10, "0") for group in hex_groups))
    is_hex = digest.rlike("^[0-9A-F]{40}$")
    is_base32 = digest.rlike("^[A-Z2-7]{32}$")
    return lower(when(is_hex, digest).when(is_base32, hex_digest))


def records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record or read error, using only final chunks and no shuffle.

    ``payload_digest`` is a lowercase hex SHA-1. Revisit records have no payload, so their
    ``payload_digest`` and ``payload_bytes`` come from the headers and are null if absent.
    """
    is_revisit = header_field("WARC-Type") == "revisit"
    content_length = header_field("Content-Length", "http_head").try_cast("long")
    return chunks.where("is_last OR error IS NOT NULL").select(
        "archive",
        "record_id",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Target-URI").alias("url"),
        header_field("WARC-Refers-To").alias("refers_to"),
        when(is_revisit, content_length)
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, _parse_header_sha1())
        .otherwise(col("sha1_so_far"))
        .alias("payload_digest"),
        (col("chunk_no") + 1).alias("n_chunks"),
        "error",
    )
