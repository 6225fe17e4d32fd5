"""Web archives (WARC 1.1): writing pages, making records seekable, reading them back.

Pages are first written as monolithic archives: one gzip stream over a whole
file, which can only be read from its start.  The normaliser inflates each
such stream once and writes every record as a gzip member of its own, with a
sidecar index of offsets, so one record can be fetched by a ranged read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveshape.llm.storage import stored, write_binary_files

_PAGE = "urn:page:"
_PIECE = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines with CR LF ends; a pair with a null value leaves its line out."""
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), F.lit(v) if isinstance(v, str) else v, F.lit("\r\n")), F.lit("")) for k, v in pairs]
    return F.concat(*lines)


def write_monolithic(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 256 << 20) -> None:
    """Write ``page_id, url, html`` as WARC files, each one gzip stream of at most about ``file_bytes``.

    Of pages with equal payloads, the one with the smallest ``page_id`` is a
    response; the others are revisits that refer to it and leave the payload
    out.  A null html is an empty payload.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace("url", r"[\r\n]", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    keys = stored(pages.select("page_id", F.sha1("html").alias("sha1"), F.octet_length("html").alias("size")), "payloads")
    first = keys.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keys.join(first, "sha1").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    revisits = stored(revisits, "revisits")
    longest = keys.agg(F.max("size")).first()[0] or 0

    size = F.octet_length("html").cast("string")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", size)),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _headers(
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
            ("WARC-Date", date),
            ("WARC-Target-URI", F.col("url")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), payload_digest(F.col("html")))),
            ("WARC-Refers-To", F.concat(F.lit(f"<{_PAGE}"), F.col("refers_to").cast("string"), F.lit(">"))),
            ("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
            ("Content-Type", "application/http; msgtype=response"),
            ("Content-Length", F.octet_length("block").cast("string")),
        ),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n\r"),  # the writer's line end completes the record
    )
    (
        pages.join(revisits, "page_id", "left").withColumn("block", block).select(record.alias("value"))
        .write.option("compression", "gzip").option("lineSep", "\n")
        .option("maxRecordsPerFile", max(1, min(10_000, file_bytes // (longest + 1024))))
        .text(path)
    )


def _inflate(content: bytes) -> Iterator[bytes]:
    """The plain bytes of gzip data, piece by piece; zero bytes after a member are padding."""
    rest = memoryview(content)
    while len(rest) and rest[0]:
        stream = zlib.decompressobj(31)
        while not stream.eof and len(rest):
            piece = stream.decompress(rest[:_PIECE])
            rest = rest[_PIECE:]
            yield piece
        if stream.unused_data:
            rest = memoryview(content)[len(content) - len(rest) - len(stream.unused_data) :]


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of every record of a gzip-compressed WARC file."""
    held = bytearray()
    need, fields = 0, {}
    for piece in _inflate(content):
        held += piece
        at = 0
        while True:
            if not need:
                end = held.find(b"\r\n\r\n", at)
                if end < 0:
                    break
                fields = _fields(bytes(held[at:end]))
                need = end - at + 4 + int(fields["content-length"]) + 4
            if len(held) - at < need:
                break
            yield fields, bytes(held[at : at + need])
            at += need
            need = 0
        del held[:at]


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            archive, index = [], []
            offset = 0
            for fields, record in split_records(content.as_py()):
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                index.append(f"{fields['warc-record-id'][1:-1]} {offset} {len(member)} {fields['warc-type']}")
                archive.append(member)
                offset += len(member)
            name = path.as_py().rsplit("/", 1)[-1].split(".")[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * 2), pa.array(["warc", "index"]), pa.array([b"".join(archive), "\n".join(index).encode()], pa.binary())],
                ["archive", "part", "value"],
            )


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite gzip-compressed WARC files so that every record is a member of its own.

    Writes ``archive=<name>/part=warc`` and beside it ``part=index``: a line
    per record with its id, offset, length and type.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "content")
    rewritten = files.mapInArrow(_rewrite, "archive string, part string, value binary")
    write_binary_files(rewritten, "value", target, ("archive", "part"))


def _parse(fields: dict[str, str], record: bytes) -> tuple:
    body = record[record.index(b"\r\n\r\n") + 4 : -4]
    head, _, payload = body.partition(b"\r\n\r\n")
    number = lambda uri: int(uri[1:-1].removeprefix(_PAGE)) if uri and uri[1:-1] != _PAGE else None
    return (
        number(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
        number(fields.get("warc-refers-to")), int(_fields(head)["content-length"]),
        fields["warc-payload-digest"].removeprefix("sha1:"), payload if fields["warc-type"] == "response" else None,
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, record in split_records(content.as_py()):
                rows.append(_parse(fields, record))
                size += len(record)
                if size > 8 * _PIECE:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives.

    ``payload_bytes`` and ``payload_digest`` describe the full payload as the
    headers state it; ``payload`` is null for revisits, which leave it out.
    """
    files = spark.read.format("binaryFile").load(path).where("part = 'warc'").select("content")
    return files.mapInArrow(_read, RECORDS)
