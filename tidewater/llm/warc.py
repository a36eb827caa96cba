"""WARC archives of web pages in which repeated payloads are stored once.

Only page ids and digests are grouped to find repeats; page texts stay where they are unless
the list of repeated digests is too large to send to every task. Archives are written and read
by Spark, so they can lie in any store that it reaches.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import store_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32(sha1: Column) -> Column:
    """A hexadecimal SHA-1 digest in base 32: every five digits are four characters."""
    parts = [F.conv(F.substring(sha1, k, 5), 16, 10).cast("int") for k in range(1, 41, 5)]
    return F.concat(*(
        F.substring(F.lit(_BASE32), F.shiftright(p, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for p in parts for shift in (15, 10, 5, 0)))


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", *, least_bytes: int = 0) -> DataFrame:
    """Add ``sha1``, ``record_type`` and ``refers_to`` to pages.

    Of the pages with equal payloads, the one with the largest id is the ``response`` and the
    others ``revisit`` it; payloads below ``least_bytes`` are all responses. A null payload is
    an empty one. Repeated rows of a response are responses. If all ids of a group are null,
    so are all its responses' ids.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    hashed = pages.drop("refers_to", "record_type").withColumn("sha1", F.sha1(payload))
    repeated = store_table(
        hashed.where(F.octet_length(payload) >= least_bytes).groupBy("sha1").agg(F.max(id_col).alias("refers_to"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages"), "repeated")
    revisit = F.col("refers_to").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("refers_to"))
    return hashed.join(repeated, "sha1", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("refers_to"))})


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", *,
    date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, records_per_file: int = 5000,
) -> None:
    """Write one record per page to gzipped WARC files below ``path``, a new folder.

    A revisit has the headers of its response, without the payload. ``date`` is the capture
    time in the headers. Control characters and spaces are removed from URLs; a null URL
    leaves its header out.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.octet_length(payload), F.lit(_END * 2))
    new = F.col("record_type") == "response"
    block = F.concat(http, F.when(new, payload).otherwise(""))

    def urn(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    url = F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "")
    headers = F.concat_ws(
        _END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"), F.concat(F.lit("WARC-Record-ID: "), urn(F.col(id_col))),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), url), F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.when(~new, F.concat(F.lit(f"WARC-Profile: {PROFILE}{_END}WARC-Refers-To: "), urn(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    # A record ends with two line ends, which the text writer puts after each row.
    resolved = resolve_revisits(pages, id_col, payload_col, least_bytes=least_bytes)
    (resolved.select(F.concat(headers, F.lit(_END * 2), block).alias("value")).write
     .option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path))


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an unpacked archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := archive.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} has a wrong length")
        yield headers, block


def _page(urn: str | None) -> str | None:
    return (urn or "").removeprefix("<urn:page:").removesuffix(">") or None


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for headers, block in records(gzip.GzipFile(fileobj=io.BytesIO(memoryview(content.as_buffer())))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    response = headers["warc-type"] == "response"
                    if response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
                    length = int(http.lower().rpartition(b"content-length:")[2])
                    rows.append((_page(headers["warc-record-id"]), headers.get("warc-target-uri"), length, digest, headers["warc-type"],
                                 _page(headers.get("warc-refers-to")), payload if with_payload and response else None))
                    size += len(block) * with_payload
                    if size > 1 << 23 or len(rows) == 5000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                           ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])


def read_archives(spark: SparkSession, path: str, *, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives below ``path``.

    Every response is checked against its digest; damaged archives raise an error.
    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the full payload, and
    its ``payload`` is null, as are all payloads without ``with_payload``.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(
        _read(with_payload), "page string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
