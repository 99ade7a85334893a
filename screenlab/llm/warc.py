"""WARC archives: writing crawled pages and reading them back record by record.

Each record is a gzip member of its own, so a reader needs memory for one record only
and could start at any member.  Equal payloads are stored once: one page
holds the response and the others point to it as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
READABLE = (b"WARC/1.0", VERSION)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_DATE = "1970-01-01T00:00:00Z"
#: Bytes read from an archive and decompressed at a time.
STEP = 1 << 14

RECORD = "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_member(record_id: str, uri: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member: an HTTP response with its payload, or a revisit with its headers only."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": NO_DATE,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m.group()):02X}", uri or "") or None,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = VERSION + "".join(f"\r\n{k}: {v}" for k, v in fields.items() if v is not None).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Member(io.RawIOBase):
    """The decompressed bytes of the gzip member at the stream's position, a step at a time."""

    def __init__(self, stream: io.BufferedIOBase):
        self.stream, self.inflate = stream, zlib.decompressobj(31)
        self.held = b""

    def readable(self) -> bool:
        return True

    def readinto(self, out) -> int:
        while not self.held and not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.stream.read(STEP)
            if not data:
                raise EOFError("archive ends inside a record")
            self.held = self.inflate.decompress(data, STEP)
        n = min(len(out), len(self.held))
        out[:n], self.held = self.held[:n], self.held[n:]
        return n


def _fields(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, names in lower case."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("header without an end")
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _digest_checked(data: bytes, said: str | None, what: str) -> None:
    if said and said.lower().startswith("sha1:") and said[5:].upper() != payload_digest(data):
        raise ValueError(f"{what} does not have its digest {said}")


def read_archive(stream: io.BufferedReader) -> Iterator[dict]:
    """Records of one archive in order, framed by their Content-Length and with SHA-1 digests verified.

    The payload of an HTTP response is what follows its headers; other records, such as
    `warcinfo`, `metadata` or `request`, are their own payload.  A record may lack any field
    but its type, id and length.
    """
    while True:
        while stream.peek(1)[:1] == b"\0":  # padding between members is allowed
            stream.read(1)
        if not stream.peek(1):
            return
        member = _Member(stream)
        record = io.BufferedReader(member, STEP)
        if record.readline().rstrip() not in READABLE:
            raise ValueError("not a WARC record")
        fields = _fields(record)
        length = int(fields["content-length"])
        block = record.read(length)
        if len(block) != length or record.read() != b"\r\n\r\n":
            raise ValueError(f"record {fields['warc-record-id']} does not have its length {length}")
        stream.seek(-len(member.inflate.unused_data), io.SEEK_CUR)
        _digest_checked(block, fields.get("warc-block-digest"), "block")
        kind, payload, size = fields["warc-type"], block, None
        if kind in ("response", "revisit") and fields.get("content-type", "application/http").startswith("application/http"):
            http = io.BufferedReader(io.BytesIO(block))
            http.readline()
            size = _fields(http).get("content-length") if block else None
            payload = http.read()
        if kind == "revisit":
            payload, size = None, int(size) if size and size.isdigit() else None
        else:
            size = len(payload)
            _digest_checked(payload, fields.get("warc-payload-digest"), "payload")
        refers_to, digest = fields.get("warc-refers-to"), fields.get("warc-payload-digest")
        yield {
            "record_type": kind,
            "record_id": fields["warc-record-id"].strip("<>"),
            "refers_to": refers_to and refers_to.strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "payload_digest": digest and digest.removeprefix("sha1:"),
            "payload_bytes": size,
            "payload": payload,
        }


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")))
        out = []
        for page, url, html, source in rows:
            member = record_member(page_urn(page), url, (html or "").encode(), None if source is None else page_urn(source))
            # The writer ends each row with a zero byte, which is also the last byte of a
            # member of less than 16 MiB; after a longer one it is padding.
            out.append(member[:-1] if member.endswith(b"\0") else member)
        yield pa.record_batch([pa.array(out, pa.binary())], names=["member"])


def page_urn(page_id: int) -> str:
    return f"urn:x-page:{page_id}"


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) as an archive file per partition into the new folder `path`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, the one with the
    largest page_id becomes a response and the others revisit it.  A null html is an
    empty payload.  page_id must not be null; rows that repeat a page_id with equal html
    are all written alike.  Other columns are ignored.

    Copies are found by digest.  Counts are combined before they are shuffled and joined
    back, so a payload that very many pages share does not end in one task.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    long_enough = F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes
    copies = pages.filter(long_enough).groupBy("digest").agg(F.max("page_id").alias("last"), F.min("page_id").alias("first"))
    pages = pages.join(copies.filter("first < last").drop("first"), "digest", "left")
    pages = pages.select("page_id", "url", "html", F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("refers_to"))
    members = pages.mapInArrow(_members, "member binary")
    # Spark's text writer puts out a string's bytes as they are.
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records of the archives in a folder, with the columns of `RECORD`.

    payload_bytes and payload_digest describe the full payload also for revisits, whose
    payload is null; they are null where the archive does not say.  A damaged record fails the job.  A task reads archives of
    ``spark.sql.files.maxPartitionBytes`` together, or one that is larger.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    names = [x.strip().split()[0] for x in RECORD.split(",")]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string()) for n in names])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in read_archive(io.BufferedReader(io.BytesIO(content.as_py()), STEP)):
                    held.append(record if with_payload else record | {"payload": None})
                    size += len(held[-1]["payload"] or b"") + 300
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    return files.mapInArrow(records, RECORD)


def archive_report(archived: DataFrame) -> DataFrame:
    """Per archived page its payload's size and digest, the kind of its record and the page it refers to."""
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return archived.select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page(F.col("refers_to"))).alias("refers_to"),
    )
