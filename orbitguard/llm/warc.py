"""Writing web pages as WARC archives and reading them back.

Pages are range-sorted by id and written by one task per range, which starts a
new archive once the compressed size reaches a limit.  Each record is a gzip
member of its own.  Headers and digests are made anew from the pages, so the
same pages always give the same records.  Archives are written under temporary
names; ``manifest.json``, written last, lists those that count.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitguard.llm.store import new_file, read_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = uuid.UUID("6a1f6c1e-52b5-4c0e-9a52-0d7d3a0c9b11")  # name space of the record ids


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(RECORDS, f'{page} {digest}')}>"


def record(page: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One record: a response, or a revisit of the response with the page id ``refers_to``."""
    digest, revisit = digest_of(payload), refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or f"urn:page:{page}")
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page, digest) if not revisit else record_id(page, f"{digest} revisit"),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{digest_of(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": "" if page is None else page,
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to, digest), "Refers-To-Page-ID": refers_to}
    headers["Content-Length"] = len(block)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str, date: str, archive_bytes: int = 1 << 30, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> list[str]:
    """Write one record per page and return the archives' names, in page order.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a response and the others revisit it; smaller payloads are
    all responses.  A null payload is empty.  Among repeated rows with the same
    id and payload, the first is the response.  Pages without an id come first
    and are responses.  An empty table gives no archives.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("html"))
    digests = rows.where(F.col("page").isNotNull() & (F.length("html") >= least_bytes)).select("page", F.sha1("html").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # Revisits as rows of their own: they meet their page in the same range, so the pages are shuffled once.
    revisits = digests.join(firsts, "digest").select("page", "first", "digest").distinct()
    nothing = {"url": F.lit(None).cast("string"), "html": F.lit(None).cast("binary")}
    marks = revisits.select("page", F.lit(0).alias("kind"), F.col("digest").alias("key"), "first", nothing["url"].alias("url"), nothing["html"].alias("html"))
    bodies = rows.select("page", F.lit(1).alias("kind"), F.sha1("html").alias("key"), F.lit(None).cast("long").alias("first"), "url", "html")
    ordered = marks.unionByName(bodies).repartitionByRange("page").sortWithinPartitions("page", "kind", "key", "url")
    made = ordered.mapInArrow(_archiver(folder, date, archive_bytes), "part int, number int, name string").collect()
    names = [row.name for row in sorted(made)]
    with new_file(folder, "manifest.json") as out:
        out.write(json.dumps({"archives": names}).encode())
    return names


def _archiver(folder: str, date: str, archive_bytes: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, size, out = TaskContext.get().partitionId(), [], 0, None
        page, firsts, responded = None, {}, set()
        with contextlib.ExitStack() as files:
            for batch in batches:
                for row in zip(*(batch[c] for c in ("page", "kind", "key", "first", "url", "html")), strict=True):
                    own, kind, key, first, url, html = (x.as_py() for x in row)
                    if own != page:
                        page, firsts, responded = own, {}, set()
                    if kind == 0:
                        firsts[key] = first
                        continue
                    refers_to = firsts.get(key)
                    if refers_to == own and key not in responded:
                        responded.add(key)
                        refers_to = None
                    if out is None or size >= archive_bytes:
                        files.close()
                        made.append(f"pages-{part:05d}-{len(made):05d}.warc.gz")
                        out, size = files.enter_context(new_file(folder, made[-1])), 0
                    packed = gzip.compress(record(own, url, html, date, refers_to), compresslevel=3, mtime=0)
                    out.write(packed)
                    size += len(packed)
        numbers = range(len(made))
        yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(made), pa.int32()), "number": pa.array(numbers, pa.int32()), "name": pa.array(made, pa.string())})

    return write


def records_of(stream) -> Iterator[bytes]:
    """The gzip members of an archive, one after the other, in bounded memory."""
    data, member, parts = b"", zlib.decompressobj(31), []
    while data or (data := stream.read(1 << 20)):
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_warc(spark: SparkSession, folder: str, with_payload: bool = False) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type, refers_to, url and, if asked for, the payload.

    Size and digest of a response come from its payload, those of a revisit
    from its headers; its payload is null.
    """
    with read_file(folder, "manifest.json") as f:
        names = json.loads(f.read())["archives"]
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string" + ", payload binary" * with_payload
    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(_record_reader(folder, names, with_payload), schema)


def _record_reader(folder: str, names: list[str], with_payload: bool) -> Callable:
    kinds = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]
    schema = pa.schema(kinds + [("payload", pa.binary())] * with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text) if text else None
        for batch in batches:
            for k in batch["id"].to_pylist():
                rows, size = [], 0
                with read_file(folder, names[k]) as stream:
                    for raw in records_of(stream):
                        headers, http, payload = parsed(raw)
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append({
                            "page_id": number(headers["Page-ID"]),
                            "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest_of(payload),
                            "record_type": headers["WARC-Type"],
                            "refers_to": number(headers.get("Refers-To-Page-ID")),
                            "url": headers["WARC-Target-URI"],
                            "payload": None if revisit else payload,
                        })
                        size += len(payload) if with_payload else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read
