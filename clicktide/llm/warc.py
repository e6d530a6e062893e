"""Write web pages to WARC archives and read archives of any size in parallel.

Every record is a gzip member of its own. A reading task gets a byte range: it
looks for the gzip signature, accepts a place only if decoding there gives a
WARC header, and then reads every record that starts inside its range, running
over the end for the last one. No index is needed, and no record is read twice.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.common import map_rows, read_table, staged
from clicktide.llm.files import new_file, open_storage
from clicktide.session import fresh_dir

RANGE_BYTES = 8 << 20
# Ranges that one task reads, if there are enough for all cores.
TASK_RANGES = 32
CHUNK_BYTES = 1 << 18
SIGNATURE = b"\x1f\x8b\x08"
HEADER_END = b"\r\n\r\n"
PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION = 3


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A compressed response record, or a revisit record that names an equal response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = uuid.uuid4().urn if page_id is None else f"{PAGE_URN}{page_id}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    pack = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(lines).encode() + HEADER_END + block + HEADER_END) + pack.flush()


def page_roles(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload another page with a larger id holds."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            payload = (row["html"] or "").encode("utf-8", "replace")
            if len(payload) >= least_bytes:
                yield {"page_id": row["page_id"], "digest": hashlib.sha1(payload).digest()}

    digests = staged(map_rows(pages.select("page_id", "html"), make, "page_id long, digest binary"), "digests")
    holders = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    shared = staged(holders.filter("refers_to > least").drop("least"), "holders")
    return staged(digests.join(shared, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct(), "roles")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one archive per partition; return ``path`` and ``size`` of the archives.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` becomes the response and the others revisit it. A null
    ``html`` is an empty payload; a page without an id is always a response. The list names only archives of tasks that
    were completed, so files of lost attempts are never read.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        first = next(iter(rows), None)
        if first is None:
            return
        path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        with new_file(path) as out:
            for row in (r for part in ([first], rows) for r in part):
                record = warc_record(row["page_id"], row["url"], (row["html"] or "").encode("utf-8", "replace"), row["refers_to"])
                size += len(record)
                out.write(record)
        yield {"path": path, "size": size}

    return staged(map_rows(pages.join(page_roles(pages, least_bytes), "page_id", "left"), make, "path string, size long"), "archives")


def record_at(file: object, start: int) -> tuple[bytes, int] | None:
    """The decoded gzip member at a place and where it ends; None if no WARC record starts there."""
    file.seek(start)
    unpack, parts, read, checked = zlib.decompressobj(31), [], 0, False
    while not unpack.eof:
        chunk = file.read(CHUNK_BYTES if checked else 4096)
        if not chunk:
            return None
        read += len(chunk)
        try:
            parts.append(unpack.decompress(chunk))
        except zlib.error:
            return None
        if not checked and sum(map(len, parts)) >= 7:
            if not b"".join(parts).startswith(b"WARC/1."):
                return None
            checked = True
    return (b"".join(parts), start + read - len(unpack.unused_data)) if checked else None


def records_in(file: object, start: int, end: int) -> Iterator[bytes]:
    """All records that start in [start, end)."""
    at = start
    while at < end:
        found = record_at(file, at)
        if found:
            yield found[0]
            at = found[1]
            continue
        file.seek(at + 1)
        # Signatures may lie across two chunks, so those of the next two bytes belong to this one.
        chunk = file.read(min(CHUNK_BYTES, end - at - 1) + 2)
        place = chunk.find(SIGNATURE)
        at = at + 1 + place if place >= 0 else at + 1 + max(len(chunk) - 2, 1)


def parse_record(data: bytes) -> dict:
    """Type, page, target and payload facts of one record; payloads of responses are hashed again."""
    head, _, rest = data.partition(HEADER_END)
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(HEADER_END)
    own = fields["WARC-Type"] == "response"
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length"))
    refers = fields.get("WARC-Refers-To")
    name = fields["WARC-Record-ID"].strip("<>")
    return {
        "page_id": int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None,
        "record_type": fields["WARC-Type"],
        "target": fields["WARC-Target-URI"],
        "payload_bytes": len(payload) if own else length,
        "payload_digest": payload_digest(payload) if own else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": int(refers.strip("<>").removeprefix(PAGE_URN)) if refers else None,
        "payload": payload if own else None,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, with_payload: bool = True) -> DataFrame:
    """All records of the archives (``path``, ``size``), read in ranges of ``range_bytes``."""

    def make(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            storage, place = open_storage(row["path"])
            with storage.open_input_file(place) as file:
                for data in records_in(file, row["start"], min(row["start"] + range_bytes, row["size"])):
                    record = parse_record(data)
                    if not with_payload:
                        del record["payload"]
                    yield record

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = archives.filter("size > 0").select("path", "size", starts)
    schema = "page_id long, record_type string, target string, payload_bytes long, payload_digest string, refers_to long"
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism * 2, ranges.count() // TASK_RANGES)
    spread = ranges.repartition(tasks, "path", "start")
    return map_rows(spread, make, schema + ", payload binary" * with_payload, 64 if with_payload else 4096)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list the records read back from the archives."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), fresh_dir(spark, "warc"))
    records = read_archives(archives, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
