"""WARC archives: one gzip member per record, payloads stored once.

Archives are written by the tasks to a folder that all executors share, and
read back sequentially: members are decompressed piece by piece, blocks are
framed by their Content-Length, and payload digests are verified.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelstar.llm.storage import stored

# Payloads from this size on are stored once.
LEAST_SHARED = 1000
# Parts that the copies of one payload are dealt to.
SALTS = 32
ARCHIVE_BYTES = 512 << 20
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds a path or URI, and the path in it."""
    local = re.match(r"(?:file:/*)?(/.*|[^/:].*)$", path) if path.startswith("file:") or "://" not in path else None
    return (pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")) if local else pafs.FileSystem.from_uri(path)


def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, date: str, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit that names the response."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head + payload if refers_to is None else head
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)] if refers_to is not None else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    text = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields if value) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def gzip_members(stream) -> Iterator[bytes]:
    """The decompressed members of a gzip stream, one after the other."""
    data = stream.read(CHUNK)
    while data:
        decoder, parts = zlib.decompressobj(31), []
        while not decoder.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(decoder.decompress(data))
            data = decoder.unused_data if decoder.eof else stream.read(CHUNK)
        yield b"".join(parts)
        data = data or stream.read(CHUNK)


def decode_record(member: bytes) -> dict:
    """Fields of a record, its payload, and whether the payload has the stated digest."""
    head, _, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its Content-Length")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if revisit else None,
        "payload_bytes": stated,
        "payload_digest": digest,
        "payload": None if revisit else payload,
        "intact": revisit or (len(payload) == stated and hashlib.sha1(payload).hexdigest() == digest),
    }


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, url, payload`` rows as WARC archives below ``folder``; returns ``path, records`` per archive.

    Of the records with one payload of ``LEAST_SHARED`` bytes or more, that
    with the largest ``order_id`` is the response and the others are revisits
    of it; rows that repeat that id are responses too.  A NULL payload counts
    as empty.  ``folder`` must be reachable from every executor.  An archive of
    a task that failed is not in the returned list.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    rows = records.select("record_id", "order_id", "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload")).withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(SALTS)).cast("int"))
    kept = (
        rows.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
        .agg(F.max(F.struct("order_id", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    marked = rows.join(kept, ["digest", "salt"], "left").select(
        "record_id", "url", "payload", "digest", F.when(~F.col("kept.order_id").eqNullSafe(F.col("order_id")), F.col("kept.record_id")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for record_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                if out is None:
                    path, count, size = f"{root}/records-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                member = encode_record(record_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), date, refers_to.as_py())
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    found = stored(marked.mapInArrow(write, "path string, records long"), "archives")
    return found.withColumn("folder", F.lit(folder))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives that ``write_archives`` lists, in the columns of ``decode_record``.

    Each archive is read by one task, record by record.  Without ``payloads``
    they are verified but not returned.  A cut archive or a wrong length stops
    the read with an error; a wrong digest gives ``intact`` false.
    """
    names = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[k]) for n, k in (x.split() for x in names.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, folder in zip(batch["path"].to_pylist(), batch["folder"].to_pylist(), strict=True):
                rows, size = [], 0
                with open_store(folder)[0].open_input_stream(path, compression=None) as stream:
                    for member in gzip_members(stream):
                        rows.append(decode_record(member) if payloads else decode_record(member) | {"payload": None})
                        size += len(member)
                        if size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    spread = archives.select("path", "folder").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, names)

