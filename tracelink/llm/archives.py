"""Web archives in ZIP packages: writing them and reading records by range.

A package is a ZIP file that stores, without compressing them again, a WARC
file (``archive/data.warc.gz``, one gzip member per record) and an index of its
records (``indexes/index.jsonl``). A reader needs only the ZIP directory, the
index and the byte ranges of the records it wants; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelink.llm.tables import corpus_table, saved, shared_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
RANGE_BYTES = 4 << 20
TASK_BYTES = 128 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DDL = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def file_system(uri: str):
    """The file system and path of a folder or file, given as a URI or a plain path."""
    from pyarrow import fs

    if ":" not in uri.split("/")[0]:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace(":", "://", 1))


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    number = uri[len("<urn:page:") : -1] if uri else ""
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without a payload a revisit, which names the record that holds the same payload."""
    revisit = payload is None
    block = b"" if revisit else HTTP_HEAD + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", record_uri(page_id)),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + digest),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if revisit:
        fields += [("WARC-Refers-To", record_uri(refers_to)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields, in lower case, and the payload of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}
    block = rest[: int(fields["content-length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def zip_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member of a ZIP file, from its central directory.

    Understands ZIP64 directories, sizes and offsets. ``source`` is a seekable
    file; only its end and the members' own headers are read. A compressed
    member has no plain byte range and is an error.
    """

    def read(at: int, n: int) -> bytes:
        source.seek(at)
        return source.read(n)

    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    _, _, _, _, count, length, start, _ = struct.unpack("<4s4H2LH", tail[end : end + 22])
    if tail[max(0, end - 20) : end].startswith(b"PK\x06\x07"):
        at = struct.unpack("<Q", tail[end - 12 : end - 4])[0]
        count, length, start = struct.unpack("<3Q", read(at, 56)[32:56])
    directory, found, at = read(start, length), {}, 0
    for _ in range(count):
        (method,) = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, n_name, n_extra, n_note = struct.unpack("<2L3H", directory[at + 20 : at + 34])
        (offset,) = struct.unpack("<L", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra, wide = directory[at + 46 + n_name : at + 46 + n_name + n_extra], b""
        while len(extra) >= 4:
            kind, n = struct.unpack("<2H", extra[:4])
            wide = extra[4 : 4 + n] if kind == 1 else wide
            extra = extra[4 + n :]
        # The ZIP64 field holds, in this order, only the values that did not fit.
        for full, which in ((plain, "plain"), (packed, "packed"), (offset, "offset")):
            if full == 0xFFFFFFFF:
                (value,), wide = struct.unpack("<Q", wide[:8]), wide[8:]
                plain, packed, offset = (
                    value if which == "plain" else plain,
                    value if which == "packed" else packed,
                    value if which == "offset" else offset,
                )
        if method != 0:
            raise ValueError(f"member {name!r} is compressed; only stored members can be read by range")
        name_here, extra_here = struct.unpack("<2H", read(offset + 26, 4))
        found[name] = (offset + 30 + name_here + extra_here, packed)
        at += 46 + n_name + n_extra + n_note
    return found


def small_steps(batch: pa.RecordBatch, rows: int = 64) -> Iterator[dict]:
    """The rows of a batch as dictionaries, of which only a few exist at a time."""
    for at in range(0, batch.num_rows, rows):
        yield from batch.slice(at, rows).to_pylist()


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as one package per task; returns path, records and bytes.

    Of the pages with equal payloads of at least ``smallest_revisit`` bytes,
    the one with the largest page_id is stored and the others refer to it. A
    null html is an empty payload. Every attempt writes a file of its own, and
    only the files of finished tasks are returned.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for row in (r for part in ([first], batches) for b in part for r in small_steps(b)):
                    digest = base32(bytes.fromhex(row["digest"]))
                    record = warc_record(row["page_id"], row["url"], row["payload"], digest, row["stored_id"], date)
                    record = gzip.compress(record, 1, mtime=0)
                    data.write(record)
                    index.append({"page": row["page_id"], "offset": at, "length": len(record)})
                    at += len(record)
            package.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)], "bytes": [at]})

    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # Pages below the size limit form a group of their own each, so that they are always stored.
    alone = F.when(F.octet_length(payload) < smallest_revisit, F.col("page_id"))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"), alone.cast("long").alias("alone"))
    groups = rows.groupBy("digest", "alone").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("copies"))
    # Payloads travel by digest and page, so a payload shared by many pages is no hot key; revisits travel without it.
    r, g = rows.alias("r"), groups.alias("g")
    same_page = (F.col("r.digest") == F.col("g.digest")) & F.col("r.page_id").eqNullSafe(F.col("g.stored_id"))
    responses = r.join(g, same_page, "left_semi").select("page_id", "url", "digest", "payload", F.lit(None).cast("long").alias("stored_id"))
    same_payload = (F.col("r.digest") == F.col("g.digest")) & F.col("r.alone").eqNullSafe(F.col("g.alone"))
    revisits = (
        r.drop("payload")
        .join(g.where("copies > 1"), same_payload)
        .where(~F.col("r.page_id").eqNullSafe(F.col("g.stored_id")))
        .select("r.page_id", "r.url", "r.digest", F.lit(None).cast("binary").alias("payload"), "g.stored_id")
    )
    return saved(responses.unionByName(revisits).mapInArrow(run, "path string, records long, bytes long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the packages in ``archives`` (path), one row each.

    The index of a package is cut into byte ranges that are read in parallel, some ``TASK_BYTES`` in a task.
    Sizes and digests of responses are computed from the payload as read; a
    payload that does not match its recorded digest is an error. A revisit
    takes its size from the response that it refers to.
    """

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            files, inner = file_system(path)
            with files.open_input_file(inner) as source:
                members = zip_members(source, source.size())
                start, length = members[INDEX]
                source.seek(start)
                index = [json.loads(x) for x in source.read(length).splitlines()]
            found, lengths = [], []
            for entry in index:
                if not found or sum(lengths) >= RANGE_BYTES:
                    lengths = []
                    found.append({"path": path, "start": members[DATA][0] + entry["offset"], "lengths": lengths})
                lengths.append(entry["length"])
            yield pa.RecordBatch.from_pylist(
                found, pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
            )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_DDL.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for part in (r for b in batches for r in b.to_pylist()):
            files, inner = file_system(part["path"])
            with files.open_input_file(inner) as source:
                source.seek(part["start"])
                data, at, rows = source.read(sum(part["lengths"])), 0, []
            for n in part["lengths"]:
                fields, payload = parse_record(gzip.decompress(data[at : at + n]))
                at += n
                digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                if kind == "response" and base32(hashlib.sha1(payload).digest()) != digest:
                    raise ValueError(f"damaged payload of {fields['warc-record-id']} in {part['path']}")
                rows.append(
                    (
                        page_of(fields["warc-record-id"]),
                        len(payload) if kind == "response" else None,
                        digest,
                        kind,
                        page_of(fields.get("warc-refers-to")),
                        payload if with_payload and kind == "response" else None,
                    )
                )
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    listed = archives.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    parts = saved(listed, "archive-ranges")
    n, size = parts.agg(F.count(F.lit(1)), F.sum(F.expr("aggregate(lengths, 0L, (a, b) -> a + b)"))).first()
    # The list is tiny beside what it stands for, so the number of tasks is taken from the bytes to be read.
    tasks = max(1, min(n, archives.sparkSession.sparkContext.defaultParallelism), (size or 0) // TASK_BYTES)
    found = saved(parts.repartition(tasks, "path", "start").mapInArrow(records, RECORD_DDL), "archive-records")
    sizes = found.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    sizes = sizes.agg(F.max("payload_bytes").alias("stored_bytes"))
    revisits = found.where("record_type = 'revisit'").join(sizes, ["refers_to", "payload_digest"], "left")
    out = found.where("record_type = 'response'").unionByName(
        revisits.withColumn("payload_bytes", F.col("stored_bytes")).drop("stored_bytes")
    )
    return out if with_payload else out.drop("payload")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages table written to packages in the shared folder and read back."""
    return read_archives(write_archives(corpus_table(spark, data_dir, "pages"), shared_path(spark, "archives")))
