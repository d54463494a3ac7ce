"""WARC archives: writing, normalising and reading them back.

A whole-file gzip archive can only be read from its start. The normaliser inflates such
a stream once, writes every record as a gzip member of its own and records where each
member lies in an index beside the archive, so that single records can be read later.
Copies of a payload become revisit records on the way.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.llm.common import counted, materialise
from cellwatch.session import job_dir

# Payload bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
# Smaller payloads are stored each time: a revisit record would save nothing.
REVISIT_BYTES = 100
CHUNK = 1 << 20
GZIP = 31  # zlib's window size for gzip members
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

WRITTEN = "archive string, page_id long, payload_bytes long, payload_digest string"
RECORD = (
    "page_id long, url string, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def _open(path: str, mode: str):
    """A stream on any store that pyarrow reaches; ``path`` may be a URI."""
    store, name = fs.FileSystem.from_uri(path)
    if mode == "r":
        return store.open_input_file(name)
    return store.open_output_stream(name, compression=None)


def _make_folder(path: str) -> None:
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name, recursive=True)


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record; line breaks in header values become spaces."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def response(page: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A response record with the page's key in its identifier."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Target-URI": url,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return record(headers, http.encode() + payload)


def split_head(data: bytes) -> tuple[dict[str, str], int]:
    """Headers and the position after them."""
    end = data.index(b"\r\n\r\n")
    lines = data[:end].decode().split("\r\n")[1:]
    return dict(line.partition(": ")[::2] for line in lines), end + 4


def inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Plain bytes of a gzip stream of one or more members."""
    engine = zlib.decompressobj(GZIP)
    while data := stream.read(CHUNK):
        while data:
            yield engine.decompress(data)
            data = engine.unused_data
            if engine.eof:
                engine = zlib.decompressobj(GZIP)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, holding one record at a time."""
    buffer, chunks = bytearray(), inflate(stream)

    def fill(size: int) -> bool:
        while len(buffer) < size:
            chunk = next(chunks, None)
            if chunk is None:
                return False
            buffer.extend(chunk)
        return True

    while fill(1):
        end = buffer.find(b"\r\n\r\n")
        while end < 0:
            if not fill(len(buffer) + 1):
                raise ValueError("archive ends inside a record's headers")
            end = buffer.find(b"\r\n\r\n")
        headers, start = split_head(bytes(buffer[: end + 4]))
        size = int(headers["Content-Length"])
        if not fill(start + size + 4):
            raise ValueError("archive ends inside a record")
        yield headers, bytes(buffer[start : start + size])
        del buffer[: start + size + 4]


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as whole-file gzip archives; one row per record.

    Each task writes under names of its own, so a repeated task never touches finished
    archives; only the archives in the returned table count. NULL html is an empty
    payload. The table is written to the shared folder before this returns.
    """
    _make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = engine = path = None
        room = 0
        for batch in batches:
            rows = []
            for page, url, html in zip(*(column.to_pylist() for column in batch.columns)):
                payload = html or b""
                if stream is None or room <= 0:
                    if stream is not None:
                        stream.write(engine.flush())
                        stream.close()
                    path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                    stream, engine = _open(path, "w"), zlib.compressobj(1, zlib.DEFLATED, GZIP)
                    room = ARCHIVE_BYTES
                digest = hashlib.sha256(payload).hexdigest()
                stream.write(engine.compress(response(page, url, payload, digest, date)))
                room -= len(payload)
                rows.append((path, page, len(payload), digest))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
                if rows
                else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64(), pa.string())],
                names=["archive", "page_id", "payload_bytes", "payload_digest"],
            )
        if stream is not None:
            stream.write(engine.flush())
            stream.close()

    payload = F.col("html").cast("binary").alias("html")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload)
    return materialise(rows.mapInArrow(write, WRITTEN), "archived")


def find_revisits(written: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: the smallest page_id with the same payload, NULL where that is the row's own.

    Payloads under ``least_bytes`` never refer to others.
    """
    copied = (
        written.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    first = counted(copied, "copied_payloads")
    own = F.col("page_id").eqNullSafe(F.col("first"))
    return (
        written.join(first, "payload_digest", "left")
        .withColumn("refers_to", F.when(~own, F.col("first")))
        .drop("first")
    )


def normalise_archives(records_table: DataFrame, folder: str) -> DataFrame:
    """Rewrite every archive with one gzip member per record, and an offset index beside it.

    ``records_table`` has archive, page_id, payload_digest and refers_to; records with
    refers_to become revisits. They are told by page and payload, as pages may share an id
    or have none. One task handles an archive at a time, whose size is bounded when it is
    written. Returns (archive, index), written to the shared folder.
    """
    _make_folder(folder)

    def rewrite(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        revisits = rows.dropna(subset=["refers_to"])
        refers = {
            (f"<urn:page:{'' if pd.isna(page) else page}>", f"sha256:{digest}"): first
            for page, digest, first in zip(
                revisits["page_id"], revisits["payload_digest"], revisits["refers_to"]
            )
        }
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        offset, entries = 0, []
        with _open(key[0], "r") as source, _open(path, "w") as target:
            for headers, block in records(source):
                name = headers["WARC-Record-ID"]
                del headers["Content-Length"]
                first = refers.get((name, headers["WARC-Payload-Digest"]))
                if first is not None:
                    headers |= {
                        "WARC-Type": "revisit",
                        "WARC-Profile": PROFILE,
                        "WARC-Refers-To": f"<urn:page:{first}>",
                    }
                    block = block[: block.index(b"\r\n\r\n") + 4]
                engine = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                member = engine.compress(record(headers, block)) + engine.flush()
                target.write(member)
                entries.append({"record": name, "offset": offset, "length": len(member)})
                offset += len(member)
        with _open(f"{path}.index", "w") as index:
            index.write("".join(json.dumps(e) + "\n" for e in entries).encode())
        return pd.DataFrame({"archive": [path], "index": [f"{path}.index"]})

    archives = max(1, records_table.select("archive").distinct().count())
    # Ids travel as text: pandas would round large ones beside NULLs.
    dealt = records_table.select(
        "archive",
        F.col("page_id").cast("string"),
        "payload_digest",
        F.col("refers_to").cast("string"),
    ).repartition(archives, "archive")
    done = dealt.groupBy("archive").applyInPandas(rewrite, "archive string, index string")
    return materialise(done, "normalised")


def page_of(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read by its offset in the index.

    Size and digest are those of the full payload; for a response the digest is computed
    from the payload read, for a revisit it is the recorded one.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, index in zip(batch["archive"], batch["index"]):
                with _open(index, "r") as lines:
                    entries = [json.loads(line) for line in lines.read().decode().splitlines()]
                rows = []
                with _open(path, "r") as archive:
                    for entry in entries:
                        archive.seek(entry["offset"])
                        data = zlib.decompress(archive.read(entry["length"]), GZIP)
                        headers, start = split_head(data)
                        http, body = split_head(data[start:])
                        size = int(http["Content-Length"])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response":
                            payload = data[start + body : start + body + size]
                            digest = hashlib.sha256(payload).hexdigest()
                        rows.append(
                            (
                                page_of(headers["WARC-Record-ID"]),
                                headers.get("WARC-Target-URI"),
                                size,
                                digest,
                                headers["WARC-Type"],
                                page_of(headers.get("WARC-Refers-To")),
                            )
                        )
                names = [c.split()[0] for c in RECORD.split(", ")]
                frame = pd.DataFrame(rows, columns=names, dtype=object)
                yield frame.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    count = max(1, archives.count())
    return archives.repartition(count, "archive").mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to normalised archives in the shared folder; returns (archive, index)."""
    spark = pages.sparkSession
    written = write_archives(pages, job_dir(spark, "crawl"), date)
    return normalise_archives(find_revisits(written), job_dir(spark, "warc"))
