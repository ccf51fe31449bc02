"""WARC archives with a Zstandard dictionary of their own.

Each archive begins with a skippable frame that holds a dictionary built from some of its
records; every record is then a frame of its own, compressed with that dictionary. So small
records compress well and any record can be read alone from its offset. Of pages with equal
payloads of at least ``MIN_REVISIT_BYTES``, one is stored as a response and the others as
revisits that refer to it.

Tasks write straight to the archive folder through Arrow's file systems, under names that no
other attempt uses. The manifest lists the archives of the attempts that succeeded; files of
lost attempts are in no manifest and are never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.workspace import settled
from trialframe.session import new_run_folder, ship_package

MIN_REVISIT_BYTES = 1000
#: First bytes of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Bytes of records that a dictionary is built from, at most.
SAMPLE_BYTES = 2_000_000
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record. The HTTP block of a revisit keeps its headers and no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Page, payload and reference of one record; a response's digest is that of its bytes."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
        "refers_to": None if response else number("WARC-Refers-To"), "payload": payload if response else None,
    }


class Archive:
    """One archive file; the first records wait until the dictionary is built from them."""

    def __init__(self, stream):
        self.stream, self.waiting, self.size, self.frames = stream, [], 0, None

    def add(self, raw: bytes) -> None:
        if self.frames is not None:
            self.stream.write(self.frames.compress(raw))
            return
        self.waiting.append(raw)
        self.size += len(raw)
        if self.size >= SAMPLE_BYTES:
            self._start()

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:100_000] for r in self.waiting], k=200, d=8)
        except zstandard.ZstdError:  # too few or too short records: their own bytes serve as the dictionary
            trained = zstandard.ZstdCompressionDict(b"".join(self.waiting)[:DICTIONARY_BYTES])
        data = trained.as_bytes()
        self.stream.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.frames = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data))
        for raw in self.waiting:
            self.stream.write(self.frames.compress(raw))
        self.waiting = []

    def close(self) -> None:
        if self.frames is None:
            self._start()
        self.stream.close()


def records(stream) -> Iterator[bytes]:
    """The records of an open archive, one after the other."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    left, frame, out = b"", None, []
    while chunk := left or stream.read(1 << 20):
        frame = frame or reader.decompressobj()
        out.append(frame.decompress(chunk))
        left = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(out)
            frame, out = None, []
    if frame:
        raise ValueError("the archive ends within a record")


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Rows (page_id, digest, refers_to) for payloads that are stored with a later page, one for each page and payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = settled(
        pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.unhex(F.sha1(payload)).alias("digest")), "payload-digests"
    )
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # both sides of the join are shuffled for it alone, so that Spark can split a payload that very many pages share
    return digests.join(settled(stored.drop("n"), "shared-payloads"), "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes all ``pages`` (page_id, url, html) and returns the manifest (archive, records).

    ``folder`` is a path or URI that every executor can write to; by default a new folder
    beside the session's checkpoints. A NULL html is an empty payload, a NULL url becomes the
    page's own URN, and other columns are left out. An empty table gives an empty manifest.
    Repeated rows get a record each.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = (folder or new_run_folder(spark, "web-archives")).rstrip("/")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary"))))
    rows = rows.join(settled(revisits(pages), "revisits"), ["page_id", "digest"], "left").drop("digest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, name, count = None, f"{folder}/part-{uuid.uuid4().hex}.warc.zst", 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                if archive is None:
                    system, path = fs.FileSystem.from_uri(name)
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    archive = Archive(system.open_output_stream(path))
                payload = html.encode()
                archive.add(record(page_id, url, payload, hashlib.sha1(payload).hexdigest(), refers_to))
                count += 1
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    return settled(rows.mapInArrow(write, "archive string, records long"), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives in ``manifest``. ``payload_bytes`` and
    ``payload_digest`` are those of the full payload, for revisits too, whose ``payload`` is NULL."""
    ship_package(manifest.sparkSession)
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n.as_py() for batch in batches for n in batch.column("archive")):
            system, path = fs.FileSystem.from_uri(name)
            held, size = [], 0
            with system.open_input_stream(path) as stream:
                for raw in records(stream):
                    held.append(parse(raw))
                    size += len(raw)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    n = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("archive").repartition(n, "archive").mapInArrow(read, READ_SCHEMA)
