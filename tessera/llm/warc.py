"""Web pages as WARC archives, the same bytes on every run.

Pages are sorted by id and cut into shards of a fixed number of records, so files do
not depend on how Spark happens to partition the table. A shard's task writes its
records in order and begins a new file once the compressed size is reached. Headers
and digests are made anew from the payload. Of pages with the same payload, one keeps
it and the others refer to that record.

Tasks write below a temporary folder. Only files that finished tasks report are moved
to their final names, and the manifest is written last: an archive without a manifest
is incomplete. A repeated or lost task leaves nothing but temporary files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions.ordered import global_positions
from tessera.llm.storage import Scratch, small_arrow_batches
from tessera.llm.token_files import file_system
from tessera.tables import read_table

RECORDS_PER_SHARD = 4096
FILE_BYTES = 64 << 20     # a file ends with the record that reaches this compressed size
REVISIT_FROM = 1000       # bytes of payload from which repeats refer to one record
SALTS = 16                # parts of a group of equal payloads when it is joined
MANIFEST = "manifest"
PAGE = "urn:page"
NO_ID = -(1 << 63)        # sorts pages without an id first
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE = "%/:?#[]@!$&'()*+,;=~-._"


def _record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own; equal records give equal bytes."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def _page_record(page_id: int, copy: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = hashlib.sha1(payload)
    name = f"{PAGE}:{page_id}:{digest.hexdigest()}:{copy}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
               "WARC-Target-URI": urllib.parse.quote(url, _URI_SAFE) if url else name,
               "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest.digest()).decode(),
               "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{PAGE}:{refers_to}:{digest.hexdigest()}:0>"}
    return _record(headers, http if refers_to is not None else http + payload)


class _ShardFiles:
    """The files of the shard that a task is writing; each finished file is one row for the manifest."""

    def __init__(self, folder: str, file_bytes: int, date: str):
        self.store, self.folder = file_system(folder)
        self.store.create_dir(self.folder, recursive=True)
        self.attempt, self.file_bytes, self.date = TaskContext.get().taskAttemptId(), file_bytes, date
        self.shard, self.number, self.out, self.done = None, 0, None, []

    def write(self, shard: int, record: bytes) -> None:
        if shard != self.shard:
            self.close()
            self.shard, self.number = shard, 0
        if self.out is None:
            self.name = f"pages-{shard:07d}-{self.number:04d}.warc.gz"
            self.part = f"{self.attempt}-{self.name}"
            self.out, self.records = self.store.open_output_stream(f"{self.folder}/{self.part}", compression=None), 0
            self.size = self.out.write(_record({
                "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{self.name}>", "WARC-Date": self.date,
                "WARC-Filename": self.name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self.size += self.out.write(record)
        self.records += 1
        if self.size >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.name, self.part, self.records, self.size))
            self.out, self.number = None, self.number + 1

    def finished(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*rows)] if rows else [
                pa.array([], kind) for kind in (pa.string(), pa.string(), pa.int64(), pa.int64())],
            ["name", "part", "records", "bytes"])


def _shard_of(bounds: np.ndarray, spark: SparkSession) -> Column:
    """The shard of a row by ``key`` and ``digest``: the last whose first key is not above the row's.

    A key so frequent that several shards begin with it is spread over them by digest.
    """
    shared = spark.sparkContext.broadcast(bounds)

    @F.arrow_udf("long")
    def shard(keys: pa.Array, spread: pa.Array) -> pa.Array:
        held = keys.to_numpy()
        first = np.searchsorted(shared.value, held, side="left")
        last = np.searchsorted(shared.value, held, side="right") - 1
        first = np.minimum(first, last)
        return pa.array(first + spread.to_numpy() % (last - first + 1))

    return shard("key", F.crc32("digest"))


def write_warc(pages: DataFrame, folder: str, records_per_shard: int = RECORDS_PER_SHARD, file_bytes: int = FILE_BYTES,
               revisit_from: int = REVISIT_FROM, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (page_id long, url, html) in ``folder``; returns the manifest: name, records, bytes.

    Every row becomes one record, with the whole html in UTF-8 as payload; null html
    is an empty payload. Of equal payloads of ``revisit_from`` bytes or more, the row
    with the largest page_id keeps the payload. Rows that repeat a page_id are all
    written. Rows without a page_id come first and never keep a payload that a row
    with one holds. Other columns are ignored. ``date`` is written into every record.
    An empty table gives a manifest without files. ``folder`` must not hold an archive.
    """
    spark = pages.sparkSession
    small_arrow_batches(spark)
    store, inside = file_system(folder)
    if store.get_file_info(f"{inside}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds an archive")
    rows = pages.select(F.coalesce("page_id", F.lit(NO_ID)).alias("key"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    with Scratch(spark, "warc") as scratch:
        known = scratch.store(rows.select("key", "digest", F.octet_length("html").alias("size")), "digests")
        placed = global_positions(known.select("key"), [F.col("key")], "position")
        bounds = placed.groupBy(F.floor((F.col("position") - 1) / records_per_shard)).agg(F.min("key").alias("key"))
        bounds = np.sort(bounds.select("key").toArrow().column(0).to_numpy())
        shard = _shard_of(bounds, spark)

        salt = F.pmod(F.xxhash64("key"), F.lit(SALTS))
        repeated = known.where(F.col("size") >= revisit_from)
        keepers = repeated.groupBy("digest").agg(F.max("key").alias("refers_to"), F.count("*").alias("rows")).where("rows > 1")
        keepers = keepers.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
        revisits = repeated.withColumn("salt", salt.cast("int")).join(keepers, ["digest", "salt"]).select(
            "key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to")

        # A page's reference is sent to its shard as a row of its own, just ahead of the page.
        sent = revisits.distinct().union(rows.withColumn("refers_to", F.lit(None).cast("long"))).withColumn("shard", shard)
        sent = sent.repartitionById(max(1, len(bounds)), F.col("shard").cast("int")).sortWithinPartitions("shard", "key", "digest", F.col("html").isNotNull(), "url")
        temporary = f"{folder}/_temporary-{uuid.uuid4().hex[:12]}"

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, now, copy, keeper = None, None, 0, None
            for batch in batches:
                files = files or _ShardFiles(temporary, file_bytes, date)
                for shard, key, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    if now != (key, digest):
                        now, copy, keeper = (key, digest), 0, None
                    if html is None:
                        keeper = refers_to
                        continue
                    # The first row of the keeper's id holds the payload itself.
                    other = keeper if keeper is not None and (keeper != key or copy) else None
                    files.write(shard, _page_record(key, copy, url, html.encode(), other, date))
                    copy += 1
                yield files.finished()
            if files:
                files.close()
                yield files.finished()

        parts = scratch.store(sent.select("shard", "key", "url", "html", "digest", "refers_to").mapInArrow(
            write, "name string, part string, records long, bytes long"), "parts")

        def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, inside = file_system(folder)
            for batch in batches:
                for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    source = f"{inside}/{temporary.rsplit('/', 1)[1]}/{part}"
                    if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt moved it
                        store.move(source, f"{inside}/{name}")
                yield batch.select(["name", "records", "bytes"])

        parts.mapInArrow(commit, "name string, records long, bytes long").write.parquet(f"{folder}/{MANIFEST}")
    if store.get_file_info(made := f"{inside}/{temporary.rsplit('/', 1)[1]}").type != fs.FileType.NotFound:
        store.delete_dir(made)
    return spark.read.schema("name string, records long, bytes long").parquet(f"{folder}/{MANIFEST}")


def gzip_members(stream: io.RawIOBase) -> Iterator[bytes]:
    """The contents of consecutive gzip members; one is held at a time."""
    inflate, parts = zlib.decompressobj(31), []
    while data := stream.read(16 << 10):
        while data:
            parts.append(inflate.decompress(data))
            data = inflate.unused_data
            if inflate.eof:
                yield b"".join(parts)
                inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the last record is cut off")


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_id(record: str | None) -> int | None:
    """The page id in a record's name, null for a page without one."""
    key = int(record.strip("<>").split(":")[2]) if record else NO_ID
    return None if key == NO_ID else key


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Per page record: page_id, url, record_type, payload_digest, payload_bytes, refers_to and html.

    The digest and the size are those of the full payload, also for a record that
    refers to another; its html is null. Every payload present is checked against its
    digest, and a file against its number of records. ``payload=False`` leaves html null.
    """
    files = spark.read.schema("name string, records long, bytes long").parquet(f"{folder}/{MANIFEST}")
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "html"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def page(record: bytes) -> tuple | None:
        head, block = record.split(b"\r\n\r\n", 1)
        fields = _fields(head)
        if fields["WARC-Type"] == "warcinfo":
            return None
        http, body = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        whole = fields["WARC-Type"] == "response"
        if whole and hashlib.sha1(body).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
        return (_page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], digest,
                int(_fields(http)["Content-Length"]), _page_id(fields.get("WARC-Refers-To")),
                body.decode() if whole and payload else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, records in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, inside = file_system(f"{folder}/{name}")
                held, size, found = [], 0, 0
                with store.open_input_stream(inside, compression=None, buffer_size=1 << 20) as stream:
                    for row in filter(None, map(page, gzip_members(stream))):
                        held.append(row)
                        size += len(row[-1] or "") + 200
                        found += 1
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)
                            held, size = [], 0
                if found != records:
                    raise ValueError(f"{name} holds {found} records instead of {records}")
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names)

    return files.repartitionByRange(max(1, files.count()), "name").mapInArrow(
        read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, html string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and say what the archives hold."""
    folder = f"{Scratch(spark, 'page-archive').root}/archive"
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    return read_warc(spark, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
