"""Web archives (WARC): writing pages, making archives seekable, and reading them back.

Spark's text writer compresses a whole file as one gzip stream, which can
only be read from its start. ``make_seekable`` inflates each such archive
once, as a stream, and writes every record as a gzip member of its own, with
a sidecar index of offsets beside the archive. Any record can then be read
alone, and one archive by many tasks.

Archives lie in a folder that all executors reach, under any address that
``pyarrow.fs`` and Spark both understand. A task writes under a name of its
own and moves the finished file into place, so a task that is lost and run
again leaves one whole archive.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.llm.inputs import read_table, text_session
from qastar.llm.tables import copied_if_short, stored
from qastar.session import fresh_work_path

# Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
PAGES_PER_ARCHIVE = 20_000
_CHUNK = 1 << 20
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _records(pages: DataFrame) -> DataFrame:
    """One WARC record per page, as text without its closing blank lines."""
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                          F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"))
    first = stored(spark, (
        hashed.where((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("digest", "first")), "repeated-payloads")
    linked = hashed.join(copied_if_short(first, 96), "digest", "left")
    revisit = F.col("first").isNotNull() & F.col("page_id").isNotNull() & (F.col("first") != F.col("page_id"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def page(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    block = F.when(revisit, "").otherwise(F.concat(F.lit(_HTTP), F.col("html")))
    return linked.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit(_PROFILE)), field("WARC-Refers-To", page("first")),
            field("Payload-Length", F.col("bytes").cast("string")))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to gzipped archives under ``folder``, which must not exist.

    A null page is an empty one. Of pages with equal payloads of
    ``MIN_REVISIT_BYTES`` or more, the smallest page_id is a response and the
    others are revisits of it; rows that repeat a page_id, or have none, are
    responses of their own.
    """
    _records(pages).write.option("compression", "gzip").option("lineSep", _END.decode()).option(
        "maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder)


def _file(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


def _inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, member after member, in chunks."""
    inflate = zlib.decompressobj(31)
    while data := source.read(_CHUNK):
        while data:
            yield inflate.decompress(data)
            data = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)


def header_fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's header, names in lower case."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, whole record with its closing blank lines) of each record in a stream."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            chunk = next(chunks, None)
            if chunk is None:
                raise ValueError("the archive ends within a record")
            held.extend(chunk)

    while True:
        while (end := held.find(_END)) < 0:
            chunk = next(chunks, None)
            if chunk is None:
                if held.strip():
                    raise ValueError("the archive ends within a header")
                return
            held.extend(chunk)
        fields = header_fields(bytes(held[:end]))
        size = end + len(_END) + int(fields["content-length"]) + len(_END)
        fill(size)
        yield fields, bytes(held[:size])
        del held[:size]


def _rewrite(source_uri: str, target: str) -> tuple[str, int]:
    """Rewrite one archive with a member per record, and its index; returns its name and number of records."""
    name = source_uri.rsplit("/", 1)[-1].split(".")[0] + ".warc.gz"
    files, folder = _file(target)
    mine = f"{folder}/.{name}.{uuid.uuid4().hex}"
    from_files, source_path = _file(source_uri)
    index, offset = [], 0
    with from_files.open_input_stream(source_path, compression=None) as source, \
            files.open_output_stream(mine, compression=None) as out:
        for fields, record in split_records(_inflated(source)):
            deflate = zlib.compressobj(5, zlib.DEFLATED, 31)
            member = deflate.compress(record) + deflate.flush()
            out.write(member)
            index.append(json.dumps({"archive": name, "offset": offset, "length": len(member),
                                     "type": fields["warc-type"], "id": fields["warc-record-id"]}))
            offset += len(member)
    with files.open_output_stream(f"{mine}.index", compression=None) as out:
        out.write("".join(line + "\n" for line in index).encode())
    files.move(mine, f"{folder}/{name}")
    files.move(f"{mine}.index", f"{folder}/{name}.index.json")
    return name, len(index)


def make_seekable(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every gzipped archive under ``source`` into ``target``; returns (archive, records).

    Records keep their bytes and order. Archives that already have many
    members are read just as well.
    """
    files, folder = _file(_absolute(target))
    files.create_dir(folder, recursive=True)
    target = _absolute(target)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_rewrite(uri, target) for uri in batch.column("path").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())],
                names=["archive", "records"])

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    return stored(spark, archives.mapInArrow(rewrite, "archive string, records long"), "rewritten-archives")


def _absolute(path: str) -> str:
    return path if ":/" in path else f"file://{path}"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the indexed archives under ``folder``.

    Columns: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest and payload. The length and digest of a response are taken
    from its payload; a revisit has those of the payload it refers to, and a
    null payload.
    """
    text_session(spark)
    folder = _absolute(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file(folder)
        opened, source = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != opened:
                    opened, source = entry["archive"], files.open_input_file(f"{root}/{entry['archive']}")
                source.seek(entry["offset"])
                record = zlib.decompress(source.read(entry["length"]), 31)
                rows.append(_row(record))
            yield pa.RecordBatch.from_pylist(rows, schema=_ROW)

    index = spark.read.schema("archive string, offset long, length long").json(f"{folder}/*.index.json")
    # Stretches of 8 MB of an archive stay together and in order. The number of tasks follows the archives' size, not the index's.
    size, = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()
    stretch = F.floor(F.col("offset") / (8 << 20))
    placed = index.repartition(1 + size // (8 << 20), "archive", stretch).sortWithinPartitions("archive", "offset")
    return placed.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, "
                                   "payload_bytes long, payload_digest string, payload binary")


_ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                  ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _row(record: bytes) -> dict[str, object]:
    head, _, block = record.partition(_END)
    fields = header_fields(head)
    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None
    row = {"page_id": page("warc-record-id"), "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
           "refers_to": page("warc-refers-to")}
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": int(fields["payload-length"]), "payload": None,
                      "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:")}
    payload = block[: len(block) - len(_END)].partition(_END)[2]
    return row | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, make the archives seekable, and account for each page from what they hold."""
    folder = fresh_work_path(text_session(spark), "archives")
    write_archives(read_table(spark, root, "pages"), f"{folder}/streams")
    make_seekable(spark, f"{folder}/streams", f"{folder}/seekable")
    return read_archives(spark, f"{folder}/seekable").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
