"""Web archives (WARC): write them, make them seekable, and read records back by offset.

An archive that was compressed as one gzip stream can only be read from its start. The
normaliser inflates each such file once, writes every record as a gzip member of its own
and keeps an index of their offsets beside the archives, so that a reader can fetch any
record by itself.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import broadcast_if_small, read_text_table
from pacekeeper.session import fresh_folder

MIN_REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 5000
GZIP = 31                      # zlib's window bits for a gzip member
INFLATE_STEP = 1 << 20
BATCH_BYTES = 1 << 23
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
EMPTY_MEMBER = zlib.compressobj(wbits=GZIP).flush()
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"


def warc_records(pages: DataFrame) -> DataFrame:
    """One archive record, as text, for each page.

    Of pages with equal content of at least ``MIN_REVISIT_BYTES``, the one with the largest
    ``page_id`` is stored in full; the others become revisit records that name it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20")
        .alias("url"), payload.alias("payload")).withColumns(
            {"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    kept = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    kept = broadcast_if_small(kept)
    revisit = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    block = F.concat(F.lit(HTTP_HEADER), F.when(revisit, "").otherwise(F.col("payload")))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    return rows.join(kept, "digest", "left").select(F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("page_id")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("kept_id")), line("X-Payload-Length", F.col("size").cast("string"))))
        .otherwise(""), line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n")).alias("value"))


def write_single_stream_archives(pages: DataFrame, folder: str) -> None:
    """Write pages as archives that are one gzip stream each."""
    (warc_records(pages).write.option("compression", "gzip").option("lineSep", "\r\n")
     .option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder))


def inflate(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    while data:
        stream = zlib.decompressobj(GZIP)
        while not stream.eof:
            piece = stream.decompress(data, INFLATE_STEP)
            if not piece and not stream.eof:
                raise ValueError("an archive ends inside a gzip member")
            data = stream.unconsumed_tail
            yield piece
        data = stream.unused_data


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of an inflated archive."""
    held, start = bytearray(), 0
    end_of_header = -1
    for piece in pieces:
        held = held[start:] + piece
        start = 0
        while True:
            end_of_header = held.find(b"\r\n\r\n", start)
            if end_of_header < 0:
                break
            header = bytes(held[start:end_of_header])
            end = end_of_header + 4 + int(CONTENT_LENGTH.search(header)[1])
            if len(held) < end + 4:
                break
            yield header, bytes(held[end_of_header + 4:end])
            start = end + 4
    if held[start:].strip():
        raise ValueError("an archive ends inside a record")


def header_field(header: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^%s:[ \t]*([^\r\n]*)" % re.escape(name.encode()), header)
    return found[1].decode("utf-8", "replace").strip() if found else None


def as_member(header: bytes, block: bytes) -> bytes:
    """A record as one gzip member.

    A member ends in its size, so its last byte is 0 up to 16 MB; a larger record is
    followed by an empty member to end in 0 too, which ``write_members`` relies on.
    """
    packer = zlib.compressobj(6, wbits=GZIP)
    member = packer.compress(header + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "place", "member"]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            archive = path.rsplit("/", 1)[-1].split(".", 1)[0]
            rows, held = [], 0
            for place, record in enumerate(split_records(inflate(content.as_py()))):
                rows.append((archive, place, as_member(*record)))
                held += len(rows[-1][-1])
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def member_places(data: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member, read a little at a time."""
    start = 0
    while start < len(data):
        stream, end, content = zlib.decompressobj(GZIP), start, []
        while not stream.eof:
            piece = data[end:end + (1 << 14)]
            content.append(stream.decompress(piece))
            end += len(piece) - len(stream.unused_data)
        yield start, end - start, b"".join(content)
        start = end


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive", "offset", "length", "record_id", "record_type"]
    for batch in batches:
        for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows = []
            for offset, length, record in member_places(memoryview(content.as_buffer())):
                if record:   # else the empty member that ends a very large record
                    header = record[:record.index(b"\r\n\r\n")]
                    rows.append((archive, offset, length, header_field(header, "WARC-Record-ID"),
                                 header_field(header, "WARC-Type")))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)


def write_members(members: DataFrame, folder: str) -> None:
    """Write each archive's members one after the other, byte for byte.

    Spark's text writer puts a separator after each row. Every member ends in a zero byte,
    so that byte serves as the separator and the rows go without it.
    """
    raw = F.expr("substring(member, 1, length(member) - 1)").cast("string").alias("value")
    (members.sortWithinPartitions("archive", "place").select("archive", raw)
     .write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", "\0").text(folder))


def normalise_archives(spark: SparkSession, source: str, folder: str) -> None:
    """Rewrite gzip archives under ``source`` with one member per record.

    ``<folder>/archives/archive=<name>/`` gets each archive's file and ``<folder>/index``
    a table of ``archive, offset, length, record_id, record_type``. Each file of the source
    is inflated once, in one task; archives are expected to be files of usual size (about
    1 GB at most). Archives without records leave nothing; cut-off ones fail the job.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).where("length > 0")
    write_members(files.select("path", "content").mapInArrow(_members, "archive string, place long, member binary"),
                  f"{folder}/archives")
    archive_files(spark, folder).mapInArrow(_index, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name and bytes of each normalised archive."""
    name = F.regexp_extract("path", "archive=([^/]+)/", 1).alias("archive")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{folder}/archives")
            .where("length > 0").select(name, "content"))


def _read_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
    for batch in batches:
        for content, places in zip(batch.column(0), batch.column(1).to_pylist()):
            data, rows = memoryview(content.as_buffer()), []
            for place in places:
                record = zlib.decompressobj(GZIP).decompress(data[place["offset"]:place["offset"] + place["length"]])
                (header, block), = split_records(iter([record]))
                kind = header_field(header, "WARC-Type")
                if kind == "revisit":
                    size = int(header_field(header, "X-Payload-Length"))
                    digest = header_field(header, "WARC-Payload-Digest").removeprefix("sha1:")
                else:
                    payload = block.partition(b"\r\n\r\n")[2]
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                rows.append((page(header_field(header, "WARC-Record-ID")), size, digest, kind,
                             page(header_field(header, "WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of normalised archives at its indexed offset.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full content (a
    revisit record carries both), ``record_type`` and ``refers_to``.
    """
    index = (spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index").groupBy("archive")
             .agg(F.collect_list(F.struct("offset", "length")).alias("places"))).hint("merge")
    return archive_files(spark, folder).join(index, "archive").select("content", "places").mapInArrow(
        _read_at, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages under ``folder``, normalise the archives and read them back.

    One record for each row of ``pages`` (``page_id``, ``url``, ``html``); null content is
    empty and a null address blank. Of equal contents, rows that share the largest
    ``page_id`` are all stored in full.
    """
    write_single_stream_archives(pages, f"{folder}/single-stream")
    normalise_archives(pages.sparkSession, f"{folder}/single-stream", f"{folder}/normalised")
    return read_archived_pages(pages.sparkSession, f"{folder}/normalised")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as read back from seekable archives."""
    return archive_pages(read_text_table(spark, tables_dir, "pages"), fresh_folder(spark, "archives"))
