"""Staged Parquet batches: conforming earlier writers' types and reading staging folders."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS
from pacekeeper.session import list_in_few_tasks

_FILE_COLUMNS = [f for f in ACTIVITY.fields if f.name != "athlete_id"]


def conform_staged(df: DataFrame, keep_file_columns: bool = False,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Cast staged rows to the activity table's declared types.

    ``time`` was written as a double of whole seconds and becomes ``long``; other values
    are unchanged. With ``keep_file_columns`` the ``batch_file`` and ``staged_at``
    columns are carried along, and ``extra`` names further columns to keep.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY.fields]
    if keep_file_columns:
        cols += [F.col("batch_file"), F.col("staged_at")]
    return df.select(*cols, *extra)


def split_null_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with an id, rows without one); the latter must be reported, never written."""
    return df.where(F.col("id").isNotNull()), df.where(F.col("id").isNull())


def staged_file_schema() -> StructType:
    """Schema of a staged Parquet file written by this package (athlete in the path)."""
    return StructType(_FILE_COLUMNS)


def staging_folder_schema() -> StructType:
    """A staged file's columns plus the partition columns of the staging layout."""
    return StructType(_FILE_COLUMNS + [StructField("athlete_id", LongType()),
                                       StructField("batch", StringType())])


def read_staging_folder(spark: SparkSession, staging_root: str) -> DataFrame:
    """Read every staged file below ``staging_root`` as staged rows.

    Files are laid out as ``athlete_id=<id>/batch=<label>/part-*.parquet``. Each row
    carries the batch it came from (``batch_file``, relative to the root) and the file's
    write time (``staged_at``).
    """
    root = staging_root.rstrip("/")
    list_in_few_tasks(spark)
    df = (spark.read.schema(staging_folder_schema())
          .option("basePath", root)
          .parquet(root + "/athlete_id=*/batch=*"))
    rel = F.regexp_extract(F.col("_metadata.file_path"), r".*/(athlete_id=[^/]+/batch=[^/]+)/[^/]+$", 1)
    return df.select(
        *[F.col(c).cast(ACTIVITY[c].dataType).alias(c) for c in ACTIVITY_COLUMNS],
        rel.alias("batch_file"),
        F.col("_metadata.file_modification_time").alias("staged_at"))


def partition_value(value: Column) -> Column:
    """Text as the value in a partition folder's name."""
    for character in "%/=:\"#'*?\\{[]^":
        value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def _tables_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Table]]:
    name, pieces = None, []
    for batch in batches:
        start, files = 0, batch.column("file").to_pylist()
        for end in range(1, len(files) + 1):
            if end < len(files) and files[end] == files[start]:
                continue
            if pieces and files[start] != name:
                yield name, pa.Table.from_batches(pieces)
                pieces = []
            name = files[start]
            pieces.append(batch.slice(start, end - start))
            start = end
    if pieces:
        yield name, pa.Table.from_batches(pieces)


def write_small_files(rows: DataFrame, root: str, retype: Callable[[pa.Table], pa.Table] = lambda table: table) -> int:
    """Write the files of ``small_files``; returns how many."""
    return small_files(rows, root, retype).count()


def small_files(rows: DataFrame, root: str, retype: Callable[[pa.Table], pa.Table] = lambda table: table) -> DataFrame:
    """Write the rows of each ``file`` as one Parquet file of that name below ``root``, whenever the result
    is computed. It holds the names of the files.

    For very many small files, which Spark's own writer takes long to open. The rows of a file
    must stand together in one partition. A file appears under its name only when it is
    complete. A timestamp column ``written_at``, the same in all rows of a file, becomes the
    modification time of a local file.
    """
    url = urlparse(root)
    local = url.scheme in ("", "file")
    if "written_at" in rows.columns and not local:
        raise ValueError(f"modification times can't be set below {root}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = (pa.fs.LocalFileSystem(), unquote(url.path)) if local else pa.fs.FileSystem.from_uri(root)
        for name, table in _tables_by_file(batches):
            folder, leaf = posixpath.split(f"{base}/{name}")
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            store.create_dir(folder, recursive=True)
            with store.open_output_stream(unfinished, buffer_size=1 << 20) as out:
                pq.write_table(retype(table.drop([c for c in ("file", "written_at") if c in table.column_names])), out)
            if "written_at" in table.column_names:
                time = table.column("written_at")[0].value * 1000
                os.utime(unfinished, ns=(time, time))
            store.move(unfinished, f"{folder}/{leaf}")
            yield pa.record_batch({"file": [name]})

    return rows.mapInArrow(write, "file string")


def read_small_files(files: DataFrame, root: str) -> DataFrame:
    """Staged rows of the files that the column ``file`` names below ``root``, a folder named as ``file:``.

    The tasks open the files by name, so nothing is listed, however many files ``root`` holds. Each
    row carries its batch folder (``batch_file``) and the file's write time (``arrived_at``).
    """
    spark, root = files.sparkSession, root.rstrip("/")
    base = unquote(urlparse(root).path)
    schema = StructType([*ACTIVITY.fields, StructField("file", StringType()), StructField("arrived_at", TimestampType())])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for name in batch.column("file").to_pylist():
                time = os.stat(f"{base}/{name}").st_mtime_ns // 1000
                for rows in _conform_file(f"{base}/{name}"):
                    columns = [*rows.columns, pa.repeat(name, len(rows)),
                               pa.repeat(pa.scalar(time, arrow.field("arrived_at").type), len(rows))]
                    held.append(pa.RecordBatch.from_arrays(columns, schema=arrow))
                    count += len(rows)
                if count >= 10_000:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, count = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    rows = files.select("file").repartition(2 * spark.sparkContext.defaultParallelism).mapInArrow(read, schema)
    athlete = F.regexp_extract("file", "^athlete_id=([^/]*)/", 1).try_cast("long")
    return rows.withColumn("athlete_id", athlete).select(
        *ACTIVITY_COLUMNS, F.concat(F.lit(f"{root}/"), F.regexp_replace("file", "/[^/]*$", "")).alias("batch_file"),
        "arrived_at")


def read_named_files(spark: SparkSession, root: str, names: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rows of the staged files with these names below ``root``, and the names that exist.

    Only the named files are looked up and read; names without a file are passed over.
    ``batch_file`` is the name that a row came from. Names are those of one load, since they
    pass through the driver like any list of paths to read.
    """
    schema = StructType([*ACTIVITY.fields, StructField("batch_file", StringType())])
    root = root.rstrip("/")
    list_in_few_tasks(spark)
    # Characters that mean something in a pattern stand for any one character; the exact name is checked below.
    patterns = sorted({re.sub(r"[\\{}\[\]*?,]", "?", name) for name in names})
    try:
        found = spark.read.schema(ACTIVITY).parquet(f"{root}/{{{','.join(patterns)}}}") if names else None
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    if found is None:
        return spark.createDataFrame([], schema), []
    wanted, base = set(names), unquote(urlparse(root).path) + "/"
    files = found.inputFiles()
    existing = sorted(wanted & {unquote(urlparse(file).path).removeprefix(base) for file in files})
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = found.select("*", F.substring_index(path, base, -1).alias("batch_file"))
    return rows.where(F.col("batch_file").isin(existing)) if len(existing) < len(files) else rows, existing


def _conform_file(source: str | pa.NativeFile) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(ACTIVITY)
    for batch in pq.ParquetFile(source).iter_batches(use_threads=False):
        held = set(batch.schema.names)
        yield pa.RecordBatch.from_arrays(
            [batch.column(f.name).cast(f.type, safe=False) if f.name in held else pa.nulls(len(batch), f.type)
             for f in schema], schema=schema)


def read_foreign_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged files written by another tool, conformed to the activity table's types.

    Such a writer infers types file by file: timestamps in nanoseconds, ``time`` as an
    integer or, where a row lacks it, as a double, columns without any value as type null.
    No schema fits all files, so each is decoded by its own types. Missing columns are
    NULL. ``batch_file`` is the file's path. A task holds the files of one scan
    partition (``spark.sql.files.maxPartitionBytes``) or one larger file.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                for rows in _conform_file(pa.BufferReader(content.as_buffer())):
                    yield rows.append_column("batch_file", pa.array([file] * len(rows), pa.string()))

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(decode, StructType([*ACTIVITY.fields, StructField("batch_file", StringType())]))
