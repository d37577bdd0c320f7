"""Table readers with declared schemas.

A table lives at ``<tables_dir>/<name>.parquet``, either one Parquet file or a folder of
part files. Every read passes the declared schema, so nothing is inferred and the
Parquet scan only decodes the columns a plan keeps.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS, TABLE_SCHEMAS

STAGING_VIEW = "stg_activity"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_relation(tables_dir: str, name: str) -> str:
    """A named table as SQL text; its files are looked up whenever the text is run."""
    return "parquet.`" + table_path(tables_dir, name).replace("`", "``") + "`"


def publish_staging_view(spark: SparkSession, relation: str, view_name: str = STAGING_VIEW) -> DataFrame:
    """Register the inputs of the summary as ``view_name``, with the id as ``activity_id``.

    The view is SQL text over ``relation``, so each query sees the rows appended by then. (A
    view made from a DataFrame would keep the file list of that moment.)
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view_name}` AS SELECT id AS activity_id, distance, time, "
              f"elevation_gain, average_speed, start_datetime FROM {relation}")
    return spark.table(view_name)


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one named table with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def _stream_glob(path: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder. When a table is a single Parquet file, a glob that
    matches exactly that file lets the stream read it without touching its neighbours.
    """
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read one named table as a file stream of appends, however old its files are."""
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(table_path(tables_dir, name)))


def check_non_null_id(df: DataFrame, table: str = "activity table") -> DataFrame:
    """Fail the query when a row has a NULL ``id``; the check sits in a filter so it is
    evaluated for every row even when later projections drop the column."""
    return df.where(F.when(F.col("id").isNull(), F.raise_error(
        F.lit(f"{table} violates its schema: a row has NULL id"))).otherwise(F.lit(True)))


def read_activity_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the activity table by catalog name or by path, in its declared schema.

    ``location`` is a path when it contains a '/', otherwise a table name in the
    catalog. Types are conformed to the declaration and a NULL ``id`` fails the read.
    """
    if "/" in location:
        df = spark.read.schema(ACTIVITY).parquet(location)
    else:
        df = spark.table(location)
    df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY.fields])
    return check_non_null_id(df).select(*ACTIVITY_COLUMNS)


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw activity records landed as JSON lines, read with the raw schema.

    Coordinates may be objects (``{"lat": .., "lon": ..}``); a record that does not
    parse keeps NULL fields and is rejected later by the required-field check.
    """
    return spark.read.schema(TABLE_SCHEMAS["raw_activities"]).option("mode", "PERMISSIVE").json(path)
