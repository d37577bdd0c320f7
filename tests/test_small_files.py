"""Many small files: written by the tasks, and looked up in few tasks. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from pacekeeper.plans.extract import ExtractionFolders, write_staging
from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS
from pacekeeper.sources.staged import read_small_files, read_staging_folder, staged_file_schema, write_small_files

START = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)


def activities(spark, *keys):
    """Rows from (id, athlete)."""
    given = [{"id": i, "athlete_id": athlete, "distance": 1.5, "start_datetime": START} for i, athlete in keys]
    return spark.createDataFrame([tuple(row.get(c) for c in ACTIVITY_COLUMNS) for row in given], ACTIVITY)


def test_each_name_becomes_one_whole_file(spark, tmp_path):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)     # files go on over several batches
    try:
        rows = spark.range(11).select("id", F.concat(F.lit("in/"), (F.col("id") / 5).cast("int").cast("string")).alias("file"),
                                      F.lit(START).alias("written_at"))
        assert write_small_files(rows.coalesce(1), f"file:{tmp_path}/out") == 3
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(os.listdir(tmp_path / "out/in")) == ["0", "1", "2"]
    assert {os.stat(tmp_path / "out/in" / name).st_mtime for name in "012"} == {START.timestamp()}
    assert [sorted(r.id for r in spark.read.parquet(f"{tmp_path}/out/in/{name}").collect()) for name in "012"] == [
        [0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10]]


def test_staging_is_the_same_however_it_is_written(spark, tmp_path):
    rows = activities(spark, *[(i, 7 if i < 40 else i) for i in range(60)]).withColumn("batch", F.lit("activity_a b"))
    found = []
    for root in (f"{tmp_path}/by_spark", f"file:{tmp_path}/by_tasks"):
        folders = ExtractionFolders.under(root)
        write_staging(rows, folders)
        staged = read_staging_folder(spark, folders.staging)
        assert staged.select("batch_file").distinct().count() == 21
        found.append(sorted(tuple(r) for r in staged.select("batch_file", "id", "athlete_id", "distance").collect()))
    assert found[0] == found[1]
    assert spark.read.schema(staged_file_schema()).parquet(folders.staging).first().start_datetime == START.replace(tzinfo=None)


def test_staged_files_are_read_by_name(spark, tmp_path):
    rows = activities(spark, *[(i, 7 if i < 40 else i) for i in range(60)], (60, None)).withColumn("batch", F.lit("a b%c"))
    folders = ExtractionFolders.under(f"file:{tmp_path}/deploy")
    write_staging(rows, folders)
    names = spark.read.parquet(folders.staged_files)
    got = read_small_files(names, folders.staging)
    assert sorted(map(str, got.select(*ACTIVITY_COLUMNS).collect())) == sorted(
        map(str, read_staging_folder(spark, folders.staging).select(*ACTIVITY_COLUMNS).collect()))
    assert got.select("batch_file").distinct().count() == 22
    written = {int(os.stat(tmp_path / "deploy/staging" / r.file).st_mtime) for r in names.collect()}
    assert {int(r[0]) for r in got.select(F.col("arrived_at").cast("double")).collect()} == written
