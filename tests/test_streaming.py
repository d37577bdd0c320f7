"""Streaming jobs fed in several micro-batches, with restarts, against batch results."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from pacekeeper.plans import extract, reports
from pacekeeper.plans.extract import ExtractionFolders
from pacekeeper.schemas import NOTIFICATION
from pacekeeper.sources.tables import read_table, stream_table
from pacekeeper.streaming import notifications, raw_stream
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

PIECES = 4


def split_table(spark, tables_dir, name, out_dir, pieces=PIECES):
    """Write a table as ``pieces`` files, so a stream reads it in several batches."""
    df = read_table(spark, tables_dir, name)
    folder = f"{out_dir}/{name}.parquet"
    (df.withColumn("__piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
     .repartition(pieces, "__piece").drop("__piece").write.parquet(folder))
    return out_dir


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_message_dedup_across_restart(spark, tables, tmp_path):
    split = split_table(spark, tables, "notifications", str(tmp_path / "in"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = notifications.start_message_dedup(
        stream_table(spark, split, "notifications", max_files_per_trigger=1), out, ckpt)
    q.awaitTermination()
    # Redeliver every message in a new file, then restart: nothing new may be emitted.
    read_table(spark, tables, "notifications").write.parquet(
        f"{split}/notifications.parquet/redelivered")
    q = notifications.start_message_dedup(
        spark.readStream.schema(NOTIFICATION).parquet(f"{split}/notifications.parquet"), out, ckpt)
    q.awaitTermination()
    got = rows_of_spark(spark.read.schema(NOTIFICATION).parquet(out))
    assert_same_rows(got, rows_of_duck(duck(tables), reports.NOTIFICATION_DEDUP_SQL))


def test_raw_stream_equals_batch_flatten(spark, tables, tmp_path):
    split = split_table(spark, tables, "raw_activities", str(tmp_path / "in"))
    staging = str(tmp_path / "staging")
    q = raw_stream.start_validate_flatten_stream(
        stream_table(spark, split, "raw_activities", max_files_per_trigger=1),
        staging, str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = rows_of_spark(raw_stream.read_flattened(spark, staging))
    assert_same_rows(got, rows_of_duck(duck(tables), reports.FLATTEN_ACTIVITIES_SQL))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert quarantined == reports.required_violations(spark, tables).count()


def test_triggered_extraction_stages_once(spark, tables, tmp_path):
    split = split_table(spark, tables, "notifications", str(tmp_path / "in"))
    folders = ExtractionFolders.under(str(tmp_path / "deploy"))
    q = notifications.start_triggered_extraction(
        spark, stream_table(spark, split, "notifications", max_files_per_trigger=1),
        lambda: stream_table(spark, tables, "raw_activities"), lambda: extract.extraction_state(spark, tables),
        folders, str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = rows_of_spark(notifications.read_staged_rows(spark, folders.staging))
    assert_same_rows(got, rows_of_duck(duck(tables), extract.EXTRACT_ACTIVITIES_SQL))
    cursors = spark.read.parquet(folders.cursors)
    assert cursors.groupBy("athlete_id").count().where("count > 1").count() == 0


def test_elt_stream_summary(spark, tables, tmp_path):
    from pacekeeper.streaming import elt
    got = rows_of_spark(elt.activity_elt_stream(spark, tables, str(tmp_path / "deploy")))
    assert_same_rows(got, rows_of_duck(duck(tables), elt.ACTIVITY_ELT_STREAM_SQL))


def test_late_landed_record_is_extracted(spark, tables, tmp_path):
    """A record that lands after a pass, with an older fetch time, is staged by the next."""
    raw = read_table(spark, tables, "raw_activities")
    cursor_log, table = read_table(spark, tables, "cursor_log"), read_table(spark, tables, "activity_records")
    whole = ExtractionFolders.under(str(tmp_path / "whole"))
    newest = extract.extraction_pass(spark, raw, cursor_log, table, whole).new_rows
    late = newest.orderBy(F.desc("start_datetime")).first().id
    folders = ExtractionFolders.under(str(tmp_path / "deploy"))
    extract.extraction_pass(spark, raw.where(F.col("id") != late), cursor_log, table, folders)
    aged = raw.withColumn("fetched_at", F.when(F.col("id") == late, F.lit("2019-01-01").cast("timestamp"))
                          .otherwise(F.col("fetched_at")))
    second = extract.extraction_pass(spark, aged, cursor_log, table, folders)
    assert [r.id for r in second.new_rows.collect()] == [late]
    quarantine = spark.read.parquet(folders.quarantine)
    assert quarantine.count() == quarantine.select("id", "fetched_at").distinct().count()


def test_crash_before_cursor_is_made_up_for(spark, tables, tmp_path):
    inputs = read_table(spark, tables, "raw_activities"), *extract.extraction_state(spark, tables)

    def crash(run_id):
        raise RuntimeError("stopped")

    calm, crashed = (ExtractionFolders.under(str(tmp_path / name)) for name in ("calm", "crashed"))
    extract.extraction_pass(spark, *inputs, calm)
    with pytest.raises(RuntimeError, match="stopped"):
        extract.extraction_pass(spark, *inputs, crashed, after_staging=crash)
    extract.extraction_pass(spark, *inputs, crashed)
    cursors = [sorted(tuple(r) for r in spark.read.parquet(f.cursors).select("athlete_id", "last_activity_dt").collect())
               for f in (calm, crashed)]
    assert cursors[0] and cursors[0] == cursors[1]


def write_pieces(spark, tables_dir, name, folder, pieces):
    """Write the given hash pieces (of four) of a table as new files in ``folder``."""
    df = read_table(spark, tables_dir, name)
    piece = F.pmod(F.xxhash64(*df.columns), F.lit(4))
    df.where(piece.isin(pieces)).coalesce(1).write.mode("append").parquet(folder)


def test_raw_stream_restart_with_new_files(spark, tables, tmp_path):
    folder = str(tmp_path / "in" / "raw_activities.parquet")
    staging, quarantine, ckpt = (str(tmp_path / p) for p in ("staging", "quarantine", "ckpt"))
    write_pieces(spark, tables, "raw_activities", folder, [0, 1])
    raw_stream.start_validate_flatten_stream(
        stream_table(spark, str(tmp_path / "in"), "raw_activities"), staging, quarantine, ckpt
    ).awaitTermination()
    write_pieces(spark, tables, "raw_activities", folder, [2])
    write_pieces(spark, tables, "raw_activities", folder, [3])
    raw_stream.start_validate_flatten_stream(
        stream_table(spark, str(tmp_path / "in"), "raw_activities", max_files_per_trigger=1),
        staging, quarantine, ckpt).awaitTermination()
    got = rows_of_spark(raw_stream.read_flattened(spark, staging))
    assert_same_rows(got, rows_of_duck(duck(tables), reports.FLATTEN_ACTIVITIES_SQL))
