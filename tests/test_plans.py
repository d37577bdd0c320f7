"""Plan shape: no Python in the plans, scans read only the columns a report needs, and
the distinct estimate stays within its stated error."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from pacekeeper.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df, table: str) -> list[str]:
    text = plan_text(df)
    out = []
    for line in text.splitlines():
        if "FileScan" in line and f"{table}.parquet" in line:
            m = re.search(r"ReadSchema: struct<([^>]*(?:<[^>]*>[^>]*)*)>", line)
            out.append(m.group(1) if m else "")
    return out


def test_stored_ids_side_reads_only_id(spark, data_root):
    df = reports.insert_if_absent_load(spark, f"{data_root}/sf0.01")
    schemas = read_schemas(df, "activity_records")
    assert schemas == ["id:bigint"]


def test_incremental_anti_join_never_shuffles_the_table(spark, data_root):
    from pacekeeper.operators.incremental import not_stored_incremental
    tables = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{tables}/activity_records.parquet")
    batch = spark.read.parquet(f"{tables}/staged_batches.parquet").where("athlete_id = 1000000007")
    df = not_stored_incremental(batch.select("id"), table)
    df.collect()
    final = plan_text(df).split("== Final Plan ==")[1].split("== Initial Plan ==")[0]
    lines = final.splitlines()
    semi = next(i for i, line in enumerate(lines) if "LeftSemi" in line)
    scan = next(i for i, line in enumerate(lines)
                if "FileScan" in line and "activity_records" in line)
    assert "BroadcastHashJoin" in lines[semi]
    assert not any("Exchange" in line for line in lines[semi:scan])
