"""Required-field validation of raw records, as a split instead of a batch failure.

A raw record needs ``id``, ``start_date``, ``elapsed_time``, ``distance``,
``total_elevation_gain``, ``average_speed`` and ``max_speed``; the doubles must also be
finite. Zero is present. Rows are never dropped silently: invalid ones go to a
quarantine with the names of the fields they violate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.activity import REQUIRED_FIELDS, any_violation, field_violated, violated_fields


def with_violations(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``violations``: the violated field names in declaration order."""
    return raw.withColumn("violations", violated_fields())


def required_violations(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one violation, identified by id, athlete and fetch time."""
    return (raw.where(any_violation())
            .select("id", "athlete_id", "fetched_at", violated_fields().alias("violations")))


def split_valid_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, rejected raw rows with ``violations``). Both read the same input;
    callers that act on both should persist or checkpoint ``raw`` first."""
    bad = any_violation()
    return raw.where(~bad), raw.where(bad).withColumn("violations", violated_fields())


def validation_counts_per_run(raw: DataFrame) -> DataFrame:
    """Valid and rejected row counts per extraction run, and whether the run would have
    failed as a whole (any rejected row)."""
    bad = any_violation().cast("long")
    counts = raw.groupBy("run_id").agg(
        F.sum(F.lit(1) - bad).alias("valid_rows"), F.sum(bad).alias("rejected_rows"))
    return counts.select("run_id", "valid_rows", "rejected_rows",
                         (F.col("rejected_rows") > 0).alias("failed"))


def rejection_counts_by_field(raw: DataFrame) -> DataFrame:
    """Rows violating each required field (all seven fields, zero counts included).

    One global partial aggregation computes the seven counts in a single pass; the
    one-row result is then unpivoted.
    """
    sums = raw.agg(*[F.sum(field_violated(n).cast("long")).alias(n) for n in REQUIRED_FIELDS])
    pairs = F.array(*[F.struct(F.lit(n).alias("field"),
                               F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
                      for n in REQUIRED_FIELDS])
    return sums.select(F.inline(pairs))


def fail_on_violation(raw: DataFrame) -> DataFrame:
    """Pass raw rows through, failing the query at the first invalid one with a message
    naming its id and violated fields (the all-or-nothing mode of extraction).

    The check is a filter, so it runs for every row even when later projections drop
    the columns it reads.
    """
    message = F.concat(F.lit("activity "), F.coalesce(F.col("id").cast("string"), F.lit("NULL")),
                       F.lit(" misses required values: "),
                       F.array_join(violated_fields(), ", "))
    return raw.where(F.when(any_violation(), F.raise_error(message)).otherwise(F.lit(True)))
