"""Insert-if-absent loading: stored ids, anti joins and first-file-wins ordering.

The activity table is append-only and keyed by ``id`` only logically. A row is new when
its id is not stored yet; stored ids are never collected to the driver -- they stay the
distributed right side of a left-anti join, which adaptive execution broadcasts only
when it measures the side as small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeeper.functions.calendar import batch_label, utc_iso_text
from pacekeeper.schemas import ACTIVITY_COLUMNS, STAGED_COLUMNS
from pacekeeper.sources.staged import conform_staged


def stored_ids(table: DataFrame) -> DataFrame:
    """Distinct ids held by the activity table."""
    return table.select("id").distinct()


def not_stored(batch: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Batch rows whose id the table does not hold. Repeats inside the batch stay.

    A left-anti join (not ``NOT IN``) so NULL ids in the table do not hide every row.
    """
    return batch.join(table.select(F.col("id").alias(key)), key, "left_anti")


def not_stored_incremental(batch: DataFrame, table: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``not_stored`` for a batch much smaller than the table (a load or extraction batch).

    A left-anti join can only broadcast its right side, which here is every stored id.
    Narrowing the stored ids first to those the batch holds -- a semi join whose small
    side (the batch's distinct ids) adaptive execution can broadcast while the table's
    id column streams past -- leaves an anti join between two small inputs, so the
    stored ids are scanned but never shuffled. Same rows as ``not_stored``. Where ``batch``
    takes long to compute, ``ids`` gives rows that hold at least its ids.
    """
    batch_ids = (batch if ids is None else ids).select("id").distinct()
    held = table.select("id").join(batch_ids, "id", "left_semi")
    return batch.join(held, "id", "left_anti")


def insert_if_absent(staged: DataFrame, table: DataFrame) -> DataFrame:
    """Staged rows (typed like the table, file columns kept) whose id is not stored."""
    return not_stored(conform_staged(staged, keep_file_columns=True), table)


def earliest_file_rows(rows: DataFrame, order: Sequence[str], file_col: str = "batch_file"
                       ) -> DataFrame:
    """Keep, for each id, only the rows of its earliest file by ``order``.

    ``order`` lists file-level columns, compared in turn (for example arrival time, then
    name). All rows of the winning file stay, repeats included. The earliest file per id
    is a partial aggregation, so copies collapse before the shuffle; joining it back on
    id lets adaptive execution split an id that holds a large share of the rows.
    """
    key = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)],
                   F.col(file_col).alias("file"))
    first = rows.groupBy(F.col("id").alias("__id")).agg(F.min(key).alias("__first"))
    joined = rows.join(first, rows["id"].eqNullSafe(first["__id"]), "inner")
    return joined.where(F.col(file_col) == F.col("__first.file")).drop("__id", "__first")


def first_file_wins(staged: DataFrame, table: DataFrame) -> DataFrame:
    """One micro-batch of many staged files, loaded as if file by file.

    Files are ordered by ``staged_at`` then ``batch_file``; each id keeps the rows of its
    earliest file, and ids already stored are then dropped.
    """
    typed = conform_staged(staged, keep_file_columns=True)
    kept = earliest_file_rows(typed, ["staged_at", "batch_file"])
    return not_stored(kept, table).select(*ACTIVITY_COLUMNS, "batch_file", "staged_at")


def announced_files(file_events: DataFrame) -> DataFrame:
    """Per announced object name: earliest announcement and number of distinct events."""
    return file_events.groupBy("name").agg(
        F.min("event_time").alias("first_event_time"),
        F.countDistinct("event_id").alias("deliveries"))


def announced_file_contents(staged: DataFrame, file_events: DataFrame) -> DataFrame:
    """Contents of every staged file that a file event names, one delivery's worth.

    A file delivered n times has all its rows n times in the staged rows; each distinct
    row is kept ceil(multiplicity / n) times, which restores one delivery. Rows carry
    the file's earliest announcement time for ordering.
    """
    files = announced_files(file_events)
    counted = staged.groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    joined = counted.join(files, counted["batch_file"] == files["name"], "inner")
    copies = F.ceil(F.col("__n") / F.col("deliveries")).cast("int")
    return joined.select(
        *[F.col(c) for c in STAGED_COLUMNS], "first_event_time",
        F.explode(F.array_repeat(F.lit(1), copies)).alias("__copy")).drop("__copy")


def load_announced_files(staged: DataFrame, file_events: DataFrame, table: DataFrame
                         ) -> DataFrame:
    """Rows that loading every announced staged file one at a time would append.

    Files load in order of their earliest announcement, ties by name; a file appends its
    rows whose id is neither stored nor in an earlier file. Expressed set-wise: per id,
    the rows of its first file, minus stored ids. Output is typed like the table and
    keeps ``batch_file`` and ``staged_at``.
    """
    contents = announced_file_contents(staged, file_events)
    typed = conform_staged(contents, keep_file_columns=True, extra=("first_event_time",))
    kept = earliest_file_rows(typed, ["first_event_time", "batch_file"])
    return not_stored(kept, table).select(*ACTIVITY_COLUMNS, "batch_file", "staged_at")


def file_high_water_marks(staged: DataFrame) -> DataFrame:
    """Per staged file: latest end time, its cursor text and the label derived from it."""
    last = staged.groupBy("batch_file").agg(F.max("end_datetime").alias("last_end"))
    return last.select("batch_file", "last_end",
                       utc_iso_text(F.col("last_end")).alias("cursor_text"),
                       batch_label(F.col("last_end")).alias("label"))
