"""The whole pipeline as streams: messages wake extraction, staged files stream into the
activity table, and each load refreshes the summary.

Two streaming queries share the deployment's folders: the message stream runs
extraction passes into the staging folder; the staged files are themselves a stream
that the loader appends from, insert-if-absent, refreshing the summary after every
non-empty batch. Both keep checkpoints, so the pair survives restarts. In a deployment named as
``file:`` the loader follows the table of staged files' names, which a pass adds to once its files
are complete; elsewhere it watches the staging folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacekeeper.plans.extract import ExtractionFolders
from pacekeeper.plans.refresh import refresh_from_store
from pacekeeper.schemas import SUMMARY
from pacekeeper.session import fresh_folder
from pacekeeper.sources.activity_store import ActivityStore
from pacekeeper.sources.staged import staging_folder_schema
from pacekeeper.sources.tables import read_table, stream_table, table_path
from pacekeeper.sources.versioned import read_current
from pacekeeper.streaming.file_load import start_file_load_stream
from pacekeeper.streaming.notifications import start_triggered_extraction


@dataclass
class EltDeployment:
    root: str

    @property
    def folders(self) -> ExtractionFolders:
        return ExtractionFolders.under(self.root)

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"


def start_elt(spark: SparkSession, messages: DataFrame,
              read_landed: Callable[[], DataFrame], read_cursors: Callable[[], DataFrame],
              store: ActivityStore, deployment: EltDeployment, available_now: bool = True, processing_time: str = "1 minute"
              ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start extraction and load streams. With ``available_now`` each processes what is
    there and stops; the caller waits for the extraction stream before the loader when
    running them as one scheduled job. Otherwise both keep running, also from an empty
    deployment. ``read_landed`` returns the stream of raw records, ``read_cursors`` the cursor
    log given from elsewhere."""
    staging, names = deployment.folders.staging, None
    if staging.startswith("file:"):
        names = deployment.folders.staged_files
        spark.createDataFrame([], "file string").write.mode("ignore").parquet(names)
    spark.createDataFrame([], staging_folder_schema()).write.mode("ignore").partitionBy(
        "athlete_id", "batch").parquet(staging)
    extract_q = start_triggered_extraction(
        spark, messages, read_landed, lambda: (read_cursors(), store.read()), deployment.folders,
        f"{deployment.root}/checkpoints/extract", available_now=available_now,
        processing_time=processing_time)
    if available_now:
        extract_q.awaitTermination()
    load_q = start_file_load_stream(
        spark, staging, store, f"{deployment.root}/checkpoints/load",
        summary_root=deployment.summary, load_log_path=f"{deployment.root}/load_log",
        available_now=available_now, processing_time=processing_time, staged_files=names)
    return extract_q, load_q


def activity_elt_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                        ) -> DataFrame:
    """Run the streaming pipeline over the tables until caught up; return the summary."""
    deployment = EltDeployment((work_dir or fresh_folder(spark, "elt")).rstrip("/"))
    store = ActivityStore(spark, f"{deployment.root}/activity_appends",
                          [table_path(tables_dir, "activity_records")])
    _, load_q = start_elt(spark, stream_table(spark, tables_dir, "notifications"),
                          lambda: stream_table(spark, tables_dir, "raw_activities"),
                          lambda: read_table(spark, tables_dir, "cursor_log"), store, deployment)
    load_q.awaitTermination()
    refresh_from_store(store, deployment.summary)   # builds the summary if nothing was new
    return read_current(spark, deployment.summary, SUMMARY)


def _elt_summary_sql() -> str:
    from pacekeeper.plans.extract import EXTRACT_ACTIVITIES_SQL
    from pacekeeper.plans.summaries import _summary_sql
    whole = f"(SELECT * FROM activity_records UNION ALL SELECT * FROM ({EXTRACT_ACTIVITIES_SQL}))"
    return _summary_sql(("Weekly", "Monthly"), source=whole)


# Reference SQL (DuckDB): once both streams caught up, the summary covers the stored
# table plus every row the extraction staged.
ACTIVITY_ELT_STREAM_SQL = _elt_summary_sql()
