"""Webhook message streams: deduplication and notification-triggered extraction."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacekeeper.plans.extract import ExtractionFolders, State, extract_landed, extraction_state
from pacekeeper.schemas import ACTIVITY_COLUMNS, NOTIFICATION
from pacekeeper.session import fresh_folder
from pacekeeper.sources.staged import read_staging_folder
from pacekeeper.sources.tables import stream_table

log = logging.getLogger(__name__)


def start_message_dedup(messages: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute"
                        ) -> StreamingQuery:
    """Emit each message id once, the first time it arrives, into a Parquet folder.

    The set of seen ids is streaming state in the checkpoint, so redeliveries after a
    restart emit nothing; the file sink's own log makes the output exactly-once. No
    watermark: a redelivery is suppressed however late it comes (the state grows with
    the number of distinct messages; a RocksDB state store keeps it off-heap).
    """
    writer = (messages.dropDuplicates(["msg_id"]).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def start_triggered_extraction(spark: SparkSession, messages: DataFrame,
                               read_landed: Callable[[], DataFrame], read_state: State,
                               folders: ExtractionFolders, checkpoint: str,
                               available_now: bool = True, processing_time: str = "1 minute"
                               ) -> StreamingQuery:
    """Run one extraction pass per non-empty micro-batch of messages.

    ``read_landed`` returns the stream of raw records; each pass reads the files that landed
    since the one before. Message contents are ignored: any message, malformed ones
    included, is a wake-up, and one that finds no new file changes nothing. A pass skips ids
    that earlier passes staged, and saves cursors only after its files are written; a
    replayed micro-batch therefore stages nothing twice.
    """
    def body(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        result = extract_landed(spark, read_landed(), read_state, folders)
        log.info("messages batch %d woke extraction run %d", epoch_id, result.run_id)

    writer = messages.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_staged_rows(spark: SparkSession, staging: str) -> DataFrame:
    """Rows in a staging folder, 16 activity columns (empty when nothing was staged)."""
    from pyspark.errors import AnalysisException
    try:
        return read_staging_folder(spark, staging).select(*ACTIVITY_COLUMNS)
    except AnalysisException:
        from pacekeeper.schemas import ACTIVITY
        return spark.createDataFrame([], ACTIVITY)


# --- jobs over a tables folder ------------------------------------------------------------

def notification_stream_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                              ) -> DataFrame:
    """Stream the message table through de-duplication; return every message emitted."""
    work = (work_dir or fresh_folder(spark, "message_dedup")).rstrip("/")
    q = start_message_dedup(stream_table(spark, tables_dir, "notifications"),
                            f"{work}/messages", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(NOTIFICATION).parquet(f"{work}/messages")


def notification_triggered_extract(spark: SparkSession, tables_dir: str,
                                   work_dir: str | None = None) -> DataFrame:
    """Stream the message table; each non-empty micro-batch runs an extraction pass.
    Returns every row staged by all passes."""
    work = (work_dir or fresh_folder(spark, "triggered_extract")).rstrip("/")
    folders = ExtractionFolders.under(work)
    q = start_triggered_extraction(
        spark, stream_table(spark, tables_dir, "notifications"),
        lambda: stream_table(spark, tables_dir, "raw_activities"), lambda: extraction_state(spark, tables_dir),
        folders, f"{work}/checkpoint")
    q.awaitTermination()
    return read_staged_rows(spark, folders.staging)
