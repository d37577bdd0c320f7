"""Live summary: the unified weekly/monthly summary kept current over a stream of
appended activity rows.

The per-row integer units are summed by a stateful streaming aggregation keyed by
(period, granularity); its state holds one small row per period, whatever the data
volume, and is checkpointed, so a restart counts no row twice. No watermark is used:
late rows for old periods update those periods instead of being dropped. After every
micro-batch the complete result is written as a new version of the summary table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacekeeper.operators import summary as S
from pacekeeper.sources.versioned import write_version


def summary_sums(activity_stream: DataFrame) -> DataFrame:
    units = S.with_periods(S.summary_units(activity_stream), [S.WEEKLY, S.MONTHLY])
    return units.groupBy("period", "granularity").agg(
        F.sum("k").alias("sum_k"), F.sum("e").alias("sum_e"),
        F.count(F.lit(1)).alias("total_runs"), F.sum("m").alias("sum_m"))


def start_summary_stream(activity_stream: DataFrame, summary_root: str, checkpoint: str,
                         available_now: bool = True, processing_time: str = "1 minute"
                         ) -> StreamingQuery:
    """Start keeping the summary table at ``summary_root`` current."""
    def body(batch: DataFrame, epoch_id: int) -> None:
        write_version(S.finish_summary(batch), summary_root)

    writer = (summary_sums(activity_stream).writeStream.outputMode("complete")
              .foreachBatch(body).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def streaming_unified_summary(spark, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the activity table into the live summary; return the latest version."""
    from pacekeeper.schemas import SUMMARY
    from pacekeeper.session import fresh_folder
    from pacekeeper.sources.tables import stream_table
    from pacekeeper.sources.versioned import read_current
    work = (work_dir or fresh_folder(spark, "summary_stream")).rstrip("/")
    q = start_summary_stream(stream_table(spark, tables_dir, "activity_records"),
                             f"{work}/summary", f"{work}/checkpoint")
    q.awaitTermination()
    return read_current(spark, f"{work}/summary", SUMMARY)
