"""Streaming validation and flattening of landed raw records.

Each micro-batch splits its rows into valid and invalid. Invalid rows go to the
quarantine table with their violated field names; valid rows are flattened into the
staging folder. Both writes go to folders keyed by the micro-batch id and replace what
a failed attempt of the same batch may have left, so a replay after a crash writes the
same rows once: the output neither loses nor repeats rows, whatever the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pacekeeper.operators import flatten, validate
from pacekeeper.schemas import ACTIVITY, ACTIVITY_COLUMNS


def validate_flatten_batch(batch: DataFrame, epoch_id: int, staging: str, quarantine: str
                           ) -> None:
    batch.persist()
    try:
        valid, rejected = validate.split_valid_rejected(batch)
        rejected.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")
        flatten.flatten_activities(valid).write.mode("overwrite").parquet(
            f"{staging}/epoch={epoch_id}")
    finally:
        batch.unpersist()


def start_validate_flatten_stream(raw_stream: DataFrame, staging: str, quarantine: str,
                                  checkpoint: str, available_now: bool = True,
                                  processing_time: str = "1 minute") -> StreamingQuery:
    staging, quarantine = staging.rstrip("/"), quarantine.rstrip("/")

    def body(batch: DataFrame, epoch_id: int) -> None:
        validate_flatten_batch(batch, epoch_id, staging, quarantine)

    writer = raw_stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_flattened(spark: SparkSession, staging: str) -> DataFrame:
    """All rows the stream staged so far."""
    from pyspark.sql.types import LongType, StructField, StructType
    schema = StructType(ACTIVITY.fields + [StructField("epoch", LongType())])
    return spark.read.schema(schema).parquet(staging.rstrip("/")).select(*ACTIVITY_COLUMNS)


def raw_stream_validate_flatten(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Stream the landed raw table through validation and flattening; return all rows
    staged (invalid ones are in the quarantine folder beside them)."""
    from pacekeeper.session import fresh_folder
    from pacekeeper.sources.tables import stream_table
    work = (work_dir or fresh_folder(spark, "raw_stream")).rstrip("/")
    q = start_validate_flatten_stream(stream_table(spark, tables_dir, "raw_activities"),
                                      f"{work}/staging", f"{work}/quarantine",
                                      f"{work}/checkpoint")
    q.awaitTermination()
    return read_flattened(spark, f"{work}/staging")
