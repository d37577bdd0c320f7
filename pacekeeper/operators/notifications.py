"""Webhook message payloads: strict, failure-tolerant parsing.

A payload that is empty, truncated, not UTF-8 or not a JSON object gives ``parse_ok = false``.
Fields are read as VARIANT values and typed exactly: a value of another JSON type gives NULL
for that field only. Where an object repeats a key, its last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacekeeper.operators.dedup import notification_dedup


LAST_SECOND = 253_402_300_799   # of the year 9999; later times (such as nanoseconds) give NULL
FIELDS = ("aspect_type", "object_type", "object_id", "owner_id", "event_time")
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def _typed(value: Column, json_type: str, spark_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == F.lit(json_type), F.variant_get(value, "$", spark_type))


def parse_payload(v: Column) -> dict[str, Column]:
    """Typed payload fields from the parsed payload ``v`` (a struct of VARIANT values, NULL
    when the payload was not a complete JSON object)."""
    seconds = _typed(v["event_time"], "BIGINT", "bigint")
    return {
        "parse_ok": v.isNotNull(),
        "aspect_type": _typed(v["aspect_type"], "STRING", "string"),
        "object_type": _typed(v["object_type"], "STRING", "string"),
        "object_id": _typed(v["object_id"], "BIGINT", "bigint"),
        "owner_id": _typed(v["owner_id"], "BIGINT", "bigint"),
        "event_time": F.timestamp_seconds(F.when(F.abs(seconds) <= LAST_SECOND, seconds)),
    }


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Messages plus ``__v``, the payload's fields (NULL for empty or broken JSON).

    Parsing sits in its own projection so every field reads the same parsed value. The
    parsers stop after the first value; text that follows it only fails inside brackets.
    """
    text = F.col("payload").cast("string")
    whole = (F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull()
             & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit("}"))).isNotNull()
             & F.from_json(text, "none STRING, broken STRING", STRICT)["broken"].isNull())
    fields = F.from_json(text, ", ".join(f"{name} VARIANT" for name in FIELDS))
    return messages.withColumn("__v", F.when(whole, fields))


def notification_fields(notifications: DataFrame) -> DataFrame:
    """One row per message with its parsed payload fields."""
    parsed = parse_payload(F.col("__v"))
    return with_parsed_payload(notification_dedup(notifications)).select(
        "msg_id", *[c.alias(k) for k, c in parsed.items()])


def activity_messages(notifications: DataFrame, aspect: str) -> DataFrame:
    """Activity ``id`` and ``publish_time`` of messages about an activity's ``create``,
    ``update`` or ``delete``; redelivered messages repeat."""
    fields = parse_payload(F.col("__v"))
    parsed = with_parsed_payload(notifications).select(
        "publish_time", *[fields[k].alias(k) for k in ("aspect_type", "object_type", "object_id")])
    return parsed.where((F.col("aspect_type") == aspect) & (F.col("object_type") == "activity")
                        & F.col("object_id").isNotNull()).select(F.col("object_id").alias("id"), "publish_time")


def notified_accounts(notifications: DataFrame) -> DataFrame:
    """Accounts a batch of messages wakes: messages with a readable integer owner."""
    owner = parse_payload(F.col("__v"))["owner_id"]
    owners = with_parsed_payload(notification_dedup(notifications)).select(
        "msg_id", "publish_time", owner.alias("owner_id"))
    return owners.where(F.col("owner_id").isNotNull()).groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("publish_time").alias("last_publish_time"))
