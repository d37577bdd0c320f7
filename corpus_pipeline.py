"""Prepare documents for language-model training, stage by stage.

Each stage takes all documents that the one before kept and returns documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import broadcast_if_small, checkpointed, read_text_table
from pacekeeper.llm.contamination import benchmark_matches
from pacekeeper.llm.mixing import mix_documents
from pacekeeper.llm.personal_data import redact
from pacekeeper.llm.quality import keep_likely_text
from pacekeeper.llm.simhash import near_duplicate_groups
from pacekeeper.session import fresh_folder
from pacekeeper.sources.tables import table_path


def held_in(docs: DataFrame, rows: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` ready to be joined with ``docs``, and the condition: same ``doc_id`` and text."""
    listed = broadcast_if_small(rows.select(
        F.col("doc_id").alias("listed_id"), F.col("text_hash").alias("listed_text")).distinct())
    return listed, docs["doc_id"].cast("long").eqNullSafe(listed["listed_id"]) & (
        F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit(""))) == listed["listed_text"])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model trained on trusted text finds too unlikely."""
    return keep_likely_text(docs, read_text_table(spark, tables_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop near-duplicates: of each group, the document with the smallest id stays.

    Texts without words form one group. Of different texts under that smallest id one stays,
    and so does one of rows that repeat both id and text. Rows without id stay only where
    their whole group has none.
    """
    groups = checkpointed(near_duplicate_groups(docs, shingle_words=3).select("doc_id", "text_hash", "is_first"))
    lesser, same = held_in(docs, groups.where("NOT is_first"))
    kept = docs.join(lesser, same, "left_anti")
    repeated, same = held_in(kept, groups.where("is_first").groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("n")).where("n > 1"))
    return kept.join(repeated, same, "left_anti").union(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def remove_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of five words or more.

    Shorter items occur in ordinary text and don't count. Null and empty texts stay; of
    several texts under one id only those with an item go.
    """
    found = benchmark_matches(docs, read_text_table(spark, tables_dir, "benchmark")).where("item_words >= 5")
    listed, same = held_in(docs, found)
    return docs.join(listed, same, "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    redacted = redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents to reach its share."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark contamination", remove_contaminated),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; each result is written before the
    next stage reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = fresh_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
