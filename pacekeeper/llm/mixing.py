"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import WORD, broadcast_if_small, checkpointed, read_text_table

SEEDS = 32


def size_in_words(column: str = "text"):
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget: float,
                   max_rate: float) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last,
    take ``weights`` in turn, repeating. They share ``budget`` times all words by weight; a
    source stops at ``max_rate`` times its size and the others share the rest, so a target
    is the smaller of that cap and ``level * weight``. Each pass raises the level by what
    the capped sources leave over; only sums reach the driver.
    """
    spark = sizes.sparkSession
    ordered = sizes.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().map(
        lambda row: (row[0]["source"], row[0]["source_size"], row[1]))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("place") % len(weights) + 1).cast("int"))
    sources = checkpointed(
        spark.createDataFrame(ordered, "source string, source_size long, place long")
        .select("source", "source_size", weight.alias("weight"),
                (F.col("source_size") * max_rate).alias("cap")))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * budget
    level, before = 0.0, -1.0
    while level > before:
        capped = F.col("cap") <= F.col("weight") * level
        taken, free = sources.agg(F.sum(F.when(capped, F.col("cap"))),
                                  F.sum(F.when(~capped, F.col("weight")))).first()
        if not free:
            level = float("inf")
            break
        level, before = max(level, (total - (taken or 0.0)) / free), level
    target = F.least("cap", F.col("weight") * level) if level != float("inf") else F.col("cap")
    return sources.select("source", "source_size", target.alias("target"))


def _draw(seed) -> F.Column:
    """A number in [0, 1) that depends on the document's id and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), seed), 11) / float(1 << 53)


def repetition_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
                    max_rate: float = 2.0) -> DataFrame:
    """Per source: its size, target, repetition rate and the seed of its draws.

    A draw keeps a document's extra copy with probability equal to the rate's fraction.
    Of ``SEEDS`` seeds, a source takes the one whose kept words come nearest its target,
    which keeps sources of few or very unequal documents close to it.
    """
    sized = checkpointed(docs.select("doc_id", F.col("source").cast("string"),
                                     size_in_words().alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget, max_rate)
    rates = broadcast_if_small(targets.withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)))
    fraction = F.col("rate") - F.floor("rate")
    drawn = sized.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    kept = drawn.groupBy("source").agg(*[
        F.sum(F.when(_draw(F.lit(k)) < fraction, F.col("size")).otherwise(0)).alias(f"kept{k}")
        for k in range(SEEDS)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"kept{k}") - wanted).alias("off"), F.lit(k).alias("seed"))
                                 for k in range(SEEDS)]))["seed"]
    return rates.join(kept.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", "rate", best.alias("seed"))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``doc`` (the whole row), ``size``, ``source_size``, ``target`` and ``copies`` of each document."""
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.col("source").cast("string").alias("of"),
                       size_in_words().alias("size"))
    extra = _draw(F.col("seed")) < F.col("rate") - F.floor("rate")
    return rows.join(broadcast_if_small(plan), F.col("of").eqNullSafe(F.col("source"))).select(
        "doc", "doc_id", "size", "source_size", "target",
        (F.floor("rate") + extra.cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5,
                  max_rate: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as many times as its source's rate asks.

    Keeps all columns of ``docs``; copies are equal rows. A null text has size 0, a null
    source is a source of its own, and a source without words keeps no documents. Rows
    that repeat a ``doc_id`` within a source share its draw. Reruns give the same rows.
    """
    counted = with_copies(docs, repetition_plan(docs, weights, budget, max_rate))
    return counted.where("copies > 0").select(
        "doc", F.explode(F.expr("array_repeat(0, int(copies))")).alias("copy")).select("doc.*")


def mixture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each one: three source weights in turn, 150 %
    of all words, at most two copies."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs, repetition_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
