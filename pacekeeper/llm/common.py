"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.session import checkpoint_root
from pacekeeper.sources.tables import table_path

WHITESPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, benchmark, labels)."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Fix ``df`` in the shared checkpoint folder, where it outlives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Fix a table of a few short columns and mark it for broadcasting if it has few rows.

    Joined with it, large rows then stay where they are. A longer table is joined by a shuffle.
    """
    fixed = checkpointed(table)
    return F.broadcast(fixed) if fixed.count() <= most_rows else fixed


def in_slices(run, rows: int = 256):
    """``run``, a function for ``mapInArrow``, fed with small slices of each batch, so that a
    Python worker never holds results for many long texts at once."""
    return lambda batches: run(batch.slice(start, rows) for batch in batches
                               for start in range(0, batch.num_rows, rows))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A lambda variable holds the value; a plain column expression would be evaluated
    again at each use inside higher-order functions.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node of an undirected graph, named by its smallest node.

    ``edges`` has two columns of the same orderable type; the result has ``node`` and
    ``component`` for every node that an edge between different nodes touches. Alternates
    the large-star and small-star steps of Kiveris et al. (2014), whose edge count never
    grows, until the edges stop changing. A node with very many neighbours is only ever
    a join key, which adaptive execution splits, never one group in memory.
    """
    a, b = edges.columns
    current = checkpointed(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _edge_state(current)
    while state[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(
            F.col("v").alias("u"), F.col("m").alias("v")).union(least).distinct())
        current = checkpointed(small)
        state, before = _edge_state(current), state
        if state == before:
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _edge_state(edges: DataFrame) -> tuple:
    """Count and order-free digest of a set of edges."""
    digest = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(digest, 20)),
                           F.bit_xor(digest)).first())
