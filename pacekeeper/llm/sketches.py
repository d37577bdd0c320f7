"""Document fingerprints: threshold-scaled sketches that estimate overlap and containment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekeeper.llm.common import WHITESPACE, checkpointed, let, read_text_table, text_or_empty

SHINGLE_WORDS = 5
FRACTION = 1 / 2   # with less, the likeness of texts under 50 words is mostly chance


def sketch(text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of the text's word shingles that fall below ``fraction``.

    Hashes are uniform on [0, 2^63), so a sketch grows with its text and two sketches
    compare alike however unequal their texts are. The smallest hash is always kept, so
    only a text without words has an empty sketch. A text of fewer words than a shingle is
    one shingle. Sketches merge with ``merge_sketches``.
    """
    limit = F.lit(int(fraction * (1 << 63)))
    hashed = F.transform(F.filter(F.split(text, WHITESPACE), lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words, F.lit(0))
        return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]), 1))).otherwise(
                F.array().cast("array<bigint>"))

    def retained(hashes: Column) -> Column:
        below = F.filter(hashes, lambda h: h < limit)
        return F.when((F.size(below) > 0) | (F.size(hashes) == 0), F.array_sort(F.array_distinct(below))).otherwise(
            F.array(F.array_min(hashes)))

    return let(let(hashed, shingles), retained)


def merge_sketches(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Sketch of the union of two shingle sets."""
    limit = F.lit(int(fraction * (1 << 63)))

    def merged(both: Column) -> Column:
        below = F.filter(both, lambda h: h < limit)
        return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))

    return let(F.array_sort(F.array_union(a, b)), merged)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketched texts; 1 for two texts without words."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        shared / (F.size(a) + F.size(b) - shared).cast("double"))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a).cast("double"))


def as_text(sketched: Column) -> Column:
    """The sketch as 16 hex digits for each hash."""
    return F.array_join(F.transform(sketched, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def successors(rows: DataFrame) -> DataFrame:
    """For each ``doc_id``, the next smaller one as ``next_id``; the smallest gets the largest.

    Ids are dealt into ranges and each range is put in order by itself. Between ranges only
    the largest id of each one matters: one row per range, in one small window.
    """
    dealt = checkpointed(rows.repartitionByRange(F.col("doc_id").desc()).withColumn(
        "part", F.spark_partition_id()))
    heads = dealt.groupBy("part").agg(F.max("doc_id").alias("head"))
    order = Window.orderBy("part")
    following = heads.select("part", F.coalesce(
        F.lead("head").over(order),
        F.max("head").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("following"))
    within = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.col("doc_id").desc()))
    return dealt.withColumn("within", within).join(following, "part").select(
        *rows.columns, F.coalesce("within", "following").alias("next_id"))


def edited_text_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version whose last third comes from the next document.

    The edited text replaces the last ``floor(n_chars / 3)`` code points by the first as
    many (or all) of the document with the next smaller ``doc_id``. ``near_edited`` and
    ``near_next`` compare the document's sketch with those of its edited text and of that
    next document. Null texts count as empty; rows without ``doc_id`` have no place in the
    order and are left out. Ids must be unique: rows that share one are each
    compared with every row of theirs and of the next id.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).where("doc_id IS NOT NULL")
    pairs = successors(texts.select("doc_id", F.char_length("text").alias("n_chars")))
    wanted = pairs.select(F.col("doc_id").alias("for_id"), "n_chars", F.col("next_id").alias("doc_id"))
    given = texts.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), "n_chars", sketch(F.col("text")).alias("next_sketch"),
        F.expr("substring(text, 1, n_chars div 3)").alias("head"))
    edited = texts.join(given, "doc_id").select(
        "doc_id", F.col("n_chars").cast("long"), "next_sketch", sketch(F.col("text")).alias("own"),
        F.concat(F.expr("substring(text, 1, n_chars - n_chars div 3)"), "head").alias("edited"))
    compared = edited.select("doc_id", "n_chars", "next_sketch", "own", F.sha2(F.col("edited").cast("binary"), 256)
                             .alias("edited_sha256"), sketch(F.col("edited")).alias("changed"))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("own"), F.col("changed")).alias("kept_in_edited"))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how well they survive an edit."""
    return edited_text_likeness(read_text_table(spark, tables_dir, "documents"))
