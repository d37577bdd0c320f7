"""Score text quality with an n-gram language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1999) over runs
of five bytes. Counts, contexts and probabilities are tables, joined by n-gram, that grow
with the trusted text. Documents meet the finished table shard by shard: joining each
document's n-grams by a shuffle would write many times the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import broadcast_if_small, checkpointed, in_slices, read_text_table, text_or_empty

ORDER = 5
LEVEL, BACKOFF = 1 << 48, 8      # an entry's key: its order above its bytes; contexts have 8 added
SHARD_ENTRIES = 1 << 22          # of the model, held by a task at once
COUNTED_BYTES = 1 << 23          # of text whose n-grams a task counts at once
SCORED_BYTES = 1 << 19
PRIOR_PLACES = 200       # how many average places every text starts with, so that short texts aren't judged by a few
SPREADS = 4.0            # how many 50 % to 95 % quantile distances a text may lie above the median
HELD_OUT = 2             # one trusted text in so many is kept from the model and sets the thresholds
FEWEST = 50              # texts that a language's threshold is taken from


def _bytes(count: int) -> int:
    return (1 << (8 * count)) - 1


def grams(text: bytes) -> np.ndarray:
    """Number of the n-gram that ends at each byte; the text starts after blanks."""
    coded = np.frombuffer(b" " * (ORDER - 1) + text, np.uint8)
    places = len(text)
    numbers = coded[:places].astype(np.int64)
    for k in range(1, ORDER):
        numbers <<= 8
        numbers |= coded[k:k + places]
    return numbers


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["gram", "n"])

    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            held.append(grams(text.as_buffer().to_pybytes()))
            size += len(held[-1])
            if size >= COUNTED_BYTES:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def discounts(kinds: dict[int, int]) -> list[float]:
    """What to take from counts of 1, 2 and more, given how many n-grams have counts 1 to 4."""
    n = [kinds.get(k, 0) for k in range(5)]
    share = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    return [min(max(k - (k + 1) * share * n[k + 1] / n[k] if n[k] else k / 2, 0.1), k) for k in (1, 2, 3)]


def train(trusted: DataFrame) -> DataFrame:
    """Model of all texts of ``trusted``: ``key`` and log ``value`` of each n-gram of one to
    five bytes, and of what each context leaves to shorter ones."""
    found = trusted.select(text_or_empty().cast("binary").alias("text")).mapInArrow(_count, "gram long, n long")
    level = checkpointed(found.groupBy("gram").agg(F.sum("n").alias("n")))
    levels = {ORDER: level}
    for k in range(ORDER - 1, 0, -1):   # lower orders count in how many contexts an n-gram occurs
        level = level.groupBy(F.col("gram").bitwiseAND(_bytes(k)).alias("gram")).agg(F.count("*").alias("n"))
        levels[k] = level
    kinds = reduce(DataFrame.union, [table.where("n < 5").groupBy(F.lit(k).alias("k"), "n").agg(F.count("*").alias("kinds"))
                                     for k, table in levels.items()]).collect()
    lower, parts = None, []
    for k in range(1, ORDER + 1):
        taken = discounts({row["n"]: row["kinds"] for row in kinds if row["k"] == k})
        rows = levels[k].select(
            "gram", "n", F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(_bytes(k - 1)).alias("shorter"),
            F.element_at(F.array(*map(F.lit, taken)), F.least("n", F.lit(3)).cast("int")).alias("taken"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("left"))
        rows = rows.join(contexts, "context")
        if lower is None:
            rows = rows.withColumn("below", F.lit(1 / 256))
        else:
            rows = rows.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        lower = checkpointed(rows.select("gram", "context", "left", (
            (F.col("n") - F.col("taken")) / F.col("total") + F.col("left") * F.col("below")).alias("p")))
        parts += [lower.select((F.col("gram") + k * LEVEL).alias("key"), F.log("p").alias("value")),
                  lower.groupBy("context").agg(F.first("left").alias("left")).select(
                      F.col("context") + (k + BACKOFF) * LEVEL, F.log("left"))]
    return reduce(DataFrame.union, parts)


class Scores:
    """Entries of the model in an open hash table, a quarter full at most."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, shard: int = 0, shards: int = 1):
        self.shard, self.shards = shard, shards
        bits = max(int(4 * len(keys)).bit_length(), 4)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.zeros(1 << bits, np.int64), np.zeros(1 << bits, np.float32)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = keys[free]       # of several for one slot, the last stays
            here = self.keys[slots] == keys
            self.values[slots[here]] = values[here]
            keys, values, slots = keys[~here], values[~here], (slots[~here] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its value (0 if not)."""
        slots = self._slots(keys)
        there = self.keys.take(slots)
        going = np.flatnonzero((there != keys) & (there != 0))
        while len(going):
            slots[going] = (slots[going] + 1) & self.mask
            there[going] = self.keys.take(slots[going])
            going = going[(there[going] != keys[going]) & (there[going] != 0)]
        return there != 0, self.values.take(slots)

    def surprise(self, found: np.ndarray) -> np.ndarray:
        """Negative log probability of each n-gram's last byte; 0 for those of other shards."""
        result = np.zeros(len(found))
        rows = np.flatnonzero((found >> 8 & _bytes(2)) % self.shards == self.shard) if self.shards > 1 else np.arange(len(found))
        for k in range(ORDER, 0, -1):
            some = found[rows]
            seen, value = self.find((some & _bytes(k)) + k * LEVEL)
            result[rows] -= value
            rows, some = rows[~seen], some[~seen]
            result[rows] -= self.find((some >> 8 & _bytes(k - 1)) + (k + BACKOFF) * LEVEL)[1]
        result[rows] += np.log(256)
        return result


def _scorer(keys: np.ndarray, values: np.ndarray, shard: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = Scores(keys, values, shard, shards)   # made by the task, as it is larger than its entries
        for batch in batches:
            surprise, places = [], []
            for text in batch.column("text"):
                found = grams(text.as_buffer().to_pybytes())
                surprise.append(sum(float(scores.surprise(found[k:k + SCORED_BYTES]).sum())
                                    for k in range(0, len(found), SCORED_BYTES)))
                places.append(len(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(surprise, pa.float64()), pa.array(places, pa.int64())],
                ["id", "text_hash", "surprise", "places"])
    return run


def surprises(docs: DataFrame, model: DataFrame, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """Summed ``surprise`` and number of ``places`` of each distinct ``id`` and ``text_hash``.

    All documents are read once for each shard of the model. An n-gram's shard follows from
    the two bytes before its last, which all shorter n-grams that it may fall back on share;
    those too short to have them are in every shard.
    """
    model = checkpointed(model)
    shards = model.count() // shard_entries + 1
    order, entry = F.shiftright("key", 48), F.col("key").bitwiseAND(LEVEL - 1)
    before_last = F.when(order < BACKOFF, F.shiftright(entry, 8)).otherwise(entry).bitwiseAND(_bytes(2))
    everywhere = order.isin(1, 2, 1 + BACKOFF, 2 + BACKOFF)
    texts = _keyed(docs, text_or_empty().cast("binary").alias("text"))
    parts = []
    for shard in range(shards):
        table = model.where(everywhere | (before_last % shards == shard)).select("key", F.col("value").cast("float")).toArrow()
        scorer = _scorer(table["key"].to_numpy(), table["value"].to_numpy(), shard, shards)
        part = texts.mapInArrow(in_slices(scorer), "id long, text_hash long, surprise double, places long")
        parts.append(checkpointed(part.groupBy("id", "text_hash").agg(F.max("surprise").alias("surprise"),
                                                                      F.max("places").alias("places"))))
    return reduce(DataFrame.union, parts).groupBy("id", "text_hash").agg(
        F.sum("surprise").alias("surprise"), F.max("places").alias("places"))


def _keyed(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                       F.xxhash64(text_or_empty()).alias("text_hash"), *columns)


def judged_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` and ``threshold`` of every row, with the ``id`` and
    ``text_hash`` that it was scored under. See ``judge_quality``."""
    trusted = broadcast_if_small(labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select(
        F.col("doc_id").cast("long").alias("trusted_id")).distinct())
    held_out = F.pmod("text_hash", F.lit(HELD_OUT)) == 0
    learned = _keyed(docs, text_or_empty().alias("text")).where(~held_out).join(
        trusted, F.col("id") == F.col("trusted_id"), "left_semi")
    scores = surprises(docs, train(learned))
    language = F.coalesce(F.col("lang").cast("string"), F.lit(""))
    known = F.col("trusted_id").isNotNull()
    rows = checkpointed(
        _keyed(docs, "doc_id", "lang", language.alias("of")).join(scores, ["id", "text_hash"])
        .join(trusted, F.col("id") == F.col("trusted_id"), "left")
        .withColumns({"trusted": known & held_out, "learned": known & ~held_out}).drop("trusted_id"))
    mean = F.sum("surprise") / F.greatest(F.sum("places"), F.lit(1))
    overall_mean = rows.where("trusted").agg(mean).first()[0]
    none_trusted, overall_mean = overall_mean is None, overall_mean or 0.0
    unseen = rows.where("NOT learned")
    enough = broadcast_if_small(unseen.groupBy("of").agg(F.count_if("trusted").alias("n_trusted"), F.count("*").alias("n")).where(
        F.col("n") >= FEWEST).select("of", (F.col("n_trusted") >= FEWEST).alias("by_trusted")))
    good = unseen.join(enough, "of").where("trusted OR NOT by_trusted")
    means = broadcast_if_small(good.groupBy("of").agg(mean.alias("mean")))

    def level(average: Column) -> Column:
        return (F.col("surprise") + PRIOR_PLACES * average) / (F.col("places") + PRIOR_PLACES)

    levels = good.join(means, "of").select("of", "mean", level(F.col("mean")).alias("level"))
    quantiles = F.percentile_approx("level", [0.5, 0.95], 10_000)
    middle, high = rows.where("trusted").select(level(F.lit(overall_mean)).alias("level")).agg(quantiles).first()[0] or (
        float("inf"), float("inf"))
    spread = high - middle if middle < float("inf") else 0.0
    standards = broadcast_if_small(levels.groupBy("of", "mean").agg(quantiles.alias("q")).select(
        "of", "mean", (F.col("q")[0] + SPREADS * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(spread))).alias("limit")))
    return rows.join(standards, "of", "left").select(
        "doc_id", "lang", "id", "text_hash", F.exp(level(F.coalesce("mean", F.lit(overall_mean)))).alias("perplexity"),
        F.exp(F.lit(float("inf")) if none_trusted else F.coalesce("limit", F.lit(middle + SPREADS * spread))).alias("threshold"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Perplexity of every document and whether it is low enough for its language.

    Trusted text is all text labelled ``quality`` 1 and not ``toxic``. A language's
    threshold lies ``SPREADS`` times the distance between the median and the 95 % quantile
    of its trusted texts above their median (in log perplexity). Both come from the trusted
    texts that the model hasn't seen, one in ``HELD_OUT``. A language with fewer than ``FEWEST``
    of these takes both from all its documents that the model hasn't seen, and one with
    fewer documents from the held-out texts of all languages.
    The distance is that of all languages where a language's own is narrower. Returns
    ``doc_id, lang, perplexity, threshold, keep``, one row per row of ``docs``. Null and
    empty texts have their language's average perplexity and stay, and so does everything
    if no trusted text is held out. A null language counts as an empty one.
    """
    return judged_texts(docs, labels).select("doc_id", "lang", "perplexity", "threshold",
                                             (F.col("perplexity") <= F.col("threshold")).alias("keep"))


def keep_likely_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    unlikely = broadcast_if_small(judged_texts(docs, labels).where("perplexity > threshold").select(
        F.col("id").alias("unlikely_id"), "text_hash").distinct())
    same = (F.coalesce(docs["doc_id"].cast("long"), F.lit(-1)) == unlikely["unlikely_id"]) & (
        F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit(""))) == unlikely["text_hash"])
    return docs.join(unlikely, same, "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge_quality(read_text_table(spark, tables_dir, "documents"), read_text_table(spark, tables_dir, "labels"))
