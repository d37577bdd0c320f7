"""Near-duplicate documents by 64-bit SimHash and Golay-code fuzzy hashing.

A fingerprint is cut into three segments. When two fingerprints differ in at most two
bits, one segment is equal and every other one differs in at most two bits. The 23-bit
binary Golay code turns a segment into the indices of its nearby codewords: one index if
the segment lies within two bits of a codeword, else the six codewords at distance three
and four. Two segments that differ in at most two bits always share such an index, so
fingerprints within two bits always share a key made of one exact segment and one index
of the next segment. Fingerprints that share a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import (checkpointed, connected_components, in_slices, read_text_table,
                                   text_or_empty)

SEGMENTS = ((0, 22), (22, 21), (43, 21))   # first bit and width
GENERATOR = 0b101011100011                 # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_BITS = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 text: the majority of each bit over the XXH64 of its shingles.

    A-Z count as lower case, repeated shingles count each time, a text of fewer words is
    one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()   # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    ones, block = np.zeros(64, np.int64), 1 << 16
    for left in range(0, count, block):
        n = min(block, count - left)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED)
                              for s, _ in zip(shingles, range(n))), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > count))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and signed 64-bit ``fingerprint`` of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_buffer().to_pybytes(), shingle_words)
                               for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_hash"),
                       text_or_empty().cast("binary").alias("text"))
    return rows.mapInArrow(in_slices(run), "doc_id long, text_hash long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


@lru_cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the error to the nearest codeword, and offsets from that codeword to
    all codewords that index the word (the first is 0; unused places repeat it)."""
    errors = np.array([sum(1 << i for i in c) for n in range(4)
                       for c in combinations(range(23), n)], np.int64)
    error = np.zeros(2048, np.int64)
    error[_remainder(errors)] = errors
    messages = np.arange(4096, dtype=np.int64) << 11
    codewords = messages ^ _remainder(messages)
    sevens = codewords[np.bitwise_count(codewords) == 7]
    offsets = np.zeros((2048, 6), np.int64)
    for remainder, e in enumerate(error):
        if int(e).bit_count() == 3:
            offsets[remainder, 1:] = sevens[(sevens & e) == e]
    return error, offsets


def fuzzy_indices(segments: np.ndarray) -> np.ndarray:
    """Six codeword indices for each segment of up to 23 bits, repeated where one suffices."""
    error, offsets = golay_tables()
    remainder = _remainder(segments)
    nearest = segments ^ error[remainder]
    return (nearest[:, None] ^ offsets[remainder]) >> 11


def fuzzy_keys(prints: np.ndarray) -> np.ndarray:
    """Keys of each signed 64-bit fingerprint, one row each; some repeat within a row."""
    parts = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    return np.hstack([(place << 36) | (parts[place] << 12)[:, None]
                      | fuzzy_indices(parts[(place + 1) % 3]) for place in range(3)])


def links(prints: DataFrame, largest_bucket: int = 32) -> DataFrame:
    """Links that connect all distinct fingerprints within two bits of each other.

    ``prints`` holds distinct ``fingerprint`` values. Fingerprints that share a key are
    compared pair by pair while a key has at most ``largest_bucket`` of them. Those under
    a larger key are linked without pairs: two values differ in at most two bits exactly
    if some value is within one bit of both, so each is written under its 65 such values
    and linked to the least fingerprint there. That work grows with the number of
    fingerprints, not with its square, and loses no connection.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            keys = fuzzy_keys(values)
            keys.sort(axis=1)
            first = np.hstack([np.ones((len(keys), 1), bool), keys[:, 1:] != keys[:, :-1]])
            yield pd.DataFrame({"key": keys[first], "fingerprint": np.repeat(values, first.sum(1))})

    keyed = prints.select("fingerprint").mapInPandas(run, "key long, fingerprint long")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = checkpointed(keyed.join(sizes, "key"))
    small = shared.where(F.col("size") <= largest_bucket)
    pairs = (small.select("key", F.col("fingerprint").alias("a"))
             .join(small.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
             .select("a", "b"))
    crowded = shared.where(F.col("size") > largest_bucket).select("fingerprint").distinct()
    around = F.array(F.lit(0).cast("long"), *[F.lit(np.int64(np.uint64(1 << i)).item()) for i in range(64)])
    near = crowded.select("fingerprint", F.explode(around).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    least = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n"))
    stars = (near.join(least.where("n > 1"), "middle").where("a != fingerprint")
             .select("a", F.col("fingerprint").alias("b")))
    return pairs.union(stars)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id``, the smallest ``doc_id`` of the group, ``text_hash`` (the text's
    ``xxhash64``) and ``is_first``, true for one pair of ``doc_id`` and text in each group
    and for all rows that repeat it. Null texts count as empty;
    empty texts share fingerprint 0 and so form one group. Rows that repeat a ``doc_id``
    each get their own text's group; a null ``doc_id`` never names a group unless all ids
    in it are null.
    """
    printed = checkpointed(fingerprints(docs, shingle_words))
    classes = checkpointed(printed.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first_row")))
    groups = connected_components(links(classes)).select(
        F.col("node").alias("fingerprint"), "component")
    linked = classes.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_row", F.coalesce("component", "fingerprint").alias("component"))
    names = linked.groupBy("component").agg(F.min("first_row").alias("first"))
    named = linked.join(names, "component").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_text"))
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash",
        (F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_text"))).alias("is_first"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on three-word shingles."""
    return near_duplicate_groups(read_text_table(spark, tables_dir, "documents"), shingle_words=3)
