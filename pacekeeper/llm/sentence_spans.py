"""Substring deduplication over runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import checkpointed, read_text_table, text_or_empty

SPAN_SENTENCES = 3
MIN_SPAN_WORDS = 12
LONGEST_SENTENCE = 16   # words; longer ones are cut after each word with the smallest hash nearby
NEARBY_WORDS = 3
SENTENCE_END = re.compile(rb"[.!?]\s+|\n\s*")
SPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))


def word_starts(text: bytes) -> np.ndarray:
    """Offset of each word's first byte."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if len(text) else np.empty(0, np.int64)


def split_sentences(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """End offset of each sentence or piece of a long one, its trailing white space included; the
    number of words up to there; and the hash of every word.

    A long sentence is cut after each word whose hash is the smallest among the words nearby in
    the sentence. So equal words get equal cuts, whatever stands farther off.
    """
    starts = word_starts(text)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, text.split())), ">u8").astype(np.uint64)
    ends = np.array([m.end() for m in SENTENCE_END.finditer(text)] + [len(text)], np.int64)
    ends = ends[np.diff(ends, prepend=0) > 0]
    upto = np.searchsorted(starts, ends)
    sizes = np.diff(upto, prepend=0)
    if len(sizes) and sizes.max() > LONGEST_SENTENCE:
        gaps = NEARBY_WORDS * np.repeat(np.arange(len(sizes)), sizes)       # keep sentences apart
        place = np.arange(len(hashes)) + gaps
        around = np.full(len(hashes) + NEARBY_WORDS * (len(sizes) + 1), np.iinfo(np.uint64).max, np.uint64)
        around[place + NEARBY_WORDS] = hashes
        width = len(around) - 2 * NEARBY_WORDS
        least = around[:width].copy()
        for k in range(1, 2 * NEARBY_WORDS + 1):
            np.minimum(least, around[k:k + width], out=least)
        cuts = (hashes == least[place]) & np.repeat(sizes > LONGEST_SENTENCE, sizes)
        cuts[upto[upto > 0] - 1] = False                                    # a sentence ends there anyway
        cut = np.flatnonzero(cuts) + 1
        ends, upto = np.sort(np.concatenate([ends, starts[cut]])), np.sort(np.concatenate([upto, cut]))
    return ends, upto, hashes


def run_ends(upto: np.ndarray) -> np.ndarray:
    """Where the run from each sentence ends: after ``SPAN_SENTENCES`` sentences or, if these
    are short, after as many as hold ``MIN_SPAN_WORDS`` words. Runs that the text ends too
    early for are left out; they are the last ones."""
    before = np.concatenate([[0], upto])
    ends = np.maximum(np.searchsorted(before, before[:-1] + MIN_SPAN_WORDS), np.arange(len(upto)) + SPAN_SENTENCES)
    return ends[ends <= len(upto)]


def span_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first sentence of each run of sentences (see ``run_ends``). White space
    counts as one blank."""
    _, upto, words = split_sentences(text)
    spelled = words.tobytes()
    sentences = b"".join([xxhash.xxh64_digest(spelled[8 * a:8 * b]) for a, b in zip([0, *upto.tolist()], upto.tolist())])
    spans = np.array([xxhash.xxh64_intdigest(sentences[8 * i:8 * end]) for i, end in enumerate(run_ends(upto).tolist())],
                     np.uint64)
    return spans.view(np.int64), np.arange(len(spans), dtype=np.int32)


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [span_hashes(text.as_buffer().to_pybytes()) for text in batch.column(1)]
        rows = np.repeat(np.arange(len(found)), [len(spans) for spans, _ in found])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([spans for spans, _ in found] or [np.empty(0, np.int64)])),
             batch.column(0).take(pa.array(rows)),
             pa.array(np.concatenate([first for _, first in found] or [np.empty(0, np.int32)]))],
            ["span", "doc_id", "sentence"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sentences, removed = [], [], []
        for text, starts in zip(batch.column("text"), batch.column("repeated").to_pylist()):
            text = text.as_buffer().to_pybytes()
            ends, upto, _ = split_sentences(text)
            drop = set()
            if starts:
                ends, until = ends.tolist(), run_ends(upto).tolist()
                drop.update(*[range(first, until[first]) for first in starts])
                text = b"".join(text[a:b] for i, (a, b) in enumerate(zip([0, *ends], ends)) if i not in drop)
            texts.append(text)
            sentences.append(len(ends))
            removed.append(len(drop))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(sentences, pa.int64()),
             pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Remove the sentences that a repeated run of sentences covers, but for its first place.

    Every run of three consecutive sentences is hashed, and a longer one where three hold
    fewer than ``MIN_SPAN_WORDS`` words. Of equal runs, the one in the
    smallest ``doc_id`` (then the earliest sentence) stays; sentences under any other one
    go, also when it repeats within one document. Returns one row per row of ``docs``:
    ``doc_id``, the ``text`` that is left, ``n_sentences`` and ``n_removed``. Null texts
    count as empty; texts of fewer than three sentences stay whole. Rows that repeat a
    ``doc_id`` are taken as one document: equal rows all stay or go alike. A null ``doc_id``
    sorts first and its rows keep their text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    spans = texts.mapInArrow(_spans, "span long, doc_id long, sentence int")
    place = F.struct("doc_id", "sentence")
    first = checkpointed(spans.groupBy("span").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"))
    repeated = (spans.join(first, "span").where(place != F.col("first"))
                .groupBy("doc_id").agg(F.collect_set("sentence").alias("repeated")))
    return texts.join(repeated, "doc_id", "left").mapInArrow(
        _without, "doc_id long, text binary, n_sentences long, n_removed long").withColumn(
            "text", F.col("text").cast("string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the sentence runs that an earlier place has too."""
    return remove_repeated_sentences(read_text_table(spark, tables_dir, "documents"))
