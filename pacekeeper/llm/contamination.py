"""Find benchmark items in documents, also when some of their words have changed.

Windows as long as an item are laid over the text wherever it shares so many short runs of
words with the item that the two can be close enough. Item and window are embedded by the
random walk of Chakraborty, Goldenberg and Koucky (2016): a walk that reads the next word or
stays, by random bits that depend on the step and the word, so that few edits become few
differing places. Windows that agree
with their item on the sampled places of any repetition are aligned with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import checkpointed, in_slices, read_text_table, text_or_empty

MAX_EDIT_SHARE = 0.2     # word edits by words of the item
SEED_WORDS = 3
WALKS, SAMPLES_PER_WALK, SAMPLED_PLACES = 4, 24, 2
BLOCK_WORDS = 200_000    # of benchmark text held by a task at once
HELD_WORDS = 1 << 20     # of windows embedded at once
MATCH = ["doc_id", "text_hash", "item_id", "item_words", "first_word", "edits"]

# Lower case, with ASCII punctuation and control characters as blanks.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


class Benchmark:
    """Items as word numbers, with what is needed to look windows up."""

    def __init__(self, ids: list, texts: list[bytes]):
        split = [plain_words(t) for t in texts]
        used = [k for k, words in enumerate(split) if words]
        self.ids = [ids[k] for k in used]
        self.vocabulary: dict[bytes, int] = {}
        self.items = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in split[k]], np.int64)
                      for k in used]
        self.sizes = np.array([len(item) for item in self.items], np.int64)
        # one edit in the middle of five words leaves no three in a row
        self.seed_words = np.where(self.sizes > 5, SEED_WORDS, np.minimum(self.sizes, 2))
        self.seed_lengths = np.unique(self.seed_words).tolist()
        seeds = [(code, k, place) for k, item in enumerate(self.items)
                 for place, code in enumerate(self.seed_codes(item, int(self.seed_words[k])).tolist())]
        table = np.array(sorted(seeds), np.int64).reshape(-1, 3)
        self.seeds, self.seed_item, self.seed_place = table.T.copy()
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.seeds & (len(self.filter) - 1)] = True
        rng = np.random.default_rng(1)
        self.samples = rng.random((WALKS, SAMPLES_PER_WALK, SAMPLED_PLACES))
        self.end = len(self.vocabulary) + 1
        # whether a step moves on from a word: the top bit of the product of their numbers
        self.word_bits = rng.integers(1, 1 << 63, (WALKS, self.end + 1), np.uint64)
        self.word_bits[:, self.end] = 0   # a walk never leaves the end sign
        self.step_bits = rng.integers(1, 1 << 63, (WALKS, 3 * self.sizes.max(initial=0) // 2 + 1), np.uint64) | np.uint64(1)
        self.signatures = np.zeros((len(self.items), WALKS * SAMPLES_PER_WALK), np.int64)
        by_size = np.argsort(self.sizes, kind="stable")
        for some in self.portions(by_size):
            rows = np.zeros((len(some), self.sizes[some].max()), np.int64)
            for row, k in zip(rows, some):
                row[:self.sizes[k]] = self.items[k]
            self.signatures[some] = self.embed(rows, self.sizes[some])

    def portions(self, items: np.ndarray) -> Iterator[np.ndarray]:
        """``items`` in order, in portions whose windows fit ``HELD_WORDS`` at the width of the widest."""
        left = 0
        while left < len(items):
            widest = np.maximum.accumulate(self.sizes[items[left:left + HELD_WORDS // 8]])
            fitting = int(np.searchsorted(widest * np.arange(1, len(widest) + 1), HELD_WORDS, "right"))
            yield items[left:left + max(fitting, 1)]
            left += max(fitting, 1)

    @staticmethod
    def seed_codes(words: np.ndarray, length: int) -> np.ndarray:
        """One number for each ``length`` words in a row; 0 where one is in no item."""
        count = max(len(words) - length + 1, 0)
        mixed, known = np.full(count, length, np.int64), np.ones(count, bool)
        for k in range(length):
            mixed = (mixed * 0x9E3779B1 + words[k:k + count]) & ((1 << 62) - 1)
            mixed ^= mixed >> 23
            known &= words[k:k + count] > 0
        return np.where(known, mixed, 0)

    def embed(self, windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sampled places of the random walks over each window: (windows, repetitions)."""
        count, width = windows.shape
        steps = 3 * width // 2 + 1
        padded = np.hstack([windows, np.zeros((count, 1), np.int64)])
        padded[np.arange(width + 1) >= sizes[:, None]] = self.end
        flat, rows = padded.ravel(), np.arange(count)
        signatures = []
        for word_bits, step_bits, samples in zip(self.word_bits, self.step_bits, self.samples):
            walked = np.empty((steps, count), np.int64)
            at = rows * (width + 1)
            for step in range(steps):
                words = flat.take(at, out=walked[step])
                at += (word_bits.take(words) * step_bits[step] >> np.uint64(63)).view(np.int64)
            for places in samples:
                # places are shares of the walk, so that they fit items of every length
                picked = [walked[(3 * sizes * share / 2).astype(np.int64), rows] for share in places]
                signatures.append(sum(p * (self.end + 1) ** k for k, p in enumerate(picked)))
        return np.array(signatures).reshape(-1, count).T

    def windows(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and first word of each window that shares enough seeds with its item."""
        hits, codes = [], []
        for length in self.seed_lengths:
            found = self.seed_codes(words, length)
            hits.append(np.flatnonzero(self.filter[found & (len(self.filter) - 1)] & (found != 0)))
            codes.append(found[hits[-1]])
        hits, codes = np.concatenate(hits), np.concatenate(codes)
        low = np.searchsorted(self.seeds, codes)
        n = np.searchsorted(self.seeds, codes, "right") - low
        seed = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = np.repeat(hits, n) - self.seed_place[seed]
        # by item, then by first word; apart by more than any text is long
        laid = np.sort(self.seed_item[seed] * (1 << 40) + start + (1 << 32))
        sizes, length = self.sizes[laid >> 40], self.seed_words[laid >> 40]
        edits = (MAX_EDIT_SHARE * sizes).astype(np.int64)
        near = np.searchsorted(laid, laid + edits, "right") - np.arange(len(laid))
        # an edit spoils at most as many of an item's seeds as they have words, and shifts the rest by one
        laid = np.unique(laid[near >= sizes - length + 1 - length * edits])
        return laid >> 40, (laid & ((1 << 40) - 1)) - (1 << 32)

    def matches(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """``(item, first word, edits)`` of the best alignment of each item found in a text."""
        item, start = self.windows(words)
        alike, left = [np.zeros(0, bool)], 0
        for some in self.portions(item):
            at, sizes = start[left:left + len(some)], self.sizes[some]
            left += len(some)
            place = at[:, None] + np.arange(sizes.max())
            inside = (place >= 0) & (place < len(words)) & (np.arange(sizes.max()) < sizes[:, None])
            laid = np.where(inside, words[np.clip(place, 0, len(words) - 1)], 0)
            alike.append((self.embed(laid, sizes) == self.signatures[some]).any(axis=1))
        alike = np.concatenate(alike)
        item, start = item[alike], start[alike]
        found = []
        for k in np.unique(item).tolist():
            size, firsts = int(self.sizes[k]), start[slice(*np.searchsorted(item, [k, k + 1]))]
            slack = int(MAX_EDIT_SHARE * size)
            best = (slack + 1, 0)
            # windows so near each other are aligned together
            for near in np.split(firsts, np.flatnonzero(np.diff(firsts) > slack) + 1):
                low = max(int(near[0]) - slack, 0)
                edits, end = fewest_edits(self.items[k], words[low:int(near[-1]) + size + slack])
                if edits < best[0]:
                    best = edits, max(int(near[np.abs(near + size - low - end).argmin()]), 0)
                if not edits:
                    break
            if best[0] <= slack:
                found.append((k, best[1], best[0]))
        return found


def fewest_edits(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``text``, and where that ends."""
    row = np.zeros(len(text) + 1, np.int64)
    places = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        changed = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.concatenate([[k], changed]) - places) + places
    return int(row.min()), int(row.argmin())


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words (or one item)."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.toLocalIterator():
        words = len(text) // 2 + 1
        if ids and size + words > BLOCK_WORDS:
            yield Benchmark(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        size += words
    if ids:
        yield Benchmark(ids, texts)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents with at most a fifth of their words edited.

    ``benchmark`` has ``item_id`` and ``text``. All documents are read once for each block
    of benchmark items, and a block is released before the next, so neither a task nor the
    driver holds more than one. Case and punctuation don't count. Items of fewer than five
    words only match as they are; as they occur in ordinary text, ``item_words`` tells them
    apart. Two texts so close share enough runs of three words (two for items of up to five
    words), so the windows miss none; the sampled places find an item at the limit with a
    chance of over 95 %, closer ones more surely.

    Returns ``doc_id, text_hash, item_id, item_words, first_word, edits``: one row per row
    of ``docs`` and item found, also where an id repeats or is null; ``text_hash`` is the
    text's ``xxhash64``. Null and empty texts and items match nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()).alias("text_hash"),
                        text_or_empty().cast("binary").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty().cast("binary").alias("text"))
    parts = [checkpointed(texts.mapInArrow(in_slices(_searcher(block)), ", ".join(f"{c} long" for c in MATCH)))
             for block in _blocks(items)]
    return reduce(DataFrame.union, parts) if parts else texts.sparkSession.createDataFrame(
        [], ", ".join(f"{c} long" for c in MATCH))


def _searcher(block: Benchmark):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block.vocabulary.get
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = plain_words(text.as_buffer().to_pybytes())
                if words:
                    numbers = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
                    rows += [(doc_id, text_hash, block.ids[k], len(block.items[k]), first, edits)
                             for k, first, edits in block.matches(numbers)]
            columns = zip(*rows) if rows else [()] * len(MATCH)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], MATCH)
    return run


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_matches(read_text_table(spark, tables_dir, "documents"),
                             read_text_table(spark, tables_dir, "benchmark"))
