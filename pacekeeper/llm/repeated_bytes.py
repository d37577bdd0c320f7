"""Remove every byte under a 100-byte string that occurs at an earlier place too.

Sorting all suffixes of a corpus would move every byte many times. Equal strings of 100
bytes, however, hold the same anchor: the 32 bytes with the smallest hash among them. Where
an anchor occurs again with the same surroundings, these repeat as a whole. Of different
surroundings of one anchor, the suffixes that start at the anchor are sorted, with the
bytes before it as a second order. Sorting is deep-shallow (Manzini and Ferragina, 2004): a multikey sort
by the first bytes, then blind tries for the groups that are equal so far. The common
prefixes of neighbours in both orders tell which 100-byte strings around an anchor occur
before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekeeper.llm.common import read_text_table, text_or_empty

LENGTH, ANCHOR = 100, 32
REACH = LENGTH - ANCHOR          # how far a string may start before its anchor
BLOCK = 1 << 22                  # bytes hashed at once
SHALLOW_WORDS = 5                # of eight bytes
GROUP_ROWS = 20_000
NO_ID = -(1 << 63)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and offset of the anchor of every ``LENGTH``-byte string in ``text``, each once."""
    hashes, places = [], []
    for start in range(0, max(len(text) - LENGTH + 1, 0), BLOCK - LENGTH + 1):
        word = np.frombuffer(text, np.uint8, min(BLOCK, len(text) - start), start).astype(np.uint64)
        for size in (1, 2, 4):
            word = word[:-size] | (word[size:] << np.uint64(8 * size))
        for size in (8, 16):
            word = _mix(word[:-size], word[size:])
        # the smallest hash, then the leftmost place, in each run of REACH + 1 anchors
        least = (word & ~np.uint64(BLOCK - 1)) | np.arange(len(word), dtype=np.uint64)
        width = 1
        while width < REACH + 1:
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        place = (least & np.uint64(BLOCK - 1)).astype(np.int64)
        place = place[np.flatnonzero(np.diff(place, prepend=-1))]
        hashes.append(word[place])
        places.append(place + start)
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first].view(np.int64), places


def surroundings(text: bytes, place: int) -> int:
    """Hash of all bytes that a ``LENGTH``-byte string around the anchor at ``place`` can hold."""
    before = min(place, REACH)
    return xxhash.xxh64_intdigest(text[place - before:place + LENGTH], before) >> 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, around = [], []
        for text in batch.column("text"):
            text = text.as_buffer().to_pybytes()
            found.append(anchors(text))
            around += [surroundings(text, place) for place in found[-1][1].tolist()]
        rows = np.repeat(np.arange(len(found)), [len(places) for _, places in found])
        join = lambda k: np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(join(0)), pa.array(around, pa.int64()), batch.column("doc_id").take(pa.array(rows)), pa.array(join(1))],
            ["anchor", "around", "doc_id", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each listed place: what stands before the anchor, backwards, and
    what starts there."""
    names = ["anchor", "around", "doc_id", "place", "before", "after"]
    types = [pa.int64()] * 4 + [pa.binary()] * 2
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places").to_pylist()):
            text = text.as_buffer().to_pybytes()
            rows += [(at["anchor"], at["around"], doc_id, p, text[max(p - REACH, 0):p][::-1], text[p:p + LENGTH])
                     for at in places for p in [at["place"]] if surroundings(text, p) == at["around"]]
        columns = list(zip(*rows)) or [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], members: list[int]) -> list[tuple[int, int]]:
    """Sort the strings numbered ``members``: pairs of a number and the length of the
    prefix that its string shares with the one before (0 for the first).

    Inner nodes are ``[depth, {byte: child}]`` and only know where their strings part; a
    string goes down by those bytes alone to some leaf, and one comparison with that leaf
    shows where it belongs. Leaves list the numbers of equal strings.
    """
    root: object = (members[0],)
    for k in members[1:]:
        string, node, path = strings[k], root, []
        while isinstance(node, list):
            path.append(node)
            depth, children = node
            node = children.get(string[depth:depth + 1]) or next(iter(children.values()))
        other = strings[node[0]]
        shared = common_prefix(string, other)
        equal = shared == len(string) == len(other)
        above = None
        for inner in path:
            if inner[0] >= shared and not equal:
                break
            above = inner
        below = above[1].get(string[above[0]:above[0] + 1]) if above else root
        if equal:
            grown: object = node + (k,)
        elif isinstance(below, list) and below[0] == shared:
            below[1][string[shared:shared + 1]] = (k,)
            continue
        else:
            grown = [shared, {other[shared:shared + 1]: below, string[shared:shared + 1]: (k,)}]
        if above:
            above[1][string[above[0]:above[0] + 1]] = grown
        else:
            root = grown
    order, stack, shared = [], [(root, 0)], 0
    while stack:
        node, shared = stack.pop()
        if isinstance(node, list):
            depth, children = node
            branches = sorted(children)
            stack += [(children[byte], depth if i else shared) for i, byte in reversed(list(enumerate(branches)))]
        else:
            order += [(k, len(strings[k]) if i else shared) for i, k in enumerate(node)]
    return order


def deep_shallow_sort(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of strings of at most ``width`` bytes, and the prefix each shares with the one before."""
    count, depth = len(strings), 8 * SHALLOW_WORDS
    head = np.array([s[:depth] for s in strings], f"S{depth}")   # padded with zero bytes
    words = np.frombuffer(head.tobytes(), ">u8").reshape(count, SHALLOW_WORDS).astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    differ = words[order[1:]] ^ words[order[:-1]]
    equal = ~differ.any(axis=1)
    column = (differ != 0).argmax(axis=1)
    top = differ[np.arange(count - 1), column]
    bits = np.zeros(count - 1, np.int64)
    for shift in (32, 16, 8):
        high = (top >> np.uint64(shift)) > 0
        bits += high * (shift // 8)
        top = np.where(high, top >> np.uint64(shift), top)
    sizes = np.fromiter(map(len, strings), np.int64, count)
    shared = np.concatenate([[0], np.minimum(column * 8 + 7 - bits, np.minimum(sizes[order[1:]], sizes[order[:-1]]))])
    borders = np.flatnonzero(np.concatenate([[True], ~equal, [True]]))
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if end - start > 1:
            sorted_group = blind_trie_order(strings, order[start:end].tolist())
            order[start:end] = [k for k, _ in sorted_group]
            shared[start + 1:end] = [length for _, length in sorted_group[1:]]
    return order, shared


def earlier_strings(before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For places in reading order: which have a ``LENGTH``-byte string around their anchor
    that an earlier place has too, and the first and last byte offset (end exclusive) that
    such strings cover, from the anchor's start."""
    count = len(after)
    sizes = [np.fromiter(map(len, side), np.int64, count) for side in (before, after)]
    sorted_sides = [deep_shallow_sort(before, REACH), deep_shallow_sort(after, LENGTH)]
    low, high = np.full(count, REACH + 1), np.full(count, -1)
    for behind in range(REACH + 1):       # bytes of the string behind its anchor
        classes, fits = [], np.ones(count, bool)
        for (order, shared), size, needed in zip(sorted_sides, sizes, (REACH - behind, ANCHOR + behind)):
            of = np.empty(count, np.int64)
            of[order] = np.cumsum(shared < needed)
            classes.append(of)
            fits &= size >= needed
        rows = np.flatnonzero(fits)
        string = classes[0][rows] * (count + 1) + classes[1][rows]
        again = np.ones(len(rows), bool)
        again[np.unique(string, return_index=True)[1]] = False
        rows = rows[again]
        low[rows] = np.minimum(low[rows], behind)
        high[rows] = behind
    found = np.flatnonzero(high >= 0)
    return found, low[found] - REACH, high[found] + ANCHOR


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches, from places sorted by anchor and then in reading order."""
    names = ["doc_id", "place", "around", "start", "end"]

    def stretches(table: pa.Table) -> pa.RecordBatch:
        column = lambda name: table.column(name).to_numpy()
        found, start, end = earlier_strings(table.column("before").to_pylist(), table.column("after").to_pylist())
        place = column("place")[found]
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (column("doc_id")[found], place, column("around")[found], place + start, place + end)], names)

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= GROUP_ROWS:
            anchor = held.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))   # the last group may go on
            if whole:
                yield stretches(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and held.num_rows:
        yield stretches(held)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, stretches in zip(batch.column("text"), batch.column("stretches").to_pylist()):
            text = text.as_buffer().to_pybytes()
            parts, last, spans = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in stretches or ()
                                     if surroundings(text, s["place"]) == s["around"]):
                if start > last or not spans:
                    parts.append(text[last:max(start, 0)])
                    spans += 1
                last = max(last, end)
            kept = b"".join([*parts, text[last:]]) if spans else text
            rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further left in the same one;
    overlapping strings count, and all strings are judged on the input. Returns one row per
    row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` and ``kept``, the bytes that stay. Null texts count as empty. Equal
    places of rows that share a ``doc_id`` are one place and stay or go alike. A null
    ``doc_id`` comes before all others.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        text_or_empty().cast("binary").alias("text"))
    placed = (texts.mapInArrow(_anchors, "anchor long, around long, doc_id long, place long")
              .repartition("anchor").sortWithinPartitions("anchor", "around", "doc_id", "place"))
    of_anchor = Window.partitionBy("anchor")
    alike = Window.partitionBy("anchor", "around").orderBy("doc_id", "place")
    ranked = (placed.withColumn("alone", F.min("around").over(of_anchor) == F.max("around").over(of_anchor))
              .withColumn("again", F.rank().over(alike) > 1))
    again = ranked.where("again").select("doc_id", "place", "around", (F.col("place") - REACH).alias("start"),
                                         (F.col("place") + LENGTH).alias("end"))
    places = (ranked.where("NOT again AND NOT alone").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "around", "place")).alias("places")))
    contexts = texts.join(places, "doc_id").mapInArrow(
        _contexts, "anchor long, around long, doc_id long, place long, before binary, after binary")
    partly = (contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
              .mapInArrow(_covered, "doc_id long, place long, around long, start long, end long"))
    by_document = again.union(partly).groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "around", "start", "end")).alias("stretches"))
    return texts.join(by_document, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated bytes leaves of each document."""
    return remove_repeated_bytes(read_text_table(spark, tables_dir, "documents")).drop("kept")
