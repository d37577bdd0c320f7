"""Benchmark items are found at every length, with up to a fifth of their words edited."""

import random

import numpy as np
import pytest

from pacekeeper.llm import contamination

LETTERS = "aeioubcdlmnrst"


def words(rng, n):
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randint(3, 8))) for _ in range(n)]


def edited(rng, item, edits):
    """``item`` with some words changed, left out or put in, at places of their own."""
    result = list(item)
    for place in sorted(rng.sample(range(len(item)), edits), reverse=True):
        kind = rng.randrange(3)
        result[place:place + (kind > 0)] = words(rng, 1) if kind < 2 else []
    return result


def plain_edits(item, text):
    """Fewest word edits between ``item`` and any stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        above, row = row, [k]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
    return min(row)


@pytest.mark.parametrize("size", [5, 6, 7, 10, 15, 30, 100])
def test_recall_at_the_edit_limit(size):
    rng = random.Random(size)
    items = [words(rng, size) for _ in range(300)]
    block = contamination.Benchmark(list(range(300)), [" ".join(i).encode() for i in items])
    found = 0
    for k, item in enumerate(items):
        text = words(rng, 40) + edited(rng, item, size // 5) + words(rng, 40)
        numbers = np.array([block.vocabulary.get(w.encode(), 0) for w in text])
        matches = {i: edits for i, _, edits in block.matches(numbers)}
        assert all(edits == plain_edits(items[i], text) for i, edits in matches.items())
        found += k in matches
    assert found >= 0.95 * len(items)


def test_short_items_match_as_they_are(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "red herring"), (3, "a b c d"), (4, "..."), (None, "so be it")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "yes, a red herring"), (1, "A b, c d!"), (2, "a b x d"), (None, "So be it."), (3, None), (4, "")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.item_words, r.first_word, r.edits)
             for r in contamination.benchmark_matches(docs, items).collect()}
    assert found == {(1, 1, 1, 0, 0), (1, 2, 2, 2, 0), (1, 3, 4, 0, 0), (None, None, 3, 0, 0)}


def test_very_long_items_take_bounded_memory():
    import tracemalloc
    rng = random.Random(2)
    item = words(rng, 20_000)
    text = words(rng, 50) + item[:9_000] + ["changed"] + item[9_001:] + words(rng, 50)
    tracemalloc.start()
    block = contamination.Benchmark([7, 8], [" ".join(item).encode(), b"one two three four five six"])
    numbers = np.array([block.vocabulary.get(w.encode(), 0) for w in text])
    assert block.matches(numbers) == [(0, 50, 1)]
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
