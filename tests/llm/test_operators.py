"""Text operators against brute force, round trips and held-out accuracy on small rows.

All texts, addresses and numbers here are made up for the tests; some are odd on purpose.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pacekeeper.llm import (contamination, mixing, personal_data, quality, repeated_bytes, sentence_spans, simhash,
                            sketches, urls, warc)

DOCS = "doc_id long, text string, lang string, source string, n_removed string"
PASSAGE = ("The committee met on the first floor of the old library. It heard nine speakers before noon. "
           "None of them agreed on the price of the bridge. The chair closed the meeting without a vote. ")


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n)) + ". "


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    body = lambda: "".join(sentence(rng, rng.randint(4, 12)) for _ in range(rng.randint(3, 25)))
    texts = [body() for _ in range(30)]
    texts += [texts[3], texts[3].replace(" ", "  ", 1), texts[4] + PASSAGE, PASSAGE + texts[5], None, "", "   ", "One.",
              "ab " * 400, "\u00e9\u4e2d " * 90, texts[6][:300], "x" * 5000]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 4}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_bytes_equal_brute_force(docs, rows, empty):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                covered[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        want[doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    assert got == want and any(len(want[i]) < len((t or "").encode()) for i, t, *_ in rows)
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_deep_shallow_order():
    rng = random.Random(1)
    for _ in range(300):
        strings = [b"q" * rng.choice((0, 38, 40, 45)) + bytes(rng.choice(b"ab\0") for _ in range(rng.randint(0, 50)))
                   for _ in range(rng.randint(1, 12))]
        order, shared = repeated_bytes.deep_shallow_sort(strings, 100)
        ordered = [strings[k] for k in order]
        assert sorted(order) == list(range(len(strings)))
        assert [repeated_bytes.common_prefix(a, b) for a, b in zip(ordered, ordered[1:])] == shared[1:].tolist()


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, rows, empty):
    prints = {i: brute_simhash(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("largest_bucket", [1, 32])
def test_links_reach_all_close_fingerprints(spark, largest_bucket):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**63, 2**63 - 1, 40)
    flips = np.array([1 << int(b) for b in rng.integers(0, 63, 400)])
    values = np.unique(np.concatenate([base, *[base[rng.integers(0, 40, 100)] ^ flips[k:k + 100] ^ flips[-100 - k:][:100]
                                               for k in (0, 100)]]))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    parent = {int(v): int(v) for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in simhash.links(prints, largest_bucket).collect():
        assert (a ^ b).bit_count() <= 4   # through a middle value in crowded buckets
        parent[root(a)] = root(b)
    close = [(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1:] if (int(a) ^ int(b)).bit_count() <= 2]
    assert close and all(root(a) == root(b) for a, b in close)


def test_repeated_sentences_go(docs, rows, empty):
    got = {r.doc_id: r for r in sentence_spans.remove_repeated_sentences(docs).collect()}
    assert len(got) == len(rows)
    assert got[3].text == rows[3][1] and got[30].text == ""
    assert PASSAGE.strip() in got[32].text and "committee" not in got[33].text and got[34].text == ""
    assert got[7].n_removed == 0
    assert sentence_spans.remove_repeated_sentences(empty).count() == 0


def test_passages_inside_long_sentences_go(spark):
    rng = random.Random(5)
    words = lambda n: sentence(rng, n)[:-2]
    passage = words(80)
    texts = [(1, f"{words(21)} {passage} {words(30)}"), (2, f"{words(34)} {passage} {words(9)}")]
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_sentences(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1] == texts[0][1]
    assert len(got[2].split()) < 34 + 9 + 30


def test_repeated_short_lines_go(spark):
    menu = "".join(f"Item {k}.\n" for k in range(40))
    docs = spark.createDataFrame([(1, menu), (2, menu), (3, "One. Two. Three."), (4, "One. Two. Three.")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in sentence_spans.remove_repeated_sentences(docs).collect()}
    assert got == {1: menu, 2: "", 3: "One. Two. Three.", 4: "One. Two. Three."}


def test_personal_data():
    weights, rng, hits, wrong, missed = personal_data.span_weights(), random.Random(99), 0, 0, 0
    for _ in range(500):
        text, labels = personal_data._invented_line(rng)
        found = set(personal_data.best_spans(text, weights))
        hits, wrong, missed = hits + len(found & labels), wrong + len(found - labels), missed + len(labels - found)
    assert hits / (hits + wrong) > 0.95 and hits / (hits + missed) > 0.95
    text = "call +1 (578) 555-6437 4918187128635271 or a.b@mail.example.com, 10.0.0.256 1.2.3.4"
    base, spans = personal_data.find_spans(text, weights)
    named = lambda found: [(personal_data.KINDS[k], text[a:b]) for a, k, b in found]
    assert named(base) == [("email", "a.b@mail.example.com"), ("ip", "1.2.3.4")]
    assert ("phone", "+1 (578) 555-6437") in named(spans) and ("card", "4918187128635271") in named(spans)
    assert personal_data.pattern_spans("9" * 50_000 + "@" * 50_000) == []


def test_redaction_keeps_rows_and_columns(docs, empty):
    redacted = personal_data.redact(docs)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()
    assert personal_data.personal_data_spans(empty).count() == 0


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "too short"), (4, PASSAGE.replace("bridge", "boat"))],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in contamination.benchmark_matches(docs, items).collect()}
    assert found == {(32, 1, 0), (33, 1, 0), (32, 4, 1), (33, 4, 1)}
    assert contamination.benchmark_matches(empty, items).count() == 0
    assert contamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_quality(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    junk = spark.createDataFrame([(90, "#$% &&& ||| *** " * 60, "en", None, ""), (91, "SALE!! NOW!! " * 60, "xx", None, "")], DOCS)
    keep = {r.doc_id: r.keep for r in quality.judge_quality(docs.union(junk), labels).collect()}
    assert not keep[90] and not keep[91] and keep[34] and keep[35]
    assert all(keep[i] for i in range(20))
    assert all(r.keep for r in quality.judge_quality(docs, labels.limit(0)).collect())
    assert quality.judge_quality(empty, labels).count() == 0
    kept = quality.keep_likely_text(docs.union(junk), labels)
    assert kept.columns == docs.columns and kept.count() == sum(keep.values())


def test_quality_of_languages_without_trusted_text(spark):
    rng = random.Random(6)
    other = str.maketrans("aeioubcdlmnrst", "yw\u00fc\u00f6\u00e4kgvzhpfqj")
    texts = [(i, "".join(sentence(rng, 9) for _ in range(8)), "en") for i in range(60)]
    texts += [(100 + i, text.translate(other), "de") for i, text, _ in texts]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    assert all(r.keep for r in quality.judge_quality(docs, labels).collect())


def test_language_model(spark, docs, empty):
    model = quality.train(docs.where("doc_id < 20")).cache()
    table = model.toPandas()
    scores = quality.Scores(table["key"].to_numpy(np.int64), table["value"].to_numpy(np.float32))
    for context in (b"    ", b"e. t", b"zzzz", b"\xffzz ", b"aaa "):
        following = np.array([quality.grams(context + bytes([byte]))[-1] for byte in range(256)])
        assert np.exp(-scores.surprise(following)).sum() == pytest.approx(1, abs=1e-4)
    whole, parts = ({(r.id, r.text_hash): r.surprise for r in quality.surprises(docs, model, entries).collect()}
                    for entries in (1 << 22, len(table) // 3))
    assert whole == pytest.approx(parts, rel=1e-4) and len(whole) == docs.count()
    assert quality.train(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/x y", "short"), (2, None, None), (3, "u", "<p>" + "é" * 900), (4, "u", "<p>" + "é" * 900),
             (5, "u\r\nWARC-Type: fake", "WARC/1.1\r\n\r\n" * 200)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(frame, str(tmp_path)).collect()}
    data = {i: (h or "").encode() for i, _, h in pages}
    want = {i: (len(b), hashlib.sha1(b).hexdigest(), "revisit" if i == 3 else "response", 4 if i == 3 else None)
            for i, b in data.items()}
    assert got == want


def test_url_verdicts(spark):
    pages = [(1, "http://WWW.Example.com/en/1", None), (2, "https://a.example.com/en/", ""), (3, "x://b.net/es/?q", None),
             (4, None, None), (5, "no scheme", None), (6, "http://c.org", None), (7, "http://b.net/", None), (8, "http://d.com?x=/", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(list(urls.RULES), "rule_host string, rule_path string, action string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame, rules).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert got[3] == ("b.net", "/es/", "net/es/", "block")
    assert got[4] == got[5] == ("", "", None, "allow") and got[6] == ("c.org", "", None, "allow")
    assert got[8][:3] == ("d.com", "", None)


def test_reputation_is_carried_to_the_end(spark):
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("c", "d"), ("d", "a")]
    got = {r.host: (r.trust, r.distrust) for r in urls.propagate(
        spark.createDataFrame(links, "host string, to string"),
        spark.createDataFrame([("a", 1.0, 0.0), ("d", 0.0, 0.5)], "host string, trust double, distrust double")).collect()}
    moves = np.zeros((4, 4))
    for a, b in links:
        moves["abcd".index(b), "abcd".index(a)] = 1
    for kind, (matrix, seed) in enumerate([(moves, [1, 0, 0, 0]), (moves.T, [0, 0, 0, 0.5])]):
        want = np.linalg.solve(np.eye(4) - urls.DAMPING * matrix / matrix.sum(0), seed)
        assert [got[host][kind] for host in "abcd"] == pytest.approx(want, abs=1e-4)


def test_mixture(docs, rows, empty):
    plan = mixing.repetition_plan(docs)
    sizes = defaultdict(int)
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    targets = {r.source: r for r in plan.collect()}
    assert {s: r.source_size for s, r in targets.items()} == dict(sizes)
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    taken = {r.source: r.words for r in mixing.mix_documents(docs).groupBy("source").agg(
        F.sum(mixing.size_in_words()).alias("words")).collect()}
    assert all(abs(taken[s] - r.target) < 0.2 * r.source_size for s, r in targets.items())
    assert mixing.mix_documents(empty).count() == 0


def test_sketches(docs, rows, empty):
    got = {r.doc_id: r for r in sketches.edited_text_likeness(docs).collect()}
    for place, (doc_id, text, *_) in enumerate(rows):
        text, other = text or "", rows[place - 1][1] or ""
        cut = len(text) // 3
        edited = text[:len(text) - cut] + other[:cut]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text) and 0 <= got[doc_id].near_edited <= 1
    assert got[3].fingerprint == got[30].fingerprint
    assert sketches.edited_text_likeness(empty).count() == 0


def test_sketches_of_short_texts(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 30).split() for _ in range(200)]
    pairs = spark.createDataFrame([(" ".join(t), " ".join(t[:22] + t[:8])) for t in texts], "a string, b string")
    found = [r[0] for r in pairs.select(sketches.likeness(sketches.sketch(F.col("a")), sketches.sketch(F.col("b")))).collect()]
    assert sum(value == 0 for value in found) <= 2   # 18 of 34 runs of words are shared
