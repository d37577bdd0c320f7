"""What sets sources apart, against a direct computation on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pacekeeper.llm import divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, lang string, source string, text string, term string, n long"


def directly(rows, least_docs, top):
    count, in_docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups.add((lang, source))
        count[lang, source].update(terms)
        in_docs[lang].update(set(terms))
    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in in_docs[lang].items() if n >= least_docs]
        sources = [s for one, s in groups if one == lang]
        whole = Counter()
        for s in sources:
            whole.update(count[lang, s])

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(whole)
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode(), o)
                     for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode(), t) for t in kept
                     if count[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, k) for k, (value, _, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("held, block", [(divergence.HELD_TERMS, divergence.BLOCK_TERMS), (40, 7)])
def test_audit_equals_direct_computation(spark, monkeypatch, held, block):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    rng = random.Random(8)
    words = ["".join(rng.choice("abÀß中😀Zz") for _ in range(rng.randint(1, 3))) for _ in range(90)]
    rows = [(i, rng.choice(["en", "de", None, ""]), rng.choice(["web", "books", "news", None]),
             rng.choice(" .7_")[:1].join(rng.choices(words, [1 / k for k in range(1, 91)], k=rng.randint(0, 60))), "clash", 1)
            for i in range(400)]
    rows += [(900, "en", "web", None, "clash", 1), (901, "fr", "one", "rare words", None, None),
             (902, "fr", "two", "", None, None), (903, "es", "alone", "solo", None, None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    got = [tuple(r) for r in divergence.audit_sources(docs, least_docs=6, top=10).collect()]
    assert len(got) == len(set(got)) and set(got) == directly(rows, 6, 10)
    assert ("fr", "one", "pair", "two", 0, 1) in got


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_skyband_keeps_what_fewer_than_k_others_beat():
    rng = random.Random(5)
    for k in (1, 3, 10):
        points = [(rng.randint(1, 12), rng.randint(1, 12), f"{i:03}".encode()) for i in range(150)]
        rng.shuffle(points)
        terms = np.empty(len(points), object)
        terms[:] = [p[2] for p in points]
        got = divergence.skyband(np.array([p[0] for p in points]), np.array([p[1] for p in points]), terms, k)
        want = {i for i, a in enumerate(points) if sum(
            b[0] >= a[0] and b[1] <= a[1] and b[2] < a[2] for b in points) < k}
        assert set(got.tolist()) == want


def test_shares_stay_exact_for_very_high_counts(spark):
    row = spark.range(1).selectExpr("9000000000000L AS n", "9000000000007L AS total", "5L AS terms").select(
        divergence.share(*map(divergence.F.col, ("n", "total", "terms")))).first()
    assert row[0] == 1 + 10**9 * 9000000000002 // 9000000000017
