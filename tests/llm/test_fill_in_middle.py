"""Rearranged documents against a plain rewrite of the rule, and the way back. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import Row

from pacekeeper.llm import fill_in_middle as fim

TEXTS = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc", "é中\n😀 two\r\nthree\n", "has <S> inside\nand more\n",
         "<\nS>\n<P\n>", "x" * 70_000 + "\n" + "long\n" * 50_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_rule(doc_id, text, seed=7, arranged=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= arranged:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_follow_the_rule_and_come_back(spark):
    rng = random.Random(4)
    texts = TEXTS + ["".join(rng.choice("ab \n<PSM>") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(i // 2, t, "clash", i) for i, t in enumerate(texts)]     # every id twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, row long").repartition(3)
    for plan in (fim.Plan(), fim.Plan(seed=11, arranged_percent=60, suffix_first_percent=10)):
        arranged = fim.fill_in_middle(docs, plan)
        got = {r.row: r for r in arranged.collect()}
        assert len(got) == len(rows)
        for doc_id, text, _, row in rows:
            want = plain_rule(doc_id, text, plan.seed, plan.arranged_percent, plan.suffix_first_percent)
            r = got[row]
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == want
            assert (r.output_sha256, r.restored_sha256) == (sha(want[-1]), sha(text or ""))
        assert {r.row: r.text for r in fim.restore_texts(arranged).collect()} == {r: t or "" for _, t, _, r in rows}
    assert {r.form for r in got.values()} == {"plain", "spm", "psm"}


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([Row(doc_id=None, text="a\nb\n"), Row(doc_id=None, text="a\nb\n"), Row(doc_id=1, text="")],
                                 "doc_id long, text string")
    first, second = fim.fill_in_middle(docs).where("doc_id IS NULL").collect()
    assert first == second and first.restored_sha256 == sha("a\nb\n")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_cuts_split_pieces_across_buffers():
    pieces = fim.whole(b"abc") + fim.whole(b"") + fim.whole(b"defg")
    for first in range(8):
        for last in range(first, 8):
            parts = fim.cut(pieces, [first, last])
            assert [b"".join(p.view() for p in part) for part in parts] == [
                b"abcdefg"[:first], b"abcdefg"[first:last], b"abcdefg"[last:]]
