"""Find personal data by patterns and by a semi-Markov conditional random field.

Patterns find mail addresses, IP addresses, card and phone numbers that stand alone. Where
numbers stand next to each other, a greedy pattern runs over the border and fails. The
random field scores whole candidate spans (digits, check sum, punctuation, neighbours) and
picks the best cut of the surrounding text into spans and other characters, boundaries and
types together. Spans it finds are added where no pattern has matched.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import in_slices, read_text_table, text_or_empty

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9][0-9.]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

MAX_PIECES = 16          # of one span
TRAINING_LINES = 300
TRAINING_STEPS = 60
MARKED = re.compile(r"[0-9@]")
PIECE = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each pattern match, leftmost and non-overlapping by kind.

    A match that fails its check (octets, digits, check sum) is dropped, not shortened.
    """
    found, last = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < m.start():
                found.append((start, 0, m.end()))
                last = m.end()
    for run in DOTTED.finditer(text):
        for m in IP.finditer(text, run.start(), run.end()):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def span_features(span: str, before: str, after: str) -> list[float]:
    """What the random field sees of a whole span and the characters around it."""
    digits = NOT_DIGIT.sub("", span)
    groups = [g for g in NOT_DIGIT.split(span) if g]
    n = len(digits)
    local, at, domain = span.partition("@")
    octets = span.split(".")
    return [
        1.0,
        bool(at),
        bool(at) and bool(local) and not set(local) - LOCAL_PART and bool(DOMAIN.fullmatch(at + domain)),
        len(octets) == 4 and all(o.isdigit() and len(o) < 4 and int(o) <= 255 for o in octets),
        not at and 14 <= n <= 19,
        not at and 14 <= n <= 19 and luhn(digits),
        not at and 10 <= n <= 15,
        not at and 7 <= n < 10,
        span[0] == "+",
        span[0] in "+(" or span[0].isdigit() and len(groups[0]) == 3,
        len(groups) > 1 and 3 <= len(groups[-1]) <= 4,
        len(groups) in (1, 4, 5) and len(groups[0]) in (4, n),
        any(len(g) > 5 for g in groups),
        span.count("(") != span.count(")"),
        "  " in span or "--" in span or ".." in span,
        before.isalnum() or before in tuple("@+.-_%"),
        after[:1].isalnum() or after[:1] in tuple("@-_%"),
        after[:1] == "." and after[1:].isalnum(),
        not at and span.count(".") > 2,
    ]


N_FEATURES = len(span_features("1", "", ""))


def candidates(text: str) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Piece borders of ``text``, the spans that could be personal data (as border numbers)
    and their features. A span has up to ``MAX_PIECES`` pieces, starts and ends like an
    entity, and has either one @ or else at least seven digits and no letters."""
    borders = [m.start() for m in PIECE.finditer(text)] + [len(text)]
    pieces = [text[a:b] for a, b in zip(borders, borders[1:])]
    spans, features = [], []
    for i, first in enumerate(pieces):
        if not (first.isascii() and (first.isalnum() or first in "+(")):
            continue
        digits = ats = letters = blanks = 0
        for j in range(i, min(i + MAX_PIECES, len(pieces))):
            piece = pieces[j]
            kind = "0" <= piece[0] <= "9"
            digits += len(piece) if kind else 0
            ats += piece == "@"
            letters += piece.isalpha()
            blanks += piece.isspace()
            if ats > 1 or digits > 19 and not ats or blanks and (ats or letters) or piece == "+" and j > i:
                break
            if (kind or piece.isalpha()) and piece.isascii() and (ats or digits >= 7 and not letters):
                start, end = borders[i], borders[j + 1]
                spans.append((i, j + 1))
                features.append(span_features(text[start:end], text[start - 1:start], text[end:end + 2]))
    return borders, spans, np.array(features, float).reshape(len(features), N_FEATURES)


def _invented_line(rng: random.Random) -> tuple[str, set[tuple[int, int, int]]]:
    """A made-up line with labelled personal data and look-alikes, for training."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 9)))

    def card(valid: bool) -> str:
        stem = rng.choice("3456") + digits(rng.choice((13, 14, 14, 14)))
        number = next(stem + d for d in "0123456789" if luhn(stem + d))
        if not valid:
            number = number[:-1] + str((int(number[-1]) + rng.randint(1, 9)) % 10)
        sep = rng.choice(("", "", " ", "-"))
        return sep.join(number[i:i + 4] for i in range(0, len(number), 4))

    def phone() -> str:
        area, sep = digits(3), rng.choice(" -.")
        return rng.choice((f"+{rng.randint(1, 99)} ({area}) {digits(3)}-{digits(4)}", f"({area}) {digits(3)}-{digits(4)}",
                           f"+{rng.randint(1, 99)}{sep}{area}{sep}{digits(3)}{sep}{digits(4)}"))

    makers = (lambda: f"{word()}{rng.choice(('', '.', '_'))}{digits(rng.randint(0, 2))}@{word()}.{word()}.com",
              lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), lambda: card(True), phone)
    others = (word, word, word, lambda: digits(rng.randint(1, 9)), lambda: card(False), lambda: digits(rng.randint(20, 30)),
              lambda: f"{digits(1)}.{digits(2)}.{digits(1)}", lambda: f"20{digits(2)}-0{digits(1)}-1{digits(1)}",
              lambda: ".".join(str(rng.randint(256, 999)) for _ in range(4)), lambda: f"{word()}@{word()}")
    text, labels = "", set()
    for _ in range(rng.randint(1, 5)):
        text += " " if text else ""
        if rng.random() < 0.6:
            kind = rng.randrange(4)
            made = makers[kind]()
            labels.add((len(text), kind, len(text) + len(made)))
        else:
            made = rng.choice(others)()
        text += made
    return text + rng.choice(("", ".", ",")), labels


def _forward(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Log of the summed weight of all cuts of the first k pieces; a piece by itself weighs 1."""
    total = np.zeros(n + 1)
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(spans):
        ending.setdefault(j, []).append(k)
    for j in range(1, n + 1):
        total[j] = total[j - 1]
        for k in ending.get(j, ()):
            total[j] = np.logaddexp(total[j], total[spans[k][0]] + scores[k])
    return total


@lru_cache
def span_weights(seed: int = 1) -> np.ndarray:
    """Weights by feature and kind that maximise the likelihood of invented labelled lines."""
    rng, lines = random.Random(seed), []
    for _ in range(TRAINING_LINES):
        text, labels = _invented_line(rng)
        borders, spans, features = candidates(text)
        if spans:
            truth = np.zeros((len(spans), len(KINDS)))
            for k, (i, j) in enumerate(spans):
                for kind in range(len(KINDS)):
                    truth[k, kind] = (borders[i], kind, borders[j]) in labels
            lines.append((len(borders) - 1, spans, features, truth))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -2.0
    speed = np.full_like(weights, 1e-8)
    for _ in range(TRAINING_STEPS):
        gradient = -1e-3 * weights * len(lines)
        for n, spans, features, truth in lines:
            scores = features @ weights
            either = np.logaddexp.reduce(scores, axis=1)
            left = _forward(n, spans, either)
            right = _forward(n, [(n - j, n - i) for i, j in spans], either)
            place = np.array(spans)
            inside = left[place[:, 0]] + right[n - place[:, 1]] - left[n]
            gradient += features.T @ (truth - np.exp(scores + inside[:, None]))
        speed += gradient ** 2
        weights = weights + gradient / np.sqrt(speed)
    return weights


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the highest-scoring cut of ``text`` into spans and other pieces."""
    borders, spans, features = candidates(text)
    if not spans:
        return []
    scores = features @ weights
    kinds, tops = scores.argmax(1).tolist(), scores.max(1).tolist()
    n = len(borders) - 1
    best, back = [0.0] * (n + 1), [None] * (n + 1)
    ending: dict[int, list[int]] = {}
    for k, (_, j) in enumerate(spans):
        ending.setdefault(j, []).append(k)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for k in ending.get(j, ()):
            if best[spans[k][0]] + tops[k] > best[j]:
                best[j], back[j] = best[spans[k][0]] + tops[k], k
    found, j = [], n
    while j:
        if back[j] is None:
            j -= 1
        else:
            i = spans[back[j]][0]
            found.append((borders[i], kinds[back[j]], borders[j]))
            j = i
    return found[::-1]


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of words that hold a digit or @, with the blanks between them."""
    end = 0
    while m := MARKED.search(text, end):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        while start > end + 1 and text[start - 1] == " " and text[start - 2] in "0123456789)":
            start -= 1
        end = m.end()
        while True:
            while end < len(text) and not text[end].isspace():
                end += 1
            following = text[end:end + 3]
            if len(following) > 1 and following[0] == " " and (following[1] in "(+" or following[1].isdigit()):
                end += 1
            else:
                break
        yield start, end


def find_spans(text: str, weights: np.ndarray) -> tuple[list, list]:
    """Pattern matches, and these with the random field's spans that touch none of them."""
    base = pattern_spans(text)
    added = []
    for start, end in regions(text):
        for a, kind, b in best_spans(text[start:end], weights):
            a, b = a + start, b + start
            added.append((a, kind, b))
    if added and base:
        starts = np.array([s for s, _, _ in base])
        reach = np.maximum.accumulate([e for _, _, e in base])
        before = np.searchsorted(starts, [b for _, _, b in added])   # base spans that start before its end
        added = [x for x, k in zip(added, before.tolist()) if not k or reach[k - 1] <= x[0]]
    return base, sorted(base + added)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _finder(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                base, spans = find_spans(text.as_py(), weights)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(4)]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]],
                 *[pa.array(c, pa.string()) for c in columns[4:]]],
                ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])
    return run


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Personal data in every text, one row per row of ``docs``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the number of
    pattern matches; ``base_sha256``, a digest of their list; and ``spans``, the list of
    all spans as ``kind:start:end`` in code points, by start, then kind. Null texts count as
    empty and have no spans.
    """
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        _finder(span_weights()), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each personal span of ``text`` replaced by its kind, like ``<email>``.

    Keeps all rows and columns; a null text stays null. Overlapping spans become one mark,
    of the first.
    """
    weights = span_weights()

    def mask(text: str) -> str:
        parts, last = [], 0
        for start, kind, end in find_spans(text, weights)[1]:
            if start >= last:
                parts += [text[last:start], f"<{KINDS[kind]}>"]
            last = max(last, end)
        return "".join([*parts, text[last:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = pa.array([None if t is None else mask(t) for t in batch.column(place).to_pylist()],
                             batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays([texts if i == place else c for i, c in enumerate(batch.columns)],
                                             schema=batch.schema)

    return docs.mapInArrow(in_slices(run), docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_spans(read_text_table(spark, tables_dir, "documents"))
