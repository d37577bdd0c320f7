"""Rearrange documents for fill-in-the-middle training, and put them back together.

A document is kept as a piece table: a list of pieces, each naming a stretch of an immutable
buffer. Buffers are the UTF-8 text and the sentinels. Cutting a document splits a piece,
an arrangement lists pieces in another order, and the inverse order restores the text. Texts
are copied once, when the arranged document is written; hashes read the pieces in place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekeeper.llm.common import in_slices, read_text_table

PLAIN = "plain"
SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
PARTS = ("prefix", "middle", "suffix")          # as they stand in the text
ARRANGEMENTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
ADDED = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long",
         "output_sha256": "string", "restored_sha256": "string"}


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of ``buffer``."""
    buffer: memoryview
    start: int
    end: int

    def view(self) -> memoryview:
        return self.buffer[self.start:self.end]


@dataclass(frozen=True)
class Plan:
    """How documents are cut and arranged.

    ``seed`` and the document's id choose the cuts, whether a document is rearranged
    (``arranged_percent``) and whether its suffix comes first (``suffix_first_percent``).
    """
    seed: int = 7
    arranged_percent: int = 100
    suffix_first_percent: int = 50

    def draws(self, doc_id: object) -> list[int]:
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]


def whole(data: bytes | memoryview) -> list[Piece]:
    return [Piece(memoryview(data), 0, len(data))]


def cut(pieces: Sequence[Piece], offsets: Sequence[int]) -> list[list[Piece]]:
    """Split a document at ascending byte ``offsets``; gives one list of pieces more than offsets."""
    parts, rest = [], list(pieces)
    done = 0
    for offset in offsets:
        part, wanted = [], offset - done
        while wanted > 0:
            piece = rest.pop(0)
            taken = min(wanted, piece.end - piece.start)
            part.append(piece._replace(end=piece.start + taken))
            if taken < piece.end - piece.start:
                rest.insert(0, piece._replace(start=piece.start + taken))
            wanted -= taken
        parts.append(part)
        done = offset
    return parts + [rest]


def line_ends(data: memoryview) -> np.ndarray:
    """Byte offset after each line; the last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    return ends if not len(data) or (len(ends) and ends[-1] == len(data)) else np.append(ends, len(data))


def characters(pieces: Sequence[Piece]) -> int:
    """Code points: bytes that do not continue a character."""
    return sum(int(np.count_nonzero(np.frombuffer(p.view(), np.uint8) & 0xC0 != 0x80)) for p in pieces)


def sha256(pieces: Sequence[Piece]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def arrange(parts: dict[str, list[Piece]], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each behind its sentinel."""
    return [piece for name in ARRANGEMENTS[form] for piece in whole(SENTINELS[name]) + parts[name]]


def restore(arranged: bytes | memoryview, form: str) -> list[Piece]:
    """Pieces of the original text, found in an arranged document and its form alone.

    Texts that hold a sentinel are never arranged, so each sentinel occurs once.
    """
    document = whole(arranged)
    if form == PLAIN:
        return document
    data = bytes(arranged)
    starts = [data.index(SENTINELS[name]) for name in ARRANGEMENTS[form]]
    parts = {}
    for name, part in zip(ARRANGEMENTS[form], cut(document, starts)[1:]):
        parts[name] = cut(part, [len(SENTINELS[name])])[1]
    return [piece for name in PARTS for piece in parts[name]]


def arrange_document(doc_id: object, data: memoryview, plan: Plan) -> tuple[bytes, tuple]:
    """The arranged document and its values for the ``ADDED`` columns."""
    ends = line_ends(data)
    n, (h1, h2, h3, h4) = len(ends), plan.draws(doc_id)
    document, text = whole(data), bytes(data)
    if not text or any(s in text for s in SENTINELS.values()) or h3 % 100 >= plan.arranged_percent:
        form, pieces, sizes = PLAIN, document, (None, None)
    else:
        first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
        offsets = [int(ends[k - 1]) if k else 0 for k in (first, last)]
        parts = dict(zip(PARTS, cut(document, offsets)))
        form = "spm" if h4 % 100 < plan.suffix_first_percent else "psm"
        pieces, sizes = arrange(parts, form), (characters(parts["prefix"]), characters(parts["middle"]))
    output = b"".join(p.view() for p in pieces)
    return output, (n, form, *sizes, sha256(pieces), sha256(restore(output, form)))


def _binary(column: pa.Array) -> pa.Array:
    return pc.fill_null(column.cast(pa.string()).cast(pa.binary()), b"")


def fill_in_middle(docs: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """``docs`` with each text cut at two line ends and its parts put in another order.

    ``text`` becomes ``<P>prefix<S>suffix<M>middle`` (form ``psm``),
    ``<S>suffix<P>prefix<M>middle`` (``spm``) or stays as it is (``plain``). Added are the
    number of lines ``n``, the ``form``, the code points of prefix and middle (null if plain),
    and the SHA-256 of the arranged text and of the text restored from it. Any part may be
    empty. A null text counts as empty; empty texts and those that hold a sentinel stay
    plain. Documents with equal ids are cut by the same draws, a null id counts as one
    id. Other columns stay, but one named like an added column gives way to it.
    """
    kept = docs.drop(*ADDED)
    schema = kept.withColumn("text", F.col("text").cast("string")).schema
    for name, kind in ADDED.items():
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            texts = _binary(batch.column("text"))
            done = [arrange_document(i, memoryview(t.as_buffer() or b""), plan) for i, t in zip(ids, texts)]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns["text"] = pa.array([output for output, _ in done], pa.binary()).view(pa.string())
            for k, (name, kind) in enumerate(ADDED.items()):
                columns[name] = pa.array([values[k] for _, values in done],
                                         pa.int64() if kind == "long" else pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(in_slices(run), schema)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Undo ``fill_in_middle``: each ``text`` as it was, found from ``text`` and ``form``.

    The added columns go. A null text came from none and stays null.
    """
    kept = arranged.drop(*[c for c in ADDED if c != "form"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names if name != "form"}
            texts = [None if t is None else b"".join(p.view() for p in restore(t, form)) for t, form in zip(
                batch.column("text").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist())]
            columns["text"] = pa.array(texts, pa.binary()).view(pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(in_slices(run), kept.drop("form").schema)


def arranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is arranged, with hashes of the arranged and the restored text."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle(docs).select("doc_id", *ADDED)
