"""Show how a corpus source differs from its language and from the language's other sources.

Every text is counted as terms. A group (one language of one source) diverges from another
by ``f = (p - q)^2 / (p + q)``, summed over the language's frequent terms; the terms that a
group overuses most explain why. To rank those, partitions keep only a skyband: terms that
fewer than k others beat in all of higher count in the group, lower count in the language
and earlier spelling. A term beaten k times can't be among the k highest values, so the
skybands of all partitions hold every term that matters and are small enough to rank exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacekeeper.llm.common import broadcast_if_small, checkpointed, read_text_table, text_or_empty

SCALE = 1_000_000_000      # shares are whole parts of this
SMOOTHING = 2
HELD_TERMS = 200_000       # distinct terms that a task counts before it passes them on
BLOCK_TERMS = 4096         # terms that one task compares between all sources at once

# Keeps ASCII letters, lower-cased, and every byte of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else ord(" ") for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = [None, *found]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()),
                "n": pa.array([0, *found.values()], pa.int64()),
                "docs": pa.array([0, *(documents[lang, source][t] for t in found)], pa.int64())})

    distinct = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            found = Counter(text.as_py().translate(TERM_BYTES).split(b" "))
            del found[b""]
            group = counts[lang, source]
            distinct -= len(group)
            group.update(found)
            distinct += len(group)
            documents[lang, source].update(found.keys())
        if distinct > HELD_TERMS:
            yield from held()
            counts.clear()
            documents.clear()
            distinct = 0
    yield from held()


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` uses of each ``term`` in ``docs`` documents, by ``lang`` and ``source``.

    Each group also has a row with a null term, so that groups without terms are known.
    Tasks count before the shuffle. Rows of one term of a language land together.
    """
    texts = docs.select(*[text_or_empty(c).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, docs long")
    return (counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count in ``SCALE`` parts, in whole numbers throughout."""
    part = (count.cast("decimal(19,0)") + SMOOTHING) * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + SMOOTHING * terms, F.lit(1))     # 0 where a language keeps no term
    return 1 + F.call_function("div", part, whole.cast("decimal(19,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def frequent_terms(docs: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Terms in at least ``least_docs`` documents of their language, and all groups.

    The terms have their count ``n`` in each source that uses them and ``lang_n`` in the
    whole language; the groups have the sums of both (``total``, ``lang_total``) and the
    number of terms that their language keeps.
    """
    term = Window.partitionBy("lang", "term")
    known = checkpointed(
        term_counts(docs).select(
            "*", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"),
            (F.min("source").over(term) == F.col("source")).alias("leads"))
        .where((F.col("lang_docs") >= least_docs) | F.col("term").isNull()))
    lang = Window.partitionBy("lang")
    groups = known.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if(F.col("leads") & F.col("term").isNotNull()).alias("led"))
    groups = groups.select("lang", "source", "total", F.sum("total").over(lang).alias("lang_total"),
                           F.sum("led").over(lang).alias("terms"))
    return known.where("term IS NOT NULL").select("lang", "source", "term", "n", "lang_n"), groups


def skyband(counts: np.ndarray, lang_counts: np.ndarray, terms: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms that fewer than ``k`` others beat.

    A term beats another with a count at least as high, a language count at most as high and
    an earlier spelling. In order of count, then language count, then spelling, only earlier
    terms can do so, and it is enough to compare with those kept.
    """
    order = np.argsort(terms, kind="stable")
    place = np.empty(len(terms), np.int64)
    place[order] = np.arange(len(terms))
    order = np.lexsort((place, lang_counts, -counts))
    n, l = counts[order], lang_counts[order]
    starts = np.flatnonzero(np.r_[True, (n[1:] != n[:-1]) | (l[1:] != l[:-1])])
    run = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    order = order[run < k]                      # of equal counts, the first k spellings beat the rest
    kept = np.empty((2, len(order)), np.int64)
    chosen = []
    for i in order:
        size = len(chosen)
        if np.count_nonzero((kept[0, :size] <= lang_counts[i]) & (kept[1, :size] < place[i])) < k:
            kept[:, size] = lang_counts[i], place[i]
            chosen.append(i)
    return np.array(chosen, np.int64)


def keep_skybands(candidates: DataFrame, k: int) -> DataFrame:
    """Of each group's rows in a partition, those in its skyband; held one batch at a time."""
    schema = candidates.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, pa.Table] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            groups = defaultdict(list)
            for i, group in enumerate(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())):
                groups[group].append(i)
            for group, rows in groups.items():
                found = table.take(rows)
                if group in held:
                    found = pa.concat_tables([held[group], found])
                spelled = np.empty(len(found), object)
                spelled[:] = found.column("term").cast(pa.binary()).to_pylist()
                held[group] = found.take(skyband(found.column("n").to_numpy(), found.column("lang_n").to_numpy(),
                                                 spelled, k))
        for found in held.values():
            yield from found.combine_chunks().to_batches()

    return candidates.mapInArrow(run, schema)


def overused_terms(terms: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each group whose share exceeds the language's most."""
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    candidates = (terms.join(groups, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
                  .select("lang", "source", "term", "n", "lang_n", divergence(F.col("p"), F.col("q")).alias("value")))
    merged = keep_skybands(keep_skybands(candidates, k).repartition("lang", "source"), k)
    return ranked(merged.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
                  ).where(F.col("rank") <= k)


def _compare_sources(table: pa.Table) -> pa.Table:
    """Divergence between all sources over the terms of one block.

    Rows without a term give the share that a source has of a term it never uses.
    """
    rows = table.select(["source", "term", "p"]).to_pandas()
    unused = rows[rows["term"].isna()].drop_duplicates("source").set_index("source")["p"].sort_index()
    used = rows[rows["term"].notna()]
    term, spelled = used["term"].factorize()
    shares = np.repeat(unused.to_numpy(np.int64)[:, None], len(spelled), axis=1)
    shares[unused.index.get_indexer(used["source"]), term] = used["p"]
    found = {"source": [], "item": [], "value": []}
    for i, source in enumerate(unused.index):
        values = ((shares - shares[i]) ** 2 // (shares + shares[i])).sum(axis=1)
        others = [j for j in range(len(unused)) if j != i]
        found["source"] += [source] * len(others)
        found["item"] += list(unused.index[others])
        found["value"] += values[others].tolist()
    lang = pa.array([table.column("lang")[0].as_py()] * len(found["item"]), pa.string())
    return pa.table({"lang": lang, "source": pa.array(found["source"], pa.string()),
                     "item": pa.array(found["item"], pa.string()), "value": pa.array(found["value"], pa.int64())})


def source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Divergence of each group from every other source of its language.

    Terms are dealt into blocks; a block gives one sum for each pair of sources.
    """
    blocks = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1))
    used = terms.join(groups, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "source", "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    unused = groups.select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    compared = used.unionByName(unused).groupBy("lang", "block").applyInArrow(
        _compare_sources, "lang string, source string, item string, value long")
    summed = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return ranked(summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Rank, for each language of each source, what sets it apart.

    Rows of part ``pair`` give its divergence from every other source of the language, those
    of part ``term`` the ``top`` terms that it uses more than the language does. Terms are
    runs of letters and of any characters beyond ASCII; only A-Z are lower-cased. Terms in
    fewer than ``least_docs`` documents of a language are left out of its sums. Shares are
    smoothed and everything is computed in whole numbers, so reruns agree. Null texts,
    languages and sources count as empty; a group without terms still has its pairs, with
    value 0 where the language keeps no term. Repeated rows count each time.
    """
    terms, groups = frequent_terms(docs, least_docs)
    groups = broadcast_if_small(groups)
    return source_pairs(terms, groups).unionByName(overused_terms(terms, groups, top))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets every source of the documents apart, language by language."""
    return audit_sources(read_text_table(spark, tables_dir, "documents"))
