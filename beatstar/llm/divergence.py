"""How word use differs between the sources of a language.

Terms are runs of letters (ASCII letters in lower case, and everything beyond ASCII).  Each
language keeps the terms of at least ``least_docs`` documents, and every source gives each of
them a smoothed share of its text in billionths.  ``between_sources`` compares two sources over
all terms; ``typical_terms`` lists what a source uses more than its language does.

The typical terms are found without looking at shares first.  A term that occurs more often in
the source, less often in the language and comes earlier in the alphabet than another always
ranks before it.  Each partition therefore keeps only terms that fewer than ``most`` others
beat in all three (a skyband); the skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatstar.session import materialize, new_work_dir

SMOOTHING = 5
UNIT = 1_000_000_000
SLICE = 1 << 20
HELD_TERMS = 300_000
CELLS = 2_000_000
BLOCK = 256

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded length."""
    text = text.translate(LETTERS)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def count_terms(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it.

    The empty term stands for the source itself, so that sources without terms have a row
    too; its ``docs`` are all of the source's documents.  Nulls read as empty text.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def partial(counts: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, held_by) in counts.items():
            terms = list(held_by)
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array([c[t] for t in terms], pa.int64()) for c in (n, held_by))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                n, held_by = counts.setdefault((lang, source), (Counter(), Counter()))
                size -= len(held_by)
                found = {b""}
                for words in _words(text.as_py()):
                    n.update(words)
                    found.update(words)
                held_by.update(found)
                size += len(held_by)
                if size > HELD_TERMS:
                    yield from partial(counts)
                    counts, size = {}, 0
        yield from partial(counts)

    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]
    counted = docs.select(text[0].alias("lang"), text[1].alias("source"), text[2].cast("binary").alias("text")).mapInArrow(run, "lang string, source string, term binary, n long, docs long")
    return counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


@dataclass
class Language:
    """The sources of a language, the occurrences of kept terms in each, and the number of kept terms."""

    sources: pa.Array
    totals: np.ndarray
    total: int
    terms: int

    def shares(self, n: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
        """Smoothed shares in billionths, rounded down, plus one."""
        if n.max(initial=0) > 9 * UNIT:
            n = n.astype(object)  # beyond 64 bits when multiplied
        return (1 + UNIT * (n + SMOOTHING) // (totals + SMOOTHING * self.terms)).astype(np.int64)


@dataclass
class Vocabulary:
    """``terms`` has a row for each language and kept term: ``lang``, ``term``, its occurrences
    ``n`` there, and ``sources`` with their ``counts``.

    ``languages`` is held by every task.  It has one entry for each source of a language, of
    which the comparison of sources returns the square.
    """

    terms: DataFrame
    languages: dict[str, Language]


def learn_vocabulary(docs: DataFrame, least_docs: int = 30, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> Vocabulary:
    """Count all terms and keep those of at least ``least_docs`` documents of a language."""
    spark = docs.sparkSession
    counts = materialize(count_terms(docs, lang_col, source_col, text_col), new_work_dir(spark, "term-counts"))
    of_term = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by"))
    kept = of_term.where(F.col("docs") >= least_docs).select("lang", "term", "n", F.col("by.source").alias("sources"), F.col("by.n").alias("counts"))
    kept = materialize(kept, new_work_dir(spark, "kept-terms"))

    totals = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("by")).groupBy("lang", F.col("by.sources").alias("source")).agg(F.sum("by.counts").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").toPandas()
    terms = {r.lang: r.terms for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    languages = {}
    for lang, rows in groups.groupby("lang"):
        sums = rows["total"].fillna(0).to_numpy(np.int64)
        languages[lang] = Language(pa.array(rows["source"], pa.string()), sums, int(sums.sum()), terms.get(lang, 0))
    return Vocabulary(kept, languages)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        yield lang, batch.filter(pc.equal(batch.column("lang"), lang))


def _entries(rows: pa.RecordBatch, sources: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, source and count of every entry."""
    lengths = pc.list_value_length(rows.column("sources")).to_numpy()
    places = pc.index_in(rows.column("sources").flatten(), value_set=sources).to_numpy()
    return np.repeat(np.arange(len(rows)), lengths), places, rows.column("counts").flatten().to_numpy()


def _ranked(values: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order))


def between_sources(vocabulary: Vocabulary) -> DataFrame:
    """How far every two sources of a language are apart: ``lang``, ``source``, the other one as
    ``item``, ``value`` (differences of shares summed over all kept terms) and ``rank``."""
    languages = vocabulary.languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {lang: np.zeros((len(x.sources),) * 2, np.int64) for lang, x in languages.items()}
        for batch in batches:
            for lang, rows in _by_language(batch):
                x = languages[lang]
                step = max(1, CELLS // len(x.sources))
                absent = x.shares(np.zeros(len(x.sources), np.int64), x.totals)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    row, place, n = _entries(part, x.sources)
                    shares = np.tile(absent, (len(part), 1))
                    shares[row, place] = x.shares(n, x.totals[place])
                    for i in range(len(x.sources) - 1):
                        apart[lang][i, i + 1 :] += np.abs(shares[:, i + 1 :] - shares[:, i : i + 1]).sum(axis=0)
        for lang, sums in apart.items():
            left, right = np.triu_indices(len(sums), 1)
            sources = languages[lang].sources
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(left), pa.string()), sources.take(pa.array(left)), sources.take(pa.array(right)), pa.array(sums[left, right])], names=["lang", "source", "item", "value"])

    sums = vocabulary.terms.select("lang", "sources", "counts").mapInArrow(run, "lang string, source string, item string, value long")
    # Without any kept term all sources are alike.
    named = vocabulary.terms.sparkSession.createDataFrame([(lang, x.sources.to_pylist()) for lang, x in languages.items()], "lang string, sources array<string>")
    alike = named.select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value"))
    sums = sums.union(alike).groupBy(F.col("lang"), F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value")).where("source <> item")
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")
    return _ranked(sums.select("lang", both, "value").select("lang", "pair.*", "value"))


def skyband(held: tuple[np.ndarray, ...], new: tuple[np.ndarray, ...], most: int) -> tuple[np.ndarray, ...]:
    """``held`` and those of ``new`` that fewer than ``most`` others beat.

    Both are (count in the source, count in the language, term), and all of ``new`` come later
    in the alphabet.  An entry beats a later one if its first number isn't smaller and its
    second isn't larger.  What entries left out would beat, ``most`` kept ones beat as well.
    """
    for start in range(0, len(new[0]), BLOCK):
        block = tuple(x[start : start + BLOCK] for x in new)
        beaten = _beats(held, block).sum(axis=0)
        block = tuple(x[beaten < most] for x in block)
        beaten = beaten[beaten < most] + np.triu(_beats(block, block), 1).sum(axis=0)
        held = tuple(np.concatenate([x, y[beaten < most]]) for x, y in zip(held, block, strict=True))
    return held


def _beats(one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]) -> np.ndarray:
    return (one[0][:, None] >= other[0]) & (one[1][:, None] <= other[1])


NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object))


def typical_terms(vocabulary: Vocabulary, most: int = 50) -> DataFrame:
    """The ``most`` terms that each source uses more than its language: ``lang``, ``source``, the
    term as ``item``, ``value`` (by how much its share is larger) and ``rank``."""
    languages = vocabulary.languages

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for lang, rows in _by_language(batch):
                row, place, n = _entries(rows, languages[lang].sources)
                overall, terms = rows.column("n").to_numpy()[row], np.array(rows.column("term").to_pylist(), object)[row]
                for i in np.unique(place).tolist():
                    own = place == i
                    held[lang, i] = skyband(held.get((lang, i), NOTHING), (n[own], overall[own], terms[own]), most)
        for (lang, i), (n, overall, terms) in held.items():
            yield _batch([lang] * len(n), [languages[lang].sources[i].as_py()] * len(n), terms, n, overall)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, source), entries in _groups(batches):
            held = NOTHING
            for new in entries:
                held = skyband(held, new, most)
            x = languages[lang]
            total = x.totals[pc.index(x.sources, source).as_py()]
            value = x.shares(held[0], total) - x.shares(held[1], x.total)
            yield _batch([lang] * len(value), [source] * len(value), held[2], value, held[1])

    schema = "lang string, source string, item string, value long, overall long"
    found = vocabulary.terms.select("lang", "term", "n", "sources", "counts").sortWithinPartitions("term").mapInArrow(candidates, schema)
    found = found.repartition("lang", "source").sortWithinPartitions("lang", "source", "item").mapInArrow(merged, schema)
    return _ranked(found.where("value > 0").drop("overall")).where(F.col("rank") <= most)


def _batch(langs: list[str], sources: list[str], terms: Iterable[str], values: np.ndarray, overall: np.ndarray) -> pa.RecordBatch:
    texts = [pa.array(x, pa.string()) for x in (langs, sources, terms)]
    return pa.RecordBatch.from_arrays([*texts, pa.array(values, pa.int64()), pa.array(overall, pa.int64())], names=["lang", "source", "item", "value", "overall"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], Iterator[tuple[np.ndarray, ...]]]]:
    """Rows sorted by language and source, as one iterator of column slices for each source."""
    def slices() -> Iterator[tuple[tuple[str, str], tuple[np.ndarray, ...]]]:
        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            columns = batch.column(3).to_numpy(), batch.column(4).to_numpy(), np.array(batch.column(2).to_pylist(), object)
            start = 0
            for key, same in groupby(keys):
                end = start + len(list(same))
                yield key, tuple(x[start:end] for x in columns)
                start = end

    for key, parts in groupby(slices(), key=lambda x: x[0]):
        yield key, (columns for _, columns in parts)


def audit(docs: DataFrame, least_docs: int = 30, most: int = 50, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Both reports in one table, told apart by ``part``: "pair" and "term"."""
    vocabulary = learn_vocabulary(docs, least_docs, lang_col, source_col, text_col)
    part = lambda name: F.lit(name).alias("part")
    columns: list[str | Column] = ["item", "value", "rank"]
    return between_sources(vocabulary).select("lang", "source", part("pair"), *columns).union(typical_terms(vocabulary, most).select("lang", "source", part("term"), *columns))
