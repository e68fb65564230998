"""Join of documents that share most of their five-word shingles (Jaccard similarity).

Documents with the same words are one text.  Texts are shuffled on the hashes of MinHash
bands to find groups of candidates; inside a group every pair is verified on its full
shingle sets.  Pairs are counted where they are verified and never become rows, so a large
group of near copies costs comparisons but no output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from beatstar.llm.arrow import mostly_among, text_chunks, word_hashes
from beatstar.operators.components import connected_components
from beatstar.session import materialize, new_work_dir

SHINGLE = 5
CELL_SHINGLES = 1 << 20
CELL_TEXTS = 1 << 12
_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(threshold: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """(bands, rows) with the most rows per band, hence the fewest false candidates, that
    find a pair at ``threshold`` with probability ``recall`` within ``hashes`` hashes."""
    best = None
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))) if threshold < 1 else 1
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"recall {recall} at {threshold} needs more than {hashes} hashes")
    return best


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and the number in each text.

    Words are in lower case, separated by ASCII white space.  A text of fewer than five
    words has one shingle, the whole text; one without words has none.
    """
    words = [text.lower().encode("utf-8", "replace").split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    padded = np.maximum(sizes, np.where(sizes > 0, SHINGLE, 0))
    if padded.any():
        filler = [b""] * SHINGLE
        words = [w + filler[len(w) :] if 0 < len(w) < SHINGLE else w for w in words]
    one = np.fromiter(map(word_hashes().__getitem__, chain.from_iterable(words)), np.uint64, padded.sum())
    if not len(one):
        return one, padded
    runs = one[: len(one) - SHINGLE + 1].copy()
    for i in range(1, SHINGLE):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + one[i : len(one) - SHINGLE + 1 + i]
    runs = (runs ^ (runs >> np.uint64(32))) * _MIX
    ends = np.repeat(np.cumsum(padded), padded)[: len(runs)]
    inside = np.arange(len(runs)) + SHINGLE <= ends
    return runs[inside], np.where(padded > 0, padded - SHINGLE + 1, 0)


def band_hashes(hashes: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band for every text that has shingles."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    seeds = np.random.default_rng(5).integers(1 << 32, size=(2, bands * rows), dtype=np.uint32)
    out = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            lowest = np.minimum.reduceat((short ^ seeds[0, k]) * (seeds[1, k] | np.uint32(1)), starts)
            key = (key ^ (key >> np.uint64(31)) ^ lowest) * _MIX
        out[:, band] = key
    return out


def signatures(docs: DataFrame, bands: int, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc``, ``words`` (128-bit hash of the words), ``shingles`` and ``bands``; the
    hashes are null for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            hashes, counts = shingle_hashes(texts)
            found = iter(band_hashes(hashes, counts, bands, rows).view(np.int64).tolist() if len(hashes) else [])
            words = [xxhash.xxh3_128_digest(b" ".join(t.lower().encode("utf-8", "replace").split())) if n else None for t, n in zip(texts, counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words, pa.binary()), pa.array(counts), pa.array([next(found) if n else None for n in counts], pa.list_(pa.int64()))],
                names=["doc", "words", "shingles", "bands"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc {id_type}, words binary, shingles long, bands array<long>")


def _links(sets: list[np.ndarray], threshold: float, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which texts of ``left`` and ``right`` are linked: intersections are counted as a
    product of text-by-shingle matrices, over the shingles that occur more than once."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingle, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(n > 1) - 1
    shared = (n > 1)[column]
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[owner[a:b], column[a:b] - start] = 1
        common += matrix[left] @ matrix[right].T
    union = sizes[left][:, None] + sizes[right][None, :] - common
    return common >= threshold * union - 1e-6


def _groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """A number for each of ``n`` texts, equal for those that links connect."""
    group = np.full(n, -1)
    place = np.full((2, n), -1)
    place[0, left], place[1, right] = np.arange(len(left)), np.arange(len(right))
    for start in range(n):
        if group[start] < 0:
            group[start], open_ = start, [start]
            while open_:
                i = open_.pop()
                found = [right[linked[place[0, i]]]] if place[0, i] >= 0 else []
                if place[1, i] >= 0:
                    found.append(left[linked[:, place[1, i]]])
                new = np.concatenate(found)
                new = np.unique(new[group[new] < 0])
                group[new] = start
                open_.extend(new.tolist())
    return group


def verify(candidates: DataFrame, threshold: float) -> DataFrame:
    """Verify all pairs of each cell; per text ``doc``, ``links`` (documents, copies
    counted) and ``linked`` (one text of the cell, the same for all that links connect).

    ``candidates`` has ``doc``, ``text``, ``copies``, ``cell``, ``side`` (0: compare with
    everything in the cell, 1 and 2: compare across the sides only).
    """
    id_type = candidates.schema["doc"].dataType.simpleString()

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        hashes, counts = shingle_hashes([r[1] for r in rows])
        sets = [np.unique(s) for s in np.split(hashes, np.cumsum(counts)[:-1])]
        side = np.array([r[4] for r in rows])
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        linked = _links(sets, threshold, left, right)
        linked &= left[:, None] != right[None, :]
        copies, total = np.array([r[2] for r in rows]), np.zeros(len(rows), np.int64)
        total[left] = linked @ copies[right]
        total[right] = copies[left] @ linked
        group = _groups(linked, left, right, len(rows))
        for i in np.flatnonzero(total):
            yield rows[i][0], int(total[i]), rows[group[i]][0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells() -> Iterator[tuple]:
            held: list[tuple] = []
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if held and held[-1][3] != row[3]:
                        yield from compare(held)
                        held = []
                    if not held or held[-1][0] != row[0]:  # equal rows are one text
                        held.append(row)
            if held:
                yield from compare(held)

        found = list(cells())
        columns = list(zip(*found, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc", "links", "linked"])

    doc_type = to_arrow_type(candidates.schema["doc"].dataType)
    types = [doc_type, pa.int64(), doc_type]
    placed = candidates.select("doc", "text", "copies", "cell", "side").repartition("cell").sortWithinPartitions("cell", "doc")
    return placed.mapInArrow(run, f"doc {id_type}, links long, linked {id_type}")


def _node(id_col: str, text_col: str) -> Column:
    """What a row is compared as.  It is never null, and rows without an id come last."""
    return F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _classes(docs: DataFrame, threshold: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``class``, ``text`` (nodes) and ``n_links`` of every row."""
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)
    docs = docs.select(_node(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    signed = materialize(signatures(docs, bands, rows, "doc"), new_work_dir(spark, "signatures"))
    # Copies collapse into their first document before anything is compared.
    texts = signed.where("words is not null").groupBy("words").agg(F.min(F.struct("doc", "shingles", "bands")).alias("first"), F.count("*").alias("copies"))
    texts = materialize(texts.select("words", "copies", "first.*"), new_work_dir(spark, "texts"))

    in_band = texts.select("doc", F.explode("bands").alias("band"))
    first = in_band.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = connected_components(in_band.join(first, "band").select("doc", "first").where("doc <> first").distinct())
    members = texts.select("doc", "copies", "shingles").join(groups.withColumnRenamed("node", "doc"), "doc")
    # A group too large for one task is dealt out in blocks, and every pair of blocks is a cell.
    # Shingles fill its memory, and so do the texts: they are compared in a square matrix.
    blocks = F.greatest(F.sum("shingles") / (CELL_SHINGLES / 2), F.count("*") / (CELL_TEXTS / 2))
    size = members.groupBy("component").agg(blocks.cast("int").alias("more"))
    block = F.pmod(F.xxhash64("doc"), F.col("more") + 1).cast("int")
    members = materialize(members.join(size, "component").withColumn("block", block), new_work_dir(spark, "candidates"))
    other = F.explode(F.sequence(F.lit(0), F.col("more"))).alias("other")
    cells = members.select("doc", "copies", "component", "block", other).select(
        "doc",
        "copies",
        F.concat_ws(":", F.to_json("component"), F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    candidates = mostly_among(docs, "doc", members.select("doc")).join(cells, "doc")
    verified = materialize(verify(candidates, threshold), new_work_dir(spark, "verified"))

    classes = connected_components(verified.select("doc", "linked")).withColumnRenamed("node", "doc")
    links = verified.groupBy("doc").agg(F.sum("links").alias("links"))
    of_text = texts.select("words", "copies", "doc").join(links, "doc", "left").join(classes, "doc", "left").select(
        "words", F.col("doc").alias("text"), F.coalesce("component", "doc").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc", "words").join(of_text, "words", "left").select(
        "doc", F.coalesce("class", "doc").alias("class"), F.coalesce("text", "doc").alias("text"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def join(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``text_id`` and ``n_links``.

    ``n_links`` is the number of other documents at ``threshold`` or more, ``class_id`` the
    smallest id of the documents connected by such links, ``text_id`` the smallest id with
    the same words.  A document without words (null, empty, blank) is linked to nothing.
    Rows without an id are compared like all others; ``class_id`` and ``text_id`` are null
    only where no document of the class, or with the same words, has an id.
    """
    found = _classes(docs, threshold, recall, id_col, text_col)
    return found.select(F.col("doc.id").alias(id_col), F.col("class.id").alias("class_id"), F.col("text.id").alias("text_id"), "n_links")


def first_of_each(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with all their columns, one of each class: the one with the smallest id,
    or any one if none has an id.  Rows equal in id and text are one document."""
    firsts = _classes(docs, threshold, recall, id_col, text_col).where("doc = class").select(F.col("doc").alias("_doc")).distinct()
    return docs.withColumn("_doc", _node(id_col, text_col)).join(firsts, "_doc", "left_semi").dropDuplicates(["_doc"]).select(docs.columns)
