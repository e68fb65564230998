"""Remove byte strings that occurred earlier in the corpus, by prefix-free parsing.

A rolling hash picks a trigger in every 100-byte window (the place where it is smallest),
so equal windows always have equal triggers.  Neighbouring windows with one trigger are a
phrase.  The corpus is thereby parsed into phrases, and only the dictionary of different
phrases has to be searched: a phrase that occurred before is removed whole, and different
phrases around equal triggers are compared through a suffix array of their contents, read
in corpus order, or by hashes of their windows where they are too many.  Highly repetitive text shrinks to few phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatstar.llm.arrow import text_chunks
from beatstar.session import materialize, new_work_dir

LENGTH = 100
TRIGGER = 24
HELD_PHRASES = 4 << 20
MANY_PHRASES = 4096
SALTS = 32
_BASE = np.uint64(0x5851F42D4C957F2D)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the ``TRIGGER`` bytes at every place."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    powers = np.full((2, len(data)), [[_BASE], [inverse]])
    powers[:, 0] = 1
    powers = np.cumprod(powers, axis=1, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[0], dtype=np.uint64)])
    hashes = (sums[TRIGGER:] - sums[:-TRIGGER]) * powers[1, : len(data) - TRIGGER + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def phrases(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first byte, number of windows, hash of the trigger, hash of the content) of
    every phrase, in order.  Texts shorter than a window have none."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < LENGTH:
        return (*np.zeros((3, 0), np.int64), *np.zeros((2, 0), np.uint64))
    hashes = _rolling(np.frombuffer(data, np.uint8))
    # The smallest hash of each window, the first of equal ones: its place is in the low half.
    lowest = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = LENGTH - TRIGGER + 1, 1
    while 2 * reach <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[: len(lowest) - (span - reach)], lowest[span - reach :])
    trigger = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)

    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), np.maximum(sizes - LENGTH + 1, 0))
    count = np.maximum(sizes - LENGTH + 1, 0)
    window = np.arange(count.sum()) + np.repeat(ends - sizes - (np.cumsum(count) - count), count)
    first = np.flatnonzero(np.diff(trigger[window], prepend=-1) != 0)
    start, text = window[first], owner[first]
    windows = np.diff(first, append=len(window))
    content = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (start + windows + LENGTH - 1).tolist(), strict=True)]
    return text, start - (ends - sizes)[text], windows, hashes[trigger[start]], np.array(content, np.uint64)


def _later(trigger: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order by phrase and corpus, is it a repeat, does its trigger have other phrases)."""
    order = np.lexsort((place, doc, content, trigger))
    trigger, content, doc, place = trigger[order], content[order], doc[order], place[order]
    new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])[: len(order)]
    new = new_trigger | np.concatenate([[True], content[1:] != content[:-1]])[: len(order)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeat = (doc != doc[first]) | (place != place[first])  # a repeated row is not a repeat of itself
    group = np.cumsum(new_trigger) - 1
    return order, repeat, np.bincount(group, new)[group] > 1


def marked_phrases(docs: DataFrame, shards: int) -> DataFrame:
    """The phrases that may hold repeats: ``doc``, ``place`` (first byte * 128 + windows)
    and ``trigger``, which is null where the whole phrase occurred before."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            doc, place, trigger, content = (np.concatenate(x) for x in zip(*held, strict=True))
            order, repeat, _ = _later(trigger, content, doc, place)
            # Repeats within this task are settled; one phrase of each kind goes on.
            known, order = order[repeat], order[~repeat]
            stops = np.searchsorted(trigger[order], np.arange(shards, dtype=np.uint64) * np.uint64((1 << 64) // shards))
            rows = [(s, order[a:b], True) for s, (a, b) in enumerate(zip(stops, [*stops[1:], len(order)], strict=True))]
            rows += [(s, part, False) for s, part in enumerate(np.array_split(known, shards))]
            rows = [r for r in rows if len(r[1])]
            columns = [pa.array([s for s, _, _ in rows], pa.int32())]
            columns += [pa.array([x[part].tobytes() for _, part, _ in rows], pa.binary()) for x in (doc, place)]
            columns += [pa.array([x[part].tobytes() if open_ else b"" for _, part, open_ in rows], pa.binary()) for x in (trigger, content)]
            return pa.RecordBatch.from_arrays(columns, names=["shard", "docs", "places", "triggers", "contents"])

        held: list[tuple[np.ndarray, ...]] = []
        for ids, texts in text_chunks(batches):
            text, start, windows, trigger, content = phrases([t.encode("utf-8", "replace") for t in texts])
            held.append((ids.to_numpy(zero_copy_only=False).astype(np.int64)[text], start * 128 + windows, trigger, content))
            if sum(len(h[0]) for h in held) > HELD_PHRASES:
                yield flush()
                held = []
        if held:
            yield flush()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.empty(0, t)] for t in (np.int64, np.int64, np.uint64, np.uint64)]
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                if row[2]:
                    for column, data, kind in zip(held, row, (np.int64, np.int64, np.uint64, np.uint64), strict=True):
                        column.append(np.frombuffer(data, kind))
                else:
                    yield result(np.frombuffer(row[0], np.int64), np.frombuffer(row[1], np.int64), None)
        doc, place, trigger, content = map(np.concatenate, held)
        order, repeat, several = _later(trigger, content, doc, place)
        yield result(doc[order[repeat]], place[order[repeat]], None)
        different = order[~repeat & several]
        yield result(doc[different], place[different], trigger[different].view(np.int64))

    def result(doc: np.ndarray, place: np.ndarray, trigger: np.ndarray | None) -> pa.RecordBatch:
        keys = pa.nulls(len(doc), pa.int64()) if trigger is None else pa.array(trigger)
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), keys], names=["doc", "place", "trigger"])

    parts = docs.where("doc is not null").mapInArrow(parse, "shard int, docs binary, places binary, triggers binary, contents binary")
    return parts.repartitionById(shards, F.col("shard")).mapInArrow(compare, "doc long, place long, trigger long")


def repeated_windows(phrases_: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int]]:
    """(document, first byte) of the windows that occur earlier in one of these phrases.

    The phrases are those around one trigger.  Their suffix array, sorted by the length of
    a window and then by place in the corpus, puts equal windows side by side.
    """
    suffixes = sorted((content[i : i + LENGTH], doc, place // 128 + i) for doc, place, content in phrases_ for i in range(place % 128))
    first = suffixes[0]
    for suffix in suffixes:
        if suffix[0] != first[0]:
            first = suffix
        elif suffix != first:
            yield suffix[1:]


def repeated_hashes(around: DataFrame) -> DataFrame:
    """``doc`` and ``start`` of the windows that occur earlier in one of these phrases.

    Every window is a row known by a 128-bit hash, so no task has to hold the phrases around
    one trigger, however many there are.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
                phrases_ = zip(*(rows.column(c).to_pylist() for c in ("doc", "place", "content")), strict=True)
                found = [(xxhash.xxh3_128_digest(content[i : i + LENGTH]), doc, place // 128 + i) for doc, place, content in phrases_ for i in range(place % 128)]
                columns = list(zip(*found, strict=True)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["window", "doc", "start"])

    windows = around.mapInArrow(hashed, "window binary, doc long, start long")
    first = windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # A window that very many documents share is spread over several tasks.
    first = first.select("window", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = windows.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    return salted.join(first, ["window", "salt"]).where("doc <> first.doc or start <> first.start").select("doc", "start")


def repeated_spans(marks: list[tuple[int, int | None]], windows: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated phrases and windows."""
    covered = [(place // 128, place // 128 + place % 128 - 1 + LENGTH) for place, trigger in marks if trigger is None]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(covered + [(w, w + LENGTH) for w in windows]):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def remove_repeats(docs: DataFrame, shards: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte inside a 100-byte string that also starts earlier in the corpus.

    Earlier means a smaller integer id, or the same document further up; strings are judged
    on the input and never cross documents.  Returns ``id_col``, ``n_bytes``, ``spans``
    (removed runs of bytes: start, end) and ``kept`` (binary: the other bytes).  A null text
    is empty.  Rows that repeat an id are one document: each keeps what that document keeps.
    A null id has no place in the order; its text stays whole and removes nothing.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    marks = materialize(marked_phrases(source, shards), new_work_dir(spark, "phrases"))
    marked = source.join(marks.groupBy("doc").agg(F.collect_list(F.struct("place", "trigger")).alias("marks")), "doc", "left")

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                open_ = [m for m in found or () if m["trigger"] is not None]
                data = text.encode("utf-8", "replace") if open_ else b""
                rows += [(m["trigger"], doc, m["place"], data[m["place"] // 128 :][: m["place"] % 128 + LENGTH - 1]) for m in open_]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.binary(),), strict=True)], names=["trigger", "doc", "place", "content"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, around in groupby(rows, key=lambda row: row[0]):
            found = list(repeated_windows([row[1:] for row in around]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["doc", "start"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found, starts in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                data = (text or "").encode("utf-8", "replace")
                spans = repeated_spans([(m["place"], m["trigger"]) for m in found or ()], starts or [])
                bounds = [0, *(x for span in spans for x in span), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span_type)), pa.array(kept, pa.binary())], names=["doc", "n_bytes", "spans", "kept"])

    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    around = marked.mapInArrow(contents, "trigger long, doc long, place long, content binary")
    many = F.broadcast(marks.where("trigger is not null").groupBy("trigger").agg(F.count("*").alias("n")).where(F.col("n") > MANY_PHRASES).select("trigger"))
    few = around.join(many, "trigger", "left_anti").repartition("trigger").sortWithinPartitions("trigger")
    found = few.mapInArrow(search, "doc long, start long").union(repeated_hashes(around.join(many, "trigger", "left_semi")))
    windows = found.groupBy("doc").agg(F.collect_list("start").alias("windows"))
    done = marked.join(windows, "doc", "left").mapInArrow(cut, "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return done.select(F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), "n_bytes", "spans", "kept")
