"""Token counts of whole documents by a SentencePiece model, without a pre-token shuffle.

No piece of these models holds a space after another character, so a text can be cut
before each run of spaces and the parts counted alone.  Lengths of frequent parts come
from a broadcast table; the rest are encoded once and kept in a cache of the worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from beatstar.llm.arrow import text_chunks

CACHE_ENTRIES = 300_000
LONG_PART = 64
_PARTS = re.compile(" +[^ ]*")


def parts(text: str) -> list[str]:
    """The text cut before each run of spaces.  The model reads U+2581 as a space and puts
    one space before the text."""
    return _PARTS.findall(" " + text.replace("▁", " "))


class Lengths(dict):
    """Token counts of parts, counted by the model when new."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.processor = SentencePieceProcessor(model_proto=model)

    def learn(self, found: set[str]) -> None:
        if len(self) + len(found) > CACHE_ENTRIES + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        new = list(found.difference(self))
        # The model adds the first space itself, except to nothing.
        self.update(zip(new, map(len, self.processor.encode([p[1:] for p in new], num_threads=1)), strict=True))
        self[" "] = 1

    def forget_long(self, found: set[str]) -> None:
        for part in found:
            if len(part) > LONG_PART:
                del self[part]


@lru_cache(maxsize=2)
def _lengths(shared: bytes, frequent: tuple[tuple[str, int], ...]) -> Lengths:
    return Lengths(shared, dict(frequent))


def share_model(spark: SparkSession, model_path: str, frequent: tuple[tuple[str, int], ...] = ()) -> Broadcast:
    """Broadcast the model file (a fixed vocabulary) with a table of known lengths."""
    with open(model_path, "rb") as f:
        return spark.sparkContext.broadcast((f.read(), frequent))


def frequent_parts(docs: DataFrame, text_col: str = "text", per_task: int = 2_000, entries: int = 50_000) -> list[str]:
    """The parts most frequent over all documents, at most ``entries``.

    Every task counts all its texts and passes on only its ``per_task`` leading parts, so
    the parts themselves are never shuffled.  The table saves work; it changes no count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for _, texts in text_chunks(batches):
            seen: Counter[str] = Counter()
            for text in texts:
                seen.update(parts(text))
            total.update({part: n for part, n in seen.items() if n > 3 and len(part) <= LONG_PART})
        top = total.most_common(per_task)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["part", "n"])

    counted = docs.select(F.lit(0), text_col).mapInArrow(run, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return [r.part for r in counted.orderBy(F.desc("n"), "part").limit(entries).collect()]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts are those of the model's own library for the whole text, without begin or end
    tokens.  A null or empty text has none; repeated rows are counted each.
    """
    spark = docs.sparkSession
    frequent = frequent_parts(docs, text_col)
    with open(model_path, "rb") as f:
        known = Lengths(f.read(), {})
    known.learn(set(frequent))
    shared = share_model(spark, model_path, tuple((part, known[part]) for part in frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = _lengths(*shared.value)
        for ids, texts in text_chunks(batches):
            cut = [parts(text) if text else [] for text in texts]
            found = set().union(*cut)
            lengths.learn(found)
            counts = [sum(map(lengths.__getitem__, c)) for c in cut]
            lengths.forget_long(found)
            sizes = [len(text.encode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
