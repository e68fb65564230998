"""Small helpers for operators that run over Arrow batches of documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 20
CACHE_WORDS = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_chunks(batches: Iterator[pa.RecordBatch], chars: int = CHUNK_CHARS) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) slices of about ``chars`` characters; column 0 is the id, 1 the text.

    A null text reads as empty.  Slices keep working memory small whatever the batch
    size; one text longer than ``chars`` is a slice of its own, never cut.
    """
    for batch in batches:
        texts = batch.column(1).to_pylist()
        start = size = 0
        for i, text in enumerate(texts):
            if text is None:
                texts[i] = text = ""
            if size and size + len(text) > chars:
                yield batch.column(0).slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.column(0).slice(start), texts[start:]


_kept: dict[object, object] = {}


def keep_in_worker(key: object, make: Callable[[], object]) -> object:
    """What an operator reuses between tasks, such as a cache of words.

    A worker keeps one such thing: it serves many operators in turn, and what an earlier one
    left would fill its memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class WordHashes(dict):
    """64-bit hashes of words, kept while they fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def word_hashes() -> WordHashes:
    """The worker's own cache."""
    return keep_in_worker("word hashes", WordHashes)


BITMAP_BITS = 1 << 27


def mostly_among(rows: DataFrame, key_col: str, wanted: DataFrame) -> DataFrame:
    """All rows whose ``key_col`` is in the only column of ``wanted``, and few others.

    For large rows that a join would shuffle only to drop most of them.  A bitmap of the wanted
    keys' hashes, 16 MB whatever their number, goes to all tasks instead.
    """
    bit = F.pmod(F.xxhash64(wanted.columns[0]), F.lit(BITMAP_BITS))
    mask = F.bit_or(F.expr("shiftleft(1L, int(bit & 63))"))
    words = wanted.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(mask.alias("mask")).toArrow()
    bitmap = np.zeros(BITMAP_BITS >> 6, np.int64)
    bitmap[words.column("word").to_numpy()] = words.column("mask").to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def marked(bits):  # unannotated: pandas is only needed in the workers
        at = bits.to_numpy()
        return type(bits)((shared.value[at >> 6] >> (at & 63)) % 2 != 0)

    return rows.where(marked(F.pmod(F.xxhash64(key_col), F.lit(BITMAP_BITS))))
