"""Interpolated modified Kneser-Ney word model, counted over the corpus and used to score it.

Word pairs are counted with two shuffles of partial sums.  The tables are kept as sorted
arrays of hashes, one file per shard, in the shared folder of ``spark.checkpoint.dir``;
workers map the files into memory instead of loading them, so a model larger than any
worker can be used.  That folder must be mounted on every executor.

Statistics over distinct pairs (how many different words follow or precede a word) need no
further shuffle of pairs: a pair seen c times adds 1/c at each occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.llm.arrow import text_chunks, word_hashes
from beatstar.session import new_work_dir

START, END = b"<start> ", b"<end> "  # with a space, which no word holds
HELD_ROWS = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Columns of the word table: occurrences, uses as a context, different words before it, and
# different words after it that follow it once, twice or more often.
OCCURS, LEADS, BEFORE, ONCE, TWICE, OFTEN = range(6)


def token_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of all words with a start before each text, places of the tokens, tokens
    per text); the token before another stands one place before it.

    A-Z are lowered, words are separated by ASCII white space, and each text ends with one
    end token.
    """
    words = [[START, *text.encode("utf-8", "replace").lower().split(), END] for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(word_hashes().__getitem__, chain.from_iterable(words)), np.uint64, sizes.sum())
    is_token = np.ones(len(hashes), bool)
    is_token[np.cumsum(sizes) - sizes] = False
    return hashes, np.flatnonzero(is_token), sizes - 1


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(29))) * _MIX + word
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _summed(hashes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    return hashes[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Shards are equal ranges of hashes, so the shards in order hold all hashes in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


@dataclass(frozen=True)
class Table:
    """Sums by hash, stored as two arrays per shard."""

    folder: str
    shards: int

    def values(self, hashes: np.ndarray) -> np.ndarray:
        """The sums of each hash, zero where it is absent."""
        order = np.argsort(hashes)
        asked = hashes[order]
        stops = np.searchsorted(_shard_of(asked, self.shards), np.arange(self.shards + 1))
        out = np.zeros((len(hashes), _open(self.folder, 0)[1].shape[1]), np.float64)
        for shard in np.flatnonzero(np.diff(stops)):
            keys, sums = _open(self.folder, int(shard))
            part = slice(stops[shard], stops[shard + 1])
            if len(keys):
                at = np.minimum(np.searchsorted(keys, asked[part]), len(keys) - 1)
                out[order[part]] = sums[at] * (keys[at] == asked[part])[:, None]
        return out


@lru_cache(maxsize=4096)
def _open(folder: str, shard: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.load(f"{folder}/{kind}-{shard}.npy", mmap_mode="r") for kind in ("keys", "sums"))


def _save(path: str, array: np.ndarray) -> None:
    """Write whole or not at all, so that a repeated task does no harm."""
    own = f"{path}.{TaskContext.get().taskAttemptId()}"
    with open(own, "wb") as f:
        np.save(f, array)
    os.replace(own, path)


def store_sums(texts: DataFrame, count: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], width: int, folder: str, shards: int) -> tuple[Table, list[tuple[int, ...]]]:
    """Sum the ``width`` values that ``count`` gives for each hash of the texts.

    Also returns, for each column, the sum of the column and how many hashes have 1, 2, 3,
    4 and any other value but 0.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            hashes, values = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
            stops = np.searchsorted(_shard_of(hashes, shards), np.arange(shards + 1))
            rows = [(s, hashes[a:b].tobytes(), values[a:b].tobytes()) for s, (a, b) in enumerate(zip(stops, stops[1:], strict=False)) if b > a]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["shard", "hashes", "sums"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for _, chunk in text_chunks(batches):
            held.append(_summed(*count(chunk)))
            if sum(len(h) for h, _ in held) > HELD_ROWS:
                yield flush()
                held = []
        if held:
            yield flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        hashes, values = [np.empty(0, np.uint64)], [np.empty((0, width), np.float64)]
        for batch in batches:
            hashes += [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
            values += [np.frombuffer(x, np.float64).reshape(-1, width) for x in batch.column(2).to_pylist()]
        keys, sums = _summed(np.concatenate(hashes), np.concatenate(values))
        sums = np.rint(sums)
        _save(f"{folder}/keys-{shard}.npy", keys)
        _save(f"{folder}/sums-{shard}.npy", sums.astype(np.uint32 if sums.max(initial=0) < 1 << 32 else np.uint64))
        totals = [[int(c.sum()), *(int((c == k).sum()) for k in range(1, 5)), int((c > 4).sum())] for c in sums.T]
        yield pa.RecordBatch.from_arrays([pa.array([totals], pa.list_(pa.list_(pa.int64())))], names=["totals"])

    os.makedirs(folder, exist_ok=True)
    parts = texts.mapInArrow(partial, "shard int, hashes binary, sums binary")
    merged = parts.repartitionById(shards, F.col("shard")).mapInArrow(merge, "totals array<array<long>>")
    columns = merged.select(F.posexplode("totals").alias("column", "t")).groupBy("column").agg(*(F.sum(F.col("t")[i]).alias(f"t{i}") for i in range(6)))
    return Table(folder, shards), [tuple(row)[1:] for row in columns.orderBy("column").collect()]


def discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more.  A corpus too small to estimate
    a discount gets half of it."""
    if not (ones and twos and threes and fours):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = ones / (ones + 2 * twos)
    found = np.array([0.0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


@dataclass(frozen=True)
class Model:
    pairs: Table
    words: Table
    tokens: int
    vocabulary: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_types: int  # different pairs
    word_backoff: float  # weight of the uniform distribution under the word level

    def probabilities(self, words: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(probability of each token after the one before it, its count in training)."""
        different, place = np.unique(words, return_inverse=True)
        known = self.words.values(different)
        seen = known[:, BEFORE]
        taken = self.word_discounts[np.minimum(seen, 3).astype(np.int64)]
        low = ((seen - taken) / max(1, self.word_types) + self.word_backoff / (self.vocabulary + 1))[place[token]]
        uses = known[:, LEADS]
        spread = np.where(uses > 0, known[:, [ONCE, TWICE, OFTEN]] @ self.pair_discounts[1:] / np.maximum(uses, 1), 1)
        count = self.pairs.values(pair_hashes(words[token - 1], words[token]))[:, 0]
        kept = count - self.pair_discounts[np.minimum(count, 3).astype(np.int64)]
        context = place[token - 1]
        return kept / np.maximum(uses, 1)[context] + spread[context] * low, known[:, OCCURS][place[token]]


def train(docs: DataFrame, text_col: str = "text", shards: int | None = None) -> Model:
    """Count a model over all texts of ``docs``.

    ``shards`` is the number of files and tasks of each table, by default the session's
    shuffle partitions; size it so that a shard's pairs fit one task.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = urlparse(new_work_dir(spark, "word-model"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files: mount the shared folder, {place.scheme}: cannot be mapped")
    texts = docs.select(F.lit(0).alias("id"), text_col)

    def count_pairs(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, token, _ = token_hashes(chunk)
        return pair_hashes(words[token - 1], words[token]), np.ones((len(token), 1))

    pairs, ((_, *pair_counts, _),) = store_sums(texts, count_pairs, 1, f"{place.path}/pairs", shards)

    def count_words(chunk: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, token, _ = token_hashes(chunk)
        count = pairs.values(pair_hashes(words[token - 1], words[token]))[:, 0]
        different, at = np.unique(words, return_inverse=True)
        word, context, share = at[token], at[token - 1], 1 / count
        columns = [(word, None), (context, None), (word, share)]
        columns += [(context[chosen], share[chosen]) for chosen in (count == 1, count == 2, count > 2)]
        return different, np.stack([np.bincount(who, what, len(different)) for who, what in columns], axis=1).astype(np.float64)

    words, totals = store_sums(texts, count_words, 6, f"{place.path}/words", shards)
    occurs, befores = totals[OCCURS], totals[BEFORE]
    of_words = discounts(*befores[1:5])
    types = befores[0]
    spread = of_words[1] * befores[1] + of_words[2] * befores[2] + of_words[3] * sum(befores[3:])
    return Model(pairs, words, occurs[0], sum(occurs[1:]), discounts(*pair_counts), of_words, types, spread / types if types else 1.0)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (smoothed single words) and ``score``, both log10 of the text's
    probability.  A null or empty text is the end token alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            words, token, sizes = token_hashes(texts)
            probability, count = model.probabilities(words, token)
            starts = np.cumsum(sizes) - sizes
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
            columns = [sizes, np.add.reduceat((count > 0).astype(np.int64), starts), np.full(len(sizes), model.tokens)]
            columns += [np.add.reduceat(x, starts) for x in (base, np.log10(probability))]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], names=[id_col, *names])

    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """A tenth of the documents, by the checksum of their id; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 10 == 0
