"""Find benchmark items inside training documents: BM25 retrieval, then overlap checks.

The benchmark is indexed, not the corpus: an inverted index of its items with the largest
weight of each term in each block of items.  Every passage of every document is a query.
As in block-max WAND, sums of block maxima bound the score of all items of a block, and
only blocks whose bound reaches the threshold are scored item by item, so nothing above the
threshold is missed.  What is retrieved counts as a leak only if the passage also repeats
the word sequences of both the item's question and its answer.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from beatstar.llm.arrow import text_chunks

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
INDEX_BYTES = 16 << 20
SHINGLE = 5
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_WORDS = re.compile(r"\w+").findall


def words_of(text: str) -> list[str]:
    """Words in lower case without punctuation, which often differs where texts are joined."""
    return _WORDS(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """All runs of five words, or the one shorter run there is."""
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def question_and_answer(text: str) -> tuple[set[tuple[str, ...]], set[tuple[str, ...]]]:
    """Shingles of an item up to its last sentence, and of that sentence (the answer).

    An item of one sentence is both.
    """
    sentences = [words for s in _SENTENCE_END.split(text) if (words := words_of(s))]
    return shingles([word for s in sentences[:-1] or sentences for word in s]), shingles(sentences[-1])


class ItemIndex:
    """Inverted index of one part of the benchmark.

    Weights are BM25 weights divided by the item's total, so a score is the share of the
    item's weight that a passage covers.
    """

    def __init__(self, items: list[tuple[object, str]]):
        items = sorted(((i, t) for i, t in items if t and words_of(t)), key=lambda x: len(x[1]))
        self.ids = [i for i, _ in items]
        self.parts = [question_and_answer(t) for _, t in items]
        words = [words_of(t) for _, t in items]
        self.longest = max(map(len, words), default=1)
        mean = sum(map(len, words)) / max(1, len(words))
        found = Counter(term for w in words for term in set(w))
        self.terms = {term: k for k, term in enumerate(found)}
        self.weights: list[dict[int, float]] = []
        maxima: dict[tuple[int, int], float] = {}
        for k, w in enumerate(words):
            raw = {
                self.terms[term]: math.log(1 + (len(items) - found[term] + 0.5) / (found[term] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(w) / mean))
                for term, n in Counter(w).items()
            }
            total = sum(raw.values())
            self.weights.append({term: x / total for term, x in raw.items()})
            for term, x in self.weights[-1].items():
                at = term, k // BLOCK_ITEMS
                maxima[at] = max(x, maxima.get(at, 0))
        keys = sorted(maxima)
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        self.posting_blocks = np.array([b for _, b in keys], np.int64)
        self.posting_maxima = np.array([maxima[k] for k in keys])
        self.posting_starts = np.searchsorted([t for t, _ in keys], np.arange(len(self.terms) + 1))

    def search(self, words: list[list[str]], threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(document, item, first word of the passage, score) of all pairs at the threshold.

        Passages are two neighbouring sections, each as long as the longest item, so every
        item lies wholly inside one.
        """
        sizes = np.array([len(w) for w in words])
        sections = np.maximum(1, -(-sizes // self.longest))
        base = np.cumsum(sections) - sections
        get = self.terms.get
        term = np.fromiter((get(x, -1) for w in words for x in w), np.int64, sizes.sum())
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        section = np.repeat(base, sizes) + place // self.longest
        known = np.unique((section * len(self.terms) + term)[term >= 0])
        section, term = np.divmod(known, len(self.terms))
        count = (self.posting_starts[1:] - self.posting_starts[:-1])[term]
        posting = np.repeat(self.posting_starts[term] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        cells = np.repeat(section, count) * self.blocks + self.posting_blocks[posting]
        bound = np.bincount(cells, self.posting_maxima[posting], sections.sum() * self.blocks).reshape(-1, self.blocks)
        bound[:-1] += np.where(np.isin(np.arange(1, len(bound)), base)[:, None], 0, bound[1:])  # a document's last section stands alone
        stops = np.searchsorted(section, np.arange(len(bound) + 1))
        terms: set[int] = set()
        last = -1
        for at, block in zip(*np.nonzero(bound >= threshold), strict=True):
            doc = int(np.searchsorted(base, at, "right")) - 1
            if at != last:
                last = at
                terms = set(term[stops[at] : stops[min(at + 2, base[doc] + sections[doc])]].tolist())
            for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.ids))):
                score = sum(x for t, x in self.weights[item].items() if t in terms)
                if score >= threshold:
                    yield doc, item, int(at - base[doc]) * self.longest, score


def _covered(part: set[tuple[str, ...]], passage: set[tuple[str, ...]]) -> float:
    lengths = {len(s) for s in part}
    if lengths == {SHINGLE}:
        return len(part & passage) / len(part)
    (only,) = part  # a part under five words
    return float(any(run[i : i + len(only)] == only for run in passage for i in range(SHINGLE - len(only) + 1)))


def leaks(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: ``id_col``, ``item_id_col``,
    ``score`` (share of the item's BM25 weight), ``question_overlap``, ``answer_overlap``.

    The benchmark is indexed and shared in parts of at most ``INDEX_BYTES`` of text (one
    longer item is a part of its own), each of which all documents are searched for.  Null
    and empty texts match nothing; equal items under different ids are all reported.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // (INDEX_BYTES // 2) + 1
    item_type, id_type = benchmark.schema[item_id_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    names = [id_col, item_id_col, "score", "question_overlap", "answer_overlap"]
    schema = f"`{id_col}` {id_type}, `{item_id_col}` {item_type}, score double, question_overlap double, answer_overlap double"
    pa_type = to_arrow_type(benchmark.schema[item_id_col].dataType)
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).distinct().collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r.id, r.text) for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            index = index.value
            for ids, texts in text_chunks(batches) if index.ids else ():
                words = [words_of(text) for text in texts]
                best: dict[tuple[int, object], tuple[float, float, float]] = {}
                for doc, item, start, score in index.search(words, threshold):
                    passage = shingles(words[doc][start : start + 2 * index.longest])
                    question, answer = (_covered(p, passage) for p in index.parts[item])
                    if min(question, answer) >= overlap:
                        key = doc, index.ids[item]
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
                columns = zip(*best.values(), strict=True) if best else [[]] * 3
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([d for d, _ in best], pa.int64())), pa.array([i for _, i in best]).cast(pa_type), *(pa.array(c, pa.float64()) for c in columns)],
                    names=names,
                )

        hits = docs.select(id_col, text_col).mapInArrow(run, schema)
        found = hits if found is None else found.union(hits)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(leaks(docs, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
