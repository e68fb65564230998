"""Pack tokenised documents into sequences of one length, as binary id matrices.

Every task packs its own documents by best fit, longest first: each segment goes where it
leaves the least room.  Documents longer than a sequence are split, and nothing is dropped.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from beatstar.llm import bpe_codec
from beatstar.llm.arrow import text_chunks

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
POOL_TOKENS = 4 << 20
LONG_GAP = 50_000


class CapacityTree:
    """Open sequences by the room they have left, searched through a segment tree."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``least``."""
        node = least + self.leaves
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:  # climb to the next subtree on the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.open[room].pop(), room


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Indices of the segments in each sequence; no size may exceed ``length``."""
    tree, packed = CapacityTree(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[i])
        if found is None:
            packed.append([])
            found = len(packed) - 1, length
        packed[found[0]].append(i)
        tree.put(found[0], found[1] - sizes[i])
    return packed


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _token_ids(text: str, rank_file: bytes) -> np.ndarray:
    """Ids by the library.  Its pattern search fails on very long gaps; such texts take the encoder without one."""
    if len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
        return np.frombuffer(bpe_codec.encode_texts(bpe_codec.Merger(rank_file), [text])[0], "<u4")
    return _encoding(rank_file).encode_to_numpy(text, disallowed_special=())


def pack(docs: DataFrame, ranks: Broadcast, end_id: int, length: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per packed sequence of ``length`` tokens.

    ``input_ids`` and ``position_ids`` are little-endian uint32 (rows of the id matrix and of
    positions, which restart at 0 with each segment); ``cu_seqlens`` holds the segments'
    bounds from 0 to the tokens in use; ``doc_ids`` and ``doc_offsets`` say which document
    each segment is from and at which of its tokens it starts.  Each document is closed by
    ``end_id``, so a null or empty text is that token alone; unused room is filled with it.
    """

    def sequences(held: list[tuple[object, np.ndarray]]) -> pa.RecordBatch:
        segments = [(doc, at, ids[at : at + length]) for doc, ids in held for at in range(0, len(ids), length)]
        rows: list[list] = [[] for _ in types]
        for chosen in best_fit([len(s[2]) for s in segments], length):
            parts = [segments[i] for i in chosen]
            bounds = np.cumsum([0, *(len(p[2]) for p in parts)])
            ids = np.full(length, end_id, "<u4")
            ids[: bounds[-1]] = np.concatenate([p[2] for p in parts])
            positions = np.arange(length) - np.repeat([*bounds], np.diff([*bounds, length]))
            for column, value in zip(rows, (ids.tobytes(), positions.astype("<u4").tobytes(), bounds, [p[0] for p in parts], [p[1] for p in parts]), strict=True):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, types, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, texts in text_chunks(batches):
            types[3] = pa.list_(ids.type)
            for doc, text in zip(ids.to_pylist(), texts, strict=True):
                tokens = np.append(_token_ids(text, ranks.value), np.uint32(end_id))
                held.append((doc, tokens))
                size += len(tokens)
            if size > POOL_TOKENS:
                yield sequences(held)
                held, size = [], 0
        if held:
            yield sequences(held)

    names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"]
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), None, pa.list_(pa.int64())]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{id_type}>, doc_offsets array<long>"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
