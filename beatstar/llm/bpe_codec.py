"""Byte-level BPE: encode documents to token ids with byte offsets, and decode them.

Pre-tokens come from ``pretokens`` (arrays, no regex); each distinct pre-token is merged
once per worker and cached.  Both directions are map-only: no row leaves its partition.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatstar.llm.arrow import keep_in_worker, text_chunks
from beatstar.llm.pretokens import pretoken_starts

CACHE_ENTRIES = 300_000
MANY_BYTES = 64
NO_TOKEN = 1 << 60


def share_ranks(spark: SparkSession, ranks_path: str) -> Broadcast:
    """Broadcast a rank file (a fixed vocabulary, a few megabytes at most)."""
    with open(ranks_path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}


class TokenBytes:
    """The bytes of every token, which is all that decoding needs."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {i: token for token, i in ranks.items()}
        parts = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array(list(map(len, parts)), np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(parts), np.uint8)

    def ends(self, ids: bytes) -> bytes:
        """Where each token ends in the text, as little-endian uint32."""
        return np.cumsum(self.lengths[np.frombuffer(ids, "<u4")]).astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The text: the retained ends give every token's place, so all are copied at once."""
        tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        lengths = np.diff(stops, prepend=0)
        source = np.repeat(self.starts[tokens] - (stops - lengths), lengths)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


class Merger(dict):
    """Maps each pre-token seen so far to its ids as little-endian uint32 bytes."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.tokens = TokenBytes(self.ranks)
        self.size = len(self.tokens.lengths)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = [
            (left * self.size + right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None
        ]
        self.pairs, self.merged = np.array(sorted(pairs), np.int64).T.copy()

    def learn(self, pieces: set[str]) -> None:
        """Merge the pre-tokens that are not cached yet."""
        if len(self) + len(pieces) > CACHE_ENTRIES:
            self.clear()
        new = list(pieces.difference(self))
        data = [piece.encode("utf-8", "replace") for piece in new]
        short = [i for i, d in enumerate(data) if len(d) <= MANY_BYTES]
        for i, ids in zip(short, self.merge([data[i] for i in short]), strict=True):
            self[new[i]] = ids
        for i, d in enumerate(data):
            if len(d) > MANY_BYTES:
                self[new[i]] = np.array(self.merge_long(d), "<u4").tobytes()

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens forms, NO_TOKEN where none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_TOKEN)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece.  Every round merges, in all pieces at once, the leftmost
        pair of lowest rank, and sets aside the pieces in which no pair is a token."""
        if not pieces:
            return []
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        whole = np.array([self.ranks.get(p, -1) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        first = np.flatnonzero(np.diff(piece, prepend=-1))
        ids[first] = np.where(whole >= 0, whole, ids[first])
        keep = (whole < 0)[piece]
        keep[first] = True
        ids, piece = ids[keep], piece[keep]
        ranks = np.full(len(ids), NO_TOKEN)
        inner = np.flatnonzero(piece[1:] == piece[:-1])
        ranks[inner] = self.rank_of(ids[inner], ids[inner + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(ids)))
            open_ = lowest != NO_TOKEN
            done.append((ids[~open_], piece[~open_]))
            ids, piece, ranks, lowest = ids[open_], piece[open_], ranks[open_], lowest[open_]
            at = np.flatnonzero(ranks == lowest)
            at = at[np.diff(piece[at], prepend=-1) != 0]
            ids[at] = ranks[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, piece, ranks = ids[keep], piece[keep], ranks[keep]
            at -= np.arange(len(at))
            for left in (at, at - 1):
                left = left[(left >= 0) & (left + 1 < len(ids))]
                same = piece[left] == piece[left + 1]
                ranks[left] = np.where(same, self.rank_of(ids[left], ids[left + 1]), NO_TOKEN)
            ranks[-1:] = NO_TOKEN
        ids, piece = (np.concatenate(x) for x in zip(*done, strict=True))
        ids = ids[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        stops = (np.cumsum(np.bincount(piece, minlength=len(pieces))) * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def merge_long(self, data: bytes) -> list[int]:
        """The same merges through a heap, for a pre-token of any length."""
        n, ranks = len(data), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < n and (rank := ranks.get(data[i : end[end[i]]])) is not None:
                heapq.heappush(heap, (rank, i, end[end[i]]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if middle <= 0 or middle >= n or end[middle] != stop:
                continue  # one side was merged meanwhile
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
            offer(i)
            offer(before[i])
        out, i = [], 0
        while i < n:
            out.append(ranks[data[i : end[i]]])
            i = end[i]
        return out


def _merger(rank_file: bytes) -> Merger:
    return keep_in_worker(("merger", rank_file), lambda: Merger(rank_file))


def encode_texts(merger: Merger, texts: list[str]) -> list[bytes]:
    """Ids of each text as little-endian uint32 bytes."""
    joined, starts = pretoken_starts(texts)
    closing = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) - 1).tolist()
    starts = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(starts, [*starts[1:], len(joined)], strict=True)]
    merger.learn(set(pieces))
    ids = list(map(merger.__getitem__, pieces))
    return [b"".join(ids[a + 1 : b]) for a, b in zip([-1, *closing], closing, strict=False)]


def encode(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_col``, ``n_tokens`` (long), ``token_ids`` (binary, little-endian uint32)
    and ``token_ends`` (binary, little-endian uint32: the byte of the UTF-8 text at which
    each token ends, so any span of tokens maps back to its text).  With ``decoded`` there is
    also that column: the bytes that the ids decode to, made in the same pass.  A null or empty
    text has no tokens; repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(ranks.value)
        for ids, texts in text_chunks(batches):
            encoded = encode_texts(merger, texts)
            ends = list(map(merger.tokens.ends, encoded))
            columns = [encoded, ends, *([list(map(merger.tokens.decode, encoded, ends))] if decoded else [])]
            yield pa.RecordBatch.from_arrays([ids, pa.array([len(e) // 4 for e in encoded], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], names=names)

    names = [id_col, "n_tokens", "token_ids", "token_ends", *(["decoded"] if decoded else [])]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, " + ", ".join(f"{name} binary" for name in names[2:])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def decode(token_ids: str | Column, token_ends: str | Column, ranks: Broadcast) -> Column:
    """The UTF-8 bytes that stored ``token_ids`` stand for; null for null."""

    @F.pandas_udf("binary")
    def run(ids_column, ends_column):  # unannotated: pandas is only needed in the workers
        tokens = keep_in_worker(("tokens", ranks.value), lambda: TokenBytes(read_ranks(ranks.value)))
        return type(ids_column)([None if ids is None else tokens.decode(ids, ends) for ids, ends in zip(ids_column, ends_column, strict=True)], dtype=object)

    return run(token_ids, token_ends)
