"""Token operators against the tokenizers' own libraries, on odd texts built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from beatstar.llm import bpe_codec, packing, token_counts
from beatstar.llm.arrow import tokenizer_file

PIECES = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!", "?", "　", "中", "\0", "\U0001f600", "\x85", "\x1c", "▁", "the"]
RANKS = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(2_000)]
    return [None, "", " ", "a" * 5_000, " " * 300 + "x", "same", "same", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the extra columns clash with names the operators return
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string, token_ids string")


def test_byte_level_ids_equal_the_library_and_decode(spark, docs, texts):
    ranks = bpe_codec.share_ranks(spark, tokenizer_file(RANKS))
    library = packing._encoding(ranks.value)
    rows = bpe_codec.encode(docs, ranks, decoded=True).withColumn("back", bpe_codec.decode("token_ids", "token_ends", ranks)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert row.n_tokens == len(ids) and bytes(row.back) == bytes(row.decoded) == text.encode()


def test_piece_counts_equal_the_library(docs, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(docs, path, limit=100).collect():
        n = len(library.encode(texts[row.doc_id] or ""))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((texts[row.doc_id] or "").encode()), n > 100)


def test_packing_is_lossless_and_tight(spark, docs, texts):
    ranks = bpe_codec.share_ranks(spark, tokenizer_file(RANKS))
    library = packing._encoding(ranks.value)
    found: dict[int, dict[int, list[int]]] = {}
    for row in packing.pack(docs.coalesce(1), ranks, end_id=50_256, length=64).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u4"), np.frombuffer(row.position_ids, "<u4")
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[0] == 0
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[offset] = ids[a:b].tolist()
    assert len(found) == len(texts)
    for doc, parts in found.items():
        assert [i for _, part in sorted(parts.items()) for i in part] == [*library.encode_ordinary(texts[doc] or ""), 50_256]


def test_best_fit_leaves_the_least_room():
    rng = random.Random(1)
    sizes = [rng.randint(1, 50) for _ in range(400)]
    rooms: list[int] = []  # plain search over all open sequences
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in rooms if r >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 50) - size)
    packed = packing.best_fit(sizes, 50)
    assert sorted(50 - sum(sizes[i] for i in p) for p in packed) == sorted(rooms)
    assert sorted(i for p in packed for i in p) == list(range(400))


def test_empty_table(spark, docs):
    none = docs.limit(0)
    ranks = bpe_codec.share_ranks(spark, tokenizer_file(RANKS))
    assert bpe_codec.encode(none, ranks).count() == 0
    assert packing.pack(none, ranks, end_id=0).count() == 0
    assert token_counts.count_tokens(none, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_a_text_with_millions_of_spaces_is_packed(spark):
    ranks = bpe_codec.share_ranks(spark, tokenizer_file(RANKS))
    text = "one" + " " * 2_000_000 + "two"
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks, end_id=50_256).collect()
    ids = np.concatenate([np.frombuffer(r.input_ids, "<u4")[: r.cu_seqlens[-1]] for r in sorted(rows, key=lambda r: r.doc_offsets[0])])
    assert bpe_codec.TokenBytes(bpe_codec.read_ranks(ranks.value)).decode(*_with_ends(ids[:-1], ranks)) == text.encode()


def _with_ends(ids, ranks):
    data = ids.astype("<u4").tobytes()
    return data, bpe_codec.TokenBytes(bpe_codec.read_ranks(ranks.value)).ends(data)
