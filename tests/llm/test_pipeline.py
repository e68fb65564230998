"""The whole corpus pipeline over small tables: every stage's decision shows in the result."""

from __future__ import annotations

import random

import corpus_pipeline
from beatstar.llm import bpe_codec
from beatstar.llm.arrow import tokenizer_file

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randint(2, 8))) for _ in range(n))
    item, copied = f"{prose(20)}. {prose(5)}.", prose(60)
    # the password is made up for the test
    texts = {1: prose(50), 2: copied, 3: copied, 4: f"{copied} end", 5: f"{prose(40)} {item} {prose(10)}", 6: f"{prose(30)} password=zq81kfma27 {prose(9)}", 7: "too short", 8: None, 9: ""}
    spark.createDataFrame([(i, t, "en", None, 0) for i, t in texts.items()], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        tokens = bpe_codec.TokenBytes(bpe_codec.read_ranks(f.read()))
    found = {r.doc_id: tokens.decode(r.token_ids, r.token_ends).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {1, 2, 6}
    assert found[1] == texts[1] and found[2] == copied
    assert "zq81kfma27" not in found[6] and found[6].split()[:30] == texts[6].split()[:30]


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
