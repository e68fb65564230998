"""Cleaning of a document corpus for language-model training, stage by stage.

Every stage takes (spark, documents, folder of tables) and returns what it keeps with the
documents' own columns; the last returns token ids.  ``run`` writes each result to shared
storage as Parquet, so a stage starts from files and a lost executor costs tasks only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatstar.llm import bpe_codec, decontaminate, jaccard_join, line_frequency, secret_scan
from beatstar.llm.arrow import tokenizer_file
from beatstar.session import materialize, new_work_dir


def _counted(docs: DataFrame) -> DataFrame:
    """Length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules; cut lines that many documents share."""
    return _counted(line_frequency.clean(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return jaccard_join.first_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return _counted(secret_scan.redact(docs))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every remaining text, with the byte each token ends at."""
    return bpe_codec.encode(docs, bpe_codec.share_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
