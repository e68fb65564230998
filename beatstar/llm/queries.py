"""Each operator applied to a folder of tables, with production parameters.

Every function takes a session and the folder that holds ``documents.parquet`` (or
``benchmark.parquet``, ``pages.parquet`` and ``embeddings.parquet`` where those are read) and
returns the full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatstar.llm import bpe_codec, decontaminate, divergence, jaccard_join, kneser_ney, line_frequency, packing, repeated_bytes, secret_scan, surrogates, token_counts, warc, whitening
from beatstar.llm.arrow import tokenizer_file
from beatstar.session import materialize, new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def piece_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document by the 32k piece vocabulary, and which exceed 4,096."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    ranks = bpe_codec.share_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe_codec.encode(documents(spark, tables_dir), ranks, decoded=True)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return line_frequency.judge(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return decontaminate.leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document at five-word similarity 0.8 or more."""
    return jaccard_join.join(documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of each rule's finds and all spans as text."""
    docs = documents(spark, tables_dir)
    found = secret_scan.scan(docs, secret_scan.learn_formats(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_rule = F.filter("spans", lambda s: s.kind != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word model trained on nine tenths."""
    docs = documents(spark, tables_dir)
    model = kneser_ney.train(docs.where(~kneser_ney.held_out()))
    scores = kneser_ney.score(docs, model)
    return scores.select("doc_id", kneser_ney.held_out().alias("held_out"), *scores.columns[1:])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed sequences of 4,096 byte-level token ids."""
    ranks = bpe_codec.share_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return packing.pack(documents(spark, tables_dir), ranks, end_id=50_256)


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings seen earlier."""
    return repeated_bytes.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id",
        "n_bytes",
        (F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def surrogate_texts(spark: SparkSession, tables_dir: str, key: bytes = b"change me for every release") -> DataFrame:
    """Every document with its personal data replaced, and what was replaced where."""
    found = surrogates.replace_personal_data(documents(spark, tables_dir), key)
    return found.select("doc_id", F.size("entities").cast("long").alias("n_entities"), "entities", "text")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its content's size and digest, and
    the page that already held the same content."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), archives, date="2024-05-01T00:00:00Z")
    # A revisit has no payload: its headers tell the size and digest of the one it refers to.
    is_revisit = F.col("type") == "revisit"
    size = F.when(is_revisit, warc.header_value("header", "Content-Length").cast("long")).otherwise(F.octet_length("payload"))
    records = warc.read_records(spark, archives).withColumns({
        "payload_bytes": size.cast("long"),
        "payload_digest": F.when(is_revisit, F.col("declared_digest")).otherwise(F.col("payload_digest")),
        "payload": F.when(F.col("type") == "metadata", F.col("payload")),
    })
    found = warc.captures(materialize(records, new_work_dir(spark, "records")))
    page_id = warc.header_value(F.col("metadata")[0]["payload"].cast("string"), "page-id").cast("long")
    pages = found.select(page_id.alias("page_id"), "response.*")
    firsts = pages.where("type = 'response'").groupBy("record_id").agg(F.min("page_id").alias("first"))
    return pages.join(firsts.withColumnRenamed("record_id", "refers_to"), "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("first").alias("refers_to")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first 32 principal components scaled to unit variance, a row each.

    Entries are first rounded down to 64ths and shifted to positive whole numbers.
    """
    vectors = whitening.usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = vectors.select("vec_id", whole.alias("embedding"))
    model = whitening.fit(vectors, most=32)
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    found = whitening.transform(vectors, model).withColumn("deviation", whitening.squared_deviation(model))
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in word use, and the 50 terms that each
    source uses more than its language does."""
    return divergence.audit(documents(spark, tables_dir), least_docs=30, most=50)
