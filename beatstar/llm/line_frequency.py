"""Quality rules: text statistics of each document, and lines that many documents share.

A line found in too many documents of one host is boilerplate (menus, notices) and is
removed; a document that loses nearly everything is rejected.  Copies and near copies of one
text count as one document: they share their lines, which says nothing about any single line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.llm import jaccard_join
from beatstar.llm.arrow import text_chunks
from beatstar.session import materialize, new_work_dir

WORD_GAPS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + WINDOW] = covered[j : j + WINDOW] = b"\1" * WINDOW
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WORD_GAPS)]
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``base_failed`` (under 10 words, or over a fifth repeated).

    Words are separated by ASCII white space.  A null text has no words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            words = [text.encode("utf-8", "replace").split() for text in texts]
            columns = [
                [len(w) for w in words],
                [len(text) - sum(map(text.count, WORD_GAPS)) for text in texts],
                [sum(map(text.count, SYMBOLS)) for text in texts],
                [repeated_lines(text) for text in texts],
                [repeated_words(w) for w in words],
            ]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)], names=[id_col, *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, " + ", ".join(f"{n} long" for n in names))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"[\t\x0B\f\r ]+", " ")))


def shared_lines(docs: DataFrame, max_docs: int = 100, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The boilerplate of each document: ``doc``, ``lines`` (hashes) and ``words`` in them.

    A normalised line (lower case, single spaces) is boilerplate on a host when more than
    ``max_docs`` different documents there hold it.  A group of exact or near copies counts
    as one document, whatever its size; other documents count each, however many lines they
    share.  A null host is a host of its own.  Documents without boilerplate have no row.
    """
    spark = docs.sparkSession
    line = F.explode(F.transform(F.split(text_col, "\n"), _normalised))
    lines = (
        docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), line.alias("line"))
        .where("line <> ''")
        .select("doc", "host", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words"))
        .groupBy("doc", "host", "line")
        .agg(F.sum("words").alias("words"))
    )
    lines = materialize(lines, new_work_dir(spark, "lines"))
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > max_docs)
    hits = materialize(lines.join(frequent, ["host", "line"]), new_work_dir(spark, "frequent-lines"))

    # Near copies share their lines as copies do, so each class counts once.
    classes = jaccard_join.join(docs, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("doc"), "class_id").distinct()
    counted = hits.select("host", "line", "doc").join(classes, "doc").select("host", "line", "class_id").distinct()
    boilerplate = counted.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_docs).select("host", "line")
    return hits.join(boilerplate, ["host", "line"]).groupBy("doc").agg(F.collect_list("line").alias("lines"), F.sum("words").alias("words"))


def _row(id_col: str, text_col: str, host_col: str) -> Column:
    """A key that only rows with one id, text and host share; never null."""
    return F.unhex(F.md5(F.concat(F.to_json(F.struct(id_col, host_col)), F.coalesce(text_col, F.lit("")))))


def _verdicts(docs: DataFrame, max_docs: int, max_removed: float, text_col: str, host_col: str) -> DataFrame:
    """Statistics and verdict of each different ``_row``, with its boilerplate ``lines``."""
    lost = shared_lines(docs, max_docs, "_row", text_col, host_col).withColumnRenamed("doc", "_row")
    stats = text_statistics(docs, "_row", text_col)
    judged = stats.groupBy(stats.columns).agg(F.count("*").alias("rows")).join(lost, "_row", "left")
    # The lines of equal rows were counted together.
    judged = judged.withColumn("boilerplate_words", F.coalesce((F.col("words") / F.col("rows")).cast("long"), F.lit(0))).drop("rows", "words")
    depleted = (F.col("n_words") - F.col("boilerplate_words") < 10) | (F.col("boilerplate_words") > max_removed * F.col("n_words"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~(depleted & (F.col("boilerplate_words") > 0)))


def judge(docs: DataFrame, max_docs: int = 100, max_removed: float = 0.8, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Statistics of each row with ``boilerplate_words`` and the verdict ``kept``.

    A document is rejected when its own statistics fail, or when removing boilerplate
    leaves under 10 words or takes more than ``max_removed`` of them.  Every row is judged
    by its own text, also where ids are null or repeated.
    """
    keyed = docs.withColumn("_row", _row(id_col, text_col, host_col))
    verdicts = _verdicts(keyed, max_docs, max_removed, text_col, host_col).drop("lines")
    return keyed.select("_row", F.col(id_col).alias("_id")).join(verdicts, "_row").drop("_row").withColumnRenamed("_id", id_col)


def clean(docs: DataFrame, max_docs: int = 100, max_removed: float = 0.8, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The kept documents with all their columns, boilerplate lines cut from their texts.

    Every row is judged by its own text, also where ids are null or repeated.
    """
    keyed = docs.withColumn("_row", _row(id_col, text_col, host_col))
    kept = _verdicts(keyed, max_docs, max_removed, text_col, host_col).where("kept").select("_row", F.col("lines").alias("_boilerplate"))
    text = F.array_join(F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains("_boilerplate", F.xxhash64(_normalised(line)))), "\n")
    return keyed.join(kept, "_row").withColumn(text_col, F.when(F.col("_boilerplate").isNull(), F.col(text_col)).otherwise(text)).select(docs.columns)
