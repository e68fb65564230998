"""Web archives: pages written as WARC records, and records assembled into captures.

A capture is one exchange with a web server, archived as a request, a response and a
metadata record that name each other in ``WARC-Concurrent-To``.  A page whose content was
archived before is a ``revisit``: it keeps its headers and refers to the first response.

Archives are written and read by Spark's text source, so they may lie in any store that
Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = b"WARC/1."  # every record starts with its version, 1.0 or 1.1
BREAK = "\r\n"
SAME_CONTENT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "type string, record_id string, concurrent_to array<string>, refers_to string, uri string, date string, "
    "declared_digest string, header string, payload binary, payload_digest string"
)


# --- writing -------------------------------------------------------------------

def base32_sha1(data: Column) -> Column:
    """SHA-1 of ``data`` in upper-case base32, as archives write it."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page: str) -> Column:
    """A UUID that follows from the record's content, so that a repeated task writes the same."""
    return F.regexp_replace(F.md5(F.to_json(F.struct(F.lit(kind), F.col(page).alias("page"), "digest"))), "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(fields: dict[str, Column | str], block: Column) -> Column:
    """One record without its closing blank lines; fields that are null are left out."""
    named = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(BREAK)) for name, value in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(BREAK * 2))
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in named), length, block)


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Archive every page as a request, a response or revisit, and a metadata record.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with the smallest id
    (then URL) is the response and the others revisit it; smaller payloads are responses all.
    A null payload is empty.  A null id comes after all others, and a page without a URL gets
    none.  Repeated rows are archived each, with equal record ids.  ``date`` is the time of
    the captures, such as 2024-05-01T00:00:00Z.  The files are gzip streams.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    url = F.regexp_replace(F.col(url_col).cast("string"), r"[\x00-\x20\x7F]", "")  # no URL may hold these
    chosen = pages.select(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), url.alias("url")).alias("page"), payload.alias("payload"))
    chosen = chosen.withColumn("digest", base32_sha1(F.col("payload")))
    shared = (
        chosen.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.max("page").alias("last"), F.count("*").alias("n"))
        .where("n > 1 and first <> last")
        .select("digest", "first")
    )
    placed = chosen.join(shared, "digest", "left")
    revisits = F.col("first").isNotNull() & (F.col("first") != F.col("page"))

    own_id, first_id = _record_id("response", "page"), _record_id("response", "first")
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("page.url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(BREAK * 2))
    answer = {"WARC-Record-ID": own_id, **common, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": "application/http; msgtype=response"}
    response = _record({"WARC-Type": "response", **answer}, F.concat(http, F.col("payload")))
    revisit = _record({"WARC-Type": "revisit", **answer, "WARC-Profile": SAME_CONTENT, "WARC-Refers-To": first_id}, http)
    beside = {"WARC-Concurrent-To": own_id, **common}
    place = F.coalesce(F.regexp_extract(F.col("page.url"), r"^[a-zA-Z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", "page"), **beside, "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), F.when(place == "", "/").otherwise(place), F.lit(" HTTP/1.1\r\n\r\n")),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", "page"), **beside, "Content-Type": "application/warc-fields"},
        F.coalesce(F.concat(F.lit("page-id: "), F.col("page.id").cast("string"), F.lit(BREAK)), F.lit("")),
    )
    records = placed.select(F.explode(F.array(request, F.when(revisits, revisit).otherwise(response), metadata)).alias("value"))
    records.write.mode("error").option("lineSep", BREAK * 2).option("compression", "gzip").text(path)


# --- reading -------------------------------------------------------------------

def _parse(record: bytes, start: int) -> dict:
    """A record given from after its mark; its block begins at ``start``."""
    fields: dict[str, list[str]] = {}
    for line in record[:start].decode("utf-8", "replace").split(BREAK)[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: fields.get(name, [None])[0]
    block = record[start : start + _length(record[:start])]
    header = b""
    if (one("content-type") or "").lower().startswith("application/http"):
        header, _, block = block.partition(b"\r\n\r\n")
    return {
        "type": one("warc-type"),
        "record_id": one("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to", []),
        "refers_to": one("warc-refers-to"),
        "uri": one("warc-target-uri"),
        "date": one("warc-date"),
        "declared_digest": (one("warc-payload-digest") or "").rpartition(":")[2] or None,
        "header": header.decode("utf-8", "replace"),
        "payload": block,
        "payload_digest": base64.b32encode(hashlib.sha1(block).digest()).decode(),
    }


def _length(header: bytes) -> int:
    for line in header.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    return 0


def parse_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[dict]:
    """Records of archives that were split at every ``MARK``, as (file, piece) in order.

    A mark may also stand inside a page.  The record's declared length tells, and the pieces
    are joined again.  A record that its file cuts short comes with what is there.
    """
    file, held, size, start, need = None, [], 0, 0, 0
    for name, piece in pieces:
        if name == file and held and (not start or size < need):
            held.append(MARK + piece)
        else:
            if held and start:
                yield _parse(b"".join(held), start)
            # What stands before a file's first mark is no record.
            held, size, start = [piece] if name == file else [], 0, 0
            file = name
        if held:
            size += len(held[-1])
            if not start:
                held = [b"".join(held)]
                end = held[0].find(b"\r\n\r\n")
                start = end + 4 if end >= 0 else 0
                need = start + _length(held[0][:start])
    if held and start:
        yield _parse(b"".join(held), start)


def read_records(spark: SparkSession, path: str, most_bytes: int = 1 << 24) -> DataFrame:
    """All records of the gzip-compressed archives under ``path``.

    Binary content is kept as it is.  Each file is read in one task from start to end, as
    gzip requires, with one record in memory at a time and results handed on every
    ``most_bytes``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((name, piece) for batch in batches for name, piece in zip(batch.column(0).to_pylist(), (x.as_py() for x in batch.column(1)), strict=True))
        held, size = [], 0
        for record in parse_records(pieces):
            held.append(record)
            size += len(record["payload"])
            if size > most_bytes or len(held) >= 10_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    texts = {name: pa.string() for name in ("type", "record_id", "refers_to", "uri", "date", "declared_digest", "header", "payload_digest")}
    kinds = texts | {"concurrent_to": pa.list_(pa.string()), "payload": pa.binary()}
    schema = pa.schema([(part.split()[0], kinds[part.split()[0]]) for part in RECORD.split(", ")])
    lines = spark.read.option("lineSep", MARK.decode()).text(path)
    return lines.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(run, RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response`` (a struct of all columns of ``records``), and
    ``requests`` and ``metadata`` (arrays of such structs).

    Requests belong to the response that they name in ``concurrent_to`` or that names them;
    metadata records may name either.  Responses and revisits without such records have null
    there; records that lead to no response are left out.  A response stored several times
    gives a row each, with the records beside it once.  ``records`` is read several times:
    store what ``read_records`` gives, without the payloads if they aren't needed.
    """
    record = F.struct(*records.columns).alias("record")
    own_names = F.explode(F.array_append("concurrent_to", F.col("record_id"))).alias("name")
    answers = records.where(F.col("type").isin("response", "revisit"))

    def beside(kind: str, names: DataFrame) -> DataFrame:
        of_kind = records.where(F.col("type") == kind).select(record, own_names)
        return of_kind.join(names.distinct(), "name").select("capture", "record").distinct()

    names = answers.select(own_names, F.col("record_id").alias("capture"))
    requests = beside("request", names)
    metadata = beside("metadata", names.union(requests.select("record.record_id", "capture")))
    found = answers.select(F.col("record_id").alias("capture"), record.alias("response"))
    for name, rows in (("requests", requests), ("metadata", metadata)):
        found = found.join(rows.groupBy("capture").agg(F.collect_list("record").alias(name)), "capture", "left")
    return found.drop("capture")


def header_value(header: str | Column, name: str) -> Column:
    """A field of an HTTP or metadata header; null if it isn't there."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:\s*([^\r\n]*)", 1), F.lit(""))
