"""Validation and parsing of raw log text lines.

Each line should hold one JSON object with the activity-log keys.  The lines are
parsed JVM-side into Spark's VARIANT type, so the kind of every value (text, whole
number, fraction, object, array, JSON null) is known without a Python UDF:

* ``empty``     - the line is empty or only white space;
* ``malformed`` - the line is not exactly one JSON object;
* ``bad_type``  - a known key holds a value of the wrong kind;
* ``ok``        - everything else; the 18 fields hold the parsed values.

Keys are matched case-sensitively and unknown keys are ignored.  Of a repeated key the last
value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.functions.keys import strip_blanks

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

_WHOLE_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(path)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _kind_ok(kind: Column, dtype: T.DataType) -> Column:
    """Whether a JSON value of ``kind`` may fill a field of ``dtype`` (missing and null may)."""
    absent = kind.isNull() | (kind == "VOID")
    if isinstance(dtype, T.StringType):
        return absent | (kind == "STRING")
    if isinstance(dtype, T.LongType):
        return absent | kind.isin(_WHOLE_KINDS)
    # double fields take any number
    return absent | kind.isin(_WHOLE_KINDS) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _numbers_as_written(text: Column) -> Column:
    """A struct of the fields that hold a number in a JSON line, as text: Spark's JSON functions
    would return 1.50 as 1.5 and 1e3 as 1000.0."""
    bare = F.regexp_replace(text, r"\\.", "")  # strings don't matter here, so their escapes may go
    marked = F.regexp_replace(bare, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0002")
    quoted = F.translate(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), "\u0001\u0002", '""')
    return F.from_json(quoted, T.StructType([T.StructField(name, T.StringType()) for name, _ in schemas.LISTEN_LOG_FIELDS]))


def _of_due_kind(value: Column, written: Column, dtype: T.DataType) -> Column:
    """A JSON value of the kind its field needs, where only the kind is wrong.

    ``written`` is a number as it stands in the line.
    """
    kind, content = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    if isinstance(dtype, T.StringType):
        return F.when(_kind_ok(kind, T.DoubleType()) & (kind != "VOID"), F.coalesce(written, content).cast("variant")).otherwise(value)
    number = strip_blanks(content)
    return F.when((kind == "STRING") & number.rlike(_JSON_NUMBER), F.try_parse_json(number)).otherwise(value)


def classify_lines(lines: DataFrame, text_col: str = "value", forgive_kinds: bool = False) -> DataFrame:
    """Add ``outcome`` and the 18 parsed fields (NULL unless ``ok``) to raw lines.

    "Exactly one object" is checked with two wrappers around the text, because the
    variant parser stops after the first complete value: a line ``V`` is one object
    when ``V`` parses to an OBJECT, ``[V]`` parses to a one-element array and
    ``{"v":V}`` parses to an object with the single key ``v``.  Whatever trails the
    first object breaks at least one of the two wrappers.

    With ``forgive_kinds`` numbers may be written as text and texts as numbers.
    """
    accept_repeated_keys(lines.sparkSession)
    text = F.col(text_col)
    parsed = F.try_parse_json(text)
    as_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one_object = (
        F.schema_of_variant(parsed).startswith("OBJECT")
        & F.schema_of_variant(as_array).startswith("ARRAY")
        & (F.size(F.try_variant_get(as_array, "$", "array<variant>")) == 1)
        & (F.size(F.map_keys(F.try_variant_get(as_member, "$", "map<string,variant>"))) == 1)
    )
    df = lines.withColumn("_v", parsed).withColumn("_one", F.coalesce(one_object, F.lit(False)))
    v = F.col("_v")
    values = {name: F.variant_get(v, f"$.{name}", "variant") for name, _ in schemas.LISTEN_LOG_FIELDS}
    if forgive_kinds:
        df = df.withColumn("_written", _numbers_as_written(text))
        df = df.withColumns({f"_{name}": _of_due_kind(values[name], F.col(f"_written.{name}"), dtype) for name, dtype in schemas.LISTEN_LOG_FIELDS})
        values = {name: F.col(f"_{name}") for name in values}
    kinds_ok = [_kind_ok(F.schema_of_variant(values[name]), dtype) for name, dtype in schemas.LISTEN_LOG_FIELDS]
    all_ok = kinds_ok[0]
    for k in kinds_ok[1:]:
        all_ok = all_ok & k
    outcome = (
        F.when(text.isNull() | (F.regexp_replace(text, r"\s+", "") == ""), "empty")
        .when(~F.col("_one"), "malformed")
        .when(~all_ok, "bad_type")
        .otherwise("ok")
    )
    df = df.withColumn("outcome", outcome)
    fields = {
        name: F.when(F.col("outcome") == "ok", F.try_variant_get(values[name], "$", dtype.simpleString()))
        for name, dtype in schemas.LISTEN_LOG_FIELDS
    }
    return df.withColumns(fields).drop("_v", "_one", "_written", *(f"_{name}" for name in fields))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """One row per raw line: its key, outcome and the parsed fields."""
    out = classify_lines(lines)
    return out.select("line_id", "file_path", "line_no", "outcome", *schemas.LOG_COLUMNS)
