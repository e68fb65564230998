"""Staging from JSON through a path mapping: one JSON path per column, in column order.

A mapping file lists, for each column of the target, the path of the value in the
JSON object (``$.userId``, ``$['first name']``, ``$.a.b``).  Lines are read as text and
each path is extracted with ``get_json_object``; values are then converted to the
column types by position, so the mapping - not the key names - decides which value
lands in which column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.operators.staging import MALFORMED
from beatstar.sources.log_lines import accept_repeated_keys

# Paths of the activity-log keys, in the raw log column order.
LOG_PATHS = [f"$.{name}" for name, _ in schemas.LISTEN_LOG_FIELDS]


def select_paths(lines: DataFrame, paths: list[str], schema: T.StructType, text_col: str = "value") -> DataFrame:
    """Extract one value per path from JSON text and bind it to ``schema`` by position.

    Text targets take the value as written; numeric targets take it when it is a
    number (or numeric text).  A line that is no JSON, or holds another value for a number,
    does not fail the load: its text is in ``staging.MALFORMED``, for which the staging rules
    quarantine it.  Of a repeated key the first value counts.
    """
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} paths for {len(schema.fields)} columns")
    accept_repeated_keys(lines.sparkSession)
    found = [F.get_json_object(F.col(text_col), p).alias(f"_value{i}") for i, p in enumerate(paths)]
    no_json = F.try_parse_json(F.col(text_col)).isNull().alias("_no_json")
    # As generated columns the values are extracted once a line; later filters would repeat it.
    lines = lines.select("*", F.inline(F.array(F.struct(no_json, *found))))
    cols, lost = [], F.col("_no_json")
    for i, field in enumerate(schema.fields):
        raw = F.col(f"_value{i}")
        value = raw if isinstance(field.dataType, T.StringType) else raw.try_cast(field.dataType)
        cols.append(value.alias(field.name))
        lost = lost | (raw.isNotNull() & value.isNull())
    return lines.select(*cols, F.when(lost, F.col(text_col)).alias(MALFORMED), *[c for c in lines.columns if c == "file_path"])


def read_log_json_paths(spark: SparkSession, root: str, paths: list[str] = LOG_PATHS,
                        glob: str = "log_data/*/*/*.json") -> DataFrame:
    """Log rows of JSON Lines files under ``root`` through a path mapping, with ``file_path``."""
    lines = spark.read.text(f"{root.rstrip('/')}/{glob}").withColumn(
        "file_path", F.concat(F.lit("log_data/"), F.substring_index(F.col("_metadata.file_path"), "/log_data/", -1)))
    lines = lines.where(F.trim("value") != "")
    return select_paths(lines, paths, schemas.LOG_EVENT)
