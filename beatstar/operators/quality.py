"""Data-quality checks: configured NULL-count rules and the declared table constraints.

A rule is ``(rule_id, table_name, check_type, column_name, expected_results)``.  Only
the ``null`` type is implemented: the check passes when the column's NULL count
equals the expected number exactly (fewer also fails).  All rules are evaluated and
reported; unknown types, missing tables or columns are reported rather than
silently skipped, and the suite fails afterwards if any rule did not pass.

Every count is an aggregate computed where the data lives - one pass per table for
all of its rules - and only the per-rule numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.operators import warehouse

NULL_CHECK = "null"
ROW_COUNT_CHECK = "row_count"
ROW_COUNT_REPORT_SCHEMA = ("rule_id bigint, table_name string, check_type string, column_name string, "
                           "expected_results bigint, outcome string, actual bigint")

REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("actual", T.LongType()),
])

NULL_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected", T.LongType()),
    T.StructField("actual", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


class QualityCheckFailed(ValueError):
    """Raised after reporting when at least one rule did not pass."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"{len(failed)} data quality rule(s) did not pass: {failed}")
        self.failed = failed


@dataclass(frozen=True)
class Rule:
    rule_id: int
    table_name: str
    check_type: str
    column_name: str | None
    expected_results: int


def null_count(df: DataFrame, column: str) -> DataFrame:
    """One row holding the number of NULLs in ``column`` (0 on an empty table)."""
    return df.agg(F.count_if(F.col(column).isNull()).cast("long").alias("nulls"))


def check_null_count(df: DataFrame, table_name: str, column: str, expected: int) -> DataFrame:
    """One row: table_name, column_name, expected, actual NULL count, passed (actual == expected)."""
    return null_count(df, column).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(expected).cast("long").alias("expected"),
        F.col("nulls").alias("actual"),
        (F.col("nulls") == F.lit(expected)).alias("passed"),
    )


def read_rules(rules: DataFrame) -> list[Rule]:
    """The configured rules; a rules table is configuration, a handful of rows."""
    return [
        Rule(int(r["rule_id"]), r["table_name"], r["check_type"], r["column_name"], r["expected_results"])
        for r in rules.select("rule_id", "table_name", "check_type", "column_name", "expected_results").collect()
    ]


def evaluate_rules(spark: SparkSession, rules: list[Rule], tables: dict[str, DataFrame]) -> DataFrame:
    """Report (rule_id, outcome, actual) for every rule: pass, fail, unknown_type or error."""
    by_name = {name.lower(): df for name, df in tables.items()}
    outcomes: dict[int, tuple[str, int | None]] = {}
    pending: dict[str, list[tuple[Rule, str]]] = {}
    for rule in rules:
        if rule.check_type != NULL_CHECK:
            outcomes[rule.rule_id] = ("unknown_type", None)
            continue
        df = by_name.get((rule.table_name or "").lower())
        if df is None or rule.column_name is None:
            outcomes[rule.rule_id] = ("error", None)
            continue
        cols = {c.lower(): c for c in df.columns}
        col = cols.get(rule.column_name.lower())
        if col is None:
            outcomes[rule.rule_id] = ("error", None)
            continue
        pending.setdefault(rule.table_name.lower(), []).append((rule, col))
    for table, items in pending.items():
        counts = by_name[table].agg(
            *[F.count_if(F.col(col).isNull()).alias(f"r{rule.rule_id}") for rule, col in items]
        ).first()
        for rule, _ in items:
            actual = int(counts[f"r{rule.rule_id}"])
            outcome = "pass" if rule.expected_results is not None and actual == rule.expected_results else "fail"
            outcomes[rule.rule_id] = (outcome, actual)
    rows = [(rid, o, a) for rid, (o, a) in sorted(outcomes.items())]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def check_row_counts(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame], report_path: str) -> DataFrame:
    """Like ``check_suite``, with rules of type ``row_count`` evaluated as well.

    Such a rule passes when its table holds exactly the expected number of rows.  The
    report also carries each rule as configured.
    """
    configured = read_rules(rules)
    by_name = {name.lower(): df for name, df in tables.items()}
    counts = {}
    results = {r.rule_id: (r.outcome, r.actual) for r in evaluate_rules(spark, configured, tables).collect()}
    for rule in configured:
        if rule.check_type != ROW_COUNT_CHECK:
            continue
        table = (rule.table_name or "").lower()
        if table not in by_name:
            results[rule.rule_id] = ("error", None)
            continue
        if table not in counts:
            counts[table] = by_name[table].count()
        results[rule.rule_id] = ("pass" if counts[table] == rule.expected_results else "fail", counts[table])
    rows = [(r.rule_id, r.table_name, r.check_type, r.column_name, r.expected_results, *results[r.rule_id]) for r in configured]
    spark.createDataFrame(rows, ROW_COUNT_REPORT_SCHEMA).coalesce(1).write.mode("error").parquet(report_path)
    failed = [(r.rule_id, *results[r.rule_id]) for r in configured if results[r.rule_id][0] != "pass"]
    if failed:
        raise QualityCheckFailed(failed)
    return spark.read.schema(ROW_COUNT_REPORT_SCHEMA).parquet(report_path)


def check_suite(spark: SparkSession, rules: DataFrame, tables: dict[str, DataFrame], report_path: str,
                raise_on_failure: bool = True) -> DataFrame:
    """Evaluate every rule, write the full report to ``report_path``, then fail if any rule did not pass."""
    report = evaluate_rules(spark, read_rules(rules), tables)
    report.coalesce(1).write.mode("error").parquet(report_path)
    stored = spark.read.schema(REPORT_SCHEMA).parquet(report_path)
    failed = [tuple(r) for r in stored.where(F.col("outcome") != "pass").collect()]
    if failed and raise_on_failure:
        raise QualityCheckFailed(failed)
    return stored


def constraint_violations(table: str, df: DataFrame) -> DataFrame:
    """Violations of one table's declared NOT NULL, primary-key and length rules.

    NOT NULL and length counts come from one aggregate; the key check counts the
    distinct non-NULL key values held by more than one row (a grouped count, so it
    shuffles one partial count per key and task, never the rows of a key).
    """
    spec = schemas.WAREHOUSE_TABLES[table]
    checks = []
    for c, t, nn, n in spec:
        if nn:
            checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, t, nn, n in spec:
        if isinstance(t, T.StringType) and n:
            checks.append(("max_length", c, F.count_if(F.length(F.col(c)) > n)))
    wide = df.agg(*[expr.cast("long").alias(f"v{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = wide.select(F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"v{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ])).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.column_name", "r.violations"
    )
    key = schemas.PRIMARY_KEYS.get(table)
    if key:
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
               .agg(F.count(F.lit(1)).cast("long").alias("violations")))
        rows = rows.unionByName(dup.select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"),
            F.lit(key).alias("column_name"), "violations",
        ))
    return rows


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts of every declared rule of the given warehouse tables (zeros included)."""
    return reduce(DataFrame.unionByName, [constraint_violations(t, df) for t, df in tables.items()])


def split_not_null(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows that satisfy the table's NOT NULL rules, rows that do not)."""
    cols = schemas.not_null_columns(table)
    if not cols:
        return df, df.where(F.lit(False))
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(ok), df.where(~ok)


def _constraint_sql(table: str, source: str) -> str:
    spec = schemas.WAREHOUSE_TABLES[table]
    parts = []
    for c, t, nn, n in spec:
        if nn:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {source}")
    for c, t, nn, n in spec:
        if isinstance(t, T.StringType) and n:
            parts.append(f"SELECT '{table}', 'max_length', '{c}', count(*) FILTER (WHERE length({c}) > {n}) "
                         f"FROM {source}")
    key = schemas.PRIMARY_KEYS.get(table)
    if key:
        parts.append(f"SELECT '{table}', 'primary_key', '{key}', (SELECT count(*) FROM (SELECT {key} FROM {source} "
                     f"WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1))")
    return "\nUNION ALL\n".join(parts)


def constraint_violations_sql(sources: dict[str, str]) -> str:
    """Reference SQL of ``check_constraints`` over named DuckDB relations."""
    return "\nUNION ALL\n".join(_constraint_sql(t, src) for t, src in sources.items())


CHECK_CONSTRAINTS_SQL = (
    f"WITH sp AS ({warehouse.WH_SONGPLAYS_SQL}), u AS ({warehouse.WH_USERS_SQL}), s AS ({warehouse.WH_SONGS_SQL}), "
    f"a AS ({warehouse.WH_ARTISTS_SQL}), t AS ({warehouse.WH_TIME_SQL})\n"
    + constraint_violations_sql({"songplays": "sp", "users": "u", "songs": "s", "artists": "a", "time": "t"})
)
