"""Warehouse tables in the Spark catalog: creation, clearing and loading.

Tables are managed Parquet tables inside one database whose location is given at
creation, so ``TRUNCATE`` works and every table lives under one root.  Loads accept
a DataFrame or a SQL ``SELECT``; a fact load binds columns by position, as
``INSERT INTO t SELECT ...`` does.  Every argument is validated before any row is
removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from beatstar import schemas

LOAD_MODES = ("truncate", "insert")
DESCRIPTION_SCHEMA = ("table_name string, position int, column_name string, data_type string, max_length int, "
                      "nullable boolean, primary_key boolean, rows bigint")


def _sql_type(dtype: T.DataType, max_len: int | None) -> str:
    if isinstance(dtype, T.StringType):
        return f"VARCHAR({max_len})" if max_len else "STRING"
    return dtype.simpleString().upper()


def create_table_sql(database: str, table: str) -> str:
    cols = ", ".join(
        f"`{c}` {_sql_type(t, n)}{' NOT NULL' if nn else ''}" for c, t, nn, n in schemas.WAREHOUSE_TABLES[table]
    )
    return f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING parquet"


class Warehouse:
    """The seven warehouse tables of one database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self, tables: Iterable[str] = tuple(schemas.WAREHOUSE_TABLES)) -> None:
        """Create the database and the given typed tables (all seven) if absent."""
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{loc}")
        for table in tables:
            self.spark.sql(create_table_sql(self.database, table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """A stored table with plain string columns (VARCHAR read as STRING)."""
        df = self.spark.table(self.name(table))
        return df.select(*[df[c].cast(schemas.warehouse_schema(table)[c].dataType).alias(c)
                           for c in schemas.warehouse_columns(table)])

    def count(self, table: str) -> int:
        return self.spark.table(self.name(table)).count()

    def describe(self) -> DataFrame:
        """One row per column of each table: stored type, declared rules, and the table's rows."""
        rows = []
        for table, declared in schemas.WAREHOUSE_TABLES.items():
            stored, n_rows = self.spark.table(self.name(table)).schema, self.count(table)
            rules = {column: (max_len, not_null) for column, _, not_null, max_len in declared}
            for position, field in enumerate(stored, start=1):
                max_len, not_null = rules[field.name]
                key = schemas.PRIMARY_KEYS.get(table) == field.name
                rows.append((table, position, field.name, field.dataType.simpleString(), max_len, not not_null, key, n_rows))
        return self.spark.createDataFrame(rows, DESCRIPTION_SCHEMA)

    def query(self, text: str) -> DataFrame:
        """The result of any SELECT over the tables, which it addresses by plain name.

        An unknown table or column is an error at once.
        """
        before = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(text)
        finally:
            self.spark.catalog.setCurrentDatabase(before)

    def clear_table(self, table: str) -> None:
        """Remove every row and keep the table; a missing table is an error."""
        if not self.exists(table):
            raise ValueError(f"table {self.database}.{table} does not exist")
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def _query(self, query) -> DataFrame:
        return self.spark.sql(query) if isinstance(query, str) else query

    def _checked(self, table: str, query) -> DataFrame:
        if not self.exists(table):
            raise ValueError(f"table {self.database}.{table} does not exist")
        df = self._query(query)
        n = len(schemas.WAREHOUSE_TABLES[table])
        if len(df.columns) != n:
            raise ValueError(f"query returns {len(df.columns)} columns, table {table} has {n}")
        return df

    def load_fact(self, table: str, query) -> None:
        """Replace a table's rows with a query result, columns bound by position."""
        df = self._checked(table, query)
        df.write.insertInto(f"{self.database}.{table}", overwrite=True)

    def load_dimension(self, table: str, query, mode: str = "truncate") -> None:
        """Load a dimension: 'truncate' replaces its rows, 'insert' appends (any case)."""
        if not isinstance(mode, str) or mode.lower() not in LOAD_MODES:
            raise ValueError(f"unknown load mode {mode!r}; expected 'truncate' or 'insert'")
        df = self._checked(table, query)
        df.write.insertInto(f"{self.database}.{table}", overwrite=mode.lower() == "truncate")

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table's rows (staging tables are always replaced, never appended)."""
        self.load_fact(table, df)


# Reference SQL (DuckDB) of a cleared staging_events table.
CLEARED_STAGING_EVENTS_SQL = "SELECT 'staging_events' AS table_name, CAST(0 AS BIGINT) AS rows"
