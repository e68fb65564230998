"""Raw tables as named session views, for jobs written as SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatstar.sources import feeds

READERS = {
    "song_feed": feeds.read_song_feed,
    "listen_log": feeds.read_listen_log,
}


def register_tables(spark: SparkSession, tables_dir: str, names=tuple(READERS)) -> None:
    """Register the raw tables of a folder as temporary views named after them."""
    for name in names:
        READERS[name](spark, feeds.table_path(tables_dir, name)).createOrReplaceTempView(name)


def sql_over_tables(spark: SparkSession, tables_dir: str, query: str) -> DataFrame:
    """Run a SQL query over the raw tables of a folder (Catalyst plans it like any DataFrame)."""
    register_tables(spark, tables_dir)
    return spark.sql(query)
