"""Readers for the two raw feeds, always with an explicit schema.

The feeds arrive either as the JSON file trees the loaders were written for
(``song_data/<a>/<b>/<c>/*.json`` and ``log_data/<yyyy>/<mm>/*.json``) or as Parquet
tables that already carry a ``file_path`` column.  Either way the result has the raw
columns plus ``file_path``, the file that carried the row relative to the input root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from beatstar import schemas

SONG_GLOB = "song_data/*/*/*/*.json"
LOG_GLOB = "log_data/*/*/*.json"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table named ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_song_feed(spark: SparkSession, path: str) -> DataFrame:
    """Song catalog stored as a Parquet table with a ``file_path`` column."""
    return spark.read.schema(schemas.SONG_FEED).parquet(path)


def read_listen_log(spark: SparkSession, path: str) -> DataFrame:
    """Activity log stored as a Parquet table with a ``file_path`` column."""
    return spark.read.schema(schemas.LISTEN_LOG).parquet(path)


def _relative_file_path(glob: str) -> F.Column:
    # _metadata.file_path is a full URI; keep the part from the feed folder on
    # ('song_data/...' or 'log_data/...'), the folder the glob starts with.
    folder = glob.split("/")[0] + "/"
    full = F.col("_metadata.file_path")
    return F.concat(F.lit(folder), F.substring_index(full, "/" + folder, -1))


def read_json_feed(spark: SparkSession, root: str, glob: str, schema, malformed: str | None = None) -> DataFrame:
    """JSON Lines files under ``root`` matching ``glob``, read with ``schema``.

    Lines that are cut off or hold a value of another type do not fail the load.  Name a
    column ``malformed`` to receive their text (``staging.MALFORMED`` makes the staging
    rules quarantine them); without it they are rows of NULLs.

    Spark is given the folders and lists each once; given the files, it would look up every one.
    It lists up to 10,000 folders in a task each, though starting a task takes longer than that.
    """
    folders, _, names = glob.rpartition("/")
    if malformed:
        schema = StructType([*schema.fields, StructField(malformed, StringType())])
    reader = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", malformed or "_corrupt_record")
        .option("pathGlobFilter", names)
    )
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        rows = reader.json(f"{root.rstrip('/')}/{folders}")
    finally:
        spark.conf.set(LISTING_TASKS, before)
    # a file that lies where a folder is expected is not part of the feed
    return rows.withColumn("file_path", _relative_file_path(glob)).where(F.size(F.split("file_path", "/")) == glob.count("/") + 1)


def read_song_json(spark: SparkSession, root: str, glob: str = SONG_GLOB, malformed: str | None = None) -> DataFrame:
    """Song catalog as JSON files, one object per song.

    Spark would start a task for every few dozen of these small files.
    """
    songs = read_json_feed(spark, root, glob, schemas.SONG_RECORD, malformed)
    return songs.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))


def read_log_json(spark: SparkSession, root: str, glob: str = LOG_GLOB, malformed: str | None = None) -> DataFrame:
    """Activity log as JSON Lines files under year/month folders."""
    return read_json_feed(spark, root, glob, schemas.LOG_EVENT, malformed)


def month_prefix(run_date) -> str:
    """Log folder prefix ``log_data/YYYY/MM/`` of the month a run date names."""
    return f"log_data/{run_date.year:04d}/{run_date.month:02d}/"


def log_rows_of_month(log: DataFrame, run_date) -> DataFrame:
    """Rows carried by the files of the run date's month, whatever their own ts.

    A ``startswith`` on ``file_path`` is pushed to the Parquet scan as a string-prefix
    filter, and with a JSON tree the same prefix narrows the file listing instead.
    """
    return log.where(F.col("file_path").startswith(month_prefix(run_date)))


def read_log_month_json(spark: SparkSession, root: str, run_date) -> DataFrame:
    """Only the JSON log files of one month: the listing itself is narrowed to the prefix."""
    return read_log_json(spark, root, month_prefix(run_date) + "*.json")
