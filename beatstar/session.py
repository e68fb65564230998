"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or warehouse tables put them
under the folder the cluster names in ``spark.checkpoint.dir``: a shared file system
that survives the loss of any executor.  Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that timestamps display as stored."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting a temporary one only for local sessions.

    ``spark.checkpoint.dir`` is read from the session; when the context already has a
    checkpoint folder (set with ``setCheckpointDir``) that one is used.  Only a local
    session with neither gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_KEY, None) or current
    if root:
        if current is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="beatstar-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the shared checkpoint folder (not created yet)."""
    root = checkpoint_root(spark)
    return f"{root}/beatstar/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Used where one intermediate feeds several outputs: later stages read the
    written files instead of recomputing (or caching on executors that may be lost).
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def work_copy(df: DataFrame, name: str, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """``df`` stored in a fresh work folder, which is removed at the end of the block.

    ``reader`` is the session that reads the copy, by default that of ``df``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    try:
        stored = materialize(df, path)
        yield reader.read.schema(df.schema).parquet(path) if reader else stored
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
