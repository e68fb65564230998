"""Load quarantined log lines whose only fault is values of the wrong kind.

Quarantined lines are kept in versions.  A replay first stores, as one version, which lines it
repaired and which stay, and how many rows staging_events had; then it adds the repaired ones.
A replay that stopped in between is finished by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from beatstar import schemas
from beatstar.operators import staging
from beatstar.plans.warehouse_jobs import stage_lines, with_reasons
from beatstar.session import work_copy
from beatstar.sinks.versions import Versions
from beatstar.sinks.warehouse_tables import Warehouse
from beatstar.sources import log_lines

TABLE = "staging_events"
_REASON = T.StructField("reason", T.StringType())
QUARANTINED = T.StructType([*log_lines.LOG_LINES_SCHEMA, _REASON])
REPAIRED = T.StructType([*(log_lines.LOG_LINES_SCHEMA[c] for c in ("file_path", "line_no")), *schemas.warehouse_schema(TABLE)])


def stage_replayable(wh: Warehouse, lines: DataFrame, prefix: str, root: str) -> None:
    """Stage lines as ``stage_lines`` does, with the quarantine under ``root`` for replays."""
    with Versions(wh.spark, root).run() as run:
        stage_lines(wh, lines, prefix, run.path("lines"))
        run.replace("lines")
        run.datasets["repaired"] = []
        run.notes = {}


def quarantined_lines(wh: Warehouse, root: str) -> DataFrame:
    """The lines now in quarantine, each with its reason."""
    return Versions(wh.spark, root).read("lines", QUARANTINED)


def replay_quarantine(wh: Warehouse, root: str) -> DataFrame:
    """Move the lines that can be repaired from quarantine to staging_events; returns them.

    Numbers written as text and texts written as numbers are forgiven.  All other rules of
    staging hold, and lines that stay keep the reason they had.
    """
    versions = Versions(wh.spark, root)
    _add_repaired(wh, versions)
    forgiven = log_lines.classify_lines(versions.read("lines", QUARANTINED), forgive_kinds=True)
    with versions.run() as run, work_copy(forgiven, "forgiven-lines") as stored:
        lines = with_reasons(stored)
        staging.staged_events(lines, keep=("file_path", "line_no")).write.parquet(run.path("repaired"))
        lines.where("_reason is not null").select(*QUARANTINED.fieldNames()).write.parquet(run.path("lines"))
        run.replace("lines", "repaired")
        run.notes["rows_before"] = wh.count(TABLE)
    _add_repaired(wh, versions)
    return versions.read("repaired", REPAIRED)


def _add_repaired(wh: Warehouse, versions: Versions) -> None:
    """Add the newest version's repaired lines, unless staging_events has them already."""
    if versions.record()["notes"].get("rows_before") == wh.count(TABLE):
        wh.load_dimension(TABLE, versions.read("repaired", REPAIRED).drop("file_path", "line_no"), "insert")
