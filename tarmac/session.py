"""Session helpers: where jobs keep the tables and checkpoints they write.

Jobs write their outputs, quarantine tables and streaming checkpoints below
the shared folder the cluster names in ``spark.checkpoint.dir``, so that a
lost executor or a restarted driver can find them again. On a cluster that
setting must point at shared storage (HDFS, S3, GCS, ...). Only a local
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

_ROOT_NAME = "tarmac"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it, if they see that folder.

    Clusters whose machines don't share it get the package by ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def run_stamp(now: datetime | None = None) -> str:
    """Time of a run as yyyyMMdd_HHmmss followed by microseconds (UTC)."""
    now = now or datetime.now(timezone.utc)
    return now.strftime("%Y%m%d_%H%M%S_%f")


def work_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` below the checkpoint folder.

    Every call gives a folder no earlier run used, so a run never overwrites
    or deletes what another run wrote.
    """
    run_id = run_id or f"{run_stamp()}_{uuid.uuid4().hex[:8]}"
    return f"{checkpoint_root(spark)}/{_ROOT_NAME}/{job}/{run_id}"


def job_folder(spark: SparkSession, job: str, name: str) -> str:
    """A stable folder for a job that resumes across runs (ledgers, stream state)."""
    return f"{checkpoint_root(spark)}/{_ROOT_NAME}/{job}/{name}"
