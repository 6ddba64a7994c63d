"""Run parameters and Spark session helpers.

Reports depend on the reporting date, so it is an explicit parameter
(`as_of`) rather than the wall clock; `run_ts` is the audit time stamped
on every published row.  The defaults pin the reporting date of the
sample data set so that repeated runs give identical tables.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ReportSettings:
    """Reporting window and audit time shared by all jobs."""

    as_of: date = date(2024, 4, 29)
    run_ts: datetime = datetime(2024, 4, 29, 0, 0, 0)
    start: date = date(2021, 1, 1)
    # Calendar horizon after as_of, in years.
    years_ahead: int = 50

    @property
    def as_of_month(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def start_month(self) -> date:
        return self.start.replace(day=1)


DEFAULT_SETTINGS = ReportSettings()


def build_session(app_name: str = "engagekit", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  runtime_broadcast_bytes: int = 10 * 1024 * 1024) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, and no web UI.  Joins are never broadcast on
    plan-time size estimates: only adaptive execution may broadcast a
    side, after measuring that its shuffled size is under
    `runtime_broadcast_bytes`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", str(runtime_broadcast_bytes))
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from `spark.checkpoint.dir`.  Only when the session names none
    (a local test session) is a private temporary folder created and
    registered as the checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        conf_dir = tempfile.mkdtemp(prefix="engagekit-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """The path of a fresh, never-used folder under the shared folder for one run.

    Whoever writes there first creates it, so any file system will do.
    """
    return f"{shared_dir(spark)}/engagekit/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "intermediate"):
    """Cut lineage: write `df` as Parquet under the shared folder and read it back.

    Used where one expensive intermediate feeds several branches of a
    plan, so it is computed once; the files live in reliable shared
    storage, so a lost executor does not force a recomputation.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
