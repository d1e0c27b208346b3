"""Where jobs keep durable intermediate and output tables.

Jobs that write (scores tables, ingest ledgers, streaming checkpoints) need a
folder every executor can reach.  The cluster names that shared folder in
``spark.checkpoint.dir``; this module reads it from the session.  Only a
local-mode session with nothing configured gets a fresh private folder, which
is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Private folders chosen for local sessions without a configured one, by
# application id.
_LOCAL_FOLDERS: dict[str, str] = {}

# Version of the folder layout; bump when stored tables change shape.
LAYOUT = "v3"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        # A folder set with SparkContext.setCheckpointDir.
        set_on_context = spark.sparkContext.getCheckpointDir()
    except Exception:
        set_on_context = None
    return set_on_context or _LOCAL_FOLDERS.get(spark.sparkContext.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session with nothing configured gets a new private folder
    (also set as the context's checkpoint folder).  On a cluster an unset
    setting is an error: a machine-local folder would lose data when an
    executor is lost.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="ownerlens-")
    spark.sparkContext.setCheckpointDir(folder)
    _LOCAL_FOLDERS[spark.sparkContext.applicationId] = folder
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/ownerlens/{LAYOUT}/runs/{purpose}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared folder, reused across runs of a job.

    Restartable jobs (ingest ledgers, streaming checkpoints) keep their
    progress here so a rerun resumes instead of starting over.
    """
    return f"{shared_dir(spark)}/ownerlens/{LAYOUT}/{name}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage of a table that is read several times: a lost executor
    then costs a re-read of the written files, not a recomputation of the
    joins and aggregations behind them.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
