"""Session settings and the shared folder jobs use for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on; callers building their own session should keep them.
JOB_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tallyweb",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job settings applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The folder must be on storage every executor can reach; it is read from the session
    and never invented here.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # A folder set with SparkContext.setCheckpointDir serves as well; its last path
        # element is a per-application id Spark added.
        current = sc.getCheckpointDir()
        if current is None:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = current.rstrip("/").rsplit("/", 1)[0]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tallyweb-runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and return the table read back.

    For loops that join their own results: unlike a checkpointed table, a stored one has its true
    size, where Spark would otherwise multiply its estimates in every round.
    """
    path = f"{fresh_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
