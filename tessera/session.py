"""Session settings and shared storage locations.

The library never invents storage on a cluster: lineage cuts and stored
tables go under the checkpoint folder that the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting
(a laptop or a test run) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings a session for this library should carry.  AQE re-plans joins from
#: measured sizes and splits skewed partitions; the time zone fixes how
#: delivery timestamps are shown.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Spark removes the checkpoint files of key numberings it wrote once their
    # DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``master`` and ``shuffle_partitions`` those of ``spark-submit`` and the
    cluster's defaults hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses the checkpoint folder already set on the context, else the
    ``spark.checkpoint.dir`` setting.  A local-mode session with neither gets a
    new folder under the system temporary directory; a cluster session with
    neither is an error, because a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that several uses compute them once."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
