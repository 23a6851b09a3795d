"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tessera.output.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    Shuffle partitions default to Spark's own value unless given; AQE coalesces small
    partitions and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Uses ``spark.tessera.output.dir`` when set, else the session's checkpoint folder
    (``spark.checkpoint.dir``). Only a local-mode session without either may fall back
    to a private temporary folder (registered as its checkpoint folder); on a cluster a
    machine-local folder would not be shared by the executors, so that is an error.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir or spark.tessera.output.dir to a folder all executors share")
    local = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(local)
    spark.conf.set(OUTPUT_DIR_CONF, local)
    return local


def job_dir(spark: SparkSession, job: str, data_root: str) -> str:
    """Output folder of one job over one input root; reruns replace what is inside."""
    tag = hashlib.sha1(data_root.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/tessera/{job}/{tag}"
