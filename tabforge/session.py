"""Session helpers: a tuned local session for tests and tools, and the shared
working folder that jobs use for staging, quarantine and stream checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the library: adaptive execution re-plans
# joins and shuffle sizes at runtime, skew-join splitting protects against a
# single hot key, and ANSI mode stays on so bad casts are explicit (try_cast).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tabforge",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for staged tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, because on a
    cluster a machine-local folder would not be visible to other executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="tabforge-")
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir() or d
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """Folder under the shared folder for one run of ``job``: always the same one for
    the name ``run``, a new one without a name."""
    return f"{shared_dir(spark)}/{job}/{run or uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` (a file or folder, any Hadoop URI) exists."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except AnalysisException:
        return False


def is_single_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names one file rather than a folder or a glob."""
    from pyspark.errors import AnalysisException

    try:
        found = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    except AnalysisException:
        return False
    return len(found) == 1 and found[0]["path"].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])
