"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced to ~128 MB at run time; a partition more
    # than 5x the median (and over 256 MB) is split by the skew-join rule.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "demandspark",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session time zone is UTC: every timestamp in the inputs is a wall-clock
    value without zone, and local times are derived by adding fixed offsets.
    On a cluster, set ``shuffle_partitions`` to a few times the total cores
    (or to input size / 128 MB, whichever is larger); adaptive execution then
    coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written stage tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir`` or the one
    set on the SparkContext), without the per-application subfolder Spark
    adds to it.  Only a local-mode session without one gets a
    fresh folder of its own; on a cluster a missing setting is an error, since
    a machine-local folder would not be shared by the executors.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        else:
            raise RuntimeError("no shared work folder: set spark.checkpoint.dir on the session")
        path = sc.getCheckpointDir()
    # Spark adds a per-application subfolder to the checkpoint folder; stage
    # tables live beside it so later applications find them.
    return path.rstrip("/").rsplit("/", 1)[0]


def stage_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named stage table under the shared work folder."""
    return os.path.join(work_dir(spark), "stages", *parts)


RUN_NAMESPACE_CONF = "spark.demandspark.run"


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """Hash of this package's source, so stages written by other code are never reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode("utf-8"))
                    h.update(fh.read())
    return h.hexdigest()


def listing(spark: SparkSession, path: str) -> list[str]:
    """Every file under ``path`` as path:size:modification time."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return [path]
    out = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        out.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(out)


def input_key(spark: SparkSession, *paths: str) -> str:
    """Key of a job's stage tables: its input files (path, size, modification
    time), this package's code and the session's run namespace
    (``spark.demandspark.run``).  A restarted run with unchanged inputs and
    code finds its finished stages; anything else starts afresh."""
    h = hashlib.sha1(code_fingerprint().encode("utf-8"))
    h.update(spark.conf.get(RUN_NAMESPACE_CONF, "").encode("utf-8"))
    for path in paths:
        for entry in listing(spark, path):
            h.update(entry.encode("utf-8"))
    return h.hexdigest()[:20]
