"""Session helpers: recommended settings and the shared folder for checkpoints and scratch tables.

Joins against lookup tables are left to Spark's own size checks: a side is broadcast when its
estimated or (with adaptive execution) measured size is below
``spark.sql.autoBroadcastJoinThreshold`` / ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
and beyond that the join shuffles on its keys, with skewed partitions split at run time.
Explicit broadcast hints are used only for tables bounded by construction (one row per canton
of a closed list, one-row fits, a fixed grid of histogram bins).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins from run-time sizes,
# coalesces small shuffle partitions and splits skewed join partitions (one town or building
# may hold a large share of all readings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Target size of a shuffle partition after coalescing or skew splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits of the register: large enough to amortise task start, small enough to spill
    # rarely in the map-side aggregation.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Stream state is one entry per (building, town): keep it in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, conf: dict[str, str] | None = None) -> SparkSession:
    """Apply the recommended runtime settings (and any overrides) to a live session."""
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go there, so every executor can reach them and they
    outlive a lost executor. A checkpoint folder set on the ``SparkContext`` is used when the
    setting is missing; with neither, this raises.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


#: Scratch paths handed out by this process and not removed yet.
_handed_out: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder."""
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _handed_out.add(path)
    return path


def remove_scratch(spark: SparkSession, *paths: str) -> None:
    """Remove scratch tables that nothing reads any more; without ``paths``, all that this process made.

    Only paths from :func:`scratch_path` are accepted. Results that read from them must have been
    collected or written elsewhere before.
    """
    for path in paths or tuple(_handed_out):
        if path not in _handed_out:
            raise ValueError(f"not a scratch path of this process: {path}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _handed_out.remove(path)
