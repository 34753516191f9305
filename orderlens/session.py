"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder.  Outputs go under ``orderlens.output.dir``
when the session sets it, else under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); streaming checkpoints always live under the latter.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "orderlens.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings a job relies on; applied by build_session and safe on any cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes.  Row-level shuffles
# (latest version per order, duplicate report, upsert merges) move close to the
# whole feed, so the shuffle must start with enough partitions: adaptive
# execution can merge small partitions after the fact but never splits a large
# one outside joins.  Start high and let it coalesce to ~256 MB partitions.
LARGE_CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    # RocksDB keeps the state of streaming aggregations off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None, large_cluster: bool = False) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``large_cluster`` adds :data:`LARGE_CLUSTER_CONF`; explicit ``conf`` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**RECOMMENDED_CONF, **(LARGE_CLUSTER_CONF if large_cluster else {})}
    for k, v in {**base, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Without it, a folder under ``orderlens.output.dir`` is used when that is set;
    with neither, there is no shared place to keep state and this raises.
    """
    d = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        out = spark.conf.get(OUTPUT_DIR_CONF, None)
        if out:
            return os.path.join(out.rstrip("/"), "_checkpoints")
        raise RuntimeError(
            f"neither {CHECKPOINT_DIR_CONF} nor {OUTPUT_DIR_CONF} is set; name a shared folder"
        )
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs (CSV exports, partitioned facts, stream results)."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    return d.rstrip("/") if d else os.path.join(checkpoint_root(spark), "orderlens-output")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(checkpoint_root(spark), "orderlens", *parts)


def materialize(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the result.

    Used for small intermediate results (aggregates, lookup tables, model
    cells) that later steps read more than once: the rows are written once to
    reliable storage, lineage is cut, and a lost executor costs a re-read rather
    than a recomputation from the source.  When the session names no checkpoint
    folder but does name an output folder, a folder under it is used.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_path(df.sparkSession, "rdd"))
    return df.checkpoint(eager=True)
