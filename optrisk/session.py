"""Session settings and the shared work folder.

``RECOMMENDED_CONF`` lists the settings the jobs are planned for: adaptive
execution (runtime broadcast of per-ticker tables, partition coalescing and
skew splitting), Arrow for the workbook reader and a disk-backed state
store for streaming state. Writers that rely on an overwrite mode set it
themselves.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: The JVM interprets methods of more bytes than this instead of compiling them. The valuation generated as one such
#: method takes about three times as long as in smaller ones.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")

RECOMMENDED_CONF = {
    METHOD_LIMIT[0]: METHOD_LIMIT[1],
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # The volume stream keeps every distinct raw row it has seen (no
    # watermark); RocksDB keeps that state on local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "optrisk", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The folder for lineage cuts and job outputs: the session's checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``) to storage every
    executor sees. Only a local session without one gets a fresh local
    folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="optrisk-work-"))
    return sc.getCheckpointDir()
