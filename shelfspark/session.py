"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shelfspark.outputDir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Files of a lineage cut go when nothing refers to its rows any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shelfspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there so that every executor of a
    cluster can read them. The setting must exist; jobs never invent a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.shelfspark.outputDir`` when set,
    else an ``output`` folder below the checkpoint root."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/shelfspark-output"


def job_dir(spark: SparkSession, job: str, source_dir: str, output_dir: str | None = None) -> str:
    """A per-job, per-source output folder, stable across reruns of the same
    library version (streaming checkpoints are only valid for the plan that
    wrote them, so a new version starts a fresh folder). The source counts as
    it is written, so the folder doesn't depend on where the driver runs."""
    if output_dir:
        return output_dir.rstrip("/")
    from shelfspark import __version__

    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{job}/v{__version__}-{tag}"
