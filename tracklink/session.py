"""Session helpers: checkpoint folder, run folders and run stamps.

Jobs never change session settings they do not own. The checkpoint folder comes from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``); only a local-mode session without one
gets a fresh private folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.tracklink.output.dir"
STREAM_DIR_CONF = "spark.tracklink.stream.dir"
RUN_STAMP_CONF = "spark.tracklink.run.stamp"
RUN_STAMP_FORMAT = "%Y%m%d_%H%M%S"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tracklink",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session for single-machine runs and tests: AQE on, UI off, UTC time zone."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="tracklink-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor (once per application).

    Python UDFs and grouped-map functions refer to tracklink modules; a zip of the package is added
    with ``addPyFile`` so executors that do not have it installed can import it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tracklink-code-"), "tracklink.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Checkpoint ``df`` into the session's shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.tracklink.output.dir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tracklink-output"


def run_stamp(spark: SparkSession | None = None) -> str:
    """Run stamp ``yyyyMMdd_HHmmss``; ``spark.tracklink.run.stamp`` pins it for reruns."""
    if spark is not None:
        pinned = spark.conf.get(RUN_STAMP_CONF, None)
        if pinned:
            return pinned
    return _dt.datetime.now(_dt.timezone.utc).strftime(RUN_STAMP_FORMAT)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the output root for one run of one job step."""
    return f"{output_root(spark)}/{name}/{run_stamp(spark)}-{uuid.uuid4().hex[:8]}"


def stream_folder(spark: SparkSession, name: str) -> str:
    """Folder of a stream's progress, state and output.

    Below ``spark.tracklink.stream.dir`` it is the same for every run, so a restarted stream goes on where it
    stopped; without that setting each run has a new folder and reads everything.
    """
    configured = spark.conf.get(STREAM_DIR_CONF, None)
    return f"{configured.rstrip('/')}/{name}" if configured else fresh_folder(spark, name)
