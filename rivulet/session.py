"""Session settings and the shared work folder.

Jobs that keep state or write outputs need a folder every executor can reach.
They use the folder the cluster names in ``spark.checkpoint.dir``. Only a
local session (tests, a laptop) may get a fresh temporary folder when the
setting is missing; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution (coalescing small
# shuffle partitions, splitting skewed join partitions), UTC session time and
# Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "rivulet",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a new temporary folder, which is then set on the session.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="rivulet-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def session_with_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """A new session of the same application with the settings made on ``spark``, and
    ``defaults`` for settings that were not made there."""
    session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if session.conf.get(key, None) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException:  # fixed for the whole application
                pass
    return session


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers.

    Operators that run Python on executors (pandas UDFs, table functions,
    state functions) pickle functions of this package by reference. The
    package is zipped once per application and added with ``addPyFile`` --
    the same as ``--py-files`` at submit time.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="rivulet-code-")
    archive = shutil.make_archive(os.path.join(folder, "rivulet"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="rivulet")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
