"""Session settings and the shared working folder.

Jobs that save tables or keep streaming progress need a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and only
chooses one (under the SQL warehouse folder) when the session leaves it unset,
as in local tests.
"""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings for a session that runs these jobs well: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time, and splits skewed join
# partitions (one customer or product may hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # For streams that keep a state for every key: RocksDB keeps
    # these on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and saved tables.

    Taken from ``spark.checkpoint.dir``. When the session has none (a core
    setting, fixed once the context starts), a folder under
    ``spark.sql.warehouse.dir`` is used and registered with
    ``SparkContext.setCheckpointDir``, so RDD checkpoints and the tables
    written here end up in the same place. Executors on other machines would each write to their
    own disk, so a cluster needs the setting unless its warehouse is on shared storage.
    """
    current = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, "") or ""
    if not current.strip():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and urlsplit(warehouse).scheme in ("", "file"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share; {warehouse} is local")
        current = warehouse.rstrip("/") + "/_tessera_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, folder: str) -> str:
    """Where jobs over the tables in ``folder`` keep tables that later runs build on."""
    return f"{shared_dir(spark)}/kept/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
