"""Spark session and shared-folder helpers.

Jobs that keep state (model versions, the rating log, stream checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster. Only a local-mode session that
has no such setting gets a private folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this library relies on. Callers that build their own
# session should carry these over; everything else is left to the cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "cinefm", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh private folder; a cluster session without it is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cinefm-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    path = os.path.join(_strip_scheme(checkpoint_root(spark)), "cinefm", name, uuid.uuid4().hex)
    if _is_local_path(path):
        os.makedirs(path, exist_ok=True)
    return path


def attempt_path(parent: str, name: str) -> str:
    """A folder name under ``parent`` that no earlier attempt can have used.

    Writers never overwrite or delete: each attempt writes a fresh folder,
    and a commit marker names the folder that counts. Folders of failed
    attempts are left for the operator to inspect or clear.
    """
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _is_local_path(path: str) -> bool:
    return "://" not in path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers.

    Tasks that run pandas code import ``cinefm`` on the workers. A cluster
    installs the package with the job (``--py-files`` or an environment);
    a local session gets a zip of the package added once per application.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="cinefm-py-"), "cinefm.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
