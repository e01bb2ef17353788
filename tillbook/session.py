"""Session settings and the shared work folder.

Every job that must write side outputs (new table versions, quarantines, model
files, streaming checkpoints) writes below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by the driver and all
executors, so lost executors can be replaced and lineage can be cut with
``DataFrame.checkpoint()``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Runtime settings the operators are written for.  Dates are calendar days in
#: UTC; adaptive execution re-plans joins at run time, splits skewed join
#: partitions and coalesces small shuffle partitions.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SQL_SETTINGS` to an existing session and return it."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "tillbook", master: str | None = None,
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SQL_SETTINGS` and the web UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**SQL_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    When the setting is absent and the session runs in local mode (tests, a
    laptop), a fresh folder is created and registered as the checkpoint folder.
    On a cluster a missing setting is an error, because a machine-local folder
    is not visible to the other nodes.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tillbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` below :func:`work_root`."""
    return f"{work_root(spark)}/tillbook/{job}/{uuid.uuid4().hex}"


_SHIPPED_TO: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """In local mode, ship this package to the Python workers once per application.

    Only the operators that run Python on executors, such as the stock guard and
    the Unicode normaliser, need it.  Local Python workers
    do not see the driver's import path, so the package is zipped on the
    machine and added with ``addPyFile``.  On a cluster the package must be
    installed on the executors or passed with ``--py-files``; nothing is
    shipped from the driver's disk there.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tillbook-pyfiles-"), "tillbook.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)
