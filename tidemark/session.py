"""Run-level settings read from the Spark session: the load clock and the shared work folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

AS_OF_CONF = "tidemark.asOf"


def to_utc(value: datetime | str) -> datetime:
    """Return ``value`` as an aware UTC datetime; naive values and ISO text are taken as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def resolve_as_of(spark: SparkSession, as_of: datetime | str | None = None) -> datetime:
    """The load time of this run.

    An explicit value wins. Otherwise the session setting ``tidemark.asOf`` is used; when it
    is unset the clock is read once and stored there, so every step of one run stamps the
    same instant.
    """
    if as_of is not None:
        return to_utc(as_of)
    stored = spark.conf.get(AS_OF_CONF, None)
    if stored:
        return to_utc(stored)
    now = datetime.now(timezone.utc)
    spark.conf.set(AS_OF_CONF, now.isoformat())
    return now


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; all staging goes below it.

    On a cluster it must be set (``spark.checkpoint.dir``). In local mode, where driver and
    executors share one machine, an unset folder is created once in the temp directory and
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-local-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and staging, unique per call."""
    return f"{work_root(spark)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, so later reads neither
    recompute it nor depend on an executor that may be lost."""
    work_root(df.sparkSession)
    return df.checkpoint()


_SHIPPED_CONF = "tidemark.shippedTo"
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows travel to Python workers in batches; without a limit in bytes, 10,000 long texts are one.
_BATCH_BYTES = 8 << 20


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Needed only by steps that run Python on executors (the paged API source and its replay).
    When the work folder is a file-system path the package is zipped there once per Spark
    application and added with ``addPyFile``; with a remote work folder the package is
    expected to be deployed with the application.

    Batches of rows sent to Python are also limited in bytes, unless the session sets a limit
    of its own, so the memory of an executor does not depend on the length of texts.
    """
    import os
    import zipfile

    if spark.conf.get(_BATCH_CONF, None) is None:
        spark.conf.set(_BATCH_CONF, str(_BATCH_BYTES))
    app = spark.sparkContext.applicationId
    if spark.conf.get(_SHIPPED_CONF, None) == app:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    shared = work_root(spark)
    if "://" in shared and not shared.startswith("file:"):
        # A cluster with a remote work folder: deploy the package with the application
        # (--py-files or an installed wheel), as any Spark dependency.
        return
    folder = shared[len("file:"):] if shared.startswith("file:") else shared
    local = f"{folder}/tidemark-pyfiles-{uuid.uuid4().hex[:12]}.zip"
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.join("tidemark", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(local)
    spark.conf.set(_SHIPPED_CONF, app)
