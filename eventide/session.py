"""Session helpers: the shared work folder and shipping this package to Python workers.

Stream checkpoints, table folders and sink outputs live under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on storage every executor and the driver can reach
(HDFS, S3, a shared mount). Only when the setting is absent and Spark runs in local mode does this
module pick a local scratch folder, so that a laptop or a test session works without set-up.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_shipped: set[str] = set()


def build_session(master: str = "local[8]", partitions: int = 8, app: str = "eventide",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC time, AQE on, Arrow batches, no web UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``; leave it out where the cluster names the folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, taken from ``spark.checkpoint.dir``.

    If the setting is missing, a local session gets a fresh scratch folder, used until the session
    ends; a cluster session raises, because a machine-local folder would not be visible to the
    executors. The result is a full URI, so every process resolves it alike.
    """
    context = spark.sparkContext
    value = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not value:
        if not re.match(r"local($|\[)", context.master):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder on shared storage")
        value = tempfile.mkdtemp(prefix="eventide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(value)
    return full_path(spark, value).rstrip("/")


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` as a URI with its scheme, resolved like Spark does (against the default file system)."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder path under the work folder for one run of ``job``.

    Every run gets its own folder, so a run never reads or overwrites what an earlier one left.
    """
    return f"{work_dir(spark)}/eventide/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system form of ``path`` if it is a local path, else None."""
    if path.startswith("file:"):
        return re.sub(r"^file:/*", "/", path)
    if "://" in path:
        return None
    return path


def open_new_file(folder: str, name: str):
    """A new text file ``name`` in ``folder``, opened for writing, on a local or remote file system.

    Remote folders (``hdfs://``, ``s3://`` and other URIs PyArrow knows) are reached through
    ``pyarrow.fs``, so executors can write where the driver reads.
    """
    import io

    from pyarrow import fs as pafs

    local = local_path(folder)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        return open(os.path.join(local, name), "w", encoding="utf-8")
    # Spark writes to S3 by s3a:// paths, PyArrow by s3:// ones.
    filesystem, root = pafs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    filesystem.create_dir(root, recursive=True)
    return io.TextIOWrapper(filesystem.open_output_stream(f"{root.rstrip('/')}/{name}"), encoding="utf-8")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark application.

    Pandas functions defined in this package are pickled by reference, so every Python worker
    must be able to import it. The package is zipped and added with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg_root = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="eventide-pkg-"), "eventide.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_root)))
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
