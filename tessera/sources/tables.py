"""Named input tables and the shared output area.

Jobs read their inputs as Parquet tables ``<data_dir>/<name>.parquet`` and write
side outputs (reports, quarantines, snapshots, models) below the folder that the
cluster configures as ``spark.checkpoint.dir``.  That folder is shared storage
on a cluster, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder (and make the package importable on executors)."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per SparkContext (``addPyFile``).

    Pandas UDFs and ``applyInPandas`` functions are pickled by reference, so the
    Python workers must be able to import ``tessera``.  Installed deployments
    already can; otherwise the package is zipped and added to the context.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="tessera-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "tessera"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session setting wins; a checkpoint folder set on the SparkContext is the
    fallback.  A local-mode session (one machine, e.g. a laptop or a test run)
    with neither gets a fresh private folder, recorded in the session so every
    later job reuses it.  On a cluster the setting is required: a machine-local
    folder would not be visible to other executors or survive their loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
            )
        root = os.path.join(tempfile.mkdtemp(prefix="tessera-local-"), "checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared root, e.g. ``output_path(spark, 'trading', 'report')``."""
    clean = [re.sub(r"[^A-Za-z0-9_.=-]", "_", p) for p in parts]
    return os.path.join(shared_root(spark), "tessera", *clean)


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]


def saved_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared root and read it back.

    Cuts the lineage of iterative jobs and keeps a result that several later steps
    use.  The data lives in shared storage, so it survives the loss of executors.
    """
    path = output_path(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
