"""Session-level helpers: shared work folders and shipping this package to workers.

Jobs that must write (GeoParquet outputs, layouts, quarantine folders, stream
checkpoints) put their files under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors.  Only a
local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    recorded in the session; any other session without it is an error, since
    executors could not see a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="geoloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_path(spark: SparkSession, *names: str) -> str:
    """A new folder path under the shared folder, unique to this call."""
    return "/".join([shared_dir(spark), "geoloom", *names, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not the work behind ``df``.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_out(scan: DataFrame) -> DataFrame:
    """Rows of a table scan, shared out if it has tasks for less than a quarter of the cores.

    For work that costs far more per row than sending it.  A large table's scan has
    enough tasks, and is left as it is.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 4 * scan.rdd.getNumPartitions() < cores else scan


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Python UDFs, Arrow functions and Python data sources run in worker
    processes; they import ``geoloom`` from the archive added here.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="geoloom-pkg-"), "geoloom.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _dirs, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(key)


def table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
