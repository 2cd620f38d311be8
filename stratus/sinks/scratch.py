"""Intermediate tables of one job run, in the folder the whole cluster shares.

A written table cuts the lineage: a lost executor costs the tasks it ran, not
the steps before the table.  The folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Without the setting, a session that runs in one process gets a new
    temporary folder; on a cluster that would be a different folder on every
    machine, so the job stops instead.
    """
    root = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {SHARED_FOLDER_SETTING} to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="stratus-")
    spark.conf.set(SHARED_FOLDER_SETTING, root)
    return root


class Scratch:
    """Tables written and read back by one run, each under a name of its own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/{label}/{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read from the written files."""
        df.write.mode("errorifexists").parquet(self.path(name))
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and that nothing reads any more."""
        if name not in self._written:
            raise ValueError(f"{name!r} was not written by this run")
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)
