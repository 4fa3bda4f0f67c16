"""Tables that one job writes and reads again.

Multi-step jobs write each intermediate result as Parquet in the shared folder
named by ``spark.checkpoint.dir``: later steps start from the files, so a lost
executor costs one step and not the whole job, and nothing is computed twice.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_own_folder: str | None = None


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    Without ``spark.checkpoint.dir`` a single-process session gets a temporary
    folder; a cluster raises ``ValueError``, as its machines share no local disk.
    """
    global _own_folder
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    _own_folder = _own_folder or tempfile.mkdtemp(prefix="tessera-")
    return _own_folder


class Workspace:
    """A new folder for the tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}

    def location(self, name: str) -> str:
        """Where the table ``name`` of this run lies."""
        return f"{self.path}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._made[name] = self.location(name)
        df.write.parquet(self._made[name])
        return self.spark.read.schema(df.schema).parquet(self._made[name])

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
