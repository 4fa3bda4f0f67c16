"""Where jobs write their tables.

Jobs write curated tables under the folder named by the session setting
``tessera.output.root`` when it is set; otherwise under the shared folder the
cluster names in ``spark.checkpoint.dir`` (falling back to
``spark.sql.warehouse.dir``), in a ``tessera`` subfolder. Writes overwrite the job's own table, so a rerun replaces
its output instead of appending duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


OUTPUT_ROOT_KEY = "tessera.output.root"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    explicit = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/tessera"


def table_location(spark: SparkSession, job: str, name: str) -> str:
    """Location of table ``name`` written by ``job``."""
    return f"{output_root(spark)}/{job}/{name}"


def write_table(df: DataFrame, spark: SparkSession, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing the previous run) and return the written table.

    Reading the table back cuts the lineage: later steps start from the files,
    so a lost executor does not force recomputing the whole upstream plan.
    """
    path = table_location(spark, job, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
