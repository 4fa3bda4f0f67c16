"""Keyed merge of delivered batches into a curated Parquet table.

The target is partitioned into hash buckets of the key. Merging a batch
rewrites only the buckets the batch touches: old rows of those buckets whose
key is not in the batch are kept, the batch's rows (one per key) replace or
add the rest. The merged buckets are first written to a staging folder and
then swapped in with a dynamic partition overwrite, so the job never reads and
overwrites the same files at once. Replaying a batch gives the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS, table_path
from tessera.streaming.common import job_folder

BUCKET = "_bucket"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def merge_batch(spark: SparkSession, target: str, batch: DataFrame, key: str, buckets: int = 64) -> None:
    """Insert new keys and replace existing keys of ``target`` with ``batch``'s rows.

    ``buckets`` fixes the target's layout when it is first written; choose it so
    one bucket of the full table is a few hundred megabytes.
    """
    incoming = batch.dropDuplicates([key]).withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    cols = incoming.columns
    if path_exists(spark, target):
        current = spark.read.schema(incoming.schema).parquet(target)
        touched = incoming.select(BUCKET).distinct()
        kept = (
            current.join(touched, BUCKET, "left_semi")
            .join(incoming.select(key), key, "left_anti")
            .select(*cols)
        )
        merged = kept.unionByName(incoming)
    else:
        merged = incoming
    staging = f"{target}_staging"
    merged.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(staging)
    (
        spark.read.schema(incoming.schema).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(target)
    )


def read_merged(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The merged table without its bucket column."""
    return spark.read.parquet(target).select(*[f.split()[0] for f in schema.split(", ")])


def new_deliveries(spark: SparkSession, path: str, schema: str, ledger: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the files under ``path`` that ``ledger`` doesn't list, and the names of those files.

    Of rows with the same key, the one in the last file by name counts.
    """
    rows = spark.read.schema(schema).parquet(path).withColumn("_file", F.col("_metadata.file_path"))
    files = rows.select("_file").distinct()
    if path_exists(spark, ledger):
        files = files.join(spark.read.schema("_file string").parquet(ledger), "_file", "left_anti")
    files = spark.createDataFrame(files.collect(), "_file string")
    last = Window.partitionBy(key).orderBy(F.desc("_file"))
    fresh = rows.join(F.broadcast(files), "_file", "left_semi").withColumn("_place", F.row_number().over(last))
    return fresh.where("_place = 1").drop("_file", "_place"), files


def orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order files delivered since the last run into the curated order table keyed by order id.

    Each source has a target of its own and a ledger of merged files, written after the merge: a run that
    fails in between merges the same files again, which changes nothing.
    """
    schema, source = SCHEMAS["shop_orders"], table_path(root, "shop_orders")
    folder = job_folder(spark, "orders_upsert", source)
    fresh, files = new_deliveries(spark, source, schema, f"{folder}/merged_files", "order_id")
    if not files.isEmpty():
        merge_batch(spark, f"{folder}/shop_orders", fresh, "order_id")
        files.write.mode("append").parquet(f"{folder}/merged_files")
    return read_merged(spark, f"{folder}/shop_orders", schema)
