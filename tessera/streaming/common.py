"""Stream sources, checkpoint folders and sinks shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.store import output_root
from tessera.sources.tables import SCHEMAS


def stream_glob(path: str) -> str:
    """Glob for a folder of appended Parquet files, or for a single file ``x.parquet``.

    The file source needs a folder or a glob; bracketing the last character
    turns a plain path into a glob that matches the same file or folder.
    """
    if any(ch in path for ch in "*?["):
        return path
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the files under ``path`` with ``table``'s declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(stream_glob(path))


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Output and checkpoint folder of a streaming job for one source.

    The source path is part of the folder name, so the checkpoint of one source
    is never resumed against another.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/stream/{job}/{tag}"


def run_complete(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Run an aggregate stream until the input is drained, and return its result table.

    The aggregate state is checkpointed; each micro-batch writes the full result as a new version
    in a folder of its own, which a replayed batch rewrites. Readers take the last finished version, so they never meet a
    half-written table. A run keeps the last two of the versions it wrote.
    """
    spark, path, written = df.sparkSession, f"{folder}/{name}", []
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def sink(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{path}/version_{batch_id:09d}")
        batch.write.mode("overwrite").parquet(written[-1])
        if len(written) > 2:
            files.delete(hadoop.Path(written.pop(0)), True)

    q = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    finished = [f.getPath().getParent().toString() for f in files.globStatus(hadoop.Path(f"{path}/version_*/_SUCCESS"))]
    return spark.read.schema(df.schema).parquet(max(finished)) if finished else spark.createDataFrame([], df.schema)
