"""Where jobs keep durable intermediate files.

Jobs that materialise an intermediate result (a keyed trip table, a staging
snapshot, a streaming checkpoint) write it below the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``, so that any executor can read it
back after a failure.  Only a local-mode session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable intermediates."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS or an object store) so intermediates survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starforge-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starforge/{purpose}-{uuid.uuid4().hex[:12]}"


def write_compactly(df: DataFrame, path: str, folder_col: str | None = None) -> None:
    """Write ``df`` as Parquet files whose encodings suit ids that rise from row to row:
    a star repeats each id in all its tables.  With ``folder_col``, each of its values
    becomes a folder that is added to ``path``."""
    writer = df.write.option("parquet.writer.version", "v2").option("compression", "zstd")
    if folder_col:
        writer = writer.partitionBy(folder_col).mode("append")
    writer.parquet(path)


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that several
    uses of it don't repeat the work behind it."""
    path = new_run_dir(df.sparkSession, purpose)
    write_compactly(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python I/O can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_code(*modules) -> None:
    """Send the given modules' functions to Python workers by value.

    Python callables that run inside tasks (pandas functions, streaming state
    functions) are then pickled with their code, so workers need not import
    this package from the driver's path.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (and only such
    a folder: callers pass paths they got from ``new_run_dir``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)
