"""Where jobs keep checkpoints and the folders they write.

A cluster names a shared folder in `spark.checkpoint.dir`; every job run takes a
fresh, uniquely named folder under it and never removes anything it did not
create. A local session without that setting (a laptop, a test) gets a private
temporary folder instead; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running jobs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratewatch-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the named job."""
    return f"{scratch_root(spark)}/ratewatch/{name}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, in any store that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds, in any store that Spark reads; nothing if there is none."""
    if not is_folder(spark, path):
        return []
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return [found.getPath().getName() for found in files.listStatus(hadoop_path)]


def folder_size(spark: SparkSession, path: str) -> int:
    """The bytes of all files in a folder, in any store that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.getContentSummary(hadoop_path).getLength()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def materialize(df, name: str):
    """Write a DataFrame to a fresh folder under the checkpoint folder and read
    it back: the lineage is cut there, so a lost executor later in the job
    reruns from the written table, not from the raw input."""
    spark = df.sparkSession
    path = join_path(new_run_dir(spark, name), "data")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def durable(df):
    """The same rows, computed once and kept in the shared checkpoint folder.

    Use it for a result that several later steps read. The lineage is cut there,
    so losing an executor never repeats the work before it. Spark removes the
    files once the result is no longer referenced, if the session sets
    `spark.cleaner.referenceTracking.cleanCheckpoints`.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df, most_bytes: int = 8 << 20):
    """The same rows, marked for broadcast if they are few enough; otherwise a
    join with them shuffles. Measuring runs `df`, so pass a durable one."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df
