"""Reading and writing tables.

Tables live as ``<root>/<name>.parquet``. Jobs read them with the declared
schema, and fail at once if a declared column is absent. Checks and profiles
read them as they are stored, so that they see what a delivery really holds.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from storewise import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, if it has one."""
    stored, schema = read_stored(spark, root, name), schemas.TABLES.get(name)
    if schema is None:
        return stored
    if absent := [c for c in schema.names if c not in stored.columns]:
        raise ValueError(f"{table_path(root, name)} lacks the columns {', '.join(absent)}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with the columns that its files have."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written intermediate tables and job output.

    It is the session's ``spark.checkpoint.dir``, which on a cluster names
    shared storage visible to every executor. There is no other default, since
    a folder of one machine would lose what other machines write.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return value


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of a named job for one source path; reruns over that source reuse it."""
    digest = hashlib.sha1(os.path.normpath(source).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "storewise", job, digest)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "storewise", "scratch", f"{job}-{uuid.uuid4().hex}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made itself and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what a previous run wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Later passes over the result (model fitting iterates) read the written
    files instead of recomputing the plan, and a lost executor costs a
    re-read, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
