"""Where jobs put what they write: under the session's shared folder.

The shared folder is `spark.checkpoint.dir`, the location a cluster names for
data that every executor and the driver can reach.
"""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder: `spark.checkpoint.dir`, or the checkpoint folder set on its context."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, asked through the Hadoop file system API."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder path under the shared folder that no earlier call returned."""
    return f"{shared_dir(spark)}/touchline/{kind}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
