"""Per-batch snapshots of a running answer.

Micro-batch `n` writes the whole answer after that batch to
`<target>/batch-<n>`; a re-executed batch overwrites its own folder. Readers
take the newest complete snapshot (one with a `_SUCCESS` marker).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sinks.storage import remove_own_folder

_PREFIX = "batch-"


def snapshot_path(target: str, batch_id: int) -> str:
    return f"{target}/{_PREFIX}{batch_id:012d}"


def _complete_batches(spark: SparkSession, target: str) -> list[int]:
    """Batch ids of the snapshots holding a `_SUCCESS` marker, oldest first.

    Spark's readers skip files whose names start with `_`, so the markers are
    listed through the Hadoop file system of the target's path.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(_PREFIX) :]))
    return sorted(ids)


def latest_snapshot(
    spark: SparkSession, target: str, schema: T.StructType, before: int | None = None
) -> DataFrame | None:
    """The newest complete snapshot (older than batch `before` if given), or None."""
    ids = [i for i in _complete_batches(spark, target) if before is None or i < before]
    if not ids:
        return None
    return spark.read.schema(schema).parquet(snapshot_path(target, ids[-1]))


def write_snapshot(df: DataFrame, target: str, batch_id: int) -> None:
    """Write the answer after batch `batch_id`, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(snapshot_path(target, batch_id))


class SnapshotWriter:
    """Writes the snapshot of each batch and prunes the ones it wrote before.

    It keeps the newest two snapshots it wrote: a batch re-executed after a
    stop reads the one before it. Snapshots left by earlier runs are never
    touched.
    """

    def __init__(self, target: str):
        self.target = target
        self.written: list[int] = []

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        write_snapshot(df, self.target, batch_id)
        self.prune(df.sparkSession, batch_id)

    def prune(self, spark: SparkSession, batch_id: int) -> None:
        if batch_id not in self.written:
            self.written.append(batch_id)
        for old in [b for b in self.written if b < batch_id - 1]:
            remove_own_folder(spark, snapshot_path(self.target, old))
            self.written.remove(old)
