"""Stored tables whose rows are replaced by key, safely against stops.

A table is a folder of versions. Each holds the new rows of the keys that changed, and counts
once its `_SUCCESS` marker is written, which Spark does last. A stop during a write therefore
leaves the table as it was. A reader takes each key's rows from the newest version that has the
key. After `most_changes` versions of changes one holds the whole table, where reading starts
afresh. Versions are never changed, so a job can also read the table as it was at an earlier one.
One writer at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.schema import as_schema, empty_frame

_WHOLE, _CHANGES = "whole", "changes"


class VersionedTable:
    """The table of a folder: rows of `schema`, replaced by the columns of `key`.

    `deleted`, a condition on the rows, says which of them only state that a key has no rows.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, key: list[str], deleted: str = "false", most_changes: int = 16):
        self.spark, self.folder, self.schema, self.key, self.deleted, self.most_changes = spark, folder, as_schema(schema), key, deleted, most_changes

    def versions(self) -> list[tuple[int, str, str]]:
        """Number, kind and folder of the complete versions, oldest first. Names read `<number>-<kind>-<mark>`."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = []
        for status in fs.listStatus(root) if fs.exists(root) else []:
            path = status.getPath()
            if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
                number, kind, _ = path.getName().split("-")
                found.append((int(number), kind, path.toString()))
        return sorted(found)

    def newest(self) -> int:
        """The number of the newest version, 0 before there is any."""
        return max((number for number, _, _ in self.versions()), default=0)

    def _rows(self, until: int | None) -> tuple[DataFrame, int]:
        """The rows of all versions that count, with their `version`, and how many versions those are."""
        versions = [v for v in self.versions() if until is None or v[0] <= until]
        start = max((i for i, v in enumerate(versions) if v[1] == _WHOLE), default=0)
        rows = empty_frame(self.spark, self.schema).withColumn("version", F.lit(0))
        for i, (number, _, path) in enumerate(versions[start:]):
            own = self.spark.read.schema(self.schema).parquet(path).withColumn("version", F.lit(number))
            rows = own if i == 0 else rows.union(own)
        return rows, len(versions) - start

    def read(self, until: int | None = None) -> DataFrame:
        """The current rows, or those of version `until`."""
        rows, count = self._rows(until)
        if count > 1:
            newest = rows.groupBy(F.struct(*self.key).alias("_key")).agg(F.max("version").alias("_newest"))
            rows = rows.join(newest, F.struct(*self.key).eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_newest"))).select(*rows.columns)
        return rows.where(f"NOT ({self.deleted})").drop("version")

    def changed_keys(self, since: int) -> DataFrame:
        """The distinct keys whose rows may have changed after version `since`."""
        versions = [v for v in self.versions() if v[0] > since]
        keys = empty_frame(self.spark, self.schema).select(*self.key)
        for _, _, path in (v for v in versions if v[1] == _CHANGES):
            keys = keys.union(self.spark.read.schema(self.schema).parquet(path).select(*self.key))
        return keys.distinct()

    def changed_rows(self, since: int) -> int:
        """How many rows were written in changes after version `since`."""
        return sum(self.spark.read.schema(self.schema).parquet(path).count() for number, kind, path in self.versions() if number > since and kind == _CHANGES)

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Replace the rows of every key that `rows` has. `number` orders the new version, by default behind all others."""
        number = number or self.newest() + 1
        rows.select(*self.schema.names).write.parquet(f"{self.folder}/{number:09d}-{_CHANGES}-{uuid.uuid4().hex}")
        if self._rows(None)[1] > self.most_changes:
            self.read().write.parquet(f"{self.folder}/{number:09d}-{_WHOLE}-{uuid.uuid4().hex}")
