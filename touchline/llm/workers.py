"""Shipping this package to the Python workers, and typed Arrow batches back."""

import ctypes
import functools
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

from touchline.sinks.storage import new_folder

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give every executor this package, once per application, as `--py-files` would.

    Workers then import it by name, so module-level caches live as long as the
    worker and not just one task.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if os.path.isdir(root):
        import tempfile

        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as archive:
            for folder, _, names in os.walk(root):
                for name in sorted(names):
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        archive.write(path, os.path.relpath(path, os.path.dirname(root)))
        target = os.path.join(tempfile.mkdtemp(prefix="touchline-code-"), "touchline_code.zip")
        with open(target, "wb") as file:
            file.write(packed.getvalue())
        context.addPyFile(target)
    _SHIPPED.add(context.applicationId)


def release_memory() -> None:
    """Hand freed memory back to the system; workers outlive their tasks and share the executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(task: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """A function over a task's batches that releases memory when the task ends."""

    @functools.wraps(task)
    def run(batches):
        try:
            yield from task(batches)
        finally:
            release_memory()

    return run


def written(df, kind: str):
    """Write the rows to a new folder under the shared folder and read them back.

    Cuts the lineage: what follows is planned from the real size, and a lost
    executor costs a read instead of the whole computation.
    """
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch from arrays or lists, one per field of the schema."""
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
