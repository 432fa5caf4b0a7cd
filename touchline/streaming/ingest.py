"""Streaming ingestion: landed rows of arriving lines through an exactly-once file sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.lines import short_lines
from touchline.operators.ingest import KIND, LANDED_SCHEMA, landed_rows


def start_ingest(lines: DataFrame, landed: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream landed rows to a file sink partitioned by kind.

    The file sink's commit log makes each micro-batch land exactly once; read
    the output through its root folder (`read_landed`) so only committed files
    are seen. `trigger` is passed to `DataStreamWriter.trigger`, e.g.
    {"availableNow": True} to process what has arrived and stop.
    """
    return (
        landed_rows(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(KIND)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start(landed)
    )


def start_quarantine(lines: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land only the short lines of a stream, unchanged and each exactly once."""
    return (
        short_lines(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
        .start(folder)
    )


def read_landed(spark: SparkSession, landed: str) -> DataFrame:
    """The landed rows of a streaming sink folder (committed files only)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(landed)
