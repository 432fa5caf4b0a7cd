"""Jobs that append results to targets: plain appends and document collections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import questions as q
from touchline.plans.reports import WRITTEN, ReportParams, answers
from touchline.sinks.storage import new_folder
from touchline.sinks.targets import append, as_documents, read_target
from touchline.sources.tables import read_appearances


def append_result(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    team: str = "BRA",
) -> DataFrame:
    """Append the team's scorers twice to a target and read the target back.

    Each append keeps what the target held, so every row appears twice.
    """
    target = target or new_folder(spark, "append")
    result = q.team_scorers(read_appearances(spark, tables_dir), team)
    append(result, target, fmt, options)
    append(result, target, fmt, options)
    return read_target(spark, target, result.schema, fmt, options)


def document_store_append(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "json",
    options: dict | None = None,
    root: str | None = None,
    params: ReportParams = ReportParams(),
) -> DataFrame:
    """Append each written result as documents to its collection of a document store.

    With a document-store connector (for example `fmt="mongodb"` and the
    connection in `options`), each result goes to the collection named after
    it through the connector's `collection` option. Without one, a collection
    is a folder of JSON documents under `root`. Returns the documents the
    collections hold afterwards, read back through the same format.
    """
    a = read_appearances(spark, tables_dir)
    results = answers(a, q.line_count(a), params)
    path_based = fmt in ("json", "parquet", "orc", "avro", "text", "csv")
    root = root or (new_folder(spark, "documents") if path_based else None)
    parts = []
    for name, _ in WRITTEN:
        collection = params.collection(name)
        opts = dict(options or {})
        target = f"{root}/{collection}" if path_based else None
        if not path_based:
            opts["collection"] = collection
        append(results[name], target, fmt, opts)
        back = read_target(spark, target, results[name].schema, fmt, opts) if target else (
            spark.read.format(fmt).schema(results[name].schema).options(**opts).load()
        )
        parts.append(as_documents(back, collection))
    return reduce(DataFrame.unionByName, parts)
