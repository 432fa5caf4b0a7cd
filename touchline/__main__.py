"""Command line for the report and ingestion jobs.

    python -m touchline report-text <path> [--targets DIR] [--run-id ID] [--console]
    python -m touchline report-lines <tables_dir> [--targets DIR] [--run-id ID] [--console]
    python -m touchline report-table <tables_dir> [--targets DIR] [--run-id ID] [--console]
    python -m touchline ingest <tables_dir> --out DIR [--unit day|week|month]

Run it with spark-submit or a Python that has PySpark; the session comes from
the environment (`SparkSession.builder.getOrCreate()`), so master, memory and
`spark.checkpoint.dir` are set the usual way. A report run prints the number of
documents it wrote per collection.
"""

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, source in (
        ("report-text", "comma-separated text files: a file, folder or glob"),
        ("report-lines", "tables folder holding appearance_lines.parquet"),
        ("report-table", "tables folder holding appearances.parquet"),
    ):
        cmd = sub.add_parser(name, help=f"run the report job on {source}")
        cmd.add_argument("source", help=source)
        cmd.add_argument("--targets", help="folder for the result targets (default: under spark.checkpoint.dir)")
        cmd.add_argument("--run-id", help="run identifier; reuse it to restart a stopped run")
        cmd.add_argument("--console", action="store_true", help="also print the text and JSON reports")
    ingest = sub.add_parser("ingest", help="land the lines of a tables folder, exactly once")
    ingest.add_argument("source", help="tables folder holding appearance_lines.parquet")
    ingest.add_argument("--out", required=True, help="landed dataset folder; reuse it to resume")
    ingest.add_argument("--unit", choices=("day", "week", "month"), help="ingest in arrival intervals")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"touchline {args.command}").getOrCreate()
    from touchline.plans import ingest, reports

    if args.command == "ingest":
        ingest.ingest_appearance_files(spark, args.source, args.out, args.unit)
        landed = ingest.read_table(spark, args.out).count()
        print(f"appearance rows landed: {landed}")
        return 0
    job = {
        "report-text": reports.report_run_text,
        "report-lines": reports.report_run,
        "report-table": reports.report_run_table,
    }[args.command]
    docs = job(spark, args.source, targets=args.targets, run_id=args.run_id, console=args.console)
    for row in docs.groupBy("collection").count().orderBy("collection").toLocalIterator():
        print(f"{row['collection']}: {row['count']} documents")
    return 0


if __name__ == "__main__":
    sys.exit(main())
