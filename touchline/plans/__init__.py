"""Whole jobs: each reads its tables from a tables folder and returns a DataFrame.

A tables folder holds one Parquet dataset per table (`appearances.parquet`,
`appearance_lines.parquet`, `tournaments.parquet`). Jobs that write (reports,
ingestion, merges) put their targets under the session's shared folder
(`spark.checkpoint.dir`) unless given a target folder.
"""
