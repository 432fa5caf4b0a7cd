"""touchline: football appearance analytics on Spark DataFrames.

The package answers questions about player appearance records (one row per
player listed for one match): row counts per player and team, goal events,
exact-goal rows, the earliest goals, token-level event statistics, data
quality reports over the raw landing lines, and batch and streaming ingestion
of those lines. Every job is a declarative DataFrame plan, so Catalyst prunes
columns, pushes filters into Parquet and plans partial aggregation.

Layout:
    schema       column names and schemas of the tables and results
    functions    column expressions (goal flag, goal-marker count, minute key,
                 event tokens, name folding)
    sources      readers for the landing lines, appearance store and
                 tournament summary; line splitting and validation
    operators    DataFrame -> DataFrame queries
    sinks        append writers, idempotent run writers, text/JSON reports
    plans        whole jobs that read tables from a folder and return results
    streaming    Structured Streaming versions of the ingestion and questions
"""
