"""Structured Streaming jobs over landing lines as they arrive.

* `ingest`: valid lines to the appearance table, short lines to a quarantine,
  through a file sink partitioned by kind, whose commit log makes every
  micro-batch land exactly once across stops and restarts.
* `questions`: running answers (line count, a team's match counts and
  scorers, the earliest goals) kept up to date per micro-batch. Each
  micro-batch writes a complete snapshot of the answer to its own folder,
  named by batch id; a re-executed batch rewrites the same folder, so
  restarts neither lose nor double lines. No watermark is used: a late file
  is counted when it arrives.
* `missing_files`: files that are overdue, reported once each while the others
  arrive, and cleared when they come.
"""
