"""Writers for results: plain appends, idempotent per-run writes and reports."""
