"""DataFrame -> DataFrame queries over the appearance store and the landing lines.

Each function takes the input DataFrame(s) and parameters and returns a lazy
DataFrame; nothing is collected. Modules:

    questions   the seven questions of the report job and the row
                sets behind them
    tokens      token-level event statistics
    profiles    the questions over all teams and players at once, skew and
                name-quality profiles, approximate aggregates
    store       deduplication and merging of the appearance store
    landing     data-quality views of the raw landing lines
    ingest      landed rows: valid lines parsed, short lines quarantined
    tournaments the tournament summary
"""
