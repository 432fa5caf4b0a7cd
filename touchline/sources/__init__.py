"""Readers for the landing lines, the appearance store and the tournament summary."""
from touchline.sources.tables import read_appearances, read_lines, read_tournaments, table_path

__all__ = [
    "read_appearances",
    "read_lines",
    "read_tournaments",
    "table_path",
]
