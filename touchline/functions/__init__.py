"""Column expressions shared by the questions."""

from touchline.functions.events import (
    TOKEN_PATTERN,
    goal_marks,
    goal_token_count,
    has_goal,
    minute_key,
    token_added,
    token_code,
    token_minute,
    token_strings,
)

__all__ = [
    "TOKEN_PATTERN",
    "goal_marks",
    "goal_token_count",
    "has_goal",
    "minute_key",
    "token_added",
    "token_code",
    "token_minute",
    "token_strings",
]
