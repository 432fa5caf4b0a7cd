"""Expressions over the `event` string of an appearance.

Two readings of the event string exist side by side:

* The row-level reading the report questions use: a row "contains a goal"
  when the upper-case letter G occurs anywhere in it (so an own goal `OG11'`
  qualifies), the goal-marker count is the number of G characters, and the
  minute key is every ASCII digit of the string run together (`G3' G45'`
  gives 345; no digits or an int32 overflow give 2147483647).
* The token reading: a token is a run of upper-case ASCII letters (the code)
  directly followed by a digit run (the minute) and optionally by `+` and a
  digit run (added time). `G90+2'` is code G, minute 90, added 2.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.schema import MAX_MINUTE_KEY

# Code, minute and optional added time of one event token. A match can only
# start at the first letter of an upper-case run, because a shorter suffix of
# the run is never followed by a digit, so no look-behind is needed.
TOKEN_PATTERN = r"([A-Z]+)([0-9]+)(?:\+([0-9]+))?"

# Token minutes with more digits than this do not fit a bigint and become null.
MAX_MINUTE_DIGITS = 18

GOAL_CODE = "G"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_goal(event="event", marker: str = "G") -> Column:
    """True when the marker occurs in the event (case-sensitive); null for a null event."""
    return _col(event).contains(marker)


def goal_marks(event="event", marker: str = "G") -> Column:
    """Number of occurrences of a one-character marker in the event, as int.

    Computed as a length difference rather than a regex, which keeps it cheap
    on long event strings. Null for a null event.
    """
    if len(marker) != 1:
        raise ValueError("the goal marker must be a single character")
    e = _col(event)
    return (F.length(e) - F.length(F.replace(e, F.lit(marker), F.lit("")))).cast("int")


def minute_key(event="event") -> Column:
    """All ASCII digits of the event read as an int, 2147483647 when none or too large.

    Null only for a null event. `try_cast` keeps an overflow from failing the
    query under ANSI mode and turns it into the sentinel instead.
    """
    e = _col(event)
    digits = F.regexp_replace(e, r"[^0-9]", "")
    return F.when(e.isNotNull(), F.coalesce(digits.try_cast("int"), F.lit(MAX_MINUTE_KEY)))


def token_strings(event="event") -> Column:
    """The whole tokens of the event, left to right (`G90+2'` gives `G90+2`).

    One regex pass; the parts of each token are then read with plain string
    functions (`token_code`, `token_minute`, `token_added`).
    """
    return F.regexp_extract_all(_col(event), F.lit(TOKEN_PATTERN), 0)


# Upper-case ASCII letters, deleted from a token's head to leave its minute digits.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = "0123456789"


def token_code(token="token") -> Column:
    """The code of a token: its letters."""
    return F.translate(F.substring_index(_col(token), "+", 1), _DIGITS, "")


def token_minute(token="token") -> Column:
    """The minute of a token as a bigint; null when longer than 18 digits."""
    digits = F.translate(F.substring_index(_col(token), "+", 1), _LETTERS, "")
    return F.when(F.length(digits) <= MAX_MINUTE_DIGITS, digits.cast("bigint"))


def token_added(token="token") -> Column:
    """The added time after `+` as an int, null when there is none."""
    t = _col(token)
    return F.when(t.contains("+"), F.substring_index(t, "+", -1).try_cast("int"))


def token_codes(event="event") -> Column:
    """The codes of the event's tokens, left to right; null for a null event."""
    return F.regexp_extract_all(_col(event), F.lit(TOKEN_PATTERN), 1)


def goal_token_count(event="event", code: str = GOAL_CODE) -> Column:
    """Number of tokens whose code is exactly `code`, without exploding the row.

    Null for a null event (whatever the session's legacy `size(null)`
    setting), 0 for an event without such tokens.
    """
    e = _col(event)
    return F.when(e.isNotNull(), F.size(F.filter(token_codes(e), lambda c: c == code)))
