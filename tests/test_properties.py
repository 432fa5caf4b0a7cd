"""Properties on random inputs: event expressions and duplicate-file detection against plain Python."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.functions.events import (
    goal_marks,
    goal_token_count,
    has_goal,
    minute_key,
    token_added,
    token_code,
    token_minute,
    token_strings,
)

ALPHABET = "GgOPYRSIMN0123456789+' é٣"
TOKEN = re.compile(r"([A-Z]+)([0-9]+)(?:\+([0-9]+))?")


def python_minute_key(event):
    digits = "".join(ch for ch in event if "0" <= ch <= "9")
    if not digits or int(digits) > 2147483647:
        return 2147483647
    return int(digits)


def python_tokens(event):
    out = []
    for m in TOKEN.finditer(event):
        minute = int(m.group(2)) if len(m.group(2)) <= 18 else None
        added = int(m.group(3)) if m.group(3) and int(m.group(3)) <= 2147483647 else None
        out.append((m.group(1), minute, added))
    return out


events = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=events)
def test_row_expressions_match_python(spark, batch):
    df = spark.createDataFrame([(e,) for e in batch], "event string")
    rows = df.select(
        "event",
        has_goal("event").alias("g"),
        goal_marks("event").alias("m"),
        minute_key("event").alias("k"),
        goal_token_count("event").alias("t"),
    ).collect()
    for r in rows:
        e = r["event"]
        assert r["g"] == ("G" in e)
        assert r["m"] == e.count("G")
        assert r["k"] == python_minute_key(e)
        assert r["t"] == sum(1 for code, _, _ in python_tokens(e) if code == "G")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=events)
def test_tokens_match_python(spark, batch):
    df = spark.createDataFrame([(i, e) for i, e in enumerate(batch)], "i int, event string")
    exploded = df.select("i", token_strings("event").alias("tokens")).selectExpr(
        "i", "posexplode(tokens) AS (p, token)"
    )
    got = {}
    for r in exploded.select(
        "i", "p", token_code("token").alias("c"), token_minute("token").alias("m"), token_added("token").alias("a")
    ).collect():
        got.setdefault(r["i"], []).append((r["p"], (r["c"], r["m"], r["a"])))
    for i, e in enumerate(batch):
        assert [t for _, t in sorted(got.get(i, []))] == python_tokens(e)


file_sets = st.lists(
    st.tuples(
        st.lists(st.sampled_from(["h", "a,1", "b,2", ""]), min_size=1, max_size=4),
        st.integers(min_value=1, max_value=3),
        st.booleans(),
    ),
    min_size=1,
    max_size=7,
)
