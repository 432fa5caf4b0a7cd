"""Match sheets and published tables: any batches, any order, stops in the middle, and a full recomputation by hand."""

import datetime as dt
import random

import pytest
from table_helpers import rows_of
from touchline.sinks.versions import VersionedTable


def invented_lines():
    """Files that resend and correct matches, with headers, short and repeated lines, on invented days."""
    rng, rows = random.Random(3), []
    for file in range(14):
        day = dt.datetime(2026, 1 + file % 3, 1 + rng.randrange(3), tzinfo=dt.timezone.utc)
        texts = ["round,match,team,coach,lineup,shirt,player,position,event", "short,line"]
        for match in rng.sample(range(9), 3):
            for team in ("AAA", " aaa", "BBB")[: rng.randrange(1, 4)]:
                texts += [f"{match % 3},{match},{team},C,S,{i},P{rng.randrange(4)}A,,G{rng.randrange(3)}'" for i in range(3)]
        texts.append(texts[-1])
        rows += [(1000 * file + i, f"f{file}.csv", i + 1, day + dt.timedelta(minutes=rng.randrange(9)), t) for i, t in enumerate(texts)]
    return rows


def sheets_by_hand(rows):
    arrived, listed, out = {}, {}, {}
    for _, file, _, at, _ in rows:
        arrived[file] = max(arrived.get(file, at), at)
    for line_id, file, line_no, _, text in rows:
        fields = text.split(",")
        if len(fields) >= 9 and fields[1].isascii() and fields[1].isdigit():
            listed.setdefault(fields[1], []).append((arrived[file], file, line_no, line_id, tuple(fields[:9])))
    for found in listed.values():
        newest = max(found)[:2]
        for _, file, _, line_id, fields in sorted(x for x in found if x[:2] == newest):
            out.setdefault((fields, file), line_id)
    return sorted(((line_id, *fields, file) for (fields, file), line_id in out.items()), key=repr)


def test_versions_replace_by_key(spark, scratch):
    table = VersionedTable(spark, scratch, "k string, v int", ["k"], deleted="v < 0", most_changes=3)
    assert table.read().count() == table.newest() == 0
    held = {}
    for i in range(6):
        new = {"a": [i, i + 1], str(i): [i], None: [i], **({"2": [-1]} if i == 4 else {})}
        held.update(new)
        table.replace(spark.createDataFrame([(k, v) for k, vs in new.items() for v in vs], "k string, v int"))
        # What a stopped write leaves: rows without the marker.
        spark.range(1).selectExpr("'a' AS k", "99 AS v").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/{i + 1:09d}-changes-stopped")
        assert rows_of(table.read()) == sorted(((k, v) for k, vs in held.items() for v in vs if v >= 0), key=repr)
    assert rows_of(table.read(1)) == sorted([("a", 0), ("a", 1), ("0", 0), (None, 0)], key=repr)
    assert {v[1] for v in table.versions()} == {"changes", "whole"}
    assert {r[0] for r in table.changed_keys(5).collect()} == {"a", "5", None}
