"""Hard negatives, vector codes and main texts against plain Python on small invented rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.hard_negatives import _BLOCK_DDL, _against_all, hard_negatives
from touchline.llm.main_text import between_surge_and_dive, extract_main_text
from touchline.llm.vector_codes import Codebook, compress_vectors

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label int, values string, row double, block int"
#: Rows that take no part: no vector, an empty one, missing or endless components, another length.
UNUSABLE = [None, [], [None] * 8, [NAN] * 8, [INF] + [0.0] * 7, [1.0]]


@pytest.fixture(scope="module")
def table():
    """Vectors with ties, repeated vectors and missing labels."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(420, 8)).astype(np.float32)
    vectors[50:90] = vectors[0]
    vectors[90] = 0
    labels = [None if i % 53 == 7 else int(x) for i, x in enumerate(rng.integers(0, 4, 420))]
    return [(i, v.tolist(), x) for i, (v, x) in enumerate(zip(vectors, labels, strict=True))] + [(1000 + i, v, 1) for i, v in enumerate(UNUSABLE)]


def frame(spark, table):
    """The rows with columns named like those that the operators add."""
    return spark.createDataFrame([(*row, "x", 0.5, 3) for row in table], SCHEMA)


def usable(table):
    return [r for r in table if r[1] and len(r[1]) == 8 and all(x is not None and abs(x) < INF for x in r[1])]


def negatives_by_hand(table, asks):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), x) for i, v, x in usable(table) if x is not None]
    for anchor, vector, label in rows:
        if not asks(anchor):
            continue
        scores = sorted((-int(v @ vector), i, x) for i, v, x in rows if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            found = [(i, -s) for s, i, x in scores if x != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            yield from ((anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(found, 1))


def test_hard_negatives(spark, table):
    found = hard_negatives(frame(spark, table), F.col("vec_id") % 10 == 0, block_rows=100).collect()
    expected = sorted(negatives_by_hand(table, lambda i: i % 10 == 0))
    assert len(expected) > 1000
    assert sorted(tuple(r) for r in found) == expected


def test_copies_of_anchors_are_not_broadcast(spark):
    """However small the anchors are, their copies for all blocks may not fit the driver."""
    blocks = spark.createDataFrame([(0, b"", b"", b"", b"", b"")], _BLOCK_DDL)
    found = _against_all((blocks, 1), (blocks, 1), None)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_hard_negatives_of_few_rows(spark):
    """Anchors with fewer positives and negatives than asked for; scores of 0 and below; no rows at all."""
    rows = [(0, [1.0] * 8, 1), (1, [1.0] * 8, 1), (2, [0.5] * 8, 2), (3, [-1.0] * 8, 1), (4, [0.0] * 8, 2), (5, [0.0] * 8, 1)]
    found = hard_negatives(frame(spark, rows), F.lit(True)).collect()
    assert sorted(tuple(r) for r in found) == sorted(negatives_by_hand(rows, lambda i: True))
    for empty in (frame(spark, rows).where("false"), frame(spark, [(1, None, 1)])):
        assert hard_negatives(empty, F.lit(True)).count() == 0


def codes_by_hand(table, entries, rounds=4):
    rows = sorted((i, np.floor(1024 * np.array(v, float)).astype(int).reshape(4, -1), x) for i, v, x in usable(table))
    vectors = np.array([r[1] for r in rows])
    books = vectors[:entries].copy()

    def assigned():
        apart = ((vectors[:, None] - books[None]) ** 2).sum(3)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        codes = assigned()[0]
        for part in range(4):
            for entry in set(codes[:, part]):
                own = vectors[codes[:, part] == entry, part]
                books[entry, part] = own.sum(0) // len(own)
    codes, errors = assigned()
    sums = {}
    for (_, _, label), error in zip(rows, errors.sum(1), strict=True):
        sums[label] = sums.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books.swapaxes(0, 1).ravel())).encode()).hexdigest()
    return [(i, "".join(f"{c:02x}" for c in code), error, sums[x], digest) for (i, _, x), code, error in zip(rows, codes, errors.sum(1), strict=True)]


@pytest.mark.parametrize("entries", [256, 30])
def test_vector_codes(spark, table, entries):
    found = compress_vectors(frame(spark, table), entries=entries).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == codes_by_hand(table, entries)


def test_vector_codes_of_few_rows(spark):
    """Fewer rows than entries, repeated rows, a length that isn't a multiple of the parts, no rows."""
    rows = [(1, [0.1] * 6, None), (1, [0.1] * 6, None), (2, [0.2] * 6, 1)]
    found = compress_vectors(frame(spark, rows)).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found] == [(1, "00000000", 0, 0)] * 2 + [(2, "02020200", 0, 0)]
    assert compress_vectors(frame(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("spread", [1, 100, 10**8])
def test_search_finds_the_nearest_entry(spread):
    """Clustered, scattered and very distant entries, with ties."""
    rng = np.random.default_rng(6)
    entries = rng.integers(-3, 4, (100, 4)) * spread + rng.integers(-2, 3, (100, 4))
    points = rng.integers(-4, 5, (2000, 4)) * spread
    own, apart = Codebook(entries).nearest(points, stride=8)
    expected = ((points[:, None] - entries) ** 2).sum(2)
    assert (own == expected.argmin(1)).all() and (apart == expected.min(1)).all()


# Web pages made up for the test.
STORY = "<p>" + "A long sentence of the story. " * 9 + "</p>"
PAGES = {
    f"<nav><a>Home</a></nav><article><header><h1>Head &amp; tail</h1></header>{STORY}<p>Short\n  one.<aside>More</aside><p>a&nbsp;&lt; b<br>c</article><footer>Us</footer>": "Head & tail\n{}\nShort one.\na < b c",
    f"<div id=logo>Daily</div><nav>x</nav><div class='post has-sidebar'><h1>Head</h1>{STORY}<div class=ad>Buy</div>End.</div><div class=comments>{STORY}</div><p>© Us</p>": "Head\n{}\nEnd.",
    f"<form action=/><script>'</p>' + '<p>no</p>'</script>{STORY}</form>": "{}",
    "<p>Open <b>tags<p>and<!-- a comment": "Open tags\nand",
    "1 < 2 & 3 &gt; 2": "1 < 2 & 3 > 2",
    "<title>Only a title</title><nav>Menu</nav>": "",
    "": "",
    None: "",
}


def test_main_texts(spark):
    pages = [*PAGES, *PAGES]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    story = ("A long sentence of the story. " * 9).strip()
    for r in table.select("page_id", extract_main_text(F.col("html")).alias("found")).collect():
        expected = PAGES[pages[r["page_id"]]].format(story)
        assert (r["found"]["text"], r["found"]["n_chars"]) == (expected, len(expected))
    assert table.where("false").select(extract_main_text(F.col("html"))).count() == 0


def test_a_very_long_page():
    from touchline.llm.main_text import main_text

    page = "<nav>" + "<li><a>x</a>" * 1000 + "</nav>" + "<p>Text.</p>" * 50_000 + "<i>" * 50_000 + "</b>" * 50_000
    assert main_text(page) == "\n".join(["Text."] * 50_000)


def test_surge_and_dive():
    assert between_surge_and_dive(np.array([5, 0, 0, 0, 90, 0, 0, 2, 0, 0, 0, 40])) == (4, 8)
    assert between_surge_and_dive(np.array([0, 7, 0])) == (1, 2)
    assert between_surge_and_dive(np.zeros(4, int)) == (0, 0)
