"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchline.llm import licenses, mixing, warc
from touchline.llm.components import components
from touchline.llm.fingerprints import compare_with_edits, fingerprints, likeness
from touchline.llm.languages import identify_language, train_language_model
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.neighbours import nearest_neighbours
from touchline.llm.packing import pack_pieces, plan_sequences, token_pieces, tokenizer_file
from touchline.llm.pieces import encode_pieces, piece_model_file
from touchline.llm.quality import quality_score, train_quality_model
from touchline.llm.scoring import score_documents

SCHEMA = "doc_id long, text string, score double, lang string, n long"
ODD = [None, "", " ", "\n\n", "a", "a", "word", "é 日本 \U0001f600", "x " * 20000, "y" * 50000, "▁ a▁b", "<|endoftext|> a"]


def frame(spark, texts, langs=None):
    """Documents with two more columns whose names operators also use."""
    rows = [(i, t, 0.5, langs[i] if langs else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


def test_languages(spark):
    rng = random.Random(1)
    words = {"aa": "the this that with ing of and".split(), "bb": "der die das und ein nicht ist".split(), "cc": "que los las una del por con".split()}
    langs = [rng.choice(sorted(words)) for _ in range(300)]
    docs = frame(spark, [sentences(rng, words[x], 20) for x in langs], langs)
    model = train_language_model(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", identify_language(F.col("text"), model).alias("x")).collect()
    assert sum(r["lang"] == r["x"]["lang"] for r in found) >= 99
    got = [r[0]["lang"] for r in frame(spark, [None, "", "12 !?", "die"]).select(identify_language(F.col("text"), model)).collect()]
    assert got == ["und", "und", "und", "bb"]


def test_nothing_learned_is_undetermined(spark, odd):
    model = train_language_model(odd)
    assert {r[0]["lang"] for r in odd.select(identify_language(F.col("text"), model)).collect()} == {"und"}


def test_quality(spark, odd):
    rng = random.Random(2)
    good = [rng.randrange(4) > 0 for _ in range(300)]
    texts = [sentences(rng, "one two three four five six seven".split(), 30) if g else "junk!! " * 9 + sentences(rng, ["WIN!!", "one", "$$$"], 20) for g in good]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    model = train_quality_model(docs, labels.where("doc_id < 200"))
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("p")).where("doc_id >= 200").collect()
    assert all((r["p"] >= 0.5) == good[r["doc_id"]] for r in scored)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(F.col("text"), model)).collect())
    assert train_quality_model(docs, labels.where("false")).weights.any() == np.False_


def test_license_expressions():
    assert licenses.read_expression("MIT OR GPL-3.0-only AND Apache-2.0") == (["mit", "gpl-3", "apache-2"], 0.1)
    assert licenses.read_expression("(MIT OR GPL-3.0-only) AND GPL-2.0+ WITH Classpath-exception-2.0")[1] == pytest.approx(0.6)
    assert [licenses.read_expression(x) for x in ("", "(MIT", "OR", "MIT )", "()", "see below", "the MIT")] == [None] * 7
    prose = {"MIT and the rest": ["mit"], "MIT with love": ["mit"], "MIT for all": ["mit"], "(Apache-2.0).": ["apache-2"], "MIT.": ["mit"], "BSD-3-Clause OR LicenseRef-Ours": ["bsd-3", "licenseref-ours"]}
    assert {x: licenses.read_expression(x)[0] for x in prose} == prose


def test_license_phrases_by_hand(spark):
    """Places and labels of the base phrases, found word by word, on random texts of their words."""
    rng = random.Random(12)
    parts = [*licenses.PHRASES, *"under the mit license apache version 2 cc by nc CC, BY-NC x é".split()]
    texts = [rng.choice(["-", "\n", " "]).join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(200)]
    found = frame(spark, texts).select("doc_id", licenses.scan_licenses(F.col("text")).alias("x")).select("doc_id", "x.*").collect()
    for r in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]]))
        places = sorted((i, x) for p, x in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(words), len(places), *ends)
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))


def test_license_scan(spark, odd):
    text = "Under the MIT\nLicense. SPDX-License-Identifier: Apache-2.0\nCC BY-NC, under the mit license under the mit license"
    rows = frame(spark, [text]).select(licenses.scan_licenses(F.col("text")).alias("x")).select("x.*").collect()
    assert tuple(rows[0]) == (21, 4, 0, 17, "cc-by-nc,mit", "apache-2,cc-by-nc,mit", 0.9)
    assert odd.select(licenses.scan_licenses(F.col("text")).alias("x")).where("x.n_base = 0 AND x.first_word IS NULL").count() == len(ODD)


def test_fingerprints(spark):
    prints = fingerprints(pa.array(ODD, pa.string()))
    assert prints[0] == prints[1] and prints[4] == prints[5] and len(set(prints[6:])) == len(ODD) - 6
    assert (likeness(prints, prints) == 1).all() and likeness(prints[6:7], prints[8:9])[0] < 0.5
    rows = {r["doc_id"]: r for r in compare_with_edits(frame(spark, ODD), rows_per_part=3).collect()}
    texts = [t or "" for t in ODD]
    for i, text in enumerate(texts):
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[i - 1][:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (rows[i]["n_chars"], rows[i]["fingerprint"]) == (len(text), prints[i])
    assert compare_with_edits(frame(spark, ODD).where("false")).count() == 0


def linked_by_hand(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for i, ours in enumerate(sets):
        for j in range(i):
            if ours and sets[j] and 100 * len(ours & sets[j]) >= percent * len(ours | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize(("words", "percent", "most_in_cell"), [(3, 90, 50_000), (5, 80, 50_000), (5, 80, 40)])
def test_near_duplicates(spark, words, percent, most_in_cell):
    """Chains of edits around the threshold, with cells small enough that common keys are split."""
    rng = random.Random(3)
    texts = ODD[:9] + ["A b", "a B", "a b c", "a b c"]
    for size in (12, 40, 120, 400):
        text = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(45):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(1 + size // 60, 3 + size // 40)):
                text[rng.randrange(size)] = f"w{rng.randrange(10**6)}"
    found = near_duplicates(frame(spark, texts), words, percent, most_in_cell).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == linked_by_hand(texts, words, percent)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 500L, 501L"))
    assert {(r["node"], r["component"]) for r in components(links).collect()} == {(i, 0) for i in range(300)} | {(500, 500), (501, 500)}


def test_packing(spark, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    pieces = pack_pieces(token_pieces(odd, tokenizer_file(), with_ids=True)).orderBy("sequence_id", "offset").collect()
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(ODD)}
    got, filled = {i: [] for i in expected}, Counter()
    for r in pieces:
        assert r["offset"] == filled[r["sequence_id"]] and r["length"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        filled[r["sequence_id"]] += r["length"]
        got[r["doc_id"]].append((r["start"], r["ids"]))
    assert max(filled.values()) <= 1024
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in got.items()} == expected


def test_plan_places_every_piece_once_with_little_padding():
    counts = np.random.default_rng(0).integers(0, 200, 1025)
    counts[0], counts[600] = 0, 40_000
    plan = plan_sequences(counts, 1024)
    placed = Counter()
    for length, first, behind, _, _ in plan:
        assert placed[length] == first
        placed[length] = behind
    assert all(placed[i] == n for i, n in enumerate(counts))
    counts[600] = 100
    sequences = max(s + b - f for _, f, b, s, _ in plan_sequences(counts, 1024))
    least = max((counts * np.arange(1025)).sum() / 1024, counts[513:].sum())  # no two long pieces fit together
    assert sequences <= 1.03 * least


def test_pieces_match_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=piece_model_file())
    for r in encode_pieces(odd, piece_model_file()).collect():
        assert r["ids"] == model.encode(ODD[r["doc_id"]] or "")
        assert r["round_trip"] or "▁" in ODD[r["doc_id"]]


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a", "<p>WARC/1.1\r\n\r\n</p>"), (1, None, "same"), (2, "http://c d", "same"), (4, "u", None), (5, "u", ""), (6, "u", "é" * 9000)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    rows = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    for page, _, html in pages:
        row, payload = rows[f"<urn:page:{page}>"], (html or "").encode()
        revisit = {2: "<urn:page:1>", 5: "<urn:page:4>"}.get(page)
        assert (row["record_type"], row["refers_to"]) == (("revisit", revisit) if revisit else ("response", None))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert bytes(row["payload"]) == (b"" if revisit else payload)


def test_archives_of_large_pages_repeated_rows_and_no_rows(spark, scratch):
    """A page of 50 MB, equal pages of 2 MB, a repeated row, a repeated page_id with another text, a row without page_id."""
    pages = [(1, "abcdefg\n", 6_250_000), (3, "é", 1_000_000), (2, "é", 1_000_000), (7, "a", 1), (7, "a", 1), (7, "b", 1), (None, "b", 1)]
    table = spark.createDataFrame(pages, "page_id long, first string, times int").selectExpr("page_id", "'u' AS url", "repeat(first, times) AS html", "first")
    warc.write_pages(table, f"{scratch}/warc")
    rows = warc.read_archives(spark, f"{scratch}/warc").selectExpr("record_id", "record_type", "refers_to", "payload_bytes", "sha(payload) AS sha").collect()
    found = sorted((r["record_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows if r["record_type"] == "response")
    assert found == [("<urn:page:1>", "response", None, 50_000_000), ("<urn:page:2>", "response", None, 2_000_000)] + [("<urn:page:7>", "response", None, 1)] * 3
    assert {r["sha"] for r in rows if r["payload_bytes"] == 50_000_000} == {hashlib.sha1(b"abcdefg\n" * 6_250_000).hexdigest()}
    revisits = sorted((r["record_id"], r["refers_to"]) for r in rows if r["record_type"] == "revisit")
    assert revisits == [("<urn:page:3>", "<urn:page:2>"), ("<urn:page:>", "<urn:page:7>")]
    warc.write_pages(table.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_salvage_of_damaged_archives():
    """Records with deliberately damaged bytes between sound ones."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    plain = record % 1 + (record % 2).replace(b": 5", b": 9") + record % 3 + b"noise" + record % 4
    found = list(warc.read_archive(plain))
    assert [r[3] for r in found if r[2] != "gap"] == ["<1>", "<3>", "<4>"]
    assert sum(r[1] for r in found) == len(plain) and found[0][0] == 0
    members = [gzip.compress(record % i) for i in range(3)]
    damaged = members[0] + members[1][:20] + b"\0\0\0\0" + members[1][24:] + members[2]
    found = list(warc.read_archive(damaged))
    assert [r[3] for r in found if r[2] != "gap"] == ["<0>", "<2>"] and any(r[2] == "gap" for r in found)


def test_salvage_of_written_archives(spark, scratch):
    """One byte of a written archive is deliberately damaged: only its own record is lost."""
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "concat('page ', sha2(string(id), 512)) AS html").coalesce(1)
    warc.write_pages(pages, f"{scratch}/warc")
    files = [r[0] for r in spark.read.format("binaryFile").load(f"{scratch}/warc").select("content").collect()]
    data = bytearray(max(files, key=len))
    whole = [r[3] for r in warc.read_archive(bytes(data))]
    data[len(data) // 2] ^= 0xFF
    found = list(warc.read_archive(bytes(data)))
    left = [r[3] for r in found if r[2] != "gap"]
    assert len(whole) > 10 and None not in whole
    assert len(left) >= len(whole) - 1 and set(left) <= set(whole) and any(r[2] == "gap" for r in found)


def test_records_before_damage_in_one_member():
    """Many records in one gzip member, made up for the test, with damaged bytes near its end."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: 64\r\n\r\n%s\r\n\r\n"
    packed = gzip.compress(b"".join(record % (i, hashlib.sha256(b"%d" % i).hexdigest().encode()) for i in range(400)))
    at = len(packed) * 9 // 10
    found = list(warc.read_archive(packed[:at] + b"\xff" * 40 + packed[at + 40 :]))
    assert [r[3] for r in found if r[2] != "gap"][:300] == [f"<{i}>" for i in range(300)]


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, block_rows=200).orderBy("query_id", "rank").collect()
    hits = 0
    for query in range(0, 700, 20):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(1)
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:20]
        got = [r for r in found if r["query_id"] == query]
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert all(r["score"] == pytest.approx(scores[r["vec_id"]]) for r in got)
        hits += len(set(best) & {r["vec_id"] for r in got})
    assert len(found) == 700 and hits >= 0.9 * 700
    assert nearest_neighbours(frame.where("false"), F.lit(True)).count() == 0


def test_likelihoods(spark):
    rng = random.Random(6)
    texts = ODD + [sentences(rng, "the cat sat on a mat and ran".split(), 30) for _ in range(60)] + ["zq xv kj wq " * 8]
    docs = frame(spark, texts)
    rows = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") < 60, mixing.train_mixing_model(docs.where("doc_id < 60"))).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for t in tokens[:60] for w in t)
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), counts.total())
    assert rows[0]["score"] == rows[1]["score"] and rows[4]["score"] == rows[5]["score"]
    last = len(texts) - 1
    assert rows[last]["score"] / len(texts[last]) < 2 * rows[last - 1]["score"] / len(texts[last - 1])


def test_what_was_learned_stays_known_in_a_large_corpus(spark):
    """Random letters, made up for the test: nothing but a long context tells the next one."""
    rng = np.random.default_rng(8)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)
    known = [rng.choice(letters, 300).tobytes().decode() for _ in range(20)]
    noise = [rng.choice(letters, 20_000).tobytes().decode() for _ in range(100)]
    docs = frame(spark, known * 3 + noise)
    rows = score_documents(docs.where("doc_id < 20"), F.lit(True), mixing.train_mixing_model(docs)).collect()
    assert len(rows) == 20 and max(-r["score"] / np.log10(2) / 300 for r in rows) < 2


def test_mixer_learns_from_long_texts(spark):
    rng = random.Random(9)
    docs = frame(spark, [sentences(rng, "the cat sat on a mat and ran".split(), 20_000) for _ in range(3)])
    mixer = mixing.train_mixing_model(docs).mixer
    assert np.ptp(mixer.weights[-1]) > 0.01
