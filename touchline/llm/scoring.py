"""Log-probabilities of whole documents, under the mixing model and under word frequencies.

The texts are stored in chunks. A chunk asks for its distinct words and byte sequences, as
sorted numbers, and each slice of their range is answered in one place for all chunks. So a
word that stands in every document counts once a chunk, and no table of all words is ever
in one task.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.mixing import MixingModel, ask, bits_for, gram_costs, text_bits
from touchline.llm.text import LOWER, SPACES, runs, word_hashes, word_spans
from touchline.llm.workers import batch, releasing, ship_package, written

_U = np.uint64
#: Stands for the end of a text, which no word equals.
_END = _U(0x0E0F0D0A0C0B0907)
_CHUNKS = pa.schema([("chunk", pa.int64()), ("ids", pa.binary()), ("trains", pa.binary()), ("offsets", pa.binary()), ("size", pa.int64()), ("text", pa.binary()), ("words", pa.int64())])
_SLICES = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("words", pa.binary()), ("trained", pa.binary())])
_TOTALS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("size", pa.int64()), ("counts", pa.binary()), ("distinct", pa.int64()), ("tokens", pa.int64())])
_SCORES = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _small(counts: np.ndarray) -> bytes:
    """Counts as 32-bit integers, or 64-bit ones where one needs it; `_counts` reads them for a known length."""
    return counts.astype("<u8" if len(counts) and counts.max() >> 32 else "<u4").tobytes()


def _counts(raw: bytes, length: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // length if length else 4}").astype(np.int64)


def _count_slice(table: pa.Table) -> pa.Table:
    """For each chunk's words of one slice, how often all training texts have them."""
    words = [np.frombuffer(x.as_py(), _U) for x in table.column("words")]
    trained = [_counts(x.as_py(), len(w)) for x, w in zip(table.column("trained"), words, strict=True)]
    flat, counts = np.concatenate(words), np.concatenate(trained)
    order = np.argsort(flat, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], flat[order][1:] != flat[order][:-1]]))
    sums = np.add.reduceat(counts[order], first)
    total = np.empty(len(flat), np.int64)
    total[order] = np.repeat(sums, np.diff(np.append(first, len(flat))))
    cuts = np.cumsum([len(w) for w in words])[:-1]
    once = [0] * (len(words) - 1)
    columns = [table.column("bucket"), table.column("chunk"), pa.array([len(w) for w in words]), pa.array([_small(x) for x in np.split(total, cuts)], pa.binary())]
    return pa.table([*columns, pa.array([int((sums > 0).sum()), *once]), pa.array([int(sums.sum()), *once])], schema=_TOTALS)


def _texts(offsets: bytes, size: int, text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a stored chunk."""
    data = pa.decompress(text, size, "zstd", asbytes=True) if size else b""
    return np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct tokens of a chunk, where each begins among all its tokens in order, and the text of each of those."""
    size, lower = len(offsets) - 1, LOWER[data]
    starts, ends, firsts = word_spans(lower, offsets, SPACES)
    hashes = np.concatenate([word_hashes(lower, starts, ends), np.full(size, _END)])
    whose = np.concatenate([np.repeat(np.arange(size), np.diff(firsts)), np.arange(size)])
    order = np.argsort(hashes, kind="stable")
    hashes, whose = hashes[order], whose[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], first, whose


def score_documents(documents: DataFrame, training: Column, model: MixingModel) -> DataFrame:
    """Score every document; word frequencies are learned from the rows where `training` holds.

    A document's tokens are its words (runs of anything but ASCII white space, A-Z in
    lower case) and one end. `base_score` adds up log10((c + 1) / (N + V + 1)) over them,
    with c the token's count in the training rows, N all tokens there and V the distinct
    ones; `n_known` counts tokens with c > 0. `score` is the model's log10 probability of
    the text. A null text counts as empty.
    """
    ship_package(documents.sparkSession)

    @releasing
    def chunks(batches):
        for rows in batches:
            trains = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
            ids = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at, data, offsets in runs(rows.column(1), 1 << 22, 1 << 16):
                chunk, own = int.from_bytes(os.urandom(7), "little"), slice(at, at + len(offsets) - 1)
                text = pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""
                yield batch(_CHUNKS, [chunk], [ids[own].tobytes()], [trains[own].tobytes()], [offsets.astype(np.int64).tobytes()], [len(data)], [text], [len(_words(data, offsets)[0])])

    rows = documents.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(training, F.lit(False)).alias("trains"))
    stored = written(rows.mapInArrow(chunks, "chunk bigint, ids binary, trains binary, offsets binary, size bigint, text binary, words bigint"), "text-chunks")
    total = stored.agg(F.sum("words").alias("words"), F.sum("size").alias("size")).first()
    slices, bits = max(4, int(np.ceil(np.log2(1 + (total["words"] or 0) / 1_000_000)))), bits_for(total["size"] or 0)

    @releasing
    def deal(batches):
        for rows in batches:
            for chunk, trains, *text in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                words, first, whose = _words(*_texts(*text))
                trained = np.add.reduceat(np.frombuffer(trains, bool)[whose].astype(np.int64), first)
                bucket = words >> _U(64 - slices)
                cuts = np.searchsorted(bucket, np.arange((1 << slices) + 1, dtype=_U))
                used = np.flatnonzero(np.diff(cuts))
                spans = [(cuts[b], cuts[b + 1]) for b in used]
                yield batch(_SLICES, used, [chunk] * len(used), [words[a:b].tobytes() for a, b in spans], [_small(trained[a:b]) for a, b in spans])

    @releasing
    def ask_costs(batches):
        for rows in batches:
            for chunk, *text in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                yield ask(chunk, *_texts(*text), bits)

    dealt = stored.select("chunk", "trains", "offsets", "size", "text").mapInArrow(deal, "bucket bigint, chunk bigint, words binary, trained binary")
    counted = written(dealt.groupBy("bucket").applyInArrow(_count_slice, "bucket bigint, chunk bigint, size bigint, counts binary, distinct bigint, tokens bigint"), "word-counts")
    sums = counted.agg(F.sum("distinct").alias("distinct"), F.sum("tokens").alias("tokens")).first()
    distinct, tokens = sums["distinct"] or 0, sums["tokens"] or 0

    asked = written(stored.select("chunk", "offsets", "size", "text").mapInArrow(ask_costs, "bucket bigint, chunk bigint, grams binary, counts binary"), "asked-grams")
    costs = gram_costs(asked, bits, model)

    @releasing
    def scores(batches):
        for rows in batches:
            for ids, offsets, size, text, slices_of, costs_of in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                data, offsets = _texts(offsets, size, text)
                ids, (_, first, whose) = np.frombuffer(ids, np.int64), _words(data, offsets)
                counts = np.concatenate([_counts(x["counts"], x["size"]) for x in sorted(slices_of, key=lambda x: x["bucket"])])
                counts = np.repeat(counts, np.diff(np.append(first, len(whose))))
                n, known = np.bincount(whose, minlength=len(ids)), np.bincount(whose[counts > 0], minlength=len(ids))
                base = np.bincount(whose, np.log10(counts + 1.0), len(ids)) - n * np.log10(tokens + distinct + 1.0)
                taken = text_bits(data, offsets, bits, [x["counts"] for x in sorted(costs_of, key=lambda x: x["bucket"])])
                yield batch(_SCORES, ids, n, known, np.full(len(ids), tokens), base, taken * -np.log10(2))

    by_chunk = counted.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "size", "counts")).alias("slices"))
    costs = costs.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "counts")).alias("costs"))
    whole = stored.join(by_chunk, "chunk").join(costs, "chunk").select("ids", "offsets", stored["size"], "text", "slices", "costs")
    columns = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return whole.mapInArrow(scores, columns)
