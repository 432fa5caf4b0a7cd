"""Document quality from supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word and each
hashed character n-gram, and a softmax over that average gives the probability
of each class. Training is stochastic gradient descent in numpy on a bounded
sample of labelled documents. Averaging and the output layer are linear, so the
trained vectors fold into one number a feature and scoring reads each text once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.text import SPACES, gram_hashes, runs, segment_sums, word_hashes, word_spans
from touchline.llm.workers import ship_package

BITS = 14
ORDERS = (2, 3)
#: A word that stood so many words before also counts as an echo, whatever the word.
ECHOES = (1, 2, 3, 4, 6, 8)
_SIZE = (2 + len(ORDERS)) << BITS


@dataclass
class QualityModel:
    """`weights`: for each hashed feature, what it adds to the log-odds of good quality; `bias`: the log-odds of no features."""

    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray):
    """Words, their echoes and n-grams as feature numbers, each kind with its offsets by text."""
    starts, ends, firsts = word_spans(data, offsets, SPACES)
    words = word_hashes(data, starts, ends)
    yield (words >> np.uint64(64 - BITS)).astype(np.int64), firsts
    for i, back in enumerate(ECHOES):
        again = np.flatnonzero(words[back:] == words[:-back]) + back
        again = again[again - back >= firsts[np.searchsorted(firsts, again, side="right") - 1]]
        yield np.full(len(again), _SIZE - 1 - i), np.searchsorted(again, firsts)
    for i, n in enumerate(ORDERS, 1):
        grams, at = gram_hashes(data, offsets, n, BITS)
        yield grams.astype(np.int64) + (i << BITS), at


@F.arrow_udf(T.BinaryType())
def _sparse(texts: pa.Array) -> pa.Array:
    """The distinct features of each text and their shares, as little-endian pairs of uint32 and float32."""
    out = []
    for _, data, offsets in runs(texts):
        kinds = list(_features(data, offsets))
        for i in range(len(offsets) - 1):
            ids, counts = np.unique(np.concatenate([f[at[i] : at[i + 1]] for f, at in kinds]), return_counts=True)
            pairs = np.empty(len(ids), [("id", "<u4"), ("share", "<f4")])
            pairs["id"], pairs["share"] = ids, counts / max(1, counts.sum())
            out.append(pairs.tobytes())
    return pa.array(out, pa.binary())


def fit(rows: list[np.ndarray], labels: np.ndarray, width: int = 8, epochs: int = 5, rate: float = 60.0, seed: int = 0) -> QualityModel:
    """Train vectors of `width` numbers and the softmax layer over sparse documents and labels of 0 and 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (_SIZE, width)).astype(np.float32)
    output, bias = rng.normal(0, 0.3, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    steps, done, size = epochs * -(-len(rows) // 32), 0, 32
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), size):
            chosen = order[at : at + size]
            ids = np.concatenate([rows[i]["id"] for i in chosen])
            shares = np.concatenate([rows[i]["share"] for i in chosen])
            whose = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
            used, place = np.unique(ids, return_inverse=True)
            x = np.zeros((len(chosen), len(used)), np.float32)
            x[whose, place] = shares
            hidden = x @ vectors[used]
            scores = hidden @ output + bias
            scores = np.exp(scores - scores.max(1, keepdims=True))
            error = scores / scores.sum(1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            step = rate * (1 - done / steps) / len(chosen)
            back = error @ output.T
            output -= step / 20 * hidden.T @ error
            bias -= step / 20 * error.sum(0)
            vectors[used] -= step * (x.T @ back)
            done += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(documents: DataFrame, labels: DataFrame, most_documents: int = 4000) -> QualityModel:
    """Learn `quality` (0 or 1) of `labels` from the texts of `documents`, matched by `doc_id`.

    Trains on the `most_documents` labelled documents with the smallest hashes of
    their doc_id, so the driver's share is bounded and repeatable. Rows without a
    label or text are left out; with no documents of one of the two classes, every
    score is the share of the other.
    """
    ship_package(documents.sparkSession)
    chosen = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most_documents)
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", _sparse("text").alias("features")).toPandas()
    rows = rows.sort_values(["doc_id", "quality", "features"]).head(2 * most_documents)
    known = rows["quality"].to_numpy(np.int64)
    if len(set(known)) < 2:
        return QualityModel(np.zeros(_SIZE, np.float32), float(np.log((known.sum() + 1) / ((1 - known).sum() + 1))))
    return fit([np.frombuffer(x, [("id", "<u4"), ("share", "<f4")]) for x in rows["features"]], known)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is of good quality; a null counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, data, offsets in runs(texts):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for features, at in _features(data, offsets):
                total += segment_sums(model.weights[features], at, np.float64)
                count += np.diff(at)
            out.append(1 / (1 + np.exp(-(total / np.maximum(count, 1) + model.bias))))
        return pa.array(np.concatenate(out))

    return scored(text)
