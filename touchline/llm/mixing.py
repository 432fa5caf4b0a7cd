"""A byte-level language model that mixes several bit predictors.

Each order of context, one to five bytes, predicts the bits of the next byte from how often
the training corpus continued that context in each way. A logistic mixer combines the
predictions; which weights it uses is decided by how much is known about the longest
context. Its result is refined by a table of what really followed such predictions.

The counts are exact and grow with the corpus, so they stay in a table. It is dealt by the
last three bytes of the context: all longer contexts of a byte then lie in one part, and a
part is bounded by what can stand around three bytes. Shorter contexts are few enough to go
to every task. Mixer and refinement are learned from every byte of the corpus, each with
itself taken out of the counts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import LOWER, mixed, runs
from touchline.llm.workers import batch, releasing, ship_package, written

_U = np.uint64
ORDERS = 5
_SHORT = 2
_MOST_GRAMS = 2_000_000
_BLOCK = 1 << 16
_GATES, _STEPS = 4 * ORDERS + 1, 24
_START = 0.3
_COUNTED = pa.schema([("bucket", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
_COUNTED_SQL = "bucket bigint, grams binary, counts binary"
_SUMS = pa.schema([("sums", pa.binary())])
_ASKED = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
_ASKED_SQL = "bucket bigint, chunk bigint, grams binary, counts binary"


def squeezed(values: np.ndarray) -> bytes:
    """Integers from 0 on, compressed byte place by byte place; `restored` reads them."""
    places = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(places, "zstd", asbytes=True)


def restored(raw: bytes) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    places = np.frombuffer(pa.decompress(raw[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(places.reshape(8, size).T).view("<u8").ravel()


def _packed(grams: np.ndarray) -> bytes:
    return squeezed(np.diff(grams, prepend=_U(0)))


def _grams(raw: bytes) -> np.ndarray:
    return np.cumsum(restored(raw), dtype=_U)


def bits_for(size: int) -> int:
    """Bits of the bucket number for texts of so many bytes."""
    return max(4, int(np.ceil(np.log2(1 + size / (1 << 25)))))


def _bucket(grams: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(grams) >> _U(64 - bits)).astype(np.int64)


def _part(grams: np.ndarray, bits: int) -> np.ndarray:
    """The bucket of the last three bytes of context."""
    return _bucket(grams >> _U(8) & _U(0xFFFFFF), bits)


def _deal(bucket: np.ndarray, *columns: np.ndarray) -> tuple:
    """The buckets that occur, and the slices of each column by bucket, in their old order."""
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    return used, *[np.split(column[order], first[1:]) for column in columns]


def grams_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte in lower case behind the five before it, as one integer, and the offsets by text.

    Every text ends with a byte 0, and bytes before its start count as 0.
    """
    texts = len(offsets) - 1
    at = offsets + np.arange(texts + 1)
    padded = np.zeros(at[-1], np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(texts), np.diff(offsets))] = LOWER[data]
    grams = padded.astype(_U)
    for i in range(1, ORDERS + 1):
        grams[i:] |= padded[:-i].astype(_U) << _U(8 * i)
    for i in range(ORDERS):
        early = at[:-1] + i
        early = early[early < at[1:]]
        grams[early] &= _U((1 << 8 * (i + 1)) - 1)
    return grams, at


def _distinct(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values without repeats, with how often each occurs or the sum of its counts."""
    if counts is None:
        values = np.sort(values)
    else:
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
    first = np.flatnonzero(np.concatenate([[len(values) > 0], values[1:] != values[:-1]]))
    return values[first], np.diff(np.append(first, len(values))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def _counted(bucket: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    used, grams, counts = _deal(bucket, grams, counts)
    return batch(_COUNTED, used, [_packed(x) for x in grams], [squeezed(x) for x in counts])


def _read(grams: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The grams of several rows with their counts summed."""
    if not grams:
        return np.zeros(0, _U), np.zeros(0, np.int64)
    return _distinct(np.concatenate([_grams(x) for x in grams]), np.concatenate([restored(x).astype(np.int64) for x in counts]))


def _merge(table: pa.Table) -> pa.Table:
    grams, counts = _read(table.column("grams").to_pylist(), table.column("counts").to_pylist())
    return pa.table([table.column("bucket")[:1], pa.array([_packed(grams)], pa.binary()), pa.array([squeezed(counts)], pa.binary())], schema=_COUNTED)


class Contexts:
    """What followed the contexts of one part: for each order its grams, and running sums of their counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray]):
        self.orders = []
        for order in range(1, ORDERS + 1):
            mask = _U((1 << 8 * (order + 1)) - 1)
            known, seen = short if order <= _SHORT else (grams, counts)
            known, seen = _distinct(known & mask, seen)
            self.orders.append((mask, known, np.concatenate([[0], np.cumsum(seen)])))

    def seen(self, grams: np.ndarray) -> np.ndarray:
        """How often each order's context was followed by the first 0 to 8 bits of the last byte (orders x 9 x grams)."""
        out = np.empty((ORDERS, 9, len(grams)), np.int64)
        for own, (mask, known, sums) in zip(out, self.orders, strict=True):
            asked, back = np.unique(grams & mask, return_inverse=True)
            for i in range(9):
                rest = _U(8 - i)
                low = asked >> rest << rest
                own[i] = (sums[np.searchsorted(known, low + (_U(1) << rest))] - sums[np.searchsorted(known, low)])[back]
        return out


def _features(seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit of each gram (bits x grams, flat): what each order holds for it as a logit, and its gate."""
    before, after = seen[:, :-1], seen[:, 1:]
    inputs = np.log((after + 0.4) / (before - after + 0.4)).reshape(ORDERS, -1).T
    return np.ascontiguousarray(inputs), _gate(before.reshape(ORDERS, -1).T)


def _gate(seen: np.ndarray) -> np.ndarray:
    """The longest known order and how often it was seen (1, 2 to 3, 4 to 15, more); 0 for nothing known."""
    order = ORDERS - 1 - np.argmax(seen[:, ::-1] > 0, axis=1)
    known = np.searchsorted([1, 2, 4, 16], seen[np.arange(len(seen)), order], side="right")
    return np.where(known > 0, 4 * order + known, 0)


@dataclass
class Mixer:
    """Mixer `weights` by gate, and `refined` logits by the bits before (node) and the step of the mixed logit."""

    weights: np.ndarray
    refined: np.ndarray

    def mix(self, grams: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each bit of the last bytes: the logit of a one, its cell in the refinement, and the bit."""
        inputs, gate = _features(seen)
        last, place = (grams & _U(255)).astype(np.int64), np.arange(8)[:, None]
        node, bit = (1 << place | last >> (8 - place)).ravel(), (last >> (7 - place) & 1).ravel()
        logit = (inputs * self.weights[gate]).sum(1) * (2 * bit - 1)
        step = np.clip(np.rint(logit * 1.5 + _STEPS / 2), 0, _STEPS - 1).astype(np.int64)
        return logit, node * _STEPS + step, bit

    def costs(self, grams: np.ndarray, contexts: Contexts) -> np.ndarray:
        """What the last byte of each gram costs after the bytes before it, in 2^-16 bits."""
        out = [np.zeros(0, np.int64)]
        for at in range(0, len(grams), _BLOCK):
            own = grams[at : at + _BLOCK]
            logit, cell, bit = self.mix(own, contexts.seen(own))
            logit = (logit + self.refined.ravel()[cell]) / 2
            cost = np.logaddexp(0, np.where(bit, -logit, logit)).reshape(8, -1).sum(0)
            out.append(np.rint(cost / np.log(2) * 65536).astype(np.int64))
        return np.concatenate(out)


def _fit(inputs: np.ndarray, gate: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of each gate by Newton's method, as curvature (gates x orders x orders) and curvature times weights.

    Sums of these over several parts weigh each part by what it knows about each weight.
    """
    out = np.zeros((_GATES, ORDERS, ORDERS + 1))
    order = np.argsort(gate, kind="stable")
    cuts = np.searchsorted(gate[order], np.arange(_GATES + 1))
    for g in np.flatnonzero(np.diff(cuts)):
        chosen = order[cuts[g] : cuts[g + 1]]
        x, n, weights = inputs[chosen], times[chosen], np.full(ORDERS, _START)

        def loss(w, x=x, n=n):
            return n @ np.logaddexp(0, -(x @ w)) + ((w - _START) ** 2).sum() / 2

        for _ in range(8):
            p = 1 / (1 + np.exp(np.clip(x @ weights, -30, 30)))
            curve = (x * (n * p * (1 - p))[:, None]).T @ x
            step = np.linalg.solve(curve + np.eye(ORDERS), x.T @ (n * p) + _START - weights)
            now, size = loss(weights), 1.0
            while size > 1e-3 and loss(weights + size * step) > now:
                size /= 2
            if size <= 1e-3 or np.abs(step).max() < 1e-3:
                break
            weights = weights + size * step
        out[g, :, :ORDERS], out[g, :, ORDERS] = curve, curve @ weights
    return out


@dataclass
class MixingModel:
    """Counted grams in 2^`bits` parts (`contexts`), those of the `short` contexts, and the `mixer`."""

    contexts: DataFrame
    bits: int
    short: tuple[np.ndarray, np.ndarray]
    mixer: Mixer


def train_mixing_model(documents: DataFrame) -> MixingModel:
    """Learn from every byte of the column `text`.

    The driver receives the counts of two-byte contexts, which the alphabet bounds, and sums
    of fixed size for the mixer.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("text").where("text IS NOT NULL")
    bits = bits_for(texts.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0)

    @releasing
    def count(batches):
        held, size = [], 0
        for rows in batches:
            for _, data, offsets in runs(rows.column(0), 1 << 22):
                held.append(_distinct(grams_of(data, offsets)[0]))
                size += len(held[-1][0])
                if size > _MOST_GRAMS:
                    held = [_distinct(*map(np.concatenate, zip(*held, strict=True)))]
                    size = len(held[0][0])
                    if size > _MOST_GRAMS // 2:
                        yield _counted(_bucket(held[0][0], bits), *held[0])
                        held, size = [], 0
        if held:
            grams, counts = _distinct(*map(np.concatenate, zip(*held, strict=True)))
            yield _counted(_bucket(grams, bits), grams, counts)

    def dealt(place, mask=(1 << 48) - 1):
        def deal(batches):
            for rows in batches:
                for grams, counts in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                    grams, counts = _distinct(_grams(grams) & _U(mask), restored(counts).astype(np.int64))
                    yield _counted(place(grams, bits), grams, counts)

        return deal

    def merged(rows):
        return rows.groupBy("bucket").applyInArrow(_merge, _COUNTED_SQL)

    # Equal grams meet first, so that a common context gets each of its grams once and not once a task.
    counted = merged(texts.mapInArrow(count, _COUNTED_SQL))
    contexts = written(merged(counted.mapInArrow(dealt(_part), _COUNTED_SQL)), "byte-contexts")
    few = merged(contexts.mapInArrow(dealt(lambda grams, _: _bucket(grams, 4), (1 << 8 * (_SHORT + 1)) - 1), _COUNTED_SQL))
    short = _read(*zip(*[(row["grams"], row["counts"]) for row in few.toLocalIterator()], strict=True)) if not contexts.isEmpty() else _read([], [])
    return MixingModel(contexts, bits, short, learn_mixer(contexts, short))


def learn_mixer(contexts: DataFrame, short: tuple[np.ndarray, np.ndarray]) -> Mixer:
    """Fit the weights, then the refinement, over all counted grams, each as often as it occurs."""

    def summed(measure, shape):
        @releasing
        def run(batches):
            total = np.zeros(shape)
            for rows in batches:
                for row in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist(), strict=True):
                    grams, counts = _read(*[[x] for x in row])
                    known = Contexts(grams, counts, short)
                    # In a mixed order, so that every block holds all kinds of contexts.
                    order = np.argsort(mixed(grams))
                    for at in range(0, len(grams), _BLOCK):
                        own = order[at : at + _BLOCK]
                        # Without the byte itself, which the counts already hold.
                        total += measure(grams[own], known.seen(grams[own]) - 1, np.tile(counts[own], 8))
            yield batch(_SUMS, [total.tobytes()])

        rows = sorted(row[0] for row in contexts.mapInArrow(run, "sums binary").toLocalIterator())
        return sum((np.frombuffer(x).reshape(shape) for x in rows), np.zeros(shape))

    fits = summed(lambda grams, seen, times: _fit(*_features(seen), times), (_GATES, ORDERS, ORDERS + 1))
    one = np.eye(ORDERS)
    weights = np.stack([np.linalg.solve(x[:, :ORDERS] + one, x[:, ORDERS] + _START) for x in fits])
    steps = np.repeat(((np.arange(_STEPS) - _STEPS / 2) / 1.5)[None], 256, axis=0)
    mixer = Mixer(weights, steps)

    def followed(grams, seen, times):
        _, cell, bit = mixer.mix(grams, seen)
        return np.stack([np.bincount(cell, times * (bit == b), steps.size) for b in (0, 1)])

    zeros, ones = summed(followed, (2, steps.size)).reshape(2, *steps.shape)
    expected = 1 / (1 + np.exp(-steps))
    return Mixer(weights, np.log((ones + 20 * expected) / (zeros + 20 * (1 - expected))))


def chunk_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams of up to 2^16 texts, how often each occurs, and the text of each occurrence in that order."""
    grams, at = grams_of(data, offsets)
    keys = np.sort(grams << _U(16) | np.repeat(np.arange(len(at) - 1, dtype=_U), np.diff(at)))
    distinct, times = _distinct(keys >> _U(16))
    return distinct, times, (keys & _U(0xFFFF)).astype(np.int64)


def gram_costs(asked: DataFrame, bits: int, model: MixingModel) -> DataFrame:
    """Answer `asked` (bucket, chunk, grams) with bucket, chunk and `counts`, the cost of each gram under the model.

    Each distinct gram is costed once, wherever it is asked for.
    """
    mixer, short, parts = model.mixer, model.short, model.bits

    def distinct(table: pa.Table) -> pa.Table:
        grams = np.unique(np.concatenate([_grams(x) for x in table.column("grams").to_pylist()]))
        used, slices = _deal(_part(grams, parts), grams)
        return pa.Table.from_batches([batch(_ASKED, used, [0] * len(used), [_packed(x) for x in slices], [None] * len(used))])

    def cost(table: pa.Table) -> pa.Table:
        rows = list(zip(table.column("grams").to_pylist(), table.column("counts").to_pylist(), strict=True))
        known = [row for row in rows if row[1] is not None]
        grams = [_grams(x) for x, counts in rows if counts is None]
        if not grams:
            return _ASKED.empty_table()
        grams = np.sort(np.concatenate(grams))
        contexts = Contexts(*_read([x for x, _ in known], [x for _, x in known]), short)
        used, slices, costs = _deal(_bucket(grams, bits), grams, mixer.costs(grams, contexts))
        return pa.Table.from_batches([batch(_ASKED, used, [None] * len(used), [_packed(x) for x in slices], [squeezed(x) for x in costs])])

    def answer(table: pa.Table) -> pa.Table:
        rows = list(zip(*[table.column(c).to_pylist() for c in ("chunk", "grams", "counts")], strict=True))
        grams = np.concatenate([_grams(x) for chunk, x, _ in rows if chunk is None])
        costs = np.concatenate([restored(x) for chunk, _, x in rows if chunk is None])
        order = np.argsort(grams)
        grams, costs = grams[order], costs[order]
        asking = [(chunk, squeezed(costs[np.searchsorted(grams, _grams(x))])) for chunk, x, _ in rows if chunk is not None]
        size = len(asking)
        return pa.Table.from_batches([batch(_ASKED, [table.column("bucket")[0].as_py()] * size, [c for c, _ in asking], [None] * size, [x for _, x in asking])])

    wanted = asked.groupBy("bucket").applyInArrow(distinct, _ASKED_SQL)
    known = model.contexts.select("bucket", F.lit(None).cast("bigint").alias("chunk"), "grams", "counts")
    costs = wanted.union(known).groupBy("bucket").applyInArrow(cost, _ASKED_SQL)
    return asked.union(costs).groupBy("bucket").applyInArrow(answer, _ASKED_SQL).select("bucket", "chunk", "counts")


def ask(chunk: int, data: np.ndarray, offsets: np.ndarray, bits: int) -> pa.RecordBatch:
    """What a chunk of texts asks of `gram_costs`."""
    grams, _, _ = chunk_grams(data, offsets)
    used, slices = _deal(_bucket(grams, bits), grams)
    return batch(_ASKED, used, [chunk] * len(used), [_packed(x) for x in slices], [None] * len(used))


def text_bits(data: np.ndarray, offsets: np.ndarray, bits: int, answers: list[bytes]) -> np.ndarray:
    """The bits that each text of a chunk takes, its end included, from the answers in order of their buckets."""
    grams, times, whose = chunk_grams(data, offsets)
    costs = np.empty(len(grams))
    costs[np.argsort(_bucket(grams, bits), kind="stable")] = np.concatenate([restored(x) for x in answers])
    return np.bincount(whose, np.repeat(costs, times), len(offsets) - 1) / 65536
