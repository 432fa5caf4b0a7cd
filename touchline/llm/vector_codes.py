"""Compressing vectors into short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned by repeated averaging in whole numbers, so results are the same however
the rows are spread over tasks. Orchard's search finds the nearest entry: every entry has
a list of the others by distance. A search walks the list of the best entry so far, moves
to the list of a better one at once, skips what it has visited, and stops where the list
is more than twice as far away as the point is, since nothing behind can be nearer.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.integers import as_matrix, integer_vectors
from touchline.llm.workers import batch, releasing, ship_package, written

#: How many rows are searched for at a time.
_ROWS = 1 << 16


def _exact(*vectors: np.ndarray) -> type:
    """A type that holds all squared distances exactly: floating point if it can, which is faster."""
    largest = max(float(np.abs(x).max(initial=0)) for x in vectors)
    return float if 4 * vectors[0].shape[1] * largest**2 < 1 << 53 else np.int64


class Codebook:
    """Entries to choose from, and for each of them the others by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(_exact(entries))
        squares = (self.entries**2).sum(1)
        apart = squares[:, None] + squares - 2 * self.entries @ self.entries.T
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, 1)

    def nearest(self, points: np.ndarray, stride: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, ties to the lower number, and its squared distance.

        Points that have come to the same entry walk its list together. They compare `stride`
        entries at a time, and more with every turn, as the points spread over the lists.
        """
        size, count = len(points), len(self.entries)
        kind = _exact(points, self.entries)
        points, entries = points.astype(kind), self.entries.astype(kind)
        own_squares, squares, twice = (points**2).sum(1), (entries**2).sum(1), 2 * entries
        own = np.full(size, self.apart.sum(1).argmin())
        distance = np.full(size, np.inf if kind is float else np.iinfo(np.int64).max)
        visited, place = np.zeros((size, count), bool), np.zeros(size, np.int64)
        searching = np.arange(size)
        while len(searching):
            walks = own[searching] * count + place[searching]
            order = np.argsort(walks, kind="stable")
            searching = searching[order]
            for group in np.split(searching, np.flatnonzero(np.diff(walks[order])) + 1):
                entry, at = own[group[0]], place[group[0]]
                listed = np.zeros(count, bool)
                listed[self.near[entry, at : at + stride]] = True
                place[group] = at + stride
                seen = visited[group]
                new = np.flatnonzero(listed & ~seen.all(0))
                if not len(new):
                    continue
                visited[group] = seen | listed
                found = squares[new] - points[group] @ twice[new].T
                closest = found.argmin(1)
                least = found[np.arange(len(group)), closest] + own_squares[group]
                closest = new[closest]
                better = (least < distance[group]) | (least == distance[group]) & (closest < own[group])
                moved = group[better]
                place[moved[closest[better] != own[moved]]] = 0
                own[moved], distance[moved] = closest[better], least[better]
            stride *= 2
            searching = searching[place[searching] < count]
            # Nothing further than twice the point's distance from the entry can be nearer to the point.
            searching = searching[self.apart[own[searching], place[searching]] / 4 <= distance[searching]]
        return own, distance.astype(np.int64)


def _parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (rows x components) cut into equal consecutive parts (parts x rows x components), filled up with zeros."""
    width = -(-vectors.shape[1] // parts)
    filled = np.zeros((len(vectors), parts * width), np.int64)
    filled[:, : vectors.shape[1]] = vectors
    return filled.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _together(batches, size: int = _ROWS):
    """The rows of a task in tables of about `size` rows."""
    held = []
    for rows in batches:
        held.append(rows)
        if sum(map(len, held)) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def learn_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """A codebook for each part of the column `values`, from rows of whole numbers with a `vec_id`.

    Starts with the parts of the rows with the `entries` smallest vec_ids. Each round assigns
    all rows and moves every entry to the average of its parts, rounded down; unused entries
    stay. Every task adds up its own rows, so the sums that are shuffled, and the codebooks that
    reach the driver, don't grow with the table.
    """
    first = rows.orderBy("vec_id", "values").limit(entries).select("values").toArrow().column(0)
    if not len(first):
        return []
    books = list(_parts(as_matrix(first), parts))
    width = books[0].shape[1]
    schema = pa.schema([("part", pa.int64()), ("entry", pa.int64()), ("size", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def assigned(books):
        @releasing
        def sums(batches):
            searches = [Codebook(book) for book in books]
            totals, sizes = np.zeros((parts, len(books[0]), width), np.int64), np.zeros((parts, len(books[0])), np.int64)
            for table in _together(batches):
                for part, (search, own) in enumerate(zip(searches, _parts(as_matrix(table.column(0)), parts), strict=True)):
                    codes = search.nearest(own)[0]
                    order = np.argsort(codes, kind="stable")
                    used, first = np.unique(codes[order], return_index=True)
                    if len(used):
                        totals[part, used] += np.add.reduceat(own[order], first)
                    sizes[part] += np.bincount(codes, minlength=len(books[part]))
            part, entry = np.nonzero(sizes)
            yield batch(schema, part, entry, sizes[part, entry], list(totals[part, entry]))

        return sums

    for _ in range(rounds):
        found = rows.select("values").mapInArrow(assigned(books), "part bigint, entry bigint, size bigint, sums array<bigint>")
        totals = found.groupBy("part", "entry").agg(F.sum("size").alias("size"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
        totals = totals.toArrow()
        part, entry, size = (totals.column(c).to_numpy() for c in ("part", "entry", "size"))
        books = [book.copy() for book in books]
        for p, e, n, total in zip(part, entry, size, as_matrix(totals.column("sums")) if len(totals) else [], strict=True):
            books[p][e] = total // n
    return books


def compress_vectors(vectors: DataFrame, label: Column | str = "label", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """The code of each vector (vec_id, embedding), and how far it is from what it stands for.

    Components are multiplied by `scale` and rounded down; `learn_codebooks` says how codebooks of
    up to 256 `entries` come about. `code` has two hexadecimal digits for the entry of each part,
    `error` is the squared distance from the vector to those entries and `label_error` its sum over
    all rows with the same label, nulls being one. `codebooks_sha256` is the digest of all entries.

    Left out are rows without a vec_id and what `integer_vectors` leaves out. Rows that repeat are
    coded each, count each, and get the same code. Vectors whose length `parts` doesn't divide are
    filled up with zeros. An empty table gives an empty result; other columns are not read.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two digits has from 1 to 256 entries")
    ship_package(vectors.sparkSession)
    label = F.col(label) if isinstance(label, str) else label
    rows = integer_vectors(vectors.where("vec_id IS NOT NULL"), scale, vec_id=F.col("vec_id").cast("bigint"), label=label)
    books = learn_codebooks(rows.select("vec_id", "values"), parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

    @F.arrow_udf("struct<code: string, error: bigint>")
    def coded(values: pa.Array) -> pa.Array:
        codes, error = np.zeros((len(values), parts), np.uint8), np.zeros(len(values), np.int64)
        if len(values):
            for part, own in enumerate(_parts(as_matrix(values), parts)):
                codes[:, part], apart = Codebook(books[part]).nearest(own)
                error += apart
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)], ["code", "error"])

    found = written(rows.select("vec_id", "label", coded("values").alias("found")).select("vec_id", "label", "found.*"), "vector-codes")
    # The sums of all labels are few rows, so they are written for the planner to see their size.
    sums = written(found.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    placed = found.join(sums, F.col("label").eqNullSafe(F.col("of")))
    return placed.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
