"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations learned on a sample turn each vector into 256 signs. The code is split into
four substrings, each with an index of its distinct values. Codes within a Hamming radius
agree within a quarter of it in at least one substring, so comparing a query with all
values in the four indexes finds them, and their vectors are then compared exactly. The radius is what the true
neighbours in the sample need. Queries and candidates meet block by block.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.workers import batch, ship_package, written

_U = np.uint64
SUBSTRINGS = 4
_PACKED = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass
class Codes:
    """Rotations from vectors to signs, the norm that no vector exceeds, and the radius to search."""

    rotation: np.ndarray
    norm: float
    radius: int

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes (vectors x substrings). One more dimension fills candidates up to equal norms, so that the angle ranks as the inner product does."""
        vectors = vectors / self.norm
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(0, 1 - (vectors**2).sum(1)))
        signs = np.column_stack([vectors, rest]) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(_U)


def learn_codes(sample: np.ndarray, norm: float, neighbours: int, recall: float = 0.98, rounds: int = 20) -> Codes:
    """Rotate the sample so that little is lost by taking signs, once for each substring, and measure the radius."""
    rng = np.random.default_rng(0)
    full = np.column_stack([sample / norm, np.sqrt(np.maximum(0, 1 - ((sample / norm) ** 2).sum(1)))])
    rotations = []
    for _ in range(SUBSTRINGS):
        turn = np.linalg.qr(rng.normal(size=(max(64, full.shape[1]), max(64, full.shape[1]))))[0][: full.shape[1], :64]
        for _ in range(rounds if len(full) > 64 else 0):
            left, _, right = np.linalg.svd(full.T @ np.sign(full @ turn), full_matrices=False)
            turn = left @ right
        rotations.append(turn)
    codes = Codes(np.concatenate(rotations, axis=1), norm, 64 * SUBSTRINGS)
    asked = np.arange(min(256, len(sample)))
    scores = sample[asked] @ sample.T
    scores[asked, asked] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, : max(1, min(neighbours, len(sample) - 1))]
    apart = np.bitwise_count(codes.of(sample[asked], True)[:, None] ^ codes.of(sample)[nearest]).sum(2)
    codes.radius = int(np.quantile(apart, recall)) if apart.size else 64 * SUBSTRINGS
    return codes


class Index:
    """A block of candidates, indexed by each substring of their codes."""

    def __init__(self, codes: Codes, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.ids, self.vectors, self.own = codes, ids, vectors, codes.of(vectors)
        self.values = [np.unique(part, return_inverse=True) for part in self.own.T]

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The best `count` candidates within the radius; where it holds fewer, of all."""
        near = np.zeros(len(self.ids), bool)
        for part, (values, which) in zip(code, self.values, strict=True):
            near |= (np.bitwise_count(values ^ part) <= self.codes.radius // SUBSTRINGS)[which]
        found = np.flatnonzero(near)
        found = found[np.bitwise_count(self.own[found] ^ code).sum(1) <= self.codes.radius]
        found = found[self.ids[found] != query_id]
        if len(found) < count:
            found = np.flatnonzero(self.ids != query_id)
        scores = (self.vectors[found] * query).sum(1)
        best = np.lexsort((self.ids[found], -scores))[:count]
        return self.ids[found[best]], scores[best]


def _packed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Vectors in blocks of about `size` rows, and how many blocks there may be."""
    blocks = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        ids = np.array(table.column("vec_id").to_pylist(), np.int64)
        return pa.table([table.column("block")[:1], pa.array([ids.tobytes()], pa.binary()), pa.array([vectors.astype(np.float64).tobytes()], pa.binary())], schema=_PACKED)

    keyed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return keyed.groupBy("block").applyInArrow(pack, "block bigint, ids binary, vectors binary"), blocks


def nearest_neighbours(vectors: DataFrame, queries: Column, count: int = 20, sample_rows: int = 4096, block_rows: int = 8192) -> DataFrame:
    """The `count` vectors with the largest inner products for each row where `queries` holds.

    `vectors` has vec_id and embedding. Candidates are all rows but the query's own. Returns
    query_id, rank from 1, vec_id and score, ties to the smaller vec_id. Rows whose vector is
    null, zero, of another length than most, or holds null or non-finite numbers take no part.
    `sample_rows` rows, those with the smallest hashes, teach the codes.
    """
    ship_package(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col("vec_id").cast("bigint"), values.alias("embedding"), norm.alias("norm"), queries.alias("asks"))
    rows = rows.where("vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
    shape = rows.agg(F.mode(F.size("embedding"), True).alias("size"), F.max("norm").alias("norm")).first()
    rows = written(rows.where(F.size("embedding") == (shape["size"] or 0)), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()
    sample = np.array([row[0] for row in sample], np.float64).reshape(len(sample), shape["size"] or 0)
    codes = learn_codes(sample, shape["norm"] or 1.0, count) if len(sample) else None
    candidates, blocks = _packed(rows.select("vec_id", "embedding"), block_rows)
    asking, _ = _packed(rows.where("asks").select("vec_id", "embedding"), 1024)
    asking = asking.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"))

    def search(batches):
        for rows in batches:
            for query_ids, asked, ids, held in zip(*[c.to_pylist() for c in rows.columns], strict=True):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                asked = np.frombuffer(asked).reshape(len(query_ids), -1)
                index = Index(codes, ids, np.frombuffer(held).reshape(len(ids), -1))
                for query_id, query, code in zip(query_ids.tolist(), asked, codes.of(asked, True), strict=True):
                    near, scores = index.search(query_id, query, code, count)
                    yield batch(_FOUND, np.full(len(near), query_id), near, scores)

    met = asking.join(candidates, "block").select("query_ids", "queries", "ids", "vectors")
    found = met.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
