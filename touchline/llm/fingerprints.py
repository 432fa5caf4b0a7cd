"""Document fingerprints: digests of bucket quartiles that change little when a text does.

Byte triplets taken from a sliding window of eight bytes are hashed into buckets.
Each bucket then counts as below, between or above the quartiles of all buckets, two
bits a bucket, and the length is kept on a logarithmic scale. The difference of two
digests adds up the steps between quartiles, so it is bounded, and no text is needed.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import runs
from touchline.llm.workers import batch, ship_package

BUCKETS = 1024
#: The places of each triplet inside the window; the first byte is always part.
TRIPLETS = ((1, 4), (2, 5), (3, 7), (4, 6))
RESULT = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_COMPARED = pa.schema([(n, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[t]) for n, t in map(str.split, RESULT.split(", "))])
_HEX = BUCKETS // 2 + 4
_KEYS = np.random.default_rng(11).integers(1, 1 << 32, (3, 256), dtype=np.uint32) | np.uint32(1)
"""What each byte adds to a triplet's hash as its first, second and third byte."""


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Triplets of each text by bucket (texts x buckets)."""
    texts = len(offsets) - 1
    out = np.zeros(texts * BUCKETS, np.int64)
    base = np.repeat(np.arange(texts, dtype=np.int32) * BUCKETS, np.diff(offsets))
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) if texts > 1 else None
    first, second, third = _KEYS[0][data], _KEYS[1][data], _KEYS[2][data]
    for salt, (i, j) in enumerate(TRIPLETS):
        count = max(0, len(data) - j)
        hashes = (first[:count] ^ (second[i : i + count] + third[j : j + count] * np.uint32(2 * salt + 1))) * np.uint32(0x9E3779B1)
        at = (hashes >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32) + base[:count]
        out += np.bincount(at if left is None else at[left[:count] > j], minlength=len(out))
    return out.reshape(texts, BUCKETS)


def digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The fingerprint of each text, in hexadecimal: two bits a bucket, then the length."""
    counts = _counts(data, offsets)
    cuts = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    steps = (counts[:, :, None] > cuts[:, None, :]).sum(2).astype(np.uint8)
    packed = steps[:, 0::4] << 6 | steps[:, 1::4] << 4 | steps[:, 2::4] << 2 | steps[:, 3::4]
    return [row.tobytes().hex() + f"{round(200 * math.log2(1 + n)):04x}" for row, n in zip(packed, np.diff(offsets).tolist(), strict=True)]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text of an Arrow column; a null counts as an empty text."""
    return [digest for _, data, offsets in runs(texts, 1 << 18, 512) for digest in digests(data, offsets)]


def likeness(ours: list[str], others: list[str]) -> np.ndarray:
    """How alike the texts of two lists of fingerprints are, pair by pair: 1 for equal ones, 0 from a difference as between unrelated texts."""
    if not ours:
        return np.zeros(0)
    pair = [np.frombuffer(bytes.fromhex("".join(side)), np.uint8).reshape(-1, _HEX // 2) for side in (ours, others)]
    quartiles = [np.stack([p[:, :-2] >> s & 3 for s in (6, 4, 2, 0)]).astype(np.int8) for p in pair]
    lengths = [(p[:, -2].astype(int) << 8 | p[:, -1]) / 200 for p in pair]
    apart = np.abs(quartiles[0] - quartiles[1]).sum((0, 2)) / BUCKETS
    return np.clip(1 - apart / 1.25 - np.abs(lengths[0] - lengths[1]) / 8, 0, 1)


def _compared(batches):
    """Compare each row with the one behind it; rows come sorted by part, and each part ends with a copy of the next one's first row."""
    waiting: tuple | None = None
    for rows in batches:
        parts, tails, ids = (rows.column(i).to_pylist() for i in range(3))
        for first, data, offsets in runs(rows.column(3), 1 << 20, 2048):
            texts = rows.column(3).slice(first, len(offsets) - 1).fill_null("")
            after = list(zip(parts[first:], tails[first:], ids[first:], texts.to_pylist(), fingerprints(texts), strict=False))
            own, edited, others = [], [], []
            for row in after:
                if waiting and waiting[0] == row[0] and not waiting[1]:
                    text, size = waiting[3], len(waiting[3])
                    own.append(waiting)
                    edited.append(text[: size - size // 3] + row[3][: size // 3])
                    others.append(row[4])
                waiting = row
            prints, again = [row[4] for row in own], fingerprints(pa.array(edited, pa.string()))
            shas = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
            sizes = [len(row[3]) for row in own]
            yield batch(_COMPARED, [row[2] for row in own], sizes, shas, prints, again, likeness(prints, again), likeness(prints, others))


def compare_with_edits(documents: DataFrame, rows_per_part: int = 2000, most_parts: int = 4096) -> DataFrame:
    """Fingerprint each document, an edited text of it and the next document, in falling order of doc_id.

    The edit replaces the last third of the characters by the first as many of the
    next document; the last document is followed by the first. A null text counts as
    empty, a null doc_id comes last, and documents with one doc_id are ordered by text.

    The rows are dealt out in ranges of doc_id, with quantiles as the bounds, and each
    range also receives the first document of the next, so the texts move once and
    every range is compared in one pass over its sorted rows.
    """
    ship_package(documents.sparkSession)
    keyed = documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("at"))
    total = keyed.select("at").count()
    parts = min(max(1, total // rows_per_part), most_parts)
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    bounds = np.unique(np.array(keyed.agg(F.percentile_approx("at", shares, 20 * parts)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array((len(bounds) - np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False))).astype(np.int32))

    firsts = keyed.groupBy(part_of("at").alias("part")).agg(F.max("at").alias("at")).orderBy("part").collect()
    used = [row["part"] for row in firsts]
    heads, before = np.array([row["at"] for row in firsts], np.int64), dict(zip([row["at"] for row in firsts], used[-1:] + used[:-1], strict=True))

    @F.arrow_udf("int")
    def part_before(ids: pa.Array) -> pa.Array:
        found = np.isin(ids.to_numpy(zero_copy_only=False), heads)
        return pa.array([before[x.as_py()] if hit else None for x, hit in zip(ids, found, strict=True)], pa.int32())

    dealt = keyed.withColumn("part", part_of("at")).withColumn("copy", part_before("at"))
    own = F.struct(F.col("part"), F.lit(False).alias("tail"))
    dealt = dealt.select("doc_id", "text", "at", F.explode(F.when(F.col("copy").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("copy").alias("part"), F.lit(True).alias("tail"))))).alias("to"))
    dealt = dealt.select("to.part", "to.tail", "doc_id", "text", "at").repartition(parts, "part").sortWithinPartitions("part", "tail", F.desc("at"), "text")
    return dealt.select("part", "tail", "doc_id", "text").mapInArrow(_compared, RESULT)
