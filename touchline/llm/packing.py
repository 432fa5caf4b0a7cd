"""Packing token sequences into fixed windows with non-negative least squares.

How many pieces there are of each length decides how they go together. Short
combinations of lengths that fill a window exactly are enumerated, least squares finds
how often to repeat each so that together they use up the histogram, the counts are
rounded down, and what remains is packed greedily. Only the histogram reaches the
driver; the pieces are numbered within their length and look up their place in the plan.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from touchline.llm.chunks import ChunkIds
from touchline.llm.text import runs
from touchline.llm.workers import batch, releasing, ship_package, written

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])
_WITH_IDS = _PIECES.append(pa.field("ids", pa.list_(pa.int32())))
_PLAN = "length bigint, first bigint, behind bigint, sequence_from bigint, offset bigint"

#: What each worker keeps between tasks: tokenizers by their file's content, with the ids of chunks seen.
_LOADED: dict[tuple, ChunkIds] = {}

# Kinds of bytes. White space beyond ASCII starts with C2 or E1 to E3, so next to those no chunk starts.
_SOLID, _PLAIN, _WIDE, _ENDING, _LETTER = 1, 2, 4, 8, 16
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = _SOLID | _PLAIN
_KINDS[128:] = _SOLID | _PLAIN
_KINDS[0xC2] = _SOLID
_KINDS[0xE1:0xE4] = _SOLID | _WIDE
_KINDS[list(b".,;:!?*$%&#)")] |= _ENDING
_KINDS[65:91] |= _LETTER
_KINDS[97:123] |= _LETTER


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer's path in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(definition: str) -> ChunkIds:
    """Token ids, without added special tokens, by a byte-level tokenizer.

    Such a tokenizer never joins characters across a single space between two others,
    a letter and the punctuation behind it, or a line break and a letter: chunks start there.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return ChunkIds(_cuts, lambda chunks: [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)])


def _cuts(data: np.ndarray) -> np.ndarray:
    """Whether a chunk may start at each byte, whatever stands further away."""
    kind, space = _KINDS[data], np.zeros(len(data), bool)
    if len(data) < 4:
        return space
    space[3:-1] = (data[3:-1] == 32) & (kind[2:-2] & _SOLID > 0) & (kind[4:] & _PLAIN > 0) & (data[1:-3] != 0xC2) & (kind[:-4] & _WIDE == 0)
    space[1:] |= (kind[1:] & _ENDING > 0) & (kind[:-1] & _LETTER > 0)
    space[2:] |= (kind[2:] & _LETTER > 0) & (data[1:-1] == 10) & (data[:-2] > 32) & (data[:-2] < 127)
    return space


def token_pieces(documents: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize each document, add `end_id` and cut it into pieces of `window` tokens and a rest.

    `tokenizer` is the path of a tokenizer file, read on the driver. A null text counts as
    empty, so it is one piece with the end alone. Returns doc_id, start, length, ids_crc32
    and doc_tokens, and with `with_ids` the token ids themselves.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    schema, end = _WITH_IDS if with_ids else _PIECES, np.array([end_id], "<u4").tobytes()

    @releasing
    def pieces(batches):
        key = zlib.crc32(definition.encode()), len(definition)
        if key not in _LOADED:
            _LOADED[key] = token_ids(definition)
        for rows in batches:
            docs = rows.column(0).to_pylist()
            for first, data, offsets in runs(rows.column(1), 1 << 21):
                ids, at = _LOADED[key](data, offsets)
                out = []
                for doc, a, b in zip(docs[first:], at[:-1].tolist(), at[1:].tolist(), strict=False):
                    whole = ids[a:b].astype("<u4").tobytes() + end
                    for start in range(0, len(whole), 4 * window):
                        piece = whole[start : start + 4 * window]
                        out.append((doc, start // 4, len(piece) // 4, zlib.crc32(piece), len(whole) // 4) + ((np.frombuffer(piece, "<i4"),) if with_ids else ()))
                yield batch(schema, *zip(*out, strict=True))

    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint" + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pieces, columns)


def combinations(counts: np.ndarray, window: int, most: int = 3000) -> list[tuple[int, ...]]:
    """Two to four lengths that fill the window, those with the most pieces of their rarest length first."""
    lengths = np.flatnonzero(counts)
    found = [(window,)] if counts[window] else []
    pairs = [(a, window - a) for a in lengths.tolist() if 2 * a <= window and counts[window - a]]
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    c = window - a - b
    full = (a <= b) & (b <= c)
    full[full] = counts[c[full]] > 0
    triples = np.stack([a[full], b[full], c[full]], 1)
    c = window - 2 * a - b
    full = (c >= b) & (a != b)
    full[full] = counts[c[full]] > 0
    fours = np.stack([a[full], a[full], b[full], c[full]], 1)
    for several in (triples, fours):
        rarest = counts[several].min(1) if len(several) else np.zeros(0)
        found += map(tuple, several[np.argsort(-rarest, kind="stable")[:most]].tolist())
    return found + pairs


def repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 30) -> np.ndarray:
    """How often to use each pattern: non-negative least squares by coordinate descent, rounded down so that no length runs out."""
    left, used = counts.astype(float), np.zeros(len(patterns))
    sides = [np.unique(p, return_counts=True) for p in patterns]
    for _ in range(sweeps):
        for i, (lengths, times) in enumerate(sides):
            step = max(-used[i], (left[lengths] @ times) / (times @ times))
            if step:
                used[i] += step
                left[lengths] -= step * times
    used, left = np.floor(used).astype(np.int64), counts.copy()
    for i in np.argsort(-used, kind="stable"):
        lengths, times = sides[i]
        used[i] = min(used[i], (left[lengths] // times).min())
        left[lengths] -= used[i] * times
    return used


def plan_sequences(counts: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: rows of length, first and last+1 number of the pieces, sequence of the first, and offset.

    `counts[l]` is the number of pieces of length l, from 0 to `window`. Each row
    gives consecutive pieces of a length the same offset in consecutive sequences.
    """
    patterns = combinations(counts, window)
    plan, taken, sequence = [], np.zeros(len(counts), np.int64), 0

    def use(pattern, times):
        nonlocal sequence
        offset = 0
        for length in pattern:
            plan.append((length, int(taken[length]), int(taken[length] + times), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times

    for pattern, times in zip(patterns, repeats(patterns, counts).tolist(), strict=True):
        if times:
            use(pattern, times)
    left = counts - taken
    while left.any():
        pattern, room, free = [], window, left.copy()
        while (fits := np.flatnonzero(free[: room + 1])).size:
            pattern.append(int(fits[-1]))
            free[fits[-1]] -= 1
            room -= pattern[-1]
        lengths, each = np.unique(pattern, return_counts=True)
        times = int((left[lengths] // each).min())
        use(pattern, times)
        left[lengths] -= times * each
    return plan


def pack_pieces(pieces: DataFrame, window: int = 1024, rows_per_part: int = 100_000) -> DataFrame:
    """Give each piece its `sequence_id` and `offset`.

    `pieces` has doc_id, start, a length from 1 to `window`, and any other columns, which stay as
    they are; earlier columns named sequence_id and offset are replaced. Rows that repeat are
    packed each, and without rows there are no sequences. Pieces of one length are numbered in
    parts, so a length that very many have is spread over the tasks.
    """
    pieces = written(pieces, "token-pieces")
    parts = pieces.count() // rows_per_part + 8
    kept = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("piece")
    check = F.col("ids_crc32") if "ids_crc32" in pieces.columns else F.lit(0)
    dealt = pieces.select("length", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).alias("part"), "doc_id", "start", check.alias("check"), kept)
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("size"))
    counts = np.zeros(window + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("size").alias("size")).collect():
        counts[row["length"]] = row["size"]
    before = F.sum("size").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "check"))
    numbered = dealt.withColumn("within", within).join(sizes, ["length", "part"]).select("length", "piece", (F.col("before") + F.col("within") - 1).alias("number"))
    plan = pieces.sparkSession.createDataFrame(plan_sequences(counts, window), T.StructType.fromDDL(_PLAN)).withColumnRenamed("length", "of")
    here = (F.col("of") == F.col("length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("behind"))
    placed = numbered.join(F.broadcast(plan), here)
    return placed.select("piece.*", (F.col("sequence_from") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")
