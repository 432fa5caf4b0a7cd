"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

Two sets that are similar enough differ in a bounded number of shingles. The values
of all shingles are cut into more ranges than that, so similar sets agree in at least
one whole range. Sets of similar size that agree in a range form a tile:

1. Documents with equal sets become one class, and only its first document goes on.
2. Inside each tile, parity bitmaps bound the overlap of two sets from above;
   what passes is joined into a spanning forest and not into all pairs.
3. The pairs of the forests are compared exactly, as sorted arrays. Where some fail, the
   parts that they would have held together are compared exactly, in cells of bounded size.

No link between different texts is lost, and no step holds a whole large group.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.text import LOWER, SPACES, mixed, runs, segment_sums, word_hashes, word_spans
from touchline.llm.workers import batch, release_memory, releasing, ship_package, written

_U = np.uint64
_FEATURES = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bitmap", pa.binary()), ("keys", pa.binary())])
_DEALT = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("sizes", pa.binary()), ("bitmaps", pa.list_(pa.binary())), ("keys", pa.binary()), ("whose", pa.binary())])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
#: How many keys are looked at together for common ones.
_WINDOW = 2_000_000
#: Sets that are compared exactly with as many others at a time.
_BLOCK = 256
#: Tiles up to this size are compared many at a time.
_SMALL_TILE = 64
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])


def _packed(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each key; keys that then coincide only cost a comparison."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def _keys(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


class Similarity:
    """A Jaccard threshold of `percent` hundredths, and the tiles that it needs."""

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(max(edges[-1] + 1, edges[-1] * 8 // 5))
        self.edges = np.array(edges)
        most = 2 * (self.edges[1:] - 1) * (100 - percent) // (100 + percent)
        smallest = np.maximum(1, self.edges[:-1] * percent // 100)
        # Spare ranges: a set with no more empty ranges than these also agrees in one that is not empty.
        self.spare = 1 + np.ceil(2 * most * np.exp(-smallest / (most + 1))).astype(np.int64)
        self.ranges = np.where(most > 0, most + 1 + self.spare, 0)

    def may_link(self, sizes, other_sizes, differing):
        """Whether sets of these sizes that differ in at least so many shingles can be similar enough."""
        small, large = np.minimum(sizes, other_sizes), np.maximum(sizes, other_sizes)
        return (100 * small >= self.percent * large) & (differing * (100 + self.percent) <= (small + large) * (100 - self.percent))

    def levels(self, sizes):
        """The size band of each set, and the next band where a similar larger set may be in it (else -1)."""
        own = np.searchsorted(self.edges, sizes, side="right") - 1
        above = np.where(100 * sizes >= self.percent * self.edges[own + 1], own + 1, -1)
        return own, above


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of each text, sorted, and their offsets by text.

    A text with fewer words than a shingle has its whole sequence as one shingle.
    """
    starts, ends, firsts = word_spans(LOWER[data], offsets, SPACES)
    hashes = word_hashes(LOWER[data], starts, ends)
    padded = np.concatenate([hashes, np.zeros(words, _U)])
    sums = np.zeros(len(hashes), _U)
    place = np.arange(len(hashes))
    last = np.repeat(firsts[1:], np.diff(firsts))
    for i in range(words):
        sums += np.where(place + i < last, padded[i : i + len(hashes)], _U(i)) * _U(2 * i * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    sums = mixed(sums)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        own = np.sort(sums[a : max(b - words + 1, min(a + 1, b))])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return np.concatenate(sets or [np.zeros(0, _U)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def tile_keys(shingles: np.ndarray, at: np.ndarray, similarity: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of each set, as hashed keys with the set that each belongs to."""
    sizes, scrambled = np.diff(at), mixed(shingles ^ _U(0xA5A5A5A5))
    keys, whose = [], []
    for level in similarity.levels(np.maximum(sizes, 1)):
        ranges = np.where((level >= 0) & (sizes > 0), similarity.ranges[level], 0)
        base = np.concatenate([[0], np.cumsum(ranges)])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        used = ranges[owner] > 0
        owner, high = owner[used], (shingles[used] >> _U(32)).astype(np.int64)
        cells = base[owner] + (high * ranges[owner] >> 32)
        content = np.zeros(base[-1], _U)
        if len(cells):
            first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
            content[cells[first]] = np.add.reduceat(scrambled[used], first)
        owner = np.repeat(np.arange(len(sizes)), ranges)
        empty = segment_sums((content == 0).astype(np.int64), base)
        kept = (content != 0) | (empty > similarity.spare[level])[owner]
        place = np.arange(base[-1]) - base[owner]
        keys.append(mixed(content + mixed((level[owner] << 40 | place).astype(_U)))[kept])
        whose.append(owner[kept])
    return np.concatenate(keys), np.concatenate(whose)


def _bitmaps(shingles: np.ndarray, at: np.ndarray) -> list[bytes]:
    """The parities of each set, at least one bit for each shingle: two sets differ in at least as many shingles as bits."""
    out, places = [], mixed(shingles).astype(np.int64)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        bits = 1 << max(6, (b - a - 1).bit_length())
        odd = np.bincount(places[a:b] & bits - 1, minlength=bits) & 1
        out.append(np.packbits(odd.astype(bool), bitorder="little").tobytes())
    return out


class Parities:
    """Bitmaps of several sets. Of two sizes, the longer is folded onto the shorter, half by half."""

    def __init__(self, bitmaps: list[bytes]):
        self.words = np.array([len(x) // 8 for x in bitmaps], np.int64)
        self.tables, self.row = {}, np.zeros((2, len(bitmaps)), np.int64)
        for size in np.unique(self.words).tolist():
            own = np.flatnonzero(self.words == size)
            table = np.frombuffer(b"".join([bitmaps[i] for i in own]), _U).reshape(-1, size)
            for folded, width in enumerate((size, size // 2)):
                if width:
                    above = self.tables.get(width, np.zeros((0, width), _U))
                    self.row[folded, own] = len(above) + np.arange(len(own))
                    self.tables[width] = np.concatenate([above, table[:, :width] ^ table[:, width:] if folded else table])

    def differing(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """At least so many shingles differ between the sets i and j; 0 where their sizes are far apart."""
        i, j = np.broadcast_arrays(i, j)
        out, width = np.zeros(len(j), np.int64), np.minimum(self.words[i], self.words[j])
        near = np.maximum(self.words[i], self.words[j]) <= 2 * width
        for size in np.unique(width).tolist():
            chosen, table = np.flatnonzero(near & (width == size)), self.tables[size]
            for at in range(0, len(chosen), max(1, (1 << 20) // size)):
                part = chosen[at : at + max(1, (1 << 20) // size)]
                a, b = (table[self.row[(self.words[x[part]] > size).astype(int), x[part]]] for x in (i, j))
                out[part] = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
        return out


def _linked(similarity: Similarity, ids, sizes, differing) -> list[tuple[int, int]]:
    """A spanning forest of some sets; `differing(i, others)` bounds or counts the shingles that sets differ in."""
    left, out = np.argsort(ids, kind="stable"), []
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            i = waiting.pop()
            near = similarity.may_link(sizes[i], sizes[left], differing(i, left))
            found, left = left[near], left[~near]
            out += [(i, j) for j in found]
            waiting += found.tolist()
    return out


def _forest(pairs: np.ndarray) -> np.ndarray:
    """As many of the pairs as connect what all of them connect, those with the least members first."""
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)])] if len(pairs) else pairs
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    kept = []
    for i, (a, b) in enumerate(pairs.tolist()):
        a, b = top(a), top(b)
        if a != b:
            root[max(a, b)] = min(a, b)
            kept.append(i)
    return pairs[kept]


def _tile_forests(similarity: Similarity):
    def forests(table: pa.Table) -> pa.Table:
        parts = {c: table.column(c).to_pylist() for c in ("ids", "sizes", "bitmaps", "keys", "whose")}
        shift = np.cumsum([0] + [len(x) // 8 for x in parts["ids"][:-1]])
        ids, sizes = (np.frombuffer(b"".join(parts[c]), np.int64) for c in ("ids", "sizes"))
        bitmaps = Parities([x for part in parts["bitmaps"] for x in part])
        keys = _keys(b"".join(parts["keys"]))
        whose = np.concatenate([np.frombuffer(x, f"<u{len(x) // (len(k) // 6)}").astype(np.int32) + s for x, k, s in zip(parts["whose"], parts["keys"], shift, strict=True)])
        order = np.argsort(keys, kind="stable")
        keys, whose = keys[order], whose[order]
        edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        first, size = edges[:-1][np.diff(edges) > 1], np.diff(edges)[np.diff(edges) > 1]
        # The same sets share many tiles: of tiles with equal members, one is enough.
        members = np.add.reduceat(mixed(whose.astype(_U) + _U(1)), edges[:-1])[np.diff(edges) > 1] if len(first) else first
        _, one = np.unique(members, return_index=True)
        first, size = first[one], size[one]
        near = [np.zeros((0, 2), np.int64)]
        for count in np.unique(size[size <= _SMALL_TILE]).tolist():
            left, right = np.triu_indices(count, 1)
            tiles = first[size == count]
            step = max(1, (1 << 20) // len(left))
            for at in range(0, len(tiles), step):
                members = whose[tiles[at : at + step, None] + np.arange(count)]
                i, j = members[:, left].ravel(), members[:, right].ravel()
                similar = similarity.may_link(sizes[i], sizes[j], bitmaps.differing(i, j))
                near.append(np.stack([i[similar], j[similar]], 1))
        for start, count in zip(first[size > _SMALL_TILE].tolist(), size[size > _SMALL_TILE].tolist(), strict=True):
            own = np.unique(whose[start : start + count], return_index=True)[0]
            forest = _linked(similarity, ids[own], sizes[own], lambda i, left, own=own: bitmaps.differing(own[i], own[left]))
            near.append(own[np.array(forest, np.int64).reshape(-1, 2)])
        pairs = ids[np.concatenate(near)]
        pairs = _forest(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1))
        del parts, bitmaps, keys, whose, order, near
        release_memory()
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_PAIRS)

    return forests


def _differing(ours: np.ndarray, others: np.ndarray) -> int:
    """How many values two sorted arrays without repeats do not share."""
    if len(ours) > len(others):
        ours, others = others, ours
    place = np.searchsorted(others, ours)
    shared = np.count_nonzero(others[np.minimum(place, len(others) - 1)] == ours) if len(others) else 0
    return len(ours) + len(others) - 2 * shared


def _exact_links(similarity: Similarity):
    """Links between the sets of a cell that ask and those that answer; one link for each two settled groups is enough."""

    def links(table: pa.Table) -> pa.Table:
        ids, settled, asks = (table.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "settled", "asks"))
        sets = [np.frombuffer(x, _U) for x in table.column("shingles").to_pylist()]
        sizes, root, found = np.array([len(s) for s in sets]), {x: x for x in settled.tolist()}, []

        def top(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        answering = np.flatnonzero(~asks)
        for i in np.flatnonzero(asks).tolist():
            near = answering[similarity.may_link(sizes[i], sizes[answering], 0)]
            for j in near.tolist():
                ours, theirs = top(int(settled[i])), top(int(settled[j]))
                if ours != theirs and similarity.may_link(sizes[i], sizes[j], _differing(sets[i], sets[j])):
                    root[ours] = theirs
                    found.append((ids[i], ids[j]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_PAIRS)

    return links


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80, most_in_cell: int = 50_000) -> DataFrame:
    """The group of each document: columns `doc_id`, `n_shingles` and `component_id`.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two
    documents link when their sets of distinct `words`-word shingles have a Jaccard
    similarity of at least `percent` hundredths; `component_id` is the least doc_id that
    links reach, the document's own without any. Documents without words (null and empty
    texts) have 0 shingles and no links. Rows without a doc_id are left out, and rows that
    repeat a doc_id are kept. `most_in_cell` bounds how many sets meet in one task.
    """
    ship_package(documents.sparkSession)
    similarity = Similarity(percent)

    @releasing
    def features(batches):
        for rows in batches:
            for first, data, offsets in runs(rows.column(1)):
                shingles, at = shingle_sets(data, offsets, words)
                keys, whose = tile_keys(shingles, at, similarity)
                order = np.argsort(whose, kind="stable")
                keys, cuts = keys[order], np.searchsorted(whose[order], np.arange(len(at)))
                digests = [segment_sums(mixed(shingles ^ _U(salt)), at).view(np.int64) for salt in (0x1234567, 0x89ABCDE)]
                own_keys = [_packed(keys[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                ids = rows.column(0).slice(first, len(at) - 1)
                yield batch(_FEATURES, ids, np.diff(at), *digests, _bitmaps(shingles, at), own_keys)

    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    all_rows = written(texts.mapInArrow(features, "doc_id bigint, n bigint, set_a bigint, set_b bigint, bitmap binary, keys binary"), "shingle-sets")
    classes = all_rows.where("n > 0").groupBy("n", "set_a", "set_b")
    first_rows = classes.agg(F.min_by(F.struct("doc_id", "bitmap", "keys"), "doc_id").alias("row")).select("n", "row.*")

    pairs = written(_tile_pairs(all_rows, first_rows, similarity, most_in_cell), "similar-pairs")
    links = _verified(texts, pairs, words, similarity, most_in_cell)
    groups = components(links)
    firsts = classes.agg(F.min("doc_id").alias("first"))
    firsts = firsts.join(groups, F.col("first") == F.col("node"), "left").select("n", "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    placed = all_rows.select("doc_id", "n", "set_a", "set_b").join(firsts, ["n", "set_a", "set_b"], "left")
    return placed.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _tile_pairs(all_rows: DataFrame, first_rows: DataFrame, similarity: Similarity, most_in_cell: int) -> DataFrame:
    """Pairs that span, tile by tile, all sets that the bitmaps cannot tell apart."""
    total = all_rows.agg(F.sum(F.octet_length("keys") / 6)).first()[0] or 0
    bits = max(4, int(np.ceil(np.log2(1 + total / 4_000_000))))

    # A key that more than most_in_cell sets have is also more common than that share of all keys in
    # one window of keys at least. Those that are go on to an exact count.
    @releasing
    def common(batches):
        held = []
        for rows in itertools.chain(batches, [None]):
            if rows is not None:
                held += rows.column(0).to_pylist()
            if held and (rows is None or sum(map(len, held)) > 6 * _WINDOW):
                window = _keys(b"".join(held))
                keys, counts = np.unique(window, return_counts=True)
                yield pa.record_batch([pa.array(keys[counts * total > most_in_cell * len(window)].view(np.int64))], names=["key"])
                held = []

    found = all_rows.select("keys").mapInArrow(common, "key bigint").distinct().toArrow().column(0).to_numpy()
    candidates = np.sort(found.view(_U))

    @releasing
    def counted(batches):
        counts = np.zeros(len(candidates), np.int64)
        for rows in batches:
            keys = _keys(b"".join(rows.column(0).to_pylist()))
            place = np.minimum(np.searchsorted(candidates, keys), len(candidates) - 1)
            counts += np.bincount(place[candidates[place] == keys], minlength=len(candidates))
        used = counts > 0
        yield pa.record_batch([pa.array(candidates[used].view(np.int64)), pa.array(counts[used])], names=["key", "count"])

    hot = {}
    if len(candidates):
        exact = all_rows.select("keys").mapInArrow(counted, "key bigint, count bigint").groupBy("key").agg(F.sum("count").alias("count"))
        hot = {np.int64(row["key"]).astype(_U): int(row["count"] // most_in_cell) + 1 for row in exact.where(F.col("count") > most_in_cell).collect()}
    hot_keys = np.array(list(hot), _U)

    def in_cells(ids, keys, whose):
        """Deal the sets of a very common key into blocks; every two blocks meet under a key of their own."""
        common = np.isin(keys, hot_keys)
        more_keys, more_whose = [keys[~common]], [whose[~common]]
        for key in np.unique(keys[common]):
            own, blocks = whose[keys == key], hot[key]
            block = (mixed(ids[own].astype(_U)) % _U(blocks)).astype(np.int64)
            for other in range(blocks):
                cell = np.minimum(block, other) * blocks + np.maximum(block, other)
                more_keys.append(mixed(key + mixed(cell.astype(_U))))
                more_whose.append(own)
        return np.concatenate(more_keys), np.concatenate(more_whose)

    @releasing
    def deal(batches):
        for rows in batches:
            ids, sizes = (rows.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            bitmaps = rows.column(2).to_pylist()
            own = rows.column(3).to_pylist()
            keys, whose = _keys(b"".join(own)), np.repeat(np.arange(len(own)), [len(x) // 6 for x in own])
            if len(hot_keys):
                keys, whose = in_cells(ids, keys, whose)
            bucket = (keys >> _U(64 - bits)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(cuts)):
                chosen = order[cuts[b] : cuts[b + 1]]
                used, place = np.unique(whose[chosen], return_inverse=True)
                place = place.astype("<u2" if len(used) < 1 << 16 else "<u4").tobytes()
                yield batch(_DEALT, [b], [ids[used].tobytes()], [sizes[used].tobytes()], [[bitmaps[i] for i in used]], [_packed(keys[chosen])], [place])

    dealt = first_rows.select("doc_id", "n", "bitmap", "keys").where(F.octet_length("keys") > 0)
    dealt = dealt.mapInArrow(deal, "bucket bigint, ids binary, sizes binary, bitmaps array<binary>, keys binary, whose binary")
    return dealt.groupBy("bucket").applyInArrow(_tile_forests(similarity), "a bigint, b bigint").distinct()


def _verified(texts: DataFrame, pairs: DataFrame, words: int, similarity: Similarity, most_in_cell: int) -> DataFrame:
    """Links that connect exactly the documents that the pairs' clusters hold together."""

    @releasing
    def sets(batches):
        for rows in batches:
            for first, data, offsets in runs(rows.column(1)):
                shingles, at = shingle_sets(data, offsets, words)
                yield batch(_SETS, rows.column(0).slice(first, len(at) - 1), [shingles[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)])

    @F.arrow_udf("boolean")
    def similar(ours: pa.Array, others: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(ours, others, strict=True):
            x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
            out.append(bool(similarity.may_link(len(x), len(y), _differing(x, y))))
        return pa.array(out, pa.bool_())

    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    exact = texts.join(needed, "doc_id", "left_semi").mapInArrow(sets, "doc_id bigint, shingles binary")
    exact = written(exact.dropDuplicates(["doc_id"]), "candidate-sets")
    ours, others = exact.toDF("a", "ours"), exact.toDF("b", "others")
    checked = written(pairs.join(ours, "a").join(others, "b").select("a", "b", similar("ours", "others").alias("linked")), "checked-pairs")
    links = checked.where("linked").select("a", "b")
    failed = checked.where("NOT linked").select("a")
    if failed.isEmpty():
        return links
    # What the links hold together is settled. Of each cluster with a failed pair, only the sets outside its
    # largest settled group are compared again, with all sets of the cluster.
    clusters = components(pairs).withColumnRenamed("component", "cluster")
    opened = written(failed.join(clusters, F.col("a") == F.col("node")).select("cluster").distinct(), "open-clusters")
    settled = components(links).toDF("node", "of")
    members = clusters.join(opened, "cluster", "left_semi").join(settled, "node", "left")
    members = written(members.select("cluster", "node", F.coalesce("of", "node").alias("settled")), "open-members")
    groups = members.groupBy("cluster", "settled").agg(F.count("*").alias("size"))
    sizes = groups.groupBy("cluster").agg(F.max_by("settled", F.struct("size", "settled")).alias("largest"), F.sum("size").alias("all"), F.max("size").alias("most"))
    blocks = [F.ceil(F.col(c) / min(most_in_cell, _BLOCK)).alias(name) for c, name in (("all", "columns"), ("outside", "rows"))]
    sizes = written(sizes.withColumn("outside", F.col("all") - F.col("most")).where("outside > 0").select("cluster", "largest", *blocks), "open-sizes")

    def every(count: str, number) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1), number)

    # An outer set asks in every column of its row, and every set answers in every row of its column.
    place = F.xxhash64("node")
    asks = every("columns", lambda i: F.struct(F.pmod(place, "rows").alias("row"), i.alias("column"), F.lit(True).alias("asks")))
    answers = every("rows", lambda i: F.struct(i.alias("row"), F.pmod(place, "columns").alias("column"), F.lit(False).alias("asks")))
    cells = F.when(F.col("settled") == F.col("largest"), answers).otherwise(F.concat(asks, answers))
    cells = members.join(sizes, "cluster").select("cluster", F.col("node").alias("doc_id"), "settled", F.inline(cells))
    found = cells.join(exact, "doc_id").groupBy("cluster", "row", "column").applyInArrow(_exact_links(similarity), "a bigint, b bigint")
    return links.union(found)
