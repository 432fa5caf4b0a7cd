"""Hard negatives for contrastive training: close to the anchor, but not as close as its positives.

Each positive of an anchor opens a window of scores below its own. The upper limits of all
windows cut the scores into slots that do not overlap. Every task keeps only the best rows of
each slot, and what the tasks found is merged in the same way. The best rows of a window are
then the first ones of its own slot and the slots below, so that one pass over the vectors
answers all windows of an anchor, however much they overlap.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.integers import as_matrix, integer_vectors
from touchline.llm.workers import batch, release_memory, ship_package, written

_BLOCK = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("rows", pa.binary()), ("limits", pa.binary())])
_BLOCK_DDL = "block bigint, ids binary, labels binary, vectors binary, rows binary, limits binary"
_FOUND = pa.schema([("anchor", pa.int64()), ("slot", pa.int64()), ("score", pa.int64()), ("vec_id", pa.int64())])
#: Blocks of anchors that meet a block of candidates at a time.
_MEETING = 64
_FOUND_DDL = "anchor bigint, slot bigint, score bigint, vec_id bigint"


def inner_products(ours: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All inner products between two sets of whole-number vectors, exact as long as they fit a long."""
    if float(np.abs(ours).max(initial=0)) * float(np.abs(others).max(initial=0)) * ours.shape[1] < 1 << 53:
        return (ours.astype(float) @ others.T.astype(float)).astype(np.int64)
    return ours @ others.T


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` largest scores, largest first, ties by smaller id."""
    if len(scores) > 4 * count:
        least = np.partition(scores, -count)[-count]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:count]]


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The rows packed into blocks of about `size`, and how many blocks there may be."""
    blocks = max(1, -(-rows.count() // size))

    def pack(table: pa.Table) -> pa.Table:
        columns = [as_matrix(table.column(c)) if c in ("values", "limits") else table.column(c).to_numpy() for c in ("vec_id", "label", "values", "row", "limits")]
        return pa.table([table.column("block")[:1], *[pa.array([x.tobytes()], pa.binary()) for x in columns]], schema=_BLOCK)

    # Consecutive row numbers lie in one file, so a block takes every so many-th of them.
    return rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).groupBy("block").applyInArrow(pack, _BLOCK_DDL), blocks


def _against_all(anchors: tuple[DataFrame, int], candidates: tuple[DataFrame, int], choose) -> DataFrame:
    """What `choose` finds for each anchor in every block of candidates: slots with places among them.

    Both are blocks and their number. Some blocks of anchors at a time meet one of candidates, and
    are shuffled for that: the copies of all anchors are too many to be broadcast.
    """
    (asking, asking_blocks), (offered, blocks) = anchors, candidates
    parts = -(-asking_blocks // _MEETING)

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))

    def columns(table: pa.Table, *names: str):
        return ([np.frombuffer(x.as_buffer(), np.int64) for x in row] for row in zip(*map(table.column, names), strict=True))

    def search(asked: pa.Table, met: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        found = [(none, none, none, none)]
        for other_ids, other_labels, others in columns(met, "ids", "labels", "vectors"):
            for ids, labels, vectors, rows, limits in columns(asked, "ids", "labels", "vectors", "rows", "limits"):
                scores = inner_products(vectors.reshape(len(ids), -1), others.reshape(len(other_ids), -1))
                for i, own_limits in enumerate(limits.reshape(len(ids), -1)):
                    for slot, places in choose(ids[i], labels[i], own_limits, scores[i], other_ids, other_labels):
                        found.append((np.full(len(places), rows[i]), np.full(len(places), slot), scores[i, places], other_ids[places]))
        release_memory()
        return pa.Table.from_batches([batch(_FOUND, *map(np.concatenate, zip(*found, strict=True)))])

    asking = asking.withColumn("part", F.col("block") % parts).withColumn("block", each(blocks))
    offered = offered.select("block", "ids", "labels", "vectors", each(parts).alias("part"))
    return asking.groupBy("block", "part").cogroup(offered.groupBy("block", "part")).applyInArrow(search, _FOUND_DDL)


def _first(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The best `count` rows of each group, numbered from 1; tasks drop the others before the shuffle."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("number", F.row_number().over(order)).where(F.col("number") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256, block_rows: int = 8192
) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    `vectors` has vec_id, a whole-number label and embedding; `anchors` says which rows ask.
    Components are multiplied by `scale` and rounded down, and a row's score is its inner
    product with the anchor. An anchor's positives are the `positives` best other rows of its
    label. The negatives of a positive are the best `negatives` rows of other labels whose
    score is from `least` to `most` hundredths of the positive's. Higher scores come first,
    ties by smaller vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows without a vec_id or label take no part, nor do those that `integer_vectors` leaves out.
    Rows that share a vec_id are never each other's positives; otherwise each counts on its own,
    so a repeated row may be listed twice. A positive with a negative score has no negatives, and
    an empty table gives no rows. Anchors are compared with all rows in blocks of `block_rows`;
    other columns are not read.
    """
    if not 0 <= least <= most:
        raise ValueError("the window of scores runs from `least` to `most`, neither below 0")
    ship_package(vectors.sparkSession)
    labelled = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = integer_vectors(labelled, scale, vec_id=F.col("vec_id").cast("bigint"), label=F.col("label").cast("bigint"), asks=F.coalesce(anchors, F.lit(False)))
    candidates, blocks = _blocks(rows.withColumn("limits", F.array().cast("array<bigint>")), block_rows)
    candidates = written(candidates, "vector-blocks"), blocks
    asking = rows.where("asks").drop("asks")

    def same_label(anchor, label, limits, scores, ids, labels):
        own = np.flatnonzero((labels == label) & (ids != anchor))
        yield 0, own[best(scores[own], ids[own], positives)]

    asked = _blocks(asking.withColumn("limits", F.array().cast("array<bigint>")), 256)
    found = _first(_against_all(asked, candidates, same_label), positives, "anchor").where("score >= 0")
    # Hundredths of a score, without products that leave a long.
    hundred, rest = F.expr("score div 100"), F.col("score") % 100
    upper, lower = hundred * most + F.floor(rest * most / 100), hundred * least + F.ceil(rest * least / 100)
    windows = found.select("anchor", F.col("number").alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), upper.alias("upper"), lower.alias("lower"))
    windows = written(windows, "score-windows")

    # All upper limits of an anchor, falling, and the least lower one. Unused places repeat a limit, which leaves a slot empty.
    limits = windows.groupBy("anchor").agg(F.sort_array(F.collect_list("upper"), asc=False).alias("uppers"), F.min("lower").alias("lowest"))
    padding = F.array_repeat(F.element_at("uppers", -1), F.lit(positives) - F.size("uppers"))
    limits = limits.select(F.col("anchor").alias("row"), F.concat("uppers", padding, F.array(F.col("lowest") - 1)).alias("limits"))

    def each_slot(anchor, label, limits, scores, ids, labels):
        """A slot goes down from one upper limit to above the next."""
        inside = np.flatnonzero((labels != label) & (scores <= limits[0]) & (scores > limits[-1]))
        # The first limit below a score closes the slot that it lies in.
        slots = np.searchsorted(-limits, -scores[inside], side="right") - 1
        for slot in np.unique(slots):
            own = inside[slots == slot]
            yield slot, own[best(scores[own], ids[own], negatives)]

    asked = _blocks(asking.join(limits, "row"), 256)
    kept = _first(_against_all(asked, candidates, each_slot), negatives, "anchor", "slot").drop("number")
    # A window holds its own slot and those below, down to its lower limit.
    merged = kept.join(windows, "anchor").where("score BETWEEN lower AND upper")
    ranked = _first(merged, negatives, "anchor", "positive")
    identity = rows.where("asks").select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return ranked.join(identity, "anchor").select(
        "anchor_id", "positive_id", F.col("number").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
