"""Connected components of a table of links, by alternating star operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.workers import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point neighbours at the least node among a node and its neighbours.

    The large star moves the greater neighbours of each node, the small star its
    lesser ones and the node itself. The least neighbour comes from a partial
    aggregate, so a node with very many links is reduced in every task first. It is
    written, so that the planner sees its size and can split the links of such a node.
    """
    if large:
        near = links.union(links.select("b", "a")).toDF("node", "next")
        least = near.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("least"))
        least = written(least, "least-neighbours")
        moved = near.where("next > node").join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        near = links.toDF("node", "next")
        least = near.groupBy("node").agg(F.min("next").alias("least"))
        least = written(least, "least-neighbours")
        moved = near.join(least, "node").select(F.col("next").alias("a"), F.col("least").alias("b")).union(least)
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns `node` and `component`, the least node reachable.

    Takes any two integer columns as links. Each round is written to the shared
    folder, and the loop ends when a round changes nothing, after a number of rounds
    that grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = written(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            least = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.toDF("node", "component").union(least)
        before, links = now, _star(_star(links, large=True), large=False)
