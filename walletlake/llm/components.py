"""Connected components of a link table, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.tables import settled

SALTS = 32  # tasks that the links of one popular node are spread over


def look_up(links: DataFrame, found: DataFrame, key: str, other: str) -> DataFrame:
    """The links with the columns that ``found`` has for their ``key``, where it has any.

    ``found`` has one row per key. It is repeated for every salt, and a key's
    links are dealt to the salts by their other end.
    """
    # Repeated rows compress so well that Spark would broadcast them at any size; the hint prevents it.
    salted = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))).hint("merge")
    return links.withColumn("salt", F.pmod(F.hash(other), F.lit(SALTS))).join(salted, [key, "salt"], "left")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node that is not itself a root.

    ``links`` has the columns ``a`` and ``b``. Each round ties a node's smaller
    neighbours to the smallest of them, then moves every link on to that
    node's own smallest neighbour, until all links point at roots. A node with
    very many links is spread over ``SALTS`` tasks, and minima are combined
    before they are exchanged. Each round is stored in the checkpoint folder,
    and the driver sees only counts.
    """
    edges = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
        tied = look_up(edges, smallest, "node", "root").select("node", "root", "least")
        pairs = F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.greatest("root", "least").alias("node"), F.least("root", "least").alias("root"))))
        near = settled(tied.select(pairs.alias("pair")).select("pair.*").where("node <> root").distinct())
        onward = near.groupBy("node").agg(F.min("root").alias("next")).withColumnRenamed("node", "root")
        moved = look_up(near, onward, "root", "node").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("changed"))
        edges = settled(moved.groupBy("node", "root").agg(F.max("changed").alias("changed")))
        state = edges.agg(F.max("changed"), F.count("*"), F.count_distinct("node")).first()
        edges = edges.select("node", "root")
        if not state[0] and state[1] == state[2]:
            return edges
