"""A uniform random shuffle of a corpus into shards of exact sizes."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS_PER_PARTITION = 8  # source parts per shuffle partition


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many good items a draw without replacement holds.

    Walks outwards from the most likely count until the probabilities passed
    exceed a uniform number, so the cost is about one standard deviation and
    there is no upper limit on the sizes.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - peak
    below, above, p_below, p_above = mode, mode, peak, peak
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (good - above) * (draws - above) / ((above + 1) * (bad - draws + above + 1))
            above += 1
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (bad - draws + below) / ((good - below + 1) * (draws - below + 1))
            below -= 1
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(part_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Row counts from each part to each shard, as a uniform shuffle would give them.

    Rows add up to ``part_rows`` and columns to ``shard_rows``.
    """
    rng, free, matrix = random.Random(seed), list(shard_rows), []
    for rows in part_rows:
        counts, others = [], sum(free)
        for room in free:
            others -= room
            taken = hypergeometric(rng, room, others, rows) if rows and room else 0
            counts.append(taken)
            rows -= taken
        free = [room - taken for room, taken in zip(free, counts, strict=True)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """All rows with the columns ``shard`` and ``slot`` added.

    1. Rows are cut into parts by a hash of all their columns.
    2. The driver draws how many rows each part sends to each shard. It sees
       one row count per part, never rows.
    3. Each part is permuted, and its order decides which rows go where. Fully
       equal rows share a hash, so they are numbered first and then permuted
       by hash and number; copies of a row spread over the shards like others.
    4. Rows are exchanged to cells of their shard and permuted again there.

    Shard sizes differ by at most one row, and every assignment that keeps
    these sizes is equally likely over the seeds. ``slot`` numbers the rows of
    a shard from 0 without gaps. Sorting is by hashes of the row and the seed,
    so a task that runs again gives the same result. Input columns named ``shard`` or
    ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    names = docs.columns
    parts = PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("\0")) for name in names])
    marked = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("row"), row_hash.alias("draw"))
    marked = marked.withColumn("part", F.pmod("draw", F.lit(parts)))

    sizes = {row["part"]: row["n"] for row in docs.select(F.pmod(row_hash, F.lit(parts)).alias("part")).groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    shard_rows = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = communication_matrix([sizes.get(part, 0) for part in range(parts)], shard_rows, seed)
    cells = max(1, parts // shards)

    # One row per part: for each shard, the first local place and the rows sent there before.
    sent, plan = [0] * shards, []
    for part, counts in enumerate(matrix):
        firsts, first = [], 0
        for n in counts:
            firsts.append(first)
            first += n
        plan.append((part, firsts, list(sent)))
        sent = [before + n for before, n in zip(sent, counts, strict=True)]
    routes = spark.createDataFrame(plan, "part bigint, firsts array<bigint>, sent array<bigint>")

    local = Window.partitionBy("part").orderBy("draw")
    told_apart = marked.withColumn("draw", F.xxhash64(F.lit(seed + 2), "draw", F.row_number().over(local)))
    routed = (
        told_apart.withColumn("place", F.row_number().over(local) - F.lit(1).cast("bigint"))
        .join(routes, "part")
        .withColumn("shard", F.size(F.filter("firsts", lambda first: first <= F.col("place"))) - 1)
        .withColumn("arrival", F.col("place") - F.element_at("firsts", F.col("shard") + 1) + F.element_at("sent", F.col("shard") + 1))
        .select("row", "shard", (F.col("arrival") % cells).alias("cell"), F.xxhash64(F.lit(seed + 1), "draw").alias("draw"))
    )
    # Arrivals are dealt to the cells in turn, so each cell's size is known.
    shard_size = F.element_at(F.array(*[F.lit(n).cast("bigint") for n in shard_rows]), F.col("shard") + 1)
    before = F.col("cell") * F.floor(shard_size / cells) + F.least("cell", shard_size % cells)
    again = Window.partitionBy("shard", "cell").orderBy("draw")
    return routed.withColumn("slot", before + F.row_number().over(again) - 1).select("row.*", "shard", "slot")
