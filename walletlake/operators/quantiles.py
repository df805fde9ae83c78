"""Exact quantiles by counting, without gathering a column's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_BITS = 16  # values whose higher bits agree are ranked together


def exact_quantiles(df: DataFrame, value: str, fractions: Sequence[float], groups: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Per group, the row count ``n`` and the array ``quantiles``, one entry per fraction.

    Quantiles interpolate linearly between the two nearest ranks. ``value`` is
    a whole-number column. Rows are counted per value with map-side combine.
    Chunks of neighbouring values are ranked by their totals, and only the
    chunks that hold a wanted rank are looked into. The largest window holds
    one row per chunk or one per value of a chunk, however many rows there
    are. Rows with a NULL value or group are left out. With ``weight``, a column
    of whole numbers above 0, each row counts that many times.
    """
    groups = list(groups)
    counts = df.dropna(subset=[*groups, value]).groupBy(*groups, F.col(value).cast("long").alias("_value")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")
    )
    counts = counts.withColumn("_chunk", F.shiftright("_value", CHUNK_BITS))

    def position(fraction: float, n: Column) -> Column:
        return F.lit(float(fraction)) * (n - 1)

    chunks = counts.groupBy(*groups, "_chunk").agg(F.sum("_n").alias("_size"))
    group = Window.partitionBy(*groups)
    chunks = chunks.withColumn("_total", F.sum("_size").over(group)).withColumn("_end", F.sum("_size").over(group.orderBy("_chunk")))
    start = F.col("_end") - F.col("_size")
    ranks = F.array_distinct(F.array(*[near(position(f, F.col("_total"))) for f in fractions for near in (F.floor, F.ceil)]))
    inside = F.filter(ranks, lambda rank: (rank >= start) & (rank < F.col("_end")))
    wanted = chunks.select(*groups, "_chunk", "_total", start.alias("_start"), inside.alias("_ranks")).where(F.size("_ranks") > 0)

    places = Window.partitionBy(*groups, "_chunk").orderBy("_value")
    ranked = counts.join(wanted, [*groups, "_chunk"]).withColumn("_end", F.col("_start") + F.sum("_n").over(places))
    here = F.filter("_ranks", lambda rank: (rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end")))
    hits = ranked.select(*groups, "_total", "_value", F.explode(here).alias("_rank"))
    found = hits.groupBy(*groups).agg(F.max("_total").alias("n"), F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at"))

    def quantile(fraction: float) -> Column:
        at = position(fraction, F.col("n"))
        low, high = F.floor(at), F.ceil(at)
        below, above = F.try_element_at("_at", low).cast("double"), F.try_element_at("_at", high).cast("double")
        return F.when(low == high, below).otherwise((high - at) * below + (at - low) * above)

    return found.select(*groups, "n", F.array(*map(quantile, fractions)).alias("quantiles"))
