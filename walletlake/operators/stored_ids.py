"""Which stored ids a run may hold again, found without shuffling the stored history.

The history grows for years while a run stays the size of an hour or a day. So
the run's ids go to the history, not the other way round: as they are while they
are few, and as a Bloom filter of bounded size beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BROADCAST_IDS = 1_000_000  # about 30 bytes each
IDS_PER_WORD = 4  # of 64 bits, two of which an id sets: about 1 in 70 other ids passes
MOST_WORDS = 1 << 22  # rows of the largest filter; beyond 16 million ids more other ids pass


def _hashed(ids: DataFrame, words: int) -> DataFrame:
    """The ids with the filter word that each belongs to and the two bits it sets there."""
    hashed = ids.withColumn("_hash", F.xxhash64("_id"))
    bits = F.expr("shiftleft(1L, CAST(_hash & 63 AS INT)) | shiftleft(1L, CAST(shiftright(_hash, 6) & 63 AS INT))")
    return hashed.select("_id", F.pmod(F.shiftright("_hash", 12), F.lit(words)).alias("_word"), bits.alias("_bits"))


def possibly_in(stored: DataFrame, wanted: DataFrame, most_broadcast: int = MOST_BROADCAST_IDS) -> DataFrame:
    """The distinct ids of ``stored`` that may be in ``wanted``; NULL counts as an id.

    Both have one column, ``_id``, and ``wanted`` holds no id twice. Every id
    that is in both is returned. Up to ``most_broadcast`` wanted ids no other
    is; beyond that a few others pass, for an exact join to leave out. The
    stored ids are tested where they are read, and only those that pass are
    shuffled.
    """
    n = wanted.count()
    if n <= most_broadcast:
        few = F.broadcast(wanted.withColumnRenamed("_id", "_wanted"))
        return stored.join(few, F.col("_id").eqNullSafe(F.col("_wanted")), "left_semi").distinct()
    words = min(MOST_WORDS, n // IDS_PER_WORD + 1)
    bloom = _hashed(wanted, words).groupBy(F.col("_word").alias("_at")).agg(F.bit_or("_bits").alias("_set"))
    passes = (F.col("_word") == F.col("_at")) & (F.col("_set").bitwiseAND(F.col("_bits")) == F.col("_bits"))
    return _hashed(stored, words).join(F.broadcast(bloom), passes, "left_semi").select("_id").distinct()
