"""Pattern matches with their positions, from built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:int,end:int,match:string>>"
RUN = 256  # positions gathered before they are set aside
PIECE = 1000  # characters


def matches(text: Column, pattern: str, needs: str | None = None) -> Column:
    """All leftmost, non-overlapping matches; ``needs`` is text that every match holds, checked first."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.contains(needs), found).otherwise(F.array().cast("array<string>")) if needs else found


def located(text: Column, pattern: str, found: Column) -> Column:
    """``found``, the matches of the pattern in the text, with their positions.

    The text between the matches comes from ``split``. Running lengths of gaps
    and matches give each position, in characters, with an exclusive end. An
    array is copied whenever it grows, so positions are gathered in short runs,
    and a text with very many matches takes little more time for each.
    Texts without a match are not split.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        full = F.size(state["run"]) >= RUN
        return F.struct(
            (start + F.length(pair["match"])).alias("at"),
            F.when(full, F.concat(state["runs"], F.array(state["run"]))).otherwise(state["runs"]).alias("runs"),
            F.when(full, F.array(start)).otherwise(F.concat(state["run"], F.array(start))).alias("run"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("runs"), F.array().cast("array<int>").alias("run"))
    # The last gap has no match after it.
    starts = F.aggregate(F.slice(pairs, 1, F.size(found)), begin, step, lambda state: F.flatten(F.concat(state["runs"], F.array(state["run"]))))
    spans = F.zip_with(starts, found, lambda start, match: F.struct(start.alias("start"), (start + F.length(match)).alias("end"), match.alias("match")))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(NO_SPANS))


def pieces(text: Column) -> Column:
    """The text in pieces of ``PIECE`` characters, for :func:`part_of`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def part_of(pieces: Column, start: Column, length: Column | int) -> Column:
    """``length`` characters from ``start`` on; unlike ``substring``, it does not read the text up to there."""
    first = F.floor(start / PIECE).cast("int")
    last = F.least(F.floor((start + length) / PIECE).cast("int"), F.size(pieces) - 1)
    near = F.array_join(F.slice(pieces, first + 1, F.greatest(last - first + 1, F.lit(0))), "")
    return F.substring(near, start % PIECE + 1, length)


def listed(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end`` text."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
