"""Secrets in texts, with weak candidates confirmed by the other parts of a credential."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.spans import located, matches
from walletlake.llm.tables import whole_text

# kind: (pattern, text that every match holds). The first three always count.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", None),
    "access": (r"AKIA[A-Z0-9]{12,}", "AKIA"),
    "hex": (r"[0-9a-f]{32,}", None),
    # Weak parts: an account or key name, a 40-character key, a service address.
    "identifier": (r"""(?i:access_?key_?id|client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}""", None),
    "secret": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", None),
    "endpoint": (r"""(?i:https?|ftp|s3|jdbc:[a-z]{2,20}|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+""", "://"),
}
BASE_KINDS = ("assign", "access", "hex")
ASSIGNED_VALUE = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, text_column: str = "text", scope_chars: int = 400) -> DataFrame:
    """The rows with a column ``secret_spans``: structs of start, rank, end and kind, in text order.

    Assigned secrets of 8 or more characters, access identifiers and long
    hexadecimal keys are always reported. The weak parts of a credential are
    reported only where their complements lie in the same scope:

    - an identifier with any secret,
    - a bare 40-character secret with any identifier,
    - an endpoint with both.

    Parts lie in the same scope where their starts are less than
    ``scope_chars`` characters apart, wherever they stand in the text. Parts
    are compared inside their own document, so nothing is shuffled. NULL
    and empty texts have no spans. Other columns pass through; an input column
    ``secret_spans`` is replaced.
    """
    docs = docs.drop("secret_spans")
    text = whole_text(text_column)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), text.alias("text"))
    found = rows.select("*", *[matches(F.col("text"), pattern, needs).alias(kind) for kind, (pattern, needs) in PATTERNS.items()])
    placed = found.select("row", *[located(F.col("text"), pattern, F.col(kind)).alias(kind) for kind, (pattern, _) in PATTERNS.items()])
    placed = placed.withColumn("assign", F.filter("assign", lambda s: F.length(F.regexp_replace(s["match"], ASSIGNED_VALUE, "")) >= 8))

    def starts(*kinds: str) -> Column:
        return F.array_sort(F.concat(*[F.transform(kind, lambda s: s["start"]) for kind in kinds]))

    def outermost(column: str) -> Column:
        """The first and last start in each cell of ``scope_chars`` characters: no other part of the cell is nearer to one outside it."""

        def cell(start: Column) -> Column:
            return F.floor(start / scope_chars)

        def at_edge(start: Column, place: Column) -> Column:
            return ~(cell(start).eqNullSafe(cell(F.get(column, place - 1))) & cell(start).eqNullSafe(cell(F.get(column, place + 1))))

        return F.filter(column, at_edge)

    weak_parts = F.size("identifier") + F.size("secret") + F.size("endpoint") > 0
    nowhere = F.array().cast("array<int>")
    placed = placed.withColumn("identifier_starts", F.when(weak_parts, starts("access", "identifier")).otherwise(nowhere))
    placed = placed.withColumn("secret_starts", F.when(weak_parts, starts("assign", "hex", "secret")).otherwise(nowhere))
    placed = placed.withColumn("identifiers", outermost("identifier_starts")).withColumn("secrets", outermost("secret_starts"))

    def near(start: Column, partners: str) -> Column:
        return F.exists(partners, lambda other: F.abs(other - start) < scope_chars)

    def near_both(start: Column) -> Column:
        def with_secret(identifier: Column) -> Column:
            together = F.exists("secrets", lambda secret: F.greatest(start, identifier, secret) - F.least(start, identifier, secret) < scope_chars)
            return (F.abs(identifier - start) < scope_chars) & together

        return F.exists("identifiers", with_secret)

    linked = {
        "identifier": F.filter("identifier", lambda s: near(s["start"], "secrets")),
        "secret": F.filter("secret", lambda s: near(s["start"], "identifiers")),
        "endpoint": F.filter("endpoint", lambda s: near_both(s["start"])),
    }

    def tagged(kind: str, rank: int) -> Column:
        spans = linked.get(kind, F.col(kind))
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    every = F.concat(*[tagged(kind, rank).cast(SPAN) for rank, kind in enumerate(PATTERNS)])
    return placed.select("row.*", F.array_sort(every).alias("secret_spans"))
