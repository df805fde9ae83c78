"""Personal data in texts: patterns, checksums and context words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.spans import located, matches, part_of, pieces
from walletlake.llm.tables import whole_text

# kind: (pattern, text that every match holds). Possessive loops and the tests
# of what stands before a match keep the time linear in long runs of one class
# of characters; they match what the plain patterns match.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+", None),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    # Only where an account number may begin; ACCOUNT finds its end.
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})", None),
    "national_id": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-"),
}
# Characters of an account number, without spaces, by the country codes that use this length.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD FK", 19: "MK SI", 20: "AT BA EE KZ LT LU XK MN", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL OM SO", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# Other codes take all capitals and digits that follow.
ACCOUNT = (
    "^(?:"
    + "".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}|" for length, codes in ACCOUNT_LENGTHS.items())
    + rf"(?!{'|'.join(' '.join(ACCOUNT_LENGTHS.values()).split())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+)(?![A-Za-z0-9])"
)
BASE_KINDS = ("email", "ip", "card", "phone")
# Score of a confirmed match alone; context words nearby add to it.
SCORES = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9, "national_id": 0.3}
CONTEXT = {
    "email": r"(?i)mail|contact|write to|correo|courriel",
    "ip": r"(?i)\bip\b|address|host|server|login",
    "card": r"(?i)card|visa|master|credit|debit|karte|carte|tarjeta",
    "phone": r"(?i)phone|call|mobile|tel\b|fax|telefon|tél",
    "iban": r"(?i)iban|bank|account|konto|compte|cuenta",
    "national_id": r"(?i)ssn|social security|national id|identity",
}
CONTEXT_BONUS = 0.3
SPAN = "array<struct<rank:int,start:int,end:int,kind:string,score:double>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of payment cards: every second digit from the right is doubled."""

    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    parts = F.transform(F.split(F.reverse(number), ""), value)
    return F.aggregate(parts, F.lit(0), lambda total, part: total + part) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The check of international account numbers: letters count 10 to 35 and the remainder is 1."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def whole_account(parts: Column, span: Column) -> Column:
    """The span of a beginning, led to the end of its account number; an empty match if there is none."""
    match = F.regexp_extract(part_of(parts, span["start"], 70), ACCOUNT, 0)
    return F.struct(span["start"].alias("start"), (span["start"] + F.length(match)).alias("end"), match.alias("match"))


def octets_fit(address: Column) -> Column:
    def fits(part: Column) -> Column:
        plain = F.regexp_replace(part, "^0+(?=[0-9])", "")
        return (F.length(plain) <= 3) & (F.substring(plain, 1, 3).cast("int") <= 255)

    return F.forall(F.split(address, r"\."), fits)


CHECKS = {
    "ip": octets_fit,
    "card": lambda match: F.length(digits(match)).between(13, 19) & passes_luhn(digits(match)),
    "phone": lambda match: F.length(digits(match)).between(9, 15),
    "iban": lambda match: passes_mod97(F.regexp_replace(match, " ", "")),
}


def find_personal_data(docs: DataFrame, text_column: str = "text", context_chars: int = 40, least_score: float = 0.5) -> DataFrame:
    """The rows with a column ``personal_spans``: structs of rank, start, end, kind and score, by kind, then start.

    Patterns propose spans. Check sums and ranges confirm them: Luhn for
    payment cards, mod 97 for account numbers, at most 255 in each part of an
    address, 9 to 15 digits in a phone number. Each kind has a score, raised
    when one of its context words lies within ``context_chars`` characters.
    Spans under ``least_score`` are dropped, so a bare nine-digit identity
    number counts only beside a word that names it.

    NULL and empty texts have no spans. Other columns pass through; an input
    column ``personal_spans`` is replaced.
    """
    docs = docs.drop("personal_spans")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), whole_text(text_column).alias("text"))
    found = rows.select("*", *[matches(F.col("text"), pattern, needs).alias(kind) for kind, (pattern, needs) in PATTERNS.items()])
    some = F.greatest(*[F.size(kind) for kind in PATTERNS]) > 0
    parts = F.when(some, pieces(F.col("text"))).otherwise(F.array().cast("array<string>"))
    placed = found.select("row", parts.alias("parts"), *[located(F.col("text"), pattern, F.col(kind)).alias(kind) for kind, (pattern, _) in PATTERNS.items()])
    placed = placed.withColumn("iban", F.transform("iban", lambda s: whole_account(F.col("parts"), s)))

    def confirmed(kind: str, rank: int) -> Column:
        def scored(s: Column) -> Column:
            first = F.greatest(s["start"] - context_chars, F.lit(0))
            around = part_of(F.col("parts"), first, s["end"] - first + context_chars)
            score = F.lit(SCORES[kind]) + F.when(around.rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), F.least(F.lit(1.0), score).alias("score"))

        spans = F.filter(kind, lambda s: CHECKS[kind](s["match"])) if kind in CHECKS else F.col(kind)
        return F.filter(F.transform(spans, scored), lambda s: s["score"] >= least_score).cast(SPAN)

    every = F.concat(*[confirmed(kind, rank) for rank, kind in enumerate(PATTERNS)])
    return placed.select("row.*", F.array_sort(every).alias("personal_spans"))
