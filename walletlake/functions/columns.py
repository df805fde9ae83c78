"""Column expressions for transaction fields.

Each function maps Columns to a Column with built-in Spark functions only, so
every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules

# Date or date-time text accepted for a transaction time: a bare date, or a
# date and time separated by a space or T, with up to six fractional digits.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_of_hour(ts) -> Column:
    """The full hour of a zone-less time, whatever the session's time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal, independent of any machine or session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """A date literal from a ``datetime.date``."""
    return F.lit(value.isoformat()).cast("date")


def is_missing_token(text, tokens: Sequence[str] = tuple(rules.MISSING_TOKENS)) -> Column:
    """True for NULL text and for the tokens that stand for a missing value."""
    text = _col(text)
    return text.isNull() | text.isin(list(tokens))


def parse_timestamp(text, field_name: str = "transaction_date") -> Column:
    """Parse date or date-time text into a zone-less timestamp.

    Missing-value tokens give NULL; any other text that is not a date or a
    date-time fails the job with an error naming the value.
    """
    text = _col(text)
    return (
        F.when(is_missing_token(text), F.lit(None).cast("timestamp_ntz"))
        .when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.cast("timestamp_ntz"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"unreadable {field_name} text: '"), text, F.lit("'")))
        )
    )


def calendar_parts(ts) -> dict[str, Column]:
    """Date, year, month, weekday (Monday 0) and hour of a timestamp."""
    ts = _col(ts)
    return {
        "date_part_date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day_of_week": F.weekday(ts),
        "hour_of_day": F.hour(ts),
    }


def weekend_flag(ts) -> Column:
    """1 on Saturday or Sunday, otherwise 0 (a NULL time gives 0)."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit(1)).otherwise(F.lit(0))


def clip_risk(score, low: int = rules.RISK_MIN, high: int = rules.RISK_MAX) -> Column:
    """Clamp a score into [low, high]; NULL stays NULL."""
    score = _col(score)
    return (
        F.when(score < low, F.lit(low)).when(score > high, F.lit(high)).otherwise(score).cast("int")
    )


def band(value, edges: Sequence, labels: Sequence[str], open_top: bool, include_lowest: bool = False) -> Column:
    """Label ``value`` by the band (edges[i], edges[i+1]] it falls in.

    Each band excludes its lower edge and includes its upper one. With
    ``open_top`` the last label covers everything above the last edge;
    otherwise values above it get NULL. Values at or below the first edge
    get NULL unless ``include_lowest`` closes the first band.
    """
    value = _col(value)
    expr = None
    bounds = list(edges) + ([None] if open_top else [])
    for i, label in enumerate(labels):
        lo, hi = bounds[i], bounds[i + 1]
        cond = value >= lo if (i == 0 and include_lowest) else value > lo
        if hi is not None:
            cond = cond & (value <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def amount_band(amount, include_lowest: bool = False) -> Column:
    """Very Small (0, 100], Small, Medium, Large, Very Large (above 10,000)."""
    return band(amount, rules.AMOUNT_BAND_EDGES, rules.AMOUNT_BAND_LABELS, open_top=True, include_lowest=include_lowest)


def risk_band(score, include_lowest: bool = False) -> Column:
    """Low Risk (0, 30], Medium Risk (30, 70], High Risk (70, 100]."""
    return band(score, rules.RISK_BAND_EDGES, rules.RISK_BAND_LABELS, open_top=False, include_lowest=include_lowest)


def lookup(key, mapping: Mapping[str, str], default: str) -> Column:
    """Exact-match dictionary lookup with a default for unknown and NULL keys."""
    literal_map = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(literal_map, _col(key)), F.lit(default))


def region_lookup(location, mapping: Mapping[str, str] = rules.CITY_REGIONS, default: str = rules.DEFAULT_REGION) -> Column:
    """Region of a city, matched exactly; unknown and NULL give the default."""
    return lookup(location, mapping, default)


def business_category(transaction_type, mapping: Mapping[str, str] = rules.TYPE_CATEGORIES, default: str = rules.DEFAULT_CATEGORY) -> Column:
    """Business category of a transaction type; unknown and NULL give Other."""
    return lookup(transaction_type, mapping, default)


def transaction_fee(amount, rate=rules.FEE_RATE) -> Column:
    """rate x amount, computed exactly in decimal and rounded half away from zero to cents."""
    product = _col(amount).cast("decimal(15,2)") * F.lit(rate)
    return F.round(product, 2).cast("decimal(10,2)")


def rule_risk_score(amount, transaction_type, suspicious=None, noise=None) -> Column:
    """Rule-based fraud score from amount tier, type, an optional flag and noise, capped.

    Only the highest amount tier counts. ``suspicious`` (0/1 or boolean) adds
    the suspicion points and ``noise`` adds its value; both default to 0.
    """
    amount = _col(amount)
    tier = None
    for threshold, points in rules.RISK_AMOUNT_TIERS:
        cond = amount > F.lit(threshold)
        tier = F.when(cond, F.lit(points)) if tier is None else tier.when(cond, F.lit(points))
    tier = tier.otherwise(F.lit(0))
    p2p = F.when(_col(transaction_type) == F.lit(rules.RISK_P2P_TYPE), F.lit(rules.RISK_P2P_POINTS)).otherwise(F.lit(0))
    flag = F.lit(0)
    if suspicious is not None:
        flag = F.when(_col(suspicious).cast("boolean"), F.lit(rules.RISK_SUSPICIOUS_POINTS)).otherwise(F.lit(0))
    extra = F.lit(0) if noise is None else F.coalesce(_col(noise).cast("int"), F.lit(0))
    return F.least(F.lit(rules.RISK_SCORE_CAP), tier + p2p + flag + extra).cast("int")


def money_label(amount, currency: str = rules.CURRENCY_LABEL) -> Column:
    """'KES 1,234.50': currency, a space, comma-grouped amount with two decimals."""
    return F.concat(F.lit(currency + " "), F.format_number(_col(amount).cast("decimal(38,2)"), 2))


def count_label(count) -> Column:
    """A count with comma thousands separators, '12,345'."""
    return F.format_number(_col(count).cast("long"), 0)


def hour_range_label(hour) -> Column:
    """'h:00-(h+1):00' for an hour of day; 23 gives '23:00-24:00'."""
    hour = _col(hour)
    return F.when(
        hour.isNotNull(),
        F.concat(hour.cast("string"), F.lit(":00-"), (hour + 1).cast("string"), F.lit(":00")),
    )
