"""The results of the folder jobs stated as DuckDB SQL, for checking them.

Each constant is a query over the folder's tables registered as views
under their file names (``mm_feed``, ``mm_facts``, ...), with the jobs'
default parameters. The statements are written independently of the Spark
code: plain window functions and subqueries, no shared logic.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-04-01 00:00:00'"
RECENT_CUTOFF = "TIMESTAMP '2026-03-25 00:00:00'"
VIEW_START = "TIMESTAMP '2026-03-02 00:00:00'"
REPORT_DAY = "DATE '2026-03-25'"

FEED_COLUMNS = (
    "ingest_seq, transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee, "
    "transaction_date, location, currency, status, fraud_risk_score, merchant_id, reference_number, "
    "channel, category, received_at"
)
TEXT_FILLED = [
    "sender_phone", "receiver_phone", "transaction_type", "location", "currency", "status",
    "merchant_id", "reference_number", "channel", "category",
]


def _avg_cents(total: str, count: str) -> str:
    """total / count rounded half away from zero to cents, in integer arithmetic."""
    cents = f"(({total}) * 100)::HUGEINT"
    n = f"({count})::HUGEINT"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL WHEN {cents} >= 0 THEN (2 * {cents} + {n}) // (2 * {n}) "
        f"ELSE -((-2 * {cents} + {n}) // (2 * {n})) END)::DECIMAL(18,0) * 0.01::DECIMAL(3,2)"
    )


def _median_cents(col: str, src: str) -> str:
    return f"(SELECT (round(quantile_cont(({col} * 100)::BIGINT, 0.5)))::BIGINT FROM {src} WHERE {col} IS NOT NULL)"


def _mode(col: str, src: str) -> str:
    return f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


def _kept(src: str) -> str:
    return f"SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1"


def _clean_ctes(src: str) -> str:
    """CTEs ``kept`` and ``cleaned`` over the raw rows of ``src``."""
    fills = ",\n      ".join(f"coalesce({c}, {_mode(c, 'kept')}) AS {c}" for c in TEXT_FILLED)
    return f"""kept AS ({_kept(src)}),
cleaned AS (
  SELECT ingest_seq, transaction_id,
      {fills},
      coalesce(amount, ({_median_cents('amount', 'kept')})::DECIMAL(18,0) * 0.01::DECIMAL(3,2))::DECIMAL(15,2) AS amount,
      coalesce(fee, ({_median_cents('fee', 'kept')})::DECIMAL(18,0) * 0.01::DECIMAL(3,2))::DECIMAL(10,2) AS fee,
      transaction_date,
      CASE WHEN coalesce(fraud_risk_score, 0) < 0 THEN 0 WHEN coalesce(fraud_risk_score, 0) > 100 THEN 100
           ELSE coalesce(fraud_risk_score, 0) END AS fraud_risk_score,
      received_at
  FROM kept
),
cleaned_kept AS (SELECT * FROM cleaned WHERE amount >= 0)"""


REGION_CASE = """CASE {col}
    WHEN 'Nairobi' THEN 'Central Kenya' WHEN 'Thika' THEN 'Central Kenya'
    WHEN 'Mombasa' THEN 'Coastal Kenya' WHEN 'Malindi' THEN 'Coastal Kenya'
    WHEN 'Kisumu' THEN 'Western Kenya' WHEN 'Kisii' THEN 'Western Kenya'
    WHEN 'Nakuru' THEN 'Rift Valley' WHEN 'Eldoret' THEN 'Rift Valley' WHEN 'Kitale' THEN 'Rift Valley'
    WHEN 'Garissa' THEN 'North Eastern' ELSE 'Other Region' END"""

AMOUNT_BAND_CASE = """CASE WHEN {col} > 0 AND {col} <= 100 THEN 'Very Small'
    WHEN {col} > 100 AND {col} <= 500 THEN 'Small' WHEN {col} > 500 AND {col} <= 2000 THEN 'Medium'
    WHEN {col} > 2000 AND {col} <= 10000 THEN 'Large' WHEN {col} > 10000 THEN 'Very Large' END"""

RISK_BAND_CASE = """CASE WHEN {col} > 0 AND {col} <= 30 THEN 'Low Risk'
    WHEN {col} > 30 AND {col} <= 70 THEN 'Medium Risk' WHEN {col} > 70 AND {col} <= 100 THEN 'High Risk' END"""

PREV_TIME = (
    "CASE WHEN sender_phone IS NULL THEN NULL ELSE lag(transaction_date) OVER "
    "(PARTITION BY sender_phone ORDER BY transaction_date ASC NULLS LAST, ingest_seq) END"
)
GAP = "(epoch_us(transaction_date) - epoch_us(prev_transaction_time)) / 60000000.0"


def _enriched_cte(src: str = "cleaned_kept") -> str:
    return f"""with_prev AS (SELECT *, {PREV_TIME} AS prev_transaction_time FROM {src}),
enriched AS (
  SELECT *,
      transaction_date::DATE AS date_part_date, year(transaction_date)::INT AS year,
      month(transaction_date)::INT AS month, (isodow(transaction_date) - 1)::INT AS day_of_week,
      hour(transaction_date)::INT AS hour_of_day,
      CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
      {AMOUNT_BAND_CASE.format(col='amount')} AS transaction_volume_category,
      {RISK_BAND_CASE.format(col='fraud_risk_score')} AS fraud_category,
      {REGION_CASE.format(col='location')} AS sender_region,
      {REGION_CASE.format(col='location')} AS receiver_region,
      {GAP} AS time_since_prev_transaction,
      CASE WHEN {GAP} < 5 THEN 1 ELSE 0 END AS is_suspicious_velocity
  FROM with_prev
)"""


TRANSFORMED_SELECT = """transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee,
    transaction_date, date_part_date, year, month, day_of_week, hour_of_day, location, currency, status,
    fraud_risk_score, fraud_category, merchant_id, reference_number, channel, category, sender_region,
    receiver_region, transaction_volume_category, is_suspicious_velocity, time_since_prev_transaction"""


def _transform_ctes(src: str) -> str:
    return f"{_clean_ctes(src)},\n{_enriched_cte()}"


RECENT = f"recent AS (SELECT * FROM mm_feed WHERE transaction_date >= {RECENT_CUTOFF})"
ANALYTICS_VIEW_CTE = f"""view AS (
  SELECT f.*, d.total_transactions AS daily_total, d.total_amount AS daily_amount,
         d.fraud_attempts AS daily_fraud_attempts
  FROM mm_facts f LEFT JOIN mm_daily d ON f.date_part_date = d.summary_date
  WHERE f.transaction_date >= {VIEW_START}
)"""

DAILY_MEASURES = f"""count(*)::BIGINT AS total_transactions,
    sum(amount)::DECIMAL(20,2) AS total_amount,
    sum(fee)::DECIMAL(15,2) AS total_fees,
    {_avg_cents('sum(amount)', 'count(amount)')}::DECIMAL(15,2) AS avg_transaction_amount,
    max(amount)::DECIMAL(15,2) AS max_transaction_amount,
    count(DISTINCT sender_phone)::BIGINT AS unique_users,
    count_if(fraud_risk_score > 70)::BIGINT AS fraud_attempts,
    count_if(status = 'COMPLETED')::BIGINT AS successful_transactions,
    count_if(status = 'FAILED')::BIGINT AS failed_transactions"""

# ---- summaries ------------------------------------------------------------

DAILY_SUMMARY_SQL = f"""
SELECT date_part_date AS summary_date, {DAILY_MEASURES}
FROM mm_facts WHERE date_part_date IS NOT NULL GROUP BY date_part_date
"""

TOUCHED_DATES_SQL = f"""
WITH {RECENT}, {_clean_ctes('recent')}
SELECT DISTINCT transaction_date::DATE AS date_part_date FROM cleaned_kept
"""

RUN_SUMMARY_SQL = f"""
WITH {RECENT}, {_transform_ctes('recent')}
SELECT count(*)::BIGINT AS total_transactions, min(transaction_date) AS earliest_date,
       max(transaction_date) AS latest_date, count(DISTINCT transaction_type)::BIGINT AS transaction_types,
       sum(amount)::DECIMAL(20,2) AS total_amount
FROM enriched
"""

ALERT_CANDIDATES_SQL = """
SELECT transaction_id, transaction_date AS alert_timestamp, fraud_risk_score AS risk_score,
       fraud_category AS alert_type
FROM mm_facts WHERE fraud_risk_score > 70 AND status = 'COMPLETED'
"""

UPSERT_DAILY_SUMMARY_SQL = f"""
WITH touched AS (
  SELECT DISTINCT date_part_date FROM mm_facts
  WHERE load_timestamp >= TIMESTAMP '2026-03-25 00:00:00' AND date_part_date IS NOT NULL
)
SELECT date_part_date AS summary_date, {DAILY_MEASURES}
FROM mm_facts WHERE date_part_date IN (SELECT date_part_date FROM touched) GROUP BY date_part_date
UNION ALL
SELECT * FROM mm_daily WHERE summary_date NOT IN (SELECT date_part_date FROM touched)
"""

# ---- dashboards -----------------------------------------------------------

ANALYTICS_VIEW_SQL = f"WITH {ANALYTICS_VIEW_CTE} SELECT * FROM view"


def _count_by(col: str, where: str = "") -> str:
    cond = f"{col} IS NOT NULL" + (f" AND {where}" if where else "")
    return f"WITH {ANALYTICS_VIEW_CTE} SELECT {col}, count(*)::BIGINT AS transaction_count FROM view WHERE {cond} GROUP BY {col}"


def _share_by(col: str) -> str:
    return (
        f"WITH {ANALYTICS_VIEW_CTE} SELECT {col}, count(*)::BIGINT AS transaction_count, "
        f"100.0 * count(*) / sum(count(*)) OVER () AS share_pct FROM view WHERE {col} IS NOT NULL GROUP BY {col}"
    )


DAILY_VOLUME_SQL = f"""WITH {ANALYTICS_VIEW_CTE}
SELECT date_part_date, sum(amount)::DECIMAL(20,2) AS total_amount FROM view
WHERE date_part_date IS NOT NULL GROUP BY date_part_date"""
TYPE_DISTRIBUTION_SQL = _share_by("transaction_type")
CHANNEL_DISTRIBUTION_SQL = _share_by("channel")
HOURLY_PATTERN_SQL = _count_by("hour_of_day")
RISK_DISTRIBUTION_SQL = _count_by("fraud_category")
VOLUME_DISTRIBUTION_SQL = _count_by("transaction_volume_category")
HIGH_RISK_BY_DAY_SQL = f"""WITH {ANALYTICS_VIEW_CTE}
SELECT date_part_date, count(*)::BIGINT AS high_risk_count FROM view
WHERE fraud_risk_score > 70 AND date_part_date IS NOT NULL GROUP BY date_part_date"""
AMOUNT_VS_RISK_SQL = f"WITH {ANALYTICS_VIEW_CTE} SELECT amount, fraud_risk_score FROM view"
TOP_LOCATIONS_SQL = _count_by("location") + " ORDER BY transaction_count DESC, location LIMIT 10"

AMOUNT_BOX_STATS_SQL = f"""WITH {ANALYTICS_VIEW_CTE},
v AS (SELECT category, amount::DOUBLE AS a FROM view WHERE category IS NOT NULL AND amount IS NOT NULL),
q AS (SELECT category, count(*)::BIGINT AS n, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3 FROM v GROUP BY category),
w AS (SELECT q.category,
             least(min(a) FILTER (WHERE a >= q.q1 - 1.5 * (q.q3 - q.q1)), q.q1) AS lower_whisker,
             greatest(max(a) FILTER (WHERE a <= q.q3 + 1.5 * (q.q3 - q.q1)), q.q3) AS upper_whisker
      FROM v JOIN q USING (category) GROUP BY q.category, q.q1, q.q3)
SELECT q.category, q.n, q.q1, q.median, q.q3, w.lower_whisker, w.upper_whisker,
       (SELECT count(*) FROM v WHERE v.category = q.category
          AND (v.a < w.lower_whisker OR v.a > w.upper_whisker))::BIGINT AS outlier_count
FROM q JOIN w USING (category)"""

KPI_SUMMARY_SQL = f"""WITH {ANALYTICS_VIEW_CTE},
hour_mode AS (SELECT hour_of_day FROM view WHERE hour_of_day IS NOT NULL
              GROUP BY hour_of_day ORDER BY count(*) DESC, hour_of_day LIMIT 1),
loc_mode AS (SELECT location FROM view WHERE location IS NOT NULL
             GROUP BY location ORDER BY count(*) DESC, location LIMIT 1)
SELECT count(*)::BIGINT AS total_transactions, sum(amount)::DECIMAL(20,2) AS total_amount,
       {_avg_cents('sum(amount)', 'count(amount)')}::DECIMAL(15,2) AS avg_amount,
       max(amount)::DECIMAL(15,2) AS max_amount,
       (SELECT hour_of_day FROM hour_mode)::INT AS busiest_hour,
       (SELECT hour_of_day || ':00-' || (hour_of_day + 1) || ':00' FROM hour_mode) AS busiest_hour_label,
       (SELECT location FROM loc_mode) AS busiest_location,
       count(DISTINCT transaction_type)::BIGINT AS transaction_types,
       count_if(fraud_risk_score > 70)::BIGINT AS high_risk_transactions
FROM view"""

DESCRIBE_RISK_SQL = """
SELECT count(fraud_risk_score)::BIGINT AS count, avg(fraud_risk_score) AS mean,
       stddev_samp(fraud_risk_score) AS std, min(fraud_risk_score)::INT AS min,
       quantile_cont(fraud_risk_score, 0.25) AS p25, quantile_cont(fraud_risk_score, 0.5) AS p50,
       quantile_cont(fraud_risk_score, 0.75) AS p75, max(fraud_risk_score)::INT AS max
FROM mm_feed
"""

PREVIEW_SQL = "SELECT * FROM mm_feed ORDER BY ingest_seq LIMIT 5"

DAILY_REPORT_SQL = f"""
SELECT summary_date, total_transactions, total_amount, fraud_attempts, successful_transactions,
       failed_transactions
FROM mm_daily WHERE summary_date = {REPORT_DAY}
"""

REPORT_LABELS_SQL = """
SELECT summary_date, 'KES ' || format('{:,.2f}', total_amount::DOUBLE) AS amount_label,
       format('{:,}', total_transactions) AS transactions_label, format('{:,}', fraud_attempts) AS fraud_label
FROM mm_daily
"""

FRESHNESS_CHECK_SQL = """
SELECT count(*)::BIGINT AS total_records, min(transaction_date) AS earliest_date,
       max(transaction_date) AS latest_date
FROM mm_facts WHERE load_timestamp >= TIMESTAMP '2026-03-25 22:30:00'
"""

# ---- row-wise functions over the feed --------------------------------------

CALENDAR_PARTS_SQL = """
SELECT ingest_seq, transaction_date::DATE AS date_part_date, year(transaction_date)::INT AS year,
       month(transaction_date)::INT AS month, (isodow(transaction_date) - 1)::INT AS day_of_week,
       hour(transaction_date)::INT AS hour_of_day
FROM mm_feed
"""
WEEKEND_FLAG_SQL = "SELECT ingest_seq, CASE WHEN isodow(transaction_date) >= 6 THEN 1 ELSE 0 END AS is_weekend FROM mm_feed"
CLIP_RISK_SQL = """SELECT ingest_seq, CASE WHEN fraud_risk_score < 0 THEN 0 WHEN fraud_risk_score > 100 THEN 100
    ELSE fraud_risk_score END AS fraud_risk_score FROM mm_feed"""
AMOUNT_BAND_SQL = f"SELECT ingest_seq, {AMOUNT_BAND_CASE.format(col='amount')} AS transaction_volume_category FROM mm_feed"
RISK_BAND_SQL = f"SELECT ingest_seq, {RISK_BAND_CASE.format(col='fraud_risk_score')} AS fraud_category FROM mm_feed"
REGION_LOOKUP_SQL = (
    f"SELECT ingest_seq, {REGION_CASE.format(col='location')} AS sender_region, "
    f"{REGION_CASE.format(col='location')} AS receiver_region FROM mm_feed"
)
BUSINESS_CATEGORY_SQL = """
SELECT ingest_seq, CASE transaction_type
    WHEN 'P2P_TRANSFER' THEN 'Person-to-Person' WHEN 'MERCHANT_PAYMENT' THEN 'Business Payments'
    WHEN 'BILL_PAYMENT' THEN 'Bills & Utilities' WHEN 'AIRTIME_TOPUP' THEN 'Airtime & Data'
    WHEN 'WITHDRAWAL' THEN 'Cash Out' WHEN 'DEPOSIT' THEN 'Cash In' ELSE 'Other' END AS business_category
FROM mm_feed
"""
TRANSACTION_FEE_SQL = "SELECT ingest_seq, round(amount * 0.0199, 2)::DECIMAL(10,2) AS computed_fee FROM mm_feed"
RULE_RISK_SCORE_SQL = """
SELECT ingest_seq, least(100,
    CASE WHEN amount > 50000 THEN 30 WHEN amount > 10000 THEN 20 WHEN amount > 5000 THEN 10 ELSE 0 END
  + CASE WHEN transaction_type = 'P2P_TRANSFER' THEN 5 ELSE 0 END)::INT AS rule_score
FROM mm_feed
"""

# ---- filters and projections ------------------------------------------------

FILTER_RECENT_SQL = f"SELECT * FROM mm_feed WHERE transaction_date >= {RECENT_CUTOFF}"
FILTER_DATE_SQL = (
    "SELECT * FROM mm_feed WHERE transaction_date >= TIMESTAMP '2026-03-25 00:00:00' "
    "AND transaction_date < TIMESTAMP '2026-03-26 00:00:00'"
)
DROP_NEGATIVE_AMOUNTS_SQL = "SELECT * FROM mm_feed WHERE amount >= 0"
CONFORM_SCHEMA_SQL = """
SELECT transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee, transaction_date,
       NULL::DATE AS date_part_date, NULL::INT AS year, NULL::INT AS month, NULL::INT AS day_of_week,
       NULL::INT AS hour_of_day, location, currency, status, fraud_risk_score, '' AS fraud_category,
       merchant_id, reference_number, channel, category, '' AS sender_region, '' AS receiver_region,
       '' AS transaction_volume_category, NULL::INT AS is_suspicious_velocity,
       NULL::DOUBLE AS time_since_prev_transaction
FROM mm_feed
"""

# ---- quality ------------------------------------------------------------------

_FEED_COLUMN_LIST = [c.strip() for c in FEED_COLUMNS.split(",")]
_NULL_COUNTS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS null_count FROM mm_feed" for c in _FEED_COLUMN_LIST
)
NULL_PROFILE_SQL = f"SELECT * FROM ({_NULL_COUNTS}) WHERE null_count > 0"
DUPLICATE_ID_COUNT_SQL = """
SELECT (count(*) - count(DISTINCT transaction_id) - max(CASE WHEN transaction_id IS NULL THEN 1 ELSE 0 END))::BIGINT
       AS duplicate_ids
FROM mm_feed
"""
NEGATIVE_AMOUNT_COUNT_SQL = "SELECT count_if(amount < 0)::BIGINT AS negative_amounts FROM mm_feed"

# The declared Spark type of each delivered column, in order.
_FEED_TYPES = [
    ("ingest_seq", "bigint"), ("transaction_id", "string"), ("sender_phone", "string"),
    ("receiver_phone", "string"), ("transaction_type", "string"), ("amount", "decimal(15,2)"),
    ("fee", "decimal(10,2)"), ("transaction_date", "timestamp_ntz"), ("location", "string"),
    ("currency", "string"), ("status", "string"), ("fraud_risk_score", "int"), ("merchant_id", "string"),
    ("reference_number", "string"), ("channel", "string"), ("category", "string"),
    ("received_at", "timestamp_ntz"),
]
TYPE_PROFILE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{n}', '{t}')" for i, (n, t) in enumerate(_FEED_TYPES)
) + ") AS t(ordinal, column_name, data_type)"
VALIDATE_SQL = f"""
SELECT 'null_values' AS "check", column_name, null_count::VARCHAR AS value FROM ({NULL_PROFILE_SQL})
UNION ALL SELECT 'dtypes', column_name, data_type FROM ({TYPE_PROFILE_SQL})
UNION ALL SELECT 'duplicate_ids', 'transaction_id', duplicate_ids::VARCHAR FROM ({DUPLICATE_ID_COUNT_SQL})
UNION ALL SELECT 'negative_amounts', 'amount', negative_amounts::VARCHAR FROM ({NEGATIVE_AMOUNT_COUNT_SQL})
"""

# ---- cleaning -------------------------------------------------------------------

DEDUP_KEEP_FIRST_SQL = _kept("mm_feed")
IMPUTE_MEDIAN_SQL = f"""
WITH kept AS ({_kept('mm_feed')})
SELECT ingest_seq,
       coalesce(amount, ({_median_cents('amount', 'kept')})::DECIMAL(18,0) * 0.01::DECIMAL(3,2))::DECIMAL(15,2) AS amount,
       coalesce(fee, ({_median_cents('fee', 'kept')})::DECIMAL(18,0) * 0.01::DECIMAL(3,2))::DECIMAL(10,2) AS fee
FROM kept
"""
IMPUTE_RISK_ZERO_SQL = "SELECT ingest_seq, coalesce(fraud_risk_score, 0) AS fraud_risk_score FROM mm_feed"
IMPUTE_MODE_SQL = f"""
WITH kept AS ({_kept('mm_feed')})
SELECT ingest_seq, {', '.join(f"coalesce({c}, {_mode(c, 'kept')}) AS {c}" for c in TEXT_FILLED)}
FROM kept
"""
CLEAN_SQL = f"WITH {_clean_ctes('mm_feed')} SELECT {FEED_COLUMNS} FROM cleaned_kept"

# ---- sequences ---------------------------------------------------------------

PREVIOUS_TXN_TIME_SQL = f"SELECT ingest_seq, {PREV_TIME} AS prev_transaction_time FROM mm_feed"
MINUTES_SINCE_PREVIOUS_SQL = f"""
WITH p AS (SELECT *, {PREV_TIME} AS prev_transaction_time FROM mm_feed)
SELECT ingest_seq, {GAP} AS time_since_prev_transaction FROM p
"""
VELOCITY_FLAG_SQL = f"""
WITH p AS (SELECT *, {PREV_TIME} AS prev_transaction_time FROM mm_feed)
SELECT ingest_seq, CASE WHEN {GAP} < 5 THEN 1 ELSE 0 END AS is_suspicious_velocity FROM p
"""
SENDER_TIMELINE_SQL = """
SELECT ingest_seq, sender_phone, transaction_date,
       row_number() OVER (ORDER BY sender_phone ASC NULLS LAST, transaction_date ASC NULLS LAST, ingest_seq)::BIGINT
       AS timeline_pos
FROM mm_feed
"""
ENRICH_SQL = f"""
WITH {_transform_ctes('mm_feed')}
SELECT ingest_seq, date_part_date, year, month, day_of_week, hour_of_day, is_weekend,
       transaction_volume_category, fraud_category, sender_region, receiver_region, prev_transaction_time,
       time_since_prev_transaction, is_suspicious_velocity
FROM enriched
"""
TRANSFORM_SQL = f"WITH {_transform_ctes('mm_feed')} SELECT {TRANSFORMED_SELECT} FROM enriched"

# ---- loads ------------------------------------------------------------------------

LOAD_RAW_SQL = f"""
SELECT * FROM mm_audit
UNION ALL
SELECT transaction_id, sender_phone, receiver_phone, transaction_type, amount, fee, transaction_date,
       location, currency, status, fraud_risk_score, merchant_id, reference_number, channel, category,
       {AS_OF} AS load_timestamp
FROM mm_feed f
WHERE transaction_date >= {RECENT_CUTOFF}
  AND NOT EXISTS (SELECT 1 FROM mm_audit a WHERE a.transaction_id IS NOT DISTINCT FROM f.transaction_id)
"""

_NEW_FACTS = f"""{RECENT}, {_transform_ctes('recent')},
new_rows AS (
  SELECT * FROM enriched e
  WHERE NOT EXISTS (SELECT 1 FROM mm_facts f WHERE f.transaction_id IS NOT DISTINCT FROM e.transaction_id)
),
keyed AS (
  SELECT (SELECT coalesce(max(transaction_key), 0) FROM mm_facts)
         + row_number() OVER (ORDER BY transaction_date ASC NULLS LAST, transaction_id ASC NULLS LAST) AS transaction_key,
         *
  FROM new_rows
)"""

ASSIGN_KEYS_SQL = f"WITH {_NEW_FACTS} SELECT transaction_id, transaction_date, transaction_key::BIGINT AS transaction_key FROM keyed"
LOAD_TRANSFORMED_SQL = f"""
WITH {_NEW_FACTS}
SELECT * FROM mm_facts
UNION ALL
SELECT transaction_key::BIGINT, {TRANSFORMED_SELECT}, {AS_OF} AS load_timestamp FROM keyed
"""
# The fact table after one rolling run is the fact table after the load.
ROLLING_ETL_RUN_SQL = LOAD_TRANSFORMED_SQL

BACKFILL_DATE_SQL = f"""
WITH day_rows AS (
  SELECT * FROM mm_feed WHERE transaction_date >= TIMESTAMP '2026-03-25 00:00:00'
    AND transaction_date < TIMESTAMP '2026-03-26 00:00:00'
), {_transform_ctes('day_rows')},
new_rows AS (
  SELECT * FROM enriched e
  WHERE NOT EXISTS (SELECT 1 FROM mm_facts f WHERE f.transaction_id IS NOT DISTINCT FROM e.transaction_id)
),
all_rows AS (
  SELECT date_part_date, amount, fee, sender_phone, fraud_risk_score, status FROM mm_facts
  UNION ALL
  SELECT date_part_date, amount, fee, sender_phone, fraud_risk_score, status FROM new_rows
)
SELECT date_part_date AS summary_date, {DAILY_MEASURES}
FROM all_rows WHERE date_part_date = {REPORT_DAY} GROUP BY date_part_date
"""

WRITE_TABLE_SQL = "SELECT * FROM mm_daily UNION ALL SELECT * FROM mm_daily"
WRITE_CSV_SQL = "SELECT * FROM mm_feed"
