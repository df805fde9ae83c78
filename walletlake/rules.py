"""Business rules: lookups, bins and thresholds.

These are the values every result depends on. Functions take them as
arguments whose defaults are the values below.
"""

from __future__ import annotations

from decimal import Decimal

# City to region; any other location (or NULL) is DEFAULT_REGION.
CITY_REGIONS = {
    "Nairobi": "Central Kenya",
    "Mombasa": "Coastal Kenya",
    "Kisumu": "Western Kenya",
    "Nakuru": "Rift Valley",
    "Eldoret": "Rift Valley",
    "Kisii": "Western Kenya",
    "Kitale": "Rift Valley",
    "Garissa": "North Eastern",
    "Thika": "Central Kenya",
    "Malindi": "Coastal Kenya",
}
DEFAULT_REGION = "Other Region"

# Transaction type to business category; any other type (or NULL) is DEFAULT_CATEGORY.
TYPE_CATEGORIES = {
    "P2P_TRANSFER": "Person-to-Person",
    "MERCHANT_PAYMENT": "Business Payments",
    "BILL_PAYMENT": "Bills & Utilities",
    "AIRTIME_TOPUP": "Airtime & Data",
    "WITHDRAWAL": "Cash Out",
    "DEPOSIT": "Cash In",
}
DEFAULT_CATEGORY = "Other"

# Amount bands: (lower, upper] edges and labels; the last band has no upper edge.
AMOUNT_BAND_EDGES = [0, 100, 500, 2000, 10000]
AMOUNT_BAND_LABELS = ["Very Small", "Small", "Medium", "Large", "Very Large"]

# Risk bands: (lower, upper] edges and labels.
RISK_BAND_EDGES = [0, 30, 70, 100]
RISK_BAND_LABELS = ["Low Risk", "Medium Risk", "High Risk"]

# Scores are clamped into this range.
RISK_MIN, RISK_MAX = 0, 100

# A score strictly above this is high risk: it counts as a fraud attempt
# and a completed transaction with it raises an alert.
HIGH_RISK_THRESHOLD = 70
ALERT_STATUS = "COMPLETED"
NEW_ALERT_STATUS = "OPEN"
COMPLETED_STATUS = "COMPLETED"
FAILED_STATUS = "FAILED"

# A gap to the sender's previous transaction strictly below this many minutes
# is suspicious velocity.
VELOCITY_MINUTES = 5

# Fee rule: 1.99% of the amount, to the cent.
FEE_RATE = Decimal("0.0199")

# Rule-based risk score: amount tiers checked from the top, highest tier only.
RISK_AMOUNT_TIERS = [(50000, 30), (10000, 20), (5000, 10)]
RISK_P2P_TYPE = "P2P_TRANSFER"
RISK_P2P_POINTS = 5
RISK_SUSPICIOUS_POINTS = 40
RISK_SCORE_CAP = 100

# Rolling run horizon, dashboard range and freshness window.
RECENT_DAYS = 7
DASHBOARD_DAYS = 30
FRESHNESS_HOURS = 2

# Text read as a missing value in landed CSV files.
MISSING_TOKENS = ["", "NA", "null", "NaN", "N/A"]

CURRENCY_LABEL = "KES"
