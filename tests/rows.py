"""Small hand-built transaction rows for tests (all values are made up)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from walletlake import schemas


def feed_row(seq, txn_id, sender="254700000001", amount="100.00", ts=datetime(2026, 3, 30, 10, 0), score=10,
             status="COMPLETED", location="Nairobi", received=None, **extra):
    row = {
        "ingest_seq": seq,
        "transaction_id": txn_id,
        "sender_phone": sender,
        "receiver_phone": "254700009999",
        "transaction_type": "P2P_TRANSFER",
        "amount": None if amount is None else Decimal(amount),
        "fee": Decimal("1.99"),
        "transaction_date": ts,
        "location": location,
        "currency": "KES",
        "status": status,
        "fraud_risk_score": score,
        "merchant_id": None,
        "reference_number": f"ref-{seq}",
        "channel": "APP",
        "category": "Person-to-Person",
        "received_at": received or ts,
    }
    row.update(extra)
    return tuple(row[c] for c in schemas.FEED_COLUMNS)


def feed_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_SCHEMA)
