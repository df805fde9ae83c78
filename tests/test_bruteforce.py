"""Queries without an exact statement, checked against brute-force versions."""

import csv
import math
import os
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from walletlake import schemas
from walletlake.operators import analytics as A
from walletlake.plans import folder_jobs as J
from walletlake.sources.landed import read_landed

from .conftest import data_dir

MISSING = {"", "NA", "null", "NaN", "N/A"}


def test_approx_box_stats_ranks_within_one_percent(spark):
    f = J.Folder(spark, data_dir("sf0.01"))
    view = A.analytics_view(f.facts(), f.daily(), datetime(2026, 4, 1))
    amounts = defaultdict(list)
    for r in view.select("category", "amount").collect():
        if r.category is not None and r.amount is not None:
            amounts[r.category].append(float(r.amount))
    got = {r.category: r for r in A.approx_amount_box_stats(view).collect()}
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.n == n and row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            exact_rank = (n - 1) * p + 1
            low = sum(1 for v in values if v < q) + 1
            high = sum(1 for v in values if v <= q)
            assert low - 0.01 * n <= exact_rank <= high + 0.01 * n, (cat, p)


def test_approx_median_fill_lies_between_the_middle_ranks(spark):
    folder = data_dir("sf0.01")
    kept = {r.ingest_seq: r for r in J.dedup_keep_first_job(spark, folder).collect()}
    filled = {r.ingest_seq: r for r in J.approx_impute_median_job(spark, folder).collect()}
    assert set(filled) == set(kept)
    for col in ("amount", "fee"):
        values = sorted(getattr(r, col) for r in kept.values() if getattr(r, col) is not None)
        n = len(values)
        lo = values[max(1, math.floor(0.49 * n)) - 1]
        hi = values[min(n, math.ceil(0.51 * n)) - 1]
        fills = {getattr(filled[s], col) for s, r in kept.items() if getattr(r, col) is None}
        assert len(fills) == 1
        assert lo <= fills.pop() <= hi
        assert all(getattr(filled[s], col) == getattr(r, col) for s, r in kept.items() if getattr(r, col) is not None)


def _python_rows(lines):
    """Parse landed lines with the csv module: header by name, missing tokens as NULL."""
    files = defaultdict(dict)
    for r in lines:
        files[r.file_name][r.line_no] = r.line
    out = {}
    for name, by_no in files.items():
        header = by_no[1].split(",")
        if any(c not in header for c in schemas.REQUIRED_COLUMNS):
            continue
        for no, text in by_no.items():
            if no == 1:
                continue
            fields = next(csv.reader([text], quotechar='"', doublequote=True))
            row = {}
            for c in schemas.TRANSACTION_COLUMNS:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                row[c] = None if v is None or v in MISSING else v
            out[(name, no)] = row
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_landed_reader_matches_python_csv(spark, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip(f"no {scale} folder")
    drops = J.Folder(spark, data_dir(scale)).drops()
    expected = _python_rows(drops.collect())
    rows, rejected = read_landed(drops)
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for c in ("transaction_id", "sender_phone", "location", "status", "reference_number", "channel"):
            assert getattr(row, c) == want[c], (key, c)
        assert row.amount == (None if want["amount"] is None else Decimal(want["amount"])), key
        score = want["fraud_risk_score"]
        assert row.fraud_risk_score == (None if score is None else int(Decimal(score))), key
        text = want["transaction_date"]
        if text is None:
            assert row.transaction_date is None
        else:
            assert row.transaction_date == datetime.fromisoformat(text), key
    rejected_files = {r.file_name for r in rejected.collect()}
    headers = {r.file_name: r.line.split(",") for r in drops.filter("line_no = 1").collect()}
    assert rejected_files == {f for f, h in headers.items() if any(c not in h for c in schemas.REQUIRED_COLUMNS)}
