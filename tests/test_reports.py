import duckdb
import pytest

from walletlake.plans import account_flows, repairs
from walletlake.plans import reports as R
from walletlake.streaming import validation

from .conftest import data_dir

REPORTS = [
    (R.sender_velocity_report, R.SENDER_VELOCITY_SQL),
    (R.alert_case_report, R.ALERT_CASES_SQL),
    (R.load_completeness, R.LOAD_COMPLETENESS_SQL),
    (R.user_activity_profile, R.USER_ACTIVITY_SQL),
    (account_flows.pass_through_report, account_flows.PASS_THROUGH_SQL),
    (repairs.repair_repeated_loads, repairs.REPAIRED_SUMMARY_SQL),
    (validation.run_validation_report, validation.HOURLY_REPORTS_SQL),
]


def _plain(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("report", "sql"), REPORTS)
def test_reports_equal_their_sql(spark, report, sql, folder):
    path = data_dir(folder)
    db = duckdb.connect()
    for name in ("feed", "facts", "alerts", "daily"):
        db.execute(f"CREATE VIEW mm_{name} AS SELECT * FROM '{path}/mm_{name}.parquet'")
    want = db.execute(sql)
    columns = [c[0] for c in want.description]
    got = report(spark, path)
    assert got.columns == columns
    assert _plain(got.collect()) == _plain(want.fetchall())
