"""Each folder job against its DuckDB statement, on sample folders."""

import os

import pytest

from walletlake.plans import duckdb_sql as SQL
from walletlake.plans import folder_jobs as J

from .conftest import data_dir
from .frames import diff

CHECKED = {
    "analytics_view": (J.analytics_view_job, SQL.ANALYTICS_VIEW_SQL),
    "daily_summary": (J.daily_summary_job, SQL.DAILY_SUMMARY_SQL),
    "touched_dates": (J.touched_dates_job, SQL.TOUCHED_DATES_SQL),
    "run_summary": (J.run_summary_job, SQL.RUN_SUMMARY_SQL),
    "daily_volume": (J.daily_volume_job, SQL.DAILY_VOLUME_SQL),
    "type_distribution": (J.type_distribution_job, SQL.TYPE_DISTRIBUTION_SQL),
    "hourly_pattern": (J.hourly_pattern_job, SQL.HOURLY_PATTERN_SQL),
    "risk_distribution": (J.risk_distribution_job, SQL.RISK_DISTRIBUTION_SQL),
    "high_risk_by_day": (J.high_risk_by_day_job, SQL.HIGH_RISK_BY_DAY_SQL),
    "volume_distribution": (J.volume_distribution_job, SQL.VOLUME_DISTRIBUTION_SQL),
    "channel_distribution": (J.channel_distribution_job, SQL.CHANNEL_DISTRIBUTION_SQL),
    "amount_vs_risk": (J.amount_vs_risk_job, SQL.AMOUNT_VS_RISK_SQL),
    "top_locations": (J.top_locations_job, SQL.TOP_LOCATIONS_SQL),
    "amount_box_stats": (J.amount_box_stats_job, SQL.AMOUNT_BOX_STATS_SQL),
    "kpi_summary": (J.kpi_summary_job, SQL.KPI_SUMMARY_SQL),
    "describe_risk": (J.describe_risk_job, SQL.DESCRIBE_RISK_SQL),
    "preview": (J.preview_job, SQL.PREVIEW_SQL),
    "daily_report": (J.daily_report_job, SQL.DAILY_REPORT_SQL),
    "report_labels": (J.report_labels_job, SQL.REPORT_LABELS_SQL),
    "freshness_check": (J.freshness_check_job, SQL.FRESHNESS_CHECK_SQL),
    "alert_candidates": (J.alert_candidates_job, SQL.ALERT_CANDIDATES_SQL),
    "calendar_parts": (J.calendar_parts_job, SQL.CALENDAR_PARTS_SQL),
    "weekend_flag": (J.weekend_flag_job, SQL.WEEKEND_FLAG_SQL),
    "clip_risk": (J.clip_risk_job, SQL.CLIP_RISK_SQL),
    "amount_band": (J.amount_band_job, SQL.AMOUNT_BAND_SQL),
    "risk_band": (J.risk_band_job, SQL.RISK_BAND_SQL),
    "region_lookup": (J.region_lookup_job, SQL.REGION_LOOKUP_SQL),
    "business_category": (J.business_category_job, SQL.BUSINESS_CATEGORY_SQL),
    "transaction_fee": (J.transaction_fee_job, SQL.TRANSACTION_FEE_SQL),
    "rule_risk_score": (J.rule_risk_score_job, SQL.RULE_RISK_SCORE_SQL),
    "filter_recent": (J.filter_recent_job, SQL.FILTER_RECENT_SQL),
    "filter_date": (J.filter_date_job, SQL.FILTER_DATE_SQL),
    "drop_negative_amounts": (J.drop_negative_amounts_job, SQL.DROP_NEGATIVE_AMOUNTS_SQL),
    "conform_schema": (J.conform_schema_job, SQL.CONFORM_SCHEMA_SQL),
    "null_profile": (J.null_profile_job, SQL.NULL_PROFILE_SQL),
    "type_profile": (J.type_profile_job, SQL.TYPE_PROFILE_SQL),
    "duplicate_id_count": (J.duplicate_id_count_job, SQL.DUPLICATE_ID_COUNT_SQL),
    "negative_amount_count": (J.negative_amount_count_job, SQL.NEGATIVE_AMOUNT_COUNT_SQL),
    "validate": (J.validate_job, SQL.VALIDATE_SQL),
    "dedup_keep_first": (J.dedup_keep_first_job, SQL.DEDUP_KEEP_FIRST_SQL),
    "impute_median": (J.impute_median_job, SQL.IMPUTE_MEDIAN_SQL),
    "impute_risk_zero": (J.impute_risk_zero_job, SQL.IMPUTE_RISK_ZERO_SQL),
    "impute_mode": (J.impute_mode_job, SQL.IMPUTE_MODE_SQL),
    "clean": (J.clean_job, SQL.CLEAN_SQL),
    "previous_txn_time": (J.previous_txn_time_job, SQL.PREVIOUS_TXN_TIME_SQL),
    "minutes_since_previous": (J.minutes_since_previous_job, SQL.MINUTES_SINCE_PREVIOUS_SQL),
    "velocity_flag": (J.velocity_flag_job, SQL.VELOCITY_FLAG_SQL),
    "sender_timeline": (J.sender_timeline_job, SQL.SENDER_TIMELINE_SQL),
    "enrich": (J.enrich_job, SQL.ENRICH_SQL),
    "transform": (J.transform_job, SQL.TRANSFORM_SQL),
    "load_raw": (J.load_raw_job, SQL.LOAD_RAW_SQL),
    "load_transformed": (J.load_transformed_job, SQL.LOAD_TRANSFORMED_SQL),
    "assign_keys": (J.assign_keys_job, SQL.ASSIGN_KEYS_SQL),
    "rolling_etl_run": (J.rolling_etl_run_job, SQL.ROLLING_ETL_RUN_SQL),
    "backfill_date": (J.backfill_date_job, SQL.BACKFILL_DATE_SQL),
    "upsert_daily_summary": (J.upsert_daily_summary_job, SQL.UPSERT_DAILY_SUMMARY_SQL),
    "write_table": (J.write_table_job, SQL.WRITE_TABLE_SQL),
    "write_csv": (J.write_csv_job, SQL.WRITE_CSV_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_its_statement(spark, name, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    job, sql = CHECKED[name]
    problem = diff(job(spark, folder), folder, sql)
    assert problem is None, problem


def test_insert_new_alerts_adds_one_open_alert_per_uncovered_id(spark):
    folder = data_dir("sf0.01")
    alerts = J.insert_new_alerts_job(spark, folder)
    facts = J.Folder(spark, folder).facts()
    stored = J.Folder(spark, folder).alerts()
    qualifying = {r.transaction_id for r in facts.filter("fraud_risk_score > 70 AND status = 'COMPLETED' AND transaction_id IS NOT NULL").collect()}
    before = {r.transaction_id for r in stored.collect()}
    rows = alerts.collect()
    new = [r for r in rows if r.alert_id > max(s.alert_id for s in stored.collect())]
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted((tuple(r) for r in rows if r not in new), key=repr)
    assert sorted(r.transaction_id for r in new) == sorted(qualifying - before)
    assert all(r.status == "OPEN" and r.analyst_assigned is None for r in new)
    assert len({r.alert_id for r in rows}) == len(rows)


def test_freshness_check_fails_without_recent_loads(spark):
    from datetime import datetime

    with pytest.raises(Exception, match="no new records"):
        J.freshness_check_job(spark, data_dir("sf0.01"), as_of=datetime(2027, 1, 1)).collect()


def test_parse_timestamp_reads_every_landed_date(spark):
    rows = J.parse_timestamp_job(spark, data_dir("sf0.01")).collect()
    tokens = {"", "NA", "null", "NaN", "N/A"}
    assert rows and all((r.parsed is None) == (r.raw_text in tokens) for r in rows)
    assert all(r.raw_text is not None for r in rows)


def test_require_columns_names_missing_columns(spark):
    required = ("transaction_id", "sender_phone", "receiver_phone", "transaction_type", "amount", "transaction_date")
    folder = data_dir("sf0.01")
    heads = J.Folder(spark, folder).drops().filter("line_no = 1").collect()
    want = {(h.file_name, c) for h in heads for c in required if c not in h.line.split(",")}
    rows = J.require_columns_job(spark, folder).collect()
    assert want and {(r.file_name, r.missing_column) for r in rows} == want


def test_dashboard_datasets_equal_the_single_jobs(spark):
    from datetime import datetime

    from walletlake.operators import analytics as A

    f = J.Folder(spark, data_dir("sf0.01"))
    tables = A.dashboard_tables(f.facts(), f.daily(), datetime(2026, 4, 1))
    view = A.analytics_view(f.facts(), f.daily(), datetime(2026, 4, 1))
    singles = {
        "daily_volume": A.daily_volume, "type_distribution": A.type_distribution, "hourly_pattern": A.hourly_pattern,
        "risk_distribution": A.risk_distribution, "high_risk_by_day": A.high_risk_by_day,
        "volume_distribution": A.volume_distribution, "channel_distribution": A.channel_distribution,
    }
    for name, fn in singles.items():
        got = sorted(map(tuple, tables[name].collect()))
        want = sorted(map(tuple, fn(view).collect()))
        assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in got] == [
            tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in want], name
    assert tables["top_locations"].collect() == A.top_locations(view).collect()
    tables["view"].unpersist()
    tables["value_measures"].unpersist()
