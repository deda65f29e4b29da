"""Every job that SQL can state exactly, compared row for row (as a bag) with the
same query run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from periodmart.plans import change_jobs as cj
from periodmart.plans import dimension_jobs as dj
from periodmart.plans import erasure
from periodmart.plans import history_jobs as hj
from periodmart.plans import load_jobs as lj
from periodmart.plans import order_jobs as oj
from periodmart.plans import quality_jobs as qj

from conftest import assert_same_bag, duck

CASES = [
    (dj.business_dimension_job, dj.BUSINESS_DIMENSION_SQL),
    (dj.dimension_duplicate_keys_job, dj.DIMENSION_DUPLICATE_KEYS_SQL),
    (oj.live_order_filter_job, oj.LIVE_ORDER_FILTER_SQL),
    (oj.last_deletion_per_business_job, oj.LAST_DELETION_PER_BUSINESS_SQL),
    (oj.orders_not_tombstoned_job, oj.ORDERS_NOT_TOMBSTONED_SQL),
    (oj.latest_completed_order_job, oj.LATEST_COMPLETED_ORDER_SQL),
    (oj.latest_industry_per_business_job, oj.LATEST_INDUSTRY_PER_BUSINESS_SQL),
    (oj.latest_site_across_archive_job, oj.LATEST_SITE_ACROSS_ARCHIVE_SQL),
    (oj.latest_work_status_across_archive_job, oj.LATEST_WORK_STATUS_ACROSS_ARCHIVE_SQL),
    (oj.latest_saas_attribute_job, oj.LATEST_SAAS_ATTRIBUTE_SQL),
    (oj.item_price_lookup_job, oj.ITEM_PRICE_LOOKUP_SQL),
    (oj.city_lookup_job, oj.CITY_LOOKUP_SQL),
    (oj.package_pricing_job, oj.PACKAGE_PRICING_SQL),
    (oj.partner_version_codes_job, oj.PARTNER_VERSION_CODES_SQL),
    (oj.industry_codes_job, oj.INDUSTRY_CODES_SQL),
    (oj.last_activity_time_job, oj.LAST_ACTIVITY_TIME_SQL),
    (oj.period_label_shift_job, oj.PERIOD_LABEL_SHIFT_SQL),
    (oj.site_union_all_job, oj.SITE_UNION_ALL_SQL),
    (oj.site_live_archive_overlap_job, oj.SITE_LIVE_ARCHIVE_OVERLAP_SQL),
    (oj.work_orders_all_done_job, oj.WORK_ORDERS_ALL_DONE_SQL),
    (oj.period_row_count_job, oj.PERIOD_ROW_COUNT_SQL),
    (oj.business_reactivation_job, oj.BUSINESS_REACTIVATION_SQL),
    (oj.city_order_summary_job, oj.CITY_ORDER_SUMMARY_SQL),
    (oj.package_distribution_job, oj.PACKAGE_DISTRIBUTION_SQL),
    (oj.daily_deletions_job, oj.DAILY_DELETIONS_SQL),
    (oj.order_attr_latest_all_keys_job, oj.ORDER_ATTR_LATEST_ALL_KEYS_SQL),
    (qj.order_duplicate_rows_job, qj.ORDER_DUPLICATE_ROWS_SQL),
    (qj.late_order_rows_job, qj.LATE_ORDER_ROWS_SQL),
    (qj.stale_order_deliveries_job, qj.STALE_ORDER_DELIVERIES_SQL),
    (qj.null_key_rows_job, qj.NULL_KEY_ROWS_SQL),
    (qj.unmatched_item_codes_job, qj.UNMATCHED_ITEM_CODES_SQL),
    (qj.orphan_business_refs_job, qj.ORPHAN_BUSINESS_REFS_SQL),
    (qj.period_delivery_summary_job, qj.PERIOD_DELIVERY_SUMMARY_SQL),
    (hj.business_history_rewind_job, hj.BUSINESS_HISTORY_REWIND_SQL),
    (hj.business_history_apply_job, hj.BUSINESS_HISTORY_APPLY_SQL),
    (hj.history_as_of_job, hj.HISTORY_AS_OF_SQL),
    (hj.history_daily_open_count_job, hj.HISTORY_DAILY_OPEN_COUNT_SQL),
    (hj.history_interval_check_job, hj.HISTORY_INTERVAL_CHECK_SQL),
    (hj.order_status_history_job, hj.ORDER_STATUS_HISTORY_SQL),
    (hj.business_movement_report_job, hj.BUSINESS_MOVEMENT_REPORT_SQL),
    (lj.attribute_load_by_condition_job, lj.ATTRIBUTE_LOAD_BY_CONDITION_SQL),
    (lj.partner_detail_by_second_job, lj.PARTNER_DETAIL_BY_SECOND_SQL),
    (lj.landing_ready_periods_job, lj.LANDING_READY_PERIODS_SQL),
    (lj.landing_file_load_job, lj.LANDING_FILE_LOAD_SQL),
    (lj.landing_load_summary_job, lj.LANDING_LOAD_SUMMARY_SQL),
    (lj.landing_line_check_job, lj.LANDING_LINE_CHECK_SQL),
    (lj.order_dwd_upsert_job, lj.ORDER_DWD_UPSERT_SQL),
    (lj.order_dwd_replay_job, lj.KEYED_ORDERS_SQL),
    (lj.order_his_dwd_append_job, lj.ORDER_HIS_DWD_APPEND_SQL),
    (lj.period_delete_job, lj.PERIOD_DELETE_SQL),
    (lj.ods_period_scan_job, lj.ODS_PERIOD_SCAN_SQL),
    (lj.stat_mart_refresh_job, lj.STAT_MART_REFRESH_SQL),
    (cj.business_dimension_delta_job, cj.BUSINESS_DIMENSION_DELTA_SQL),
    (cj.order_change_log_job, cj.ORDER_CHANGE_LOG_SQL),
    (cj.product_line_by_day_job, cj.PRODUCT_LINE_BY_DAY_SQL),
    (cj.business_stat_cube_job, cj.BUSINESS_STAT_CUBE_SQL),
    (erasure.contact_data_erasure_job, erasure.CONTACT_DATA_ERASURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf_small", "odd_tables", "sf_medium"])
def test_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    got = job(spark, data_dir).toPandas()
    expected = duck(data_dir).execute(sql).df()
    assert_same_bag(got, expected)
