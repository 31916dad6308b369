"""Every job with a SQL statement of its result, compared with DuckDB.

Each job runs on Spark over the small scale and over the dirty copy of the
tables (nulls, repeated rows and keys); its rows must equal the reference
SQL's rows as multisets, floats within a tolerance.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, data_root, duckdb_rows
from spendscope.plans import callers, calls, exports, history, households, members, orders, people, quality, roundtrips, spend, text, weather
from spendscope.streaming import jobs as streaming

CASES = [
    ("avg_spend_by_age_group", spend.run_avg_spend_by_age_group, spend.AVG_SPEND_BY_AGE_GROUP_SQL),
    ("avg_spend_by_province", spend.run_avg_spend_by_province, spend.AVG_SPEND_BY_PROVINCE_SQL),
    ("enrich_customer_base", spend.run_enrich_customer_base, spend.ENRICH_CUSTOMER_BASE_SQL),
    ("card_spend_totals", spend.run_card_spend_totals, spend.CARD_SPEND_TOTALS_SQL),
    ("customer_card_totals", spend.run_customer_card_totals, spend.CUSTOMER_CARD_TOTALS_SQL),
    ("age_band_violations", spend.run_age_band_violations, spend.AGE_BAND_VIOLATIONS_SQL),
    ("customer_age_range", spend.run_customer_age_range, spend.CUSTOMER_AGE_RANGE_SQL),
    ("customer_age_buckets", spend.run_customer_age_buckets, spend.CUSTOMER_AGE_BUCKETS_SQL),
    ("avg_spend_by_age_group_and_province", spend.run_avg_spend_by_age_group_and_province,
     spend.AVG_SPEND_BY_AGE_GROUP_AND_PROVINCE_SQL),
    ("customer_count_by_age_group", spend.run_customer_count_by_age_group, spend.CUSTOMER_COUNT_BY_AGE_GROUP_SQL),
    ("top_cards_by_spend", spend.run_top_cards_by_spend, spend.TOP_CARDS_BY_SPEND_SQL),
    ("spend_median_by_age_group", spend.run_spend_median_by_age_group, spend.SPEND_MEDIAN_BY_AGE_GROUP_SQL),
    ("spend_age_regression", spend.run_spend_age_regression, spend.SPEND_AGE_REGRESSION_SQL),
    ("customers_without_purchases", spend.run_customers_without_purchases, spend.CUSTOMERS_WITHOUT_PURCHASES_SQL),
    ("orphan_purchases", spend.run_orphan_purchases, spend.ORPHAN_PURCHASES_SQL),
    ("daily_spend_by_province", spend.run_daily_spend_by_province, spend.DAILY_SPEND_BY_PROVINCE_SQL),
    ("duplicate_card_ids", spend.run_duplicate_card_ids, spend.DUPLICATE_CARD_IDS_SQL),
    ("purchase_spend_by_product", spend.run_purchase_spend_by_product, spend.PURCHASE_SPEND_BY_PRODUCT_SQL),
    ("late_purchase_counts", spend.run_late_purchase_counts, spend.LATE_PURCHASE_COUNTS_SQL),
    ("spend_by_region", spend.run_spend_by_region, spend.SPEND_BY_REGION_SQL),
    ("purchase_arrival_lag_histogram", spend.run_purchase_arrival_lag_histogram,
     spend.PURCHASE_ARRIVAL_LAG_HISTOGRAM_SQL),
    ("calls_per_age_group", calls.run_calls_per_age_group, calls.CALLS_PER_AGE_GROUP_SQL),
    ("purchase_rejections_by_reason", quality.run_purchase_rejections_by_reason,
     quality.PURCHASE_REJECTIONS_BY_REASON_SQL),
    ("calls_per_region", calls.run_calls_per_region, calls.CALLS_PER_REGION_SQL),
    ("quarantine_purchase_rows", quality.run_quarantine_purchase_rows, quality.QUARANTINE_PURCHASE_ROWS_SQL),
    ("clean_purchase_transactions", quality.run_clean_purchase_transactions, quality.CLEAN_PURCHASE_TRANSACTIONS_SQL),
    ("quarantine_customer_rows", quality.run_quarantine_customer_rows, quality.QUARANTINE_CUSTOMER_ROWS_SQL),
    ("incremental_card_totals", exports.run_incremental_card_totals, exports.INCREMENTAL_CARD_TOTALS_SQL),
    ("load_member_feeds", members.run_load_member_feeds, members.LOAD_MEMBER_FEEDS_SQL),
    ("infer_member_feed_types", members.run_infer_member_feed_types, members.INFER_MEMBER_FEED_TYPES_SQL),
    ("member_feed_overlap", members.run_member_feed_overlap, members.MEMBER_FEED_OVERLAP_SQL),
    ("call_record_time_keys", calls.run_call_record_time_keys, calls.CALL_RECORD_TIME_KEYS_SQL),
    ("calls_per_hour", calls.run_calls_per_hour, calls.CALLS_PER_HOUR_SQL),
    ("calls_by_weekday_hour", calls.run_calls_by_weekday_hour, calls.CALLS_BY_WEEKDAY_HOUR_SQL),
    ("late_call_records", calls.run_late_call_records, calls.LATE_CALL_RECORDS_SQL),
    ("calls_per_customer", calls.run_calls_per_customer, calls.CALLS_PER_CUSTOMER_SQL),
    ("calls_per_province", calls.run_calls_per_province, calls.CALLS_PER_PROVINCE_SQL),
    ("write_call_records_partitioned", calls.run_write_call_records_partitioned,
     calls.WRITE_CALL_RECORDS_PARTITIONED_SQL),
    ("distinct_call_records", calls.run_distinct_call_records, calls.DISTINCT_CALL_RECORDS_SQL),
    ("teenagers", people.run_teenagers, people.TEENAGERS_CHECK_SQL),
    ("friends_by_age", people.run_friends_by_age, people.FRIENDS_BY_AGE_SQL),
    ("people_count_by_age", people.run_people_count_by_age, people.PEOPLE_COUNT_BY_AGE_SQL),
    ("people_count_under_50", people.run_people_count_under_50, people.PEOPLE_COUNT_UNDER_50_SQL),
    ("young_people_friends_plus_1000", people.run_young_people_friends_plus_1000,
     people.YOUNG_PEOPLE_FRIENDS_PLUS_1000_SQL),
    ("people_schema_check", people.run_people_schema_check, people.PEOPLE_SCHEMA_CHECK_SQL),
    ("friends_by_age_group", people.run_friends_by_age_group, people.FRIENDS_BY_AGE_GROUP_SQL),
    ("distinct_people", people.run_distinct_people, people.DISTINCT_PEOPLE_SQL),
    ("word_count", text.run_word_count, text.WORD_COUNT_SQL),
    ("word_count_keep_empty", text.run_word_count_keep_empty, text.WORD_COUNT_KEEP_EMPTY_SQL),
    ("top_words", text.run_top_words, text.TOP_WORDS_SQL),
    ("distinct_word_count", text.run_distinct_word_count, text.DISTINCT_WORD_COUNT_SQL),
    ("word_count_unicode", text.run_word_count_unicode, text.WORD_COUNT_UNICODE_SQL),
    ("line_count", text.run_line_count, text.LINE_COUNT_SQL),
    ("min_temperature_by_station", weather.run_min_temperature_by_station, weather.MIN_TEMPERATURE_BY_STATION_SQL),
    ("min_tmin_by_station", weather.run_min_tmin_by_station, weather.MIN_TMIN_BY_STATION_SQL),
    ("max_tmax_by_station", weather.run_max_tmax_by_station, weather.MAX_TMAX_BY_STATION_SQL),
    ("total_spent_by_customer", orders.run_total_spent_by_customer, orders.TOTAL_SPENT_BY_CUSTOMER_SQL),
    ("top_customers_by_spend", orders.run_top_customers_by_spend, orders.TOP_CUSTOMERS_BY_SPEND_SQL),
    ("spend_by_product", orders.run_spend_by_product, orders.SPEND_BY_PRODUCT_SQL),
    ("products_bought_together", orders.run_products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("last_call_before_purchase", households.run_last_call_before_purchase, households.LAST_CALL_BEFORE_PURCHASE_SQL),
    ("call_sessions", callers.run_call_sessions, callers.CALL_SESSIONS_SQL),
    ("spend_report_revisions", history.run_spend_report_revisions, history.SPEND_REPORT_REVISIONS_SQL),
    ("unusual_purchases", history.run_unusual_purchases, history.UNUSUAL_PURCHASES_SQL),
    ("streaming_call_sessions", streaming.run_streaming_call_sessions, streaming.STREAMING_CALL_SESSIONS_SQL),
    ("streaming_purchases_after_calls", streaming.run_streaming_purchases_after_calls,
     streaming.STREAMING_PURCHASES_AFTER_CALLS_SQL),
    ("station_reading_gaps", weather.run_station_reading_gaps, weather.STATION_READING_GAPS_SQL),
    ("peak_concurrent_calls", calls.run_peak_concurrent_calls, calls.PEAK_CONCURRENT_CALLS_SQL),
    ("bottom_k", roundtrips.run_bottom_k, roundtrips.BOTTOM_K_SQL),
    ("csv_inferred_scan", roundtrips.run_csv_inferred_scan, roundtrips.CSV_INFERRED_SCAN_SQL),
    ("csv_schema_scan", roundtrips.run_csv_schema_scan, roundtrips.CSV_SCHEMA_SCAN_SQL),
    ("text_scan", roundtrips.run_text_scan, roundtrips.TEXT_SCAN_SQL),
    ("streaming_purchase_ingest", streaming.run_streaming_purchase_ingest, streaming.STREAMING_PURCHASE_INGEST_SQL),
    ("streaming_spend_by_card", streaming.run_streaming_spend_by_card, streaming.STREAMING_SPEND_BY_CARD_SQL),
    ("streaming_avg_spend_by_age_group", streaming.run_streaming_avg_spend_by_age_group,
     streaming.STREAMING_AVG_SPEND_BY_AGE_GROUP_SQL),
    ("streaming_calls_per_hour", streaming.run_streaming_calls_per_hour, streaming.STREAMING_CALLS_PER_HOUR_SQL),
    ("streaming_word_count", streaming.run_streaming_word_count, streaming.STREAMING_WORD_COUNT_SQL),
    ("streaming_min_temperature_by_station", streaming.run_streaming_min_temperature_by_station,
     streaming.STREAMING_MIN_TEMPERATURE_BY_STATION_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    data_dir = os.path.join(data_root(), scale)
    result = job(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, sql)
    assert result.columns == cols
    assert_same_rows(result.collect(), expected)
