"""Every query with a reference SQL statement returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from basketry.plans import camp, changes, geography, publishing, robots, sampling, spending, store, text, timeline
from basketry.streaming import updates

from helpers import assert_same, duck

CASES = [
    (camp.agg_count, camp.AGG_COUNT_SQL),
    (camp.agg_count_if, camp.AGG_COUNT_IF_SQL),
    (camp.agg_max_per_camp, camp.AGG_MAX_PER_CAMP_SQL),
    (camp.filter_compare, camp.FILTER_COMPARE_SQL),
    (camp.project_scale, camp.PROJECT_SCALE_SQL),
    (camp.project_cast, camp.PROJECT_CAST_SQL),
    (camp.classify_age, camp.CLASSIFY_AGE_SQL),
    (camp.camp_age_profile, camp.CAMP_AGE_PROFILE_SQL),
    (camp.camp_log_job, camp.CAMP_LOG_JOB_SQL),
    (spending.agg_max_spend, spending.MAX_SPEND_SQL),
    (spending.agg_min_positive_spend, spending.MIN_POSITIVE_SPEND_SQL),
    (spending.top_purchasers, spending.TOP_PURCHASERS_SQL),
    (spending.bottom_purchasers, spending.BOTTOM_PURCHASERS_SQL),
    (spending.purchase_totals, spending.PURCHASE_TOTALS_SQL),
    (spending.top_k_spenders, spending.TOP_K_SPENDERS_SQL),
    (spending.country_spend_summary, spending.COUNTRY_SPEND_SUMMARY_SQL),
    (spending.spender_report, spending.SPENDER_REPORT_SQL),
    (spending.spender_report_by_amount, spending.SPENDER_REPORT_BY_AMOUNT_SQL),
    (spending.spender_report_discrepancy, spending.SPENDER_REPORT_DISCREPANCY_SQL),
    (spending.join_back_composite, spending.JOIN_BACK_COMPOSITE_SQL),
    (spending.join_back_amount, spending.JOIN_BACK_AMOUNT_SQL),
    (store.scan_table, store.SCAN_TABLE_SQL),
    (store.scan_typed, store.SCAN_TYPED_SQL),
    (store.scan_narrow, store.SCAN_NARROW_SQL),
    (store.convert_roundtrip, store.CONVERT_ROUNDTRIP_SQL),
    (store.filter_eq_select, store.FILTER_EQ_SELECT_SQL),
    (store.filter_in, store.FILTER_IN_SQL),
    (store.join_lookup, store.JOIN_LOOKUP_SQL),
    (store.lookup_misses, store.LOOKUP_MISSES_SQL),
    (store.segment_spend_summary, store.SEGMENT_SPEND_SUMMARY_SQL),
    (store.purchase_log_profile, store.PURCHASE_LOG_PROFILE_SQL),
    (store.item_name_counts, store.ITEM_NAME_COUNTS_SQL),
    (store.validate_user_store, store.VALIDATE_USER_STORE_SQL),
    (store.items_bought_together, store.ITEMS_BOUGHT_TOGETHER_SQL),
    (store.purchase_items, store.PURCHASE_ITEMS_SQL),
    (geography.join_inner_pairs, geography.JOIN_INNER_PAIRS_SQL),
    (geography.join_left_pairs, geography.JOIN_LEFT_PAIRS_SQL),
    (geography.join_inner_flat, geography.JOIN_INNER_FLAT_SQL),
    (geography.join_right_defaults, geography.JOIN_RIGHT_DEFAULTS_SQL),
    (geography.join_inner_project, geography.JOIN_INNER_PROJECT_SQL),
    (geography.city_continent_report, geography.CITY_CONTINENT_REPORT_SQL),
    (geography.continent_city_counts, geography.CONTINENT_CITY_COUNTS_SQL),
    (geography.continent_spend, geography.CONTINENT_SPEND_SQL),
    (geography.segment_continent_spend, geography.SEGMENT_CONTINENT_SPEND_SQL),
    (robots.project_rename, robots.PROJECT_RENAME_SQL),
    (robots.classify_mobility, robots.CLASSIFY_MOBILITY_SQL),
    (robots.format_records, robots.FORMAT_RECORDS_SQL),
    (robots.robot_mobility_report, robots.ROBOT_MOBILITY_REPORT_SQL),
    (robots.robot_record_conversions, robots.ROBOT_RECORD_CONVERSIONS_SQL),
    (robots.robot_fleet_summary, robots.ROBOT_FLEET_SUMMARY_SQL),
    (robots.sink_text_lines, robots.SINK_TEXT_LINES_SQL),
    (publishing.publish_reports, publishing.PUBLISH_REPORTS_SQL),
    (text.text_search, text.TEXT_SEARCH_SQL),
    (text.text_search_validated, text.TEXT_SEARCH_VALIDATED_SQL),
    (text.search_hits_per_pattern, text.SEARCH_HITS_PER_PATTERN_SQL),
    (text.digit_root_checksum, text.DIGIT_ROOT_CHECKSUM_SQL),
    (text.checksum_distribution, text.CHECKSUM_DISTRIBUTION_SQL),
    (sampling.sample_exact, sampling.SAMPLE_EXACT_SQL),
    (sampling.nullify_phone, sampling.NULLIFY_PHONE_SQL),
    (sampling.nullify_age, sampling.NULLIFY_AGE_SQL),
    (sampling.nullify_username, sampling.NULLIFY_USERNAME_SQL),
    (sampling.empty_purchases, sampling.EMPTY_PURCHASES_SQL),
    (sampling.sample_per_country, sampling.SAMPLE_PER_COUNTRY_SQL),
    (sampling.inject_missing_values, sampling.INJECT_MISSING_VALUES_SQL),
    (changes.latest_user_changes, changes.LATEST_USER_CHANGES_SQL),
    (changes.sink_bulk_write, changes.SINK_BULK_WRITE_SQL),
    (changes.sink_upsert, changes.SINK_UPSERT_SQL),
    (changes.apply_purchase_updates, changes.APPLY_PURCHASE_UPDATES_SQL),
    (changes.apply_user_removals, changes.APPLY_USER_REMOVALS_SQL),
    (changes.repair_user_store, changes.REPAIR_USER_STORE_SQL),
    (changes.user_change_history, changes.USER_CHANGE_HISTORY_SQL),
    (changes.user_spend_changes, changes.USER_SPEND_CHANGES_SQL),
    (changes.store_compaction, changes.STORE_COMPACTION_SQL),
    (geography.spend_subtotals, geography.SPEND_SUBTOTALS_SQL),
    *((getattr(timeline, name), getattr(timeline, f"{name.upper()}_SQL")) for name in timeline.JOBS),
    (updates.stream_removals_without_return, updates.STREAM_REMOVALS_WITHOUT_RETURN_SQL),
    (updates.stream_purchase_updates, updates.STREAM_PURCHASE_UPDATES_SQL),
    (updates.stream_changes_per_window, updates.STREAM_CHANGES_PER_WINDOW_SQL),
    (updates.stream_country_spend, updates.STREAM_COUNTRY_SPEND_SQL),
    (updates.stream_spender_report, updates.STREAM_SPENDER_REPORT_SQL),
]

_CONNECTIONS: dict = {}


def _con(path: str):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duck(path)
    return _CONNECTIONS[path]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, tables, scale, job, sql):
    path = tables[scale]
    assert_same(job(spark, path), _con(path), sql)
