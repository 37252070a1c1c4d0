"""Every job of the library by name, and the reference SQL that states a job's answer.

A job takes ``(spark, base_dir)``, reads the raw tables under ``base_dir`` and
returns its result DataFrame. Reference SQL, where a job's answer can be stated
as a plain query, is kept as ``<job>.sql`` beside the job's module; it is
written for DuckDB over views named like the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import (
    ads,
    exports,
    extensions,
    marketing,
    orders,
    payments,
    security,
    sensors,
    shopping,
    text,
    traffic,
    weblogs,
)
from eventide.streaming import arrival, live
from eventide.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "channel_stats": marketing.channel_stats,
    "ad_clicks_by_province": ads.ad_clicks_by_province,
    "hot_ads_by_province": ads.hot_ads_by_province,
    "hot_ads_by_user": ads.hot_ads_by_user,
    "click_blacklist": ads.click_blacklist,
    "click_blacklist_stream": stream_jobs.click_blacklist_stream,
    "hot_ads_after_blacklist": ads.hot_ads_after_blacklist,
    "blacklist_daily_report": ads.blacklist_daily_report,
    "user_activity": marketing.user_activity,
    "window_average_aggregate": extensions.window_average_aggregate,
    "window_process_function": extensions.window_process_function,
    "row_function_hooks": extensions.row_function_hooks,
    "replayable_custom_source": extensions.replayable_custom_source,
    "sensor_ingest_time_sliding": sensors.sensor_ingest_time_sliding,
    "keyed_state_history": sensors.keyed_state_history,
    "reading_timers": stream_jobs.reading_timers,
    "sensor_latest_json": exports.sensor_latest_json,
    "sensor_history_list": exports.sensor_history_list,
    "order_index_upsert": exports.order_index_upsert,
    "sensor_jdbc_append": exports.sensor_jdbc_append,
    "behavior_topic_sink": exports.behavior_topic_sink,
    "export_readings_csv": exports.export_readings_csv,
    "insert_select_readings": exports.insert_select_readings,
    "catalog_behavior_table": traffic.catalog_behavior_table,
    "allowed_lateness_counts": sensors.allowed_lateness_counts,
    "late_readings": sensors.late_readings,
    "disorder_audit": sensors.disorder_audit,
    "rolling_level_sum": sensors.rolling_level_sum,
    "rolling_level_extremes": sensors.rolling_level_extremes,
    "rolling_max_reading": sensors.rolling_max_reading,
    "rolling_reduce": sensors.rolling_reduce,
    "level_changelog": sensors.level_changelog,
    "reading_counts_over_rows": sensors.reading_counts_over_rows,
    "reading_counts_over_range": sensors.reading_counts_over_range,
    "validate_order_log": orders.validate_order_log,
    "reconcile_payments": payments.reconcile_payments,
    "reconcile_within": payments.reconcile_within,
    "reconcile_within_stream": stream_jobs.reconcile_within_stream,
    "order_status": orders.order_status,
    "order_status_stream": stream_jobs.order_status_stream,
    "order_timeouts": orders.order_timeouts,
    "pay_receipt_window_join": payments.pay_receipt_window_join,
    "receipts_with_pays": payments.receipts_with_pays,
    "receipts_without_pay": payments.receipts_without_pay,
    "payment_audit": payments.payment_audit,
    "login_failure_alerts": security.login_failure_alerts,
    "login_failure_alerts_stream": stream_jobs.login_failure_alerts_stream,
    "login_failure_pairs": security.login_failure_pairs,
    "failing_ips_hourly": security.failing_ips_hourly,
    "parse_access_log": weblogs.parse_access_log,
    "hot_urls": weblogs.hot_urls,
    "hot_urls_stream": stream_jobs.hot_urls_stream,
    "sensor_tumbling_stats": sensors.sensor_tumbling_stats,
    "sensor_sliding_stats": sensors.sensor_sliding_stats,
    "sensor_ingest_time_counts": sensors.sensor_ingest_time_counts,
    "sensor_sessions": sensors.sensor_sessions,
    "sensor_dynamic_sessions": sensors.sensor_dynamic_sessions,
    "sensor_count_windows": sensors.sensor_count_windows,
    "rising_level_alarm": sensors.rising_level_alarm,
    "rising_level_alarm_stream": stream_jobs.rising_level_alarm_stream,
    "route_readings": exports.route_readings,
    "control_switch": sensors.control_switch,
    "reconcile_payments_stream": stream_jobs.reconcile_payments_stream,
    "windowed_visitors_stream": stream_jobs.windowed_visitors_stream,
    "unique_visitors_stream": stream_jobs.unique_visitors_stream,
    "order_timeouts_stream": stream_jobs.order_timeouts_stream,
    "hot_ads_by_province_stream": stream_jobs.hot_ads_by_province_stream,
    "hot_items": traffic.hot_items,
    "hot_items_stream": stream_jobs.hot_items_stream,
    "item_views": traffic.item_views,
    "page_views": traffic.page_views,
    "page_views_running": traffic.page_views_running,
    "unique_visitors": traffic.unique_visitors,
    "unique_visitors_running": traffic.unique_visitors_running,
    "windowed_page_views": traffic.windowed_page_views,
    "windowed_visitors": traffic.windowed_visitors,
    "cumulative_visitors": traffic.cumulative_visitors,
    "approx_visitors": traffic.approx_visitors,
    "bloom_visitors": traffic.bloom_visitors,
    "behavior_ingest_stream": stream_jobs.behavior_ingest_stream,
    "validate_behavior": traffic.validate_behavior,
    "hourly_behavior_report": traffic.hourly_behavior_report,
    "category_hot_items": traffic.category_hot_items,
    "user_sessions": traffic.user_sessions,
    "order_status_daily": orders.order_status_daily,
    "channel_stats_windowed": marketing.channel_stats_windowed,
    "web_traffic_hourly": weblogs.web_traffic_hourly,
    "search_terms_daily": weblogs.search_terms_daily,
    "purchase_funnel_daily": shopping.purchase_funnel_daily,
    "user_retention": shopping.user_retention,
    "items_bought_together": shopping.items_bought_together,
    "ad_conversions": shopping.ad_conversions,
    "word_count": text.word_count,
    "word_count_stream": stream_jobs.word_count_stream,
    "page_views_stream": live.page_views_stream,
    "failing_ips_stream": live.failing_ips_stream,
    "silent_sensors_stream": live.silent_sensors_stream,
    "sensor_view_stream": live.sensor_view_stream,
    "receipts_with_pays_stream": live.receipts_with_pays_stream,
    "control_switch_stream": arrival.control_switch_stream,
    "late_readings_stream": arrival.late_readings_stream,
}


# Stream jobs whose final answer, after the whole input, is the batch job's answer.
SAME_FINAL_ANSWER = {
    "click_blacklist_stream": "click_blacklist",
    "order_status_stream": "order_status",
    "unique_visitors_stream": "unique_visitors",
    "word_count_stream": "word_count",
    "page_views_stream": "windowed_page_views",
    "failing_ips_stream": "failing_ips_hourly",
    "control_switch_stream": "control_switch",
    "late_readings_stream": "late_readings",
}


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when its answer has no plain SQL form."""
    name = SAME_FINAL_ANSWER.get(name, name)
    for package in ("eventide.plans", "eventide.streaming"):
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def reference_sqls() -> dict[str, str]:
    return {name: sql for name in JOBS if (sql := reference_sql(name)) is not None}
