"""Every named batch job, by name, for the command line and for tests."""

from __future__ import annotations

from trendlens.plans import (
    analytics, campaigns, ingest, items, learning, movement, pages, recommendations, sketches, tables, timeliness, visits,
)

JOBS = {
    # ingest and audits
    "behavior_ingest": ingest.behavior_ingest,
    "behavior_quarantine": ingest.behavior_quarantine,
    "access_log_ingest": ingest.access_log_ingest,
    "access_log_quarantine": ingest.access_log_quarantine,
    "behavior_view": ingest.behavior_view,
    "behavior_file_audit": ingest.behavior_file_audit,
    "access_file_audit": ingest.access_file_audit,
    # hot items
    "pv_filter": items.pv_filter,
    "item_window_counts": items.item_window_counts,
    "item_window_counts_sql": items.item_window_counts_sql,
    "window_row_number": items.window_row_number,
    "hot_items": items.hot_items,
    "hot_items_sql": items.hot_items_sql,
    "hot_items_chained_views": items.hot_items_chained_views,
    "hot_items_from_log": items.hot_items_from_log,
    "hot_items_report": items.hot_items_report,
    "window_end_text": items.window_end_text,
    # hot pages
    "page_request_filter": pages.page_request_filter,
    "static_asset_urls": pages.static_asset_urls,
    "page_window_counts": pages.page_window_counts,
    "page_window_counts_sql": pages.page_window_counts_sql,
    "hot_pages": pages.hot_pages,
    "hot_pages_sql": pages.hot_pages_sql,
    "hot_pages_report": pages.hot_pages_report,
    "hot_ips": pages.hot_ips,
    "hot_static_assets": pages.hot_static_assets,
    # further rankings and summaries
    "hot_categories": analytics.hot_categories,
    "hot_users": analytics.hot_users,
    "hot_items_by_behavior": analytics.hot_items_by_behavior,
    "hot_items_daily": analytics.hot_items_daily,
    "hot_items_multi_scale": analytics.hot_items_multi_scale,
    "hot_items_per_category": analytics.hot_items_per_category,
    "window_totals": analytics.window_totals,
    "page_window_totals": analytics.page_window_totals,
    "hot_items_by_visitors": analytics.hot_items_by_visitors,
    "hot_pages_by_visitors": analytics.hot_pages_by_visitors,
    "page_visitors_hourly": analytics.page_visitors_hourly,
    "item_behavior_funnel": analytics.item_behavior_funnel,
    "page_errors_hourly": analytics.page_errors_hourly,
    "hot_list_conversion": analytics.hot_list_conversion,
    "behavior_dedup": analytics.behavior_dedup,
    "hot_items_deduplicated": analytics.hot_items_deduplicated,
    # sessions and recommendations
    "hot_items_sessionized": visits.hot_items_sessionized,
    "page_entries_exits": visits.page_entries_exits,
    "bought_after_viewing": visits.bought_after_viewing,
    "campaign_checkouts": campaigns.campaign_checkouts,
    "item_coview_components": recommendations.item_coview_components,
    "shopper_recommendations": recommendations.shopper_recommendations,
    # lateness
    "late_row_audit": timeliness.late_row_audit,
    "late_rows_by_delay": timeliness.late_rows_by_delay,
    "event_time_disorder": timeliness.event_time_disorder,
    "delay_for_loss": timeliness.delay_for_loss,
    # rank movement
    "item_rank_changes": movement.item_rank_changes,
    "top_n_entrants": movement.top_n_entrants,
    "hot_item_streaks": movement.hot_item_streaks,
    "top_n_cut_ties": movement.top_n_cut_ties,
    "trending_items_zscore": movement.trending_items_zscore,
    # approximate
    "approx_hot_items": sketches.approx_hot_items,
    "approx_hot_pages": sketches.approx_hot_pages,
    "approx_item_visitors_daily": sketches.approx_item_visitors_daily,
    "approx_page_visitors_hourly": sketches.approx_page_visitors_hourly,
    # stored tables
    "hot_items_backfill_write": tables.hot_items_backfill_write,
    "hot_items_incremental_upsert": tables.hot_items_incremental_upsert,
    # learned forecasts
    "item_view_forecast": learning.item_view_forecast,
    "buy_propensity": learning.buy_propensity,
}
