"""Query name -> library function, for tests that compare queries with their SQL."""

from vantage.plans import app_experiment, billing, deals, delivery, game, quality, shop_experiment, tickets
from vantage.streaming import monitors

QUERIES = {
    **{n: getattr(billing, n) for n in (
        "monthly_usage", "usage_wide", "activity_months", "active_subscriber_share", "plan_overage",
        "plan_average_spend", "plan_overpayment", "multi_plan_subscribers", "peak_daily_call_usage",
        "usage_rule_violations", "usage_records_validation", "subscriber_billing", "plan_usage_profile",
        "subscriber_billing_checks", "plan_fit_review")},
    "streaming_allowance_alerts": monitors.streaming_allowance_alerts,
    **{n: getattr(delivery, n) for n in (
        "daily_active_users", "daily_conversion", "monthly_order_value", "top_restaurants_by_ltv",
        "top_dishes_of_top_restaurants", "retention_curve", "cohort_retention", "delivery_log_validation",
        "null_profile", "daily_active_users_by_city",
        "dishes_ordered_together", "restaurant_recommendations")},
    **{n: getattr(shop_experiment, n) for n in (
        "experiment_periods", "arm_balance", "participant_overlap", "null_share_by_event", "experiment_roster",
        "shop_arm_funnel", "shop_visits")},
    **{n: getattr(app_experiment, n) for n in (
        "arm_overlap", "covariate_balance", "daily_session_success_rate", "daily_registered_share",
        "most_active_user_sessions", "impute_page_counter_mean", "sample_size_plan", "experiment_duration")},
    **{n: getattr(tickets, n) for n in (
        "ticket_orders_preparation", "cleaning_row_audit", "monthly_ticket_volume", "season_segment_mix",
        "season_ticket_price_change", "daily_ticket_activity", "weekday_ticket_profile", "region_leaderboard",
        "partner_leaderboard", "user_order_frequency", "ticket_device_balance", "column_profile", "numeric_summary",
        "categorical_domains", "revenue_rule_violations", "revenue_box_stats", "revenue_iqr_outliers",
        "revenue_percentile_of_score", "recomputed_order_gaps", "ticket_currency_monthly_revenue")},
    **{n: getattr(quality, n) for n in ("duplicate_report", "key_uniqueness")},
    **{n: getattr(game, n) for n in (
        "payer_share", "purchase_amount_summary", "payer_purchase_activity", "item_popularity",
        "segment_purchase_funnel", "purchase_frequency_tiers")},
    **{n: getattr(deals, n) for n in (
        "education_gap_by_company_size", "yearly_round_sizes", "startup_company_preparation", "category_acquisition_prices",
        "company_ultimate_owners")},
}
