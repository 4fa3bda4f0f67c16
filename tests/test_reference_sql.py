"""Each query with reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tessera.plans import channels, customers, ingest, listings, marketplace, purchase_experiment, quality, trading, visits
from tessera.streaming import jobs as streams
from tests.compare import assert_same_rows, duck_rows

# (job, reference SQL, number of key columns, tolerance)
CASES = {
    "listing_duration_segments": (listings.listing_duration_segments, listings.LISTING_DURATION_SEGMENTS_SQL, 2, 1e-6),
    "top_localities": (listings.top_localities, listings.TOP_LOCALITIES_SQL, 2, 1e-6),
    "listing_seasonality": (listings.listing_seasonality, listings.LISTING_SEASONALITY_SQL, 1, 1e-6),
    "listings_enriched": (listings.listings_enriched, listings.CLEAN_LISTINGS_SQL, 1, 1e-9),
    "revenue_by_month": (marketplace.revenue_by_month, marketplace.REVENUE_BY_MONTH_SQL, 1, 1e-9),
    "orders_by_month": (marketplace.orders_by_month, marketplace.ORDERS_BY_MONTH_SQL, 1, 0),
    "average_order_value": (marketplace.average_order_value, marketplace.AVERAGE_ORDER_VALUE_SQL, 1, 1e-9),
    "monthly_active_users": (marketplace.monthly_active_users, marketplace.MONTHLY_ACTIVE_USERS_SQL, 1, 0),
    "weekly_active_users": (marketplace.weekly_active_users, marketplace.WEEKLY_ACTIVE_USERS_SQL, 1, 0),
    "daily_active_users": (marketplace.daily_active_users, marketplace.DAILY_ACTIVE_USERS_SQL, 1, 1e-9),
    "stickiness": (marketplace.stickiness, marketplace.STICKINESS_SQL, 1, 1e-9),
    "shop_funnel": (marketplace.shop_funnel, marketplace.SHOP_FUNNEL_SQL, 1, 1e-9),
    "event_cohort_retention": (marketplace.event_cohort_retention, marketplace.EVENT_COHORT_RETENTION_SQL, 2, 1e-9),
    "arpu_by_month": (marketplace.arpu_by_month, marketplace.ARPU_BY_MONTH_SQL, 1, 1e-9),
    "completeness_by_event_type": (quality.completeness_by_event_type, quality.COMPLETENESS_BY_EVENT_TYPE_SQL, 1, 0),
    "duplicate_rows": (quality.duplicate_rows, quality.DUPLICATE_ROWS_SQL, 1, 0),
    "key_uniqueness": (quality.key_uniqueness, quality.KEY_UNIQUENESS_SQL, 1, 0),
    "id_overlap": (quality.id_overlap, quality.ID_OVERLAP_SQL, 3, 0),
    "first_order_per_user": (quality.first_order_per_user, quality.FIRST_ORDER_PER_USER_SQL, 1, 1e-9),
    "histogram_fixed": (quality.histogram_fixed, quality.HISTOGRAM_FIXED_SQL, 1, 1e-9),
    "channel_arpu": (channels.channel_arpu, channels.CHANNEL_ARPU_SQL, 1, 1e-9),
    "channel_aov": (channels.channel_aov, channels.CHANNEL_AOV_SQL, 1, 1e-9),
    "customer_lifetime": (channels.customer_lifetime, channels.CUSTOMER_LIFETIME_SQL, 1, 1e-9),
    "channel_cac": (channels.channel_cac, channels.CHANNEL_CAC_SQL, 1, 1e-9),
    "spend_without_signups": (channels.spend_without_signups, channels.SPEND_WITHOUT_SIGNUPS_SQL, 1, 1e-9),
    "revenue_per_buyer": (channels.revenue_per_buyer, channels.REVENUE_PER_BUYER_SQL, 1, 1e-9),
    "trade_funnel": (trading.trade_funnel, trading.TRADE_FUNNEL_SQL, 1, 1e-9),
    "deposit_per_user": (trading.deposit_per_user, trading.DEPOSIT_PER_USER_SQL, 1, 1e-9),
    "deposit_step_conversion": (trading.deposit_step_conversion, trading.DEPOSIT_STEP_CONVERSION_SQL, 2, 1e-9),
    "experiment_population": (purchase_experiment.population_frame, purchase_experiment.EXPERIMENT_POPULATION_SQL, 1, 1e-9),
    "arm_contamination": (purchase_experiment.arm_contamination, purchase_experiment.ARM_CONTAMINATION_SQL, 1, 1e-9),
    "session_value_share": (purchase_experiment.session_value_share, purchase_experiment.SESSION_VALUE_SHARE_SQL, 2, 0),
    "null_share": (quality.null_share, quality.NULL_SHARE_SQL, 2, 0),
    "time_coverage": (quality.time_coverage, quality.TIME_COVERAGE_SQL, 2, 0),
    "category_domain": (quality.category_domain, quality.CATEGORY_DOMAIN_SQL, 3, 0),
    "time_order_violations": (quality.time_order_violations, quality.TIME_ORDER_VIOLATIONS_SQL, 1, 0),
    "order_cohort_retention": (marketplace.order_cohort_retention, marketplace.ORDER_COHORT_RETENTION_SQL, 2, 1e-9),
    "weekly_cohort_retention": (
        marketplace.weekly_cohort_retention, marketplace.WEEKLY_COHORT_RETENTION_SQL, 2, 1e-9),
    "retention_matrix": (marketplace.retention_matrix, marketplace.RETENTION_MATRIX_SQL, 1, 1e-9),
    "funnel_by_channel": (marketplace.funnel_by_channel, marketplace.FUNNEL_BY_CHANNEL_SQL, 2, 1e-9),
    "shop_new_users_by_channel_month": (
        marketplace.shop_new_users_by_channel_month, marketplace.SHOP_NEW_USERS_BY_CHANNEL_MONTH_SQL, 2, 0),
    "shop_monthly_kpis": (marketplace.shop_monthly_kpis_frame, marketplace.SHOP_MONTHLY_KPIS_SQL, 1, 1e-9),
    "trade_funnel_by_group": (trading.trade_funnel_by_group, trading.TRADE_FUNNEL_BY_GROUP_SQL, 2, 1e-9),
    "trade_arm_balance": (trading.trade_arm_balance, trading.TRADE_ARM_BALANCE_SQL, 3, 1e-9),
    "risk_second_deposit_conversion": (
        trading.risk_second_deposit_conversion, trading.RISK_SECOND_DEPOSIT_CONVERSION_SQL, 1, 1e-9),
    "trade_new_users_daily": (trading.trade_new_users_daily, trading.TRADE_NEW_USERS_DAILY_SQL, 2, 1e-9),
    "channel_ltv": (channels.channel_ltv, channels.CHANNEL_LTV_SQL, 1, 1e-9),
    "channel_drilldown": (channels.channel_drilldown, channels.CHANNEL_DRILLDOWN_SQL, 1, 1e-9),
    "channel_roi": (channels.channel_roi, channels.CHANNEL_ROI_SQL, 1, 1e-9),
    "channel_payback": (channels.channel_payback, channels.CHANNEL_PAYBACK_SQL, 1, 1e-9),
    "channel_aov_half_years": (channels.channel_aov_half_years, channels.CHANNEL_AOV_HALF_YEARS_SQL, 1, 1e-9),
    "channel_unit_economics": (
        channels.channel_unit_economics_frame, channels.CHANNEL_UNIT_ECONOMICS_SQL, 1, 1e-9),
    "box_stats": (quality.box_stats, quality.BOX_STATS_SQL, 1, 1e-9),
    "describe_numeric": (quality.describe_numeric, quality.DESCRIBE_NUMERIC_SQL, 3, 1e-9),
    "histogram_auto": (trading.histogram_auto, trading.HISTOGRAM_AUTO_SQL, 1, 1e-9),
    "quantile_fence_filter": (trading.quantile_fence_filter, trading.QUANTILE_FENCE_FILTER_SQL, 10, 0),
    "listing_outlier_filter": (listings.listing_outlier_filter, listings.OUTLIER_FREE_FLATS_SQL, 1, 0),
    "shop_arm_balance": (purchase_experiment.shop_arm_balance, purchase_experiment.SHOP_ARM_BALANCE_SQL, 3, 1e-9),
    "experiment_unit_metrics": (
        purchase_experiment.experiment_unit_metrics, purchase_experiment.EXPERIMENT_UNIT_METRICS_SQL, 2, 1e-9),
    "experiment_box_stats": (
        purchase_experiment.experiment_box_stats, purchase_experiment.EXPERIMENT_BOX_STATS_SQL, 2, 1e-9),
    "channel_device_mode": (channels.channel_device_mode, channels.CHANNEL_DEVICE_MODE_SQL, 1, 0),
    "listing_time_on_market": (listings.listing_time_on_market, listings.LISTING_TIME_ON_MARKET_SQL, 2, 1e-9),
    "revenue_change_drivers": (channels.revenue_change_drivers, channels.REVENUE_CHANGE_DRIVERS_SQL, 2, 1e-6),
    "cohort_payback": (channels.cohort_payback, channels.COHORT_PAYBACK_SQL, 3, 1e-9),
    "session_attribution": (visits.session_attribution, visits.SESSION_ATTRIBUTION_SQL, 3, 1e-9),
    "rebuilt_visits": (streams.rebuilt_visits, visits.REBUILT_VISITS_SQL, 2, 0),
    "products_viewed_together": (visits.products_viewed_together, visits.PRODUCTS_VIEWED_TOGETHER_SQL, 2, 1e-9),
    "deposit_sequential_test": (trading.deposit_sequential_test, trading.DEPOSIT_SEQUENTIAL_TEST_SQL, 1, 1e-9),
    "customer_profile": (customers.customer_profile, customers.CUSTOMER_PROFILE_SQL, 1, 1e-9),
    "experiment_sensitivity": (customers.experiment_sensitivity, customers.EXPERIMENT_SENSITIVITY_SQL, 2, 1e-9),
    "shop_ingest": (ingest.shop_ingest, ingest.SHOP_INGEST_SQL, 1, 0),
    "trade_ingest": (ingest.trade_ingest, ingest.TRADE_INGEST_SQL, 1, 0),
    "listings_ingest": (ingest.listings_ingest, ingest.LISTINGS_INGEST_SQL, 1, 0),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scratch, name, folder):
    job, sql, keys, tol = CASES[name]
    root = f"{data_dir}/{folder}"
    df = job(spark, root)
    rows = df.collect()
    assert_same_rows(rows, duck_rows(root, sql, df.columns), keys, tol)
