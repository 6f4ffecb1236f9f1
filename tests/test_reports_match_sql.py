"""Every report with reference SQL gives the same rows as DuckDB running that
SQL over the same files, on the small tables and on the odd-rows copy."""

import pytest

from orderlake.plans import customers, kpis, orders, quality, sales
from tests.compare import assert_same, duck
from tests.conftest import data_dir

ORDERED = [
    (kpis.kpi_orders_by_country, kpis.ORDERS_BY_COUNTRY_SQL),
    (kpis.kpi_category_sales_by_year, kpis.CATEGORY_SALES_BY_YEAR_SQL),
    (kpis.kpi_payment_sales_by_year, kpis.PAYMENT_SALES_BY_YEAR_SQL),
    (sales.top_customers_by_spend_job, sales.TOP_CUSTOMERS_BY_SPEND_SQL),
]

UNORDERED = [
    (sales.sales_by_country_year_job, sales.SALES_BY_COUNTRY_YEAR_SQL),
    (sales.monthly_sales_by_category_job, sales.MONTHLY_SALES_BY_CATEGORY_SQL),
    (sales.top_products_by_sales_per_year_job, sales.TOP_PRODUCTS_BY_SALES_PER_YEAR_SQL),
    (sales.customer_order_summary_job, sales.CUSTOMER_ORDER_SUMMARY_SQL),
    (sales.category_share_of_year_sales_job, sales.CATEGORY_SHARE_OF_YEAR_SALES_SQL),
    (sales.yoy_category_sales_growth_job, sales.YOY_CATEGORY_SALES_GROWTH_SQL),
    (sales.sales_bridge_by_year_job, sales.SALES_BRIDGE_BY_YEAR_SQL),
    (sales.cumulative_monthly_sales_job, sales.CUMULATIVE_MONTHLY_SALES_SQL),
    (sales.sales_rollup_year_category_job, sales.SALES_ROLLUP_YEAR_CATEGORY_SQL),
    (sales.daily_sales_filled_job, sales.DAILY_SALES_FILLED_SQL),
    (sales.rolling_7day_sales_job, sales.ROLLING_7DAY_SALES_SQL),
    (sales.customer_age_band_sales_job, sales.CUSTOMER_AGE_BAND_SALES_SQL),
    (sales.sales_by_gender_year_job, sales.SALES_BY_GENDER_YEAR_SQL),
    (sales.company_vs_individual_sales_job, sales.COMPANY_VS_INDIVIDUAL_SALES_SQL),
    (sales.open_orders_aging_job, sales.OPEN_ORDERS_AGING_SQL),
    (sales.line_value_quantiles_by_category_job, sales.LINE_VALUE_QUANTILES_BY_CATEGORY_SQL),
    (sales.delivery_lead_time_by_category_job, sales.DELIVERY_LEAD_TIME_BY_CATEGORY_SQL),
    (sales.monthly_sales_trend_forecast_job, sales.MONTHLY_SALES_TREND_FORECAST_SQL),
    (sales.delivery_rate_by_month_job, sales.DELIVERY_RATE_BY_MONTH_SQL),
    (customers.payment_mix_by_country_job, customers.PAYMENT_MIX_BY_COUNTRY_SQL),
    (customers.repeat_purchase_rate_by_year_job, customers.REPEAT_PURCHASE_RATE_BY_YEAR_SQL),
    (customers.cohort_retention_job, customers.COHORT_RETENTION_SQL),
    (customers.rfm_scores_job, customers.RFM_SCORES_SQL),
    (customers.days_between_orders_job, customers.DAYS_BETWEEN_ORDERS_SQL),
    (customers.customer_concentration_job, customers.CUSTOMER_CONCENTRATION_SQL),
    (customers.card_shared_by_customers_job, customers.CARD_SHARED_BY_CUSTOMERS_SQL),
    (customers.customer_contact_keys_job, customers.CUSTOMER_CONTACT_KEYS_SQL),
    (customers.customer_identity_clusters_job, customers.CUSTOMER_IDENTITY_CLUSTERS_SQL),
    (customers.customer_distribution_by_country_job, customers.CUSTOMER_DISTRIBUTION_BY_COUNTRY_SQL),
    (customers.approx_top_products_job, customers.APPROX_TOP_PRODUCTS_SQL),
    (quality.date_parse_audit_job, quality.DATE_PARSE_AUDIT_SQL),
    (quality.customer_birthday_check_job, quality.CUSTOMER_BIRTHDAY_CHECK_SQL),
    (quality.column_null_profile_job, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.landing_file_audit_job, quality.LANDING_FILE_AUDIT_SQL),
    (quality.duplicate_order_versions_job, quality.DUPLICATE_ORDER_VERSIONS_SQL),
    (quality.orphan_orders_job, quality.ORPHAN_ORDERS_SQL),
    (quality.late_arrival_report_job, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.orders_contract_violations_job, quality.ORDERS_CONTRACT_VIOLATIONS_SQL),
    (quality.customers_contract_violations_job, quality.CUSTOMERS_CONTRACT_VIOLATIONS_SQL),
    (quality.products_contract_violations_job, quality.PRODUCTS_CONTRACT_VIOLATIONS_SQL),
    (orders.orders_latest_version_job, orders.ORDERS_LATEST_VERSION_SQL),
    (orders.orders_exact_dedup_job, orders.ORDERS_EXACT_DEDUP_SQL),
    (orders.orders_card_masked_job, orders.ORDERS_CARD_MASKED_SQL),
    (orders.orders_partitioned_by_month_job, orders.ORDERS_PARTITIONED_BY_MONTH_SQL),
    (orders.order_facts_wide_job, orders.ORDER_FACTS_WIDE_SQL),
    (orders.orders_version_history_job, orders.ORDERS_VERSION_HISTORY_SQL),
    (orders.orders_merge_upsert_job, orders.ORDERS_MERGE_UPSERT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


def _id(pair):
    return pair[0].__name__


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("pair", ORDERED, ids=_id)
def test_ordered_report(spark, folder, pair):
    job, sql = pair
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql, ordered=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("pair", UNORDERED, ids=_id)
def test_report(spark, folder, pair):
    job, sql = pair
    path = data_dir(folder)
    assert_same(job(spark, path), duck(path), sql)
