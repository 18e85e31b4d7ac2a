"""Physical plans: filters reach the scan, columns are pruned, no row-at-a-time Python or cross products."""

import pytest

from saleslake.plans import analytics, approximate, corrections, customers, quality, reports

JOBS = {
    "tv_report": reports.tv_report,
    "tv_state_ranking": reports.tv_state_ranking,
    "buyer_ages": reports.buyer_ages,
    "daily_product_sales": analytics.daily_product_sales,
    "monthly_state_revenue": analytics.monthly_state_revenue,
    "rolling_7day_product_sales": analytics.rolling_7day_product_sales,
    "co_purchased_products": analytics.co_purchased_products,
    "top_customers_by_sales": analytics.top_customers_by_sales,
    "latest_customer_snapshot": customers.latest_customer_snapshot,
    "sales_quarantine": quality.sales_quarantine,
    "orphan_sales": quality.orphan_sales,
    "customers_without_profile": quality.customers_without_profile,
    "approx_distinct_buyers_by_state": approximate.approx_distinct_buyers_by_state,
    "sales_without_resends": corrections.sales_without_resends,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cross_product_or_row_udf(spark, sf001, capsys, name):
    text = plan_text(JOBS[name](spark, sf001), capsys)
    assert not [f for f in FORBIDDEN if f in text]


def test_report_filters_reach_the_scan(spark, sf001, capsys):
    text = plan_text(reports.tv_report(spark, sf001), capsys)
    assert "EqualTo(Product,TV)" in text
    assert "ReadSchema: struct<CustomerId:string,PurchaseDate:string,Product:string>" in text
    assert "TakeOrderedAndProject" in text


def test_only_needed_columns_are_read(spark, sf001, capsys):
    text = plan_text(quality.orphan_sales(spark, sf001), capsys)
    assert "ReadSchema: struct<CustomerId:string>" in text
    assert "ReadSchema: struct<Id:string>" in text


def test_repeat_buyers_keep_no_list_of_days(spark, sf001, capsys):
    text = plan_text(analytics.repeat_buyers_by_product(spark, sf001), capsys)
    # One shuffle by product and buyer, one by product.
    assert text.count("ENSURE_REQUIREMENTS") == 2
