"""Physical plans: no Cartesian products, nested-loop joins or Python evaluation; scans are pruned."""

import pytest

from tradewind.plans import jobs
from tradewind.plans.warehouse import TABLES, Warehouse

READ_ONLY = [
    "sales_by_category_monthly", "approx_sales_by_category_monthly", "customer_orders_paid", "order_detail",
    "delivery_days_by_seller_state", "customer_segments", "top_categories_recent", "segment_distribution",
    "review_score_by_category", "seller_customer_distance", "sales_by_product", "sales_by_seller",
    "seller_delivery_performance", "payment_mix_by_type", "orders_by_status_monthly",
    "catalog_find_sorted", "catalog_find_equal", "catalog_match", "product_reviews_nested", "unwind_reviews",
    "product_review_stats", "recommendation_levels", "product_ratings", "product_thumbnails",
    "products_by_image_count", "attributes_contain", "attributes_at_least", "attribute_keys",
    "attributes_with_key", "attributes_contain_number", "attributes_top_k", "fuzzy_name_search",
    "fuzzy_search_threshold", "substring_search", "text_search", "review_message_search", "table_row_counts",
    "column_info", "null_counts", "approx_numeric_summary", "orders_by_month_of_year", "orders_by_year",
    "top_states", "join_cardinality", "check_unique_keys", "check_required_columns", "check_domains",
    "check_foreign_keys", "load_rejects_report", "customer_cohort_retention", "sellers_near_customers",
    "products_bought_together",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", TABLES)
def test_load_plan_shape(spark, sf0001, name):
    plan = Warehouse.from_raw(spark, sf0001)[name]._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
    assert "Scan parquet" in plan and "Exchange" in plan


def test_narrow_scans(spark, sf0001):
    plan = jobs.catalog_find_equal(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "images" not in plan
    assert "EqualTo(category,house)" in plan
    plan = jobs.text_search(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "attributes" not in plan and "images" not in plan
