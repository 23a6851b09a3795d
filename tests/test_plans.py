"""Plan checks: every read-only query stays JVM-side (no Python UDF of any kind) and
period filters reach the Parquet scan of the stored orders."""

import os

import pytest

from tessera.jobs import catalog, commerce, learning, transactions

READ_ONLY = [
    commerce.revenue_by_category, commerce.top_customers, commerce.monthly_orders,
    commerce.never_delivered_customers, commerce.net_returned_products, commerce.return_rate_by_category,
    commerce.regional_running_revenue, commerce.product_rank_in_category, commerce.order_gaps,
    commerce.monthly_spend_segments, commerce.ltv_quartiles, commerce.yoy_revenue, commerce.category_shift,
    commerce.revenue_pareto, commerce.cohort_retention, commerce.bought_together, commerce.period_kpis,
    commerce.period_top_products, commerce.period_comparison, commerce.normalize_order_dates,
    commerce.normalize_product_names, commerce.invalid_emails, commerce.commerce_quality_report,
    commerce.duplicate_primary_keys, commerce.item_rule_violations, commerce.monthly_active_customers_approx,
    learning.silver_activity, learning.silver_enrolments, learning.gold_course_completion,
    learning.gold_learner_engagement, learning.gold_instructor_effectiveness, learning.gold_assessment_performance,
    learning.gold_dropout_reenrolment, learning.course_rank_in_category, learning.latest_enrolments,
    learning.city_completion, learning.duplicate_enrolment_keys, learning.enrolment_null_counts,
    transactions.store_revenue, transactions.first_transaction_per_user_day, catalog.catalog_profile,
    catalog.catalog_head_tail,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_no_python_udf(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, f"{job.__name__} runs Python in its plan"


def test_period_filter_reaches_the_scan(spark, data_dir):
    df = commerce.period_kpis(spark, os.path.join(data_dir, "sf0.001"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan
