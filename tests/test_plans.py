"""Plan shape: no Python evaluation in any job, filters reach the scan, top-k stays top-k."""

from __future__ import annotations

import pytest

from tests.support import plan_text
from tillscope.jobs import cleaning, fraud, ranking, sales

LAZY_MODULES = (cleaning, fraud, ranking, sales)
# Jobs that write a store while they are built are covered by their own tests.
WRITING = {"rejected_transactions", "low_stock_alerts"}

LAZY_JOBS = [
    pytest.param(m, n, id=n[len("run_"):])
    for m in LAZY_MODULES
    for n in sorted(dir(m))
    if n.startswith("run_") and n[len("run_"):] not in WRITING
]


@pytest.mark.parametrize("module,name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf0001, module, name):
    plan = plan_text(getattr(module, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, node


def test_filters_and_projection_reach_the_scan(spark, sf0001):
    plan = plan_text(cleaning.run_filter_equals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(product_id), EqualTo(product_id,PROD00000012)]" in plan
    plan = plan_text(sales.run_sales_by_region(spark, sf0001))
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,amount:double,region:string>" in plan


def test_top_k_is_planned_as_top_k(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(ranking.run_top_products(spark, sf0001))
    assert "WindowGroupLimit" in plan_text(ranking.run_top_products_per_category(spark, sf0001))


def test_one_row_model_is_broadcast(spark, sf0001):
    plan = plan_text(fraud.run_suspicious_transactions(spark, sf0001))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan
