import pytest

from tallyspark.jobs import sales
from tests.oracle import assert_same

CASES = [
    (sales.top_customers_net_revenue, sales.TOP_CUSTOMERS_NET_REVENUE_SQL),
    (sales.category_net_sales, sales.CATEGORY_NET_SALES_SQL),
    (sales.product_sales_by_category, sales.PRODUCT_SALES_BY_CATEGORY_SQL),
    (sales.top_supplier_per_year, sales.TOP_SUPPLIER_PER_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_top_customers_plan_is_take_ordered(spark, root):
    plan = sales.top_customers_net_revenue(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan
