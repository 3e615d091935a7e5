"""Order revenue: a minimal end-to-end pipeline from source tables to an evaluated model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.numbers import non_finite_to_null
from foldwise.functions.sql import aggregate, number, project
from foldwise.operators.metrics import regression_metrics
from foldwise.operators.regression import fit_lines
from foldwise.operators.sampling import with_split
from foldwise.plans.catalog import job
from foldwise.runtime import materialize
from foldwise.sources.tables import read_table


def build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total quantity and revenue per order, joined with the customer's market segment."""
    line_items = non_finite_to_null(
        read_table(spark, data_dir, "lineitem").select(
            "l_orderkey", "l_quantity", "l_extendedprice"
        )
    )
    totals = aggregate(
        line_items,
        ["l_orderkey"],
        qty="sum(l_quantity)",
        revenue="sum(l_extendedprice)",
    ).dropna()
    orders = read_table(spark, data_dir, "orders")
    customers = read_table(spark, data_dir, "customer")
    customer_orders = orders.join(customers, orders.o_custkey == customers.c_custkey)
    return totals.join(customer_orders, totals.l_orderkey == orders.o_orderkey).select(
        "o_orderkey", "c_mktsegment", "qty", "revenue"
    )


@job
def order_revenue_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress revenue on quantity using a 75/25 split stratified by market segment, and report the test metrics."""
    orders = materialize(
        with_split(build_order_facts(spark, data_dir), "o_orderkey", ["c_mktsegment"])
    )
    fits_by_split = {
        row.split: row.asDict()
        for row in fit_lines(orders, "qty", "revenue", ["split"]).collect()
    }
    train_fit = fits_by_split.get("train", {})
    test_fit = fits_by_split.get("test", {})
    intercept = number(train_fit.get("intercept"))
    slope = number(train_fit.get("slope"))
    return project(
        regression_metrics(
            orders.where("split = 'test'"), "revenue", f"{intercept} + {slope} * qty"
        ),
        [],
        n_train=f"{train_fit.get('n', 0)}L",
        n_test=f"{test_fit.get('n', 0)}L",
        intercept=intercept,
        slope=slope,
        rmse="rmse",
        mae="mae",
        rsq="rsq",
    )
