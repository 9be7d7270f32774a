"""Revenue reports over the sales star schema (customer, orders, lineitem, part,
supplier).  Money is summed as exact decimals, then returned as double, so the
result does not depend on summation order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.relational import top_k, top_per_group
from tallyspark.tables import read_table


def net_revenue() -> F.Column:
    """``l_extendedprice * (1 - l_discount)`` as an exact decimal."""
    price = F.col("l_extendedprice").cast("decimal(18,2)")
    discount = F.col("l_discount").cast("decimal(6,4)")
    return price * (F.lit(1) - discount)


def top_customers(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                  k: int = 5) -> DataFrame:
    """The ``k`` customers with the greatest net revenue (ties by key).

    Lines are summed per order before the join to orders, and per customer
    before the join to customers, so each join meets one row per key.
    """
    per_order = (lines.groupBy("l_orderkey").agg(F.sum(net_revenue()).alias("rev"))
                 .withColumnRenamed("l_orderkey", "o_orderkey"))
    per_customer = (per_order.join(orders.select("o_orderkey", "o_custkey"), "o_orderkey")
                    .groupBy("o_custkey").agg(F.sum("rev").alias("rev")))
    joined = per_customer.join(customers.select("c_custkey", "c_name"),
                               per_customer.o_custkey == customers.c_custkey)
    best = top_k(joined, [F.col("rev").desc(), F.col("c_custkey")], k)
    return best.select("c_custkey", "c_name", F.col("rev").cast("double").alias("revenue"))


def top_customers_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five customers with the greatest net revenue after discounts."""
    return top_customers(read_table(spark, root, "customer"), read_table(spark, root, "orders"),
                         read_table(spark, root, "lineitem"))


TOP_CUSTOMERS_NET_REVENUE_SQL = """
SELECT c_custkey, c_name, CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))
       * (1 - CAST(l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
GROUP BY c_custkey, c_name
ORDER BY SUM(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(6,4)))) DESC,
         c_custkey
LIMIT 5
"""


def category_sales(parts: DataFrame, lines: DataFrame) -> DataFrame:
    """Net sales per ``p_type``, largest first.  Lines are pre-summed per part."""
    per_part = lines.groupBy("l_partkey").agg(F.sum(net_revenue()).alias("rev"))
    joined = per_part.join(parts.select("p_partkey", "p_type"),
                           per_part.l_partkey == parts.p_partkey)
    return (joined.groupBy("p_type").agg(F.sum("rev").alias("rev"))
            .orderBy(F.col("rev").desc(), "p_type")
            .select("p_type", F.col("rev").cast("double").alias("revenue")))


def category_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per product category, largest first."""
    return category_sales(read_table(spark, root, "part"), read_table(spark, root, "lineitem"))


CATEGORY_NET_SALES_SQL = """
SELECT p_type, CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))
       * (1 - CAST(l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue
FROM lineitem JOIN part ON l_partkey = p_partkey
GROUP BY p_type ORDER BY revenue DESC
"""


def supplier_of_year(lines: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per order year, every supplier whose net revenue equals the year's best."""
    dated = lines.join(orders.select("o_orderkey", F.year("o_orderdate").alias("year")),
                       lines.l_orderkey == orders.o_orderkey)
    per_pair = dated.groupBy("year", "l_suppkey").agg(F.sum(net_revenue()).alias("rev"))
    named = per_pair.join(suppliers.select("s_suppkey", "s_name"),
                          per_pair.l_suppkey == suppliers.s_suppkey)
    best = top_per_group(named, ["year"], "rev")
    return best.select("year", "s_suppkey", "s_name", F.col("rev").cast("double").alias("revenue"))


def top_supplier_per_year(spark: SparkSession, root: str) -> DataFrame:
    """For each order year, the supplier or suppliers with the greatest net revenue."""
    return supplier_of_year(read_table(spark, root, "lineitem"), read_table(spark, root, "orders"),
                            read_table(spark, root, "supplier"))


TOP_SUPPLIER_PER_YEAR_SQL = """
WITH rev AS (
  SELECT CAST(year(o_orderdate) AS INTEGER) AS year, s_suppkey, s_name,
         SUM(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(6,4)))) AS r
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
  GROUP BY 1, 2, 3)
SELECT year, s_suppkey, s_name, CAST(r AS DOUBLE) AS revenue FROM rev
WHERE r = (SELECT MAX(r) FROM rev r2 WHERE r2.year = rev.year)
"""


def product_sales(parts: DataFrame, lines: DataFrame) -> DataFrame:
    """Net sales per product name within its ``p_type``.  Lines are pre-summed per part;
    lines of unknown parts and of parts without a type are left out."""
    per_part = lines.groupBy("l_partkey").agg(F.sum(net_revenue()).alias("rev"))
    typed = parts.filter(F.col("p_type").isNotNull()).select("p_partkey", "p_type", "p_name")
    return per_part.join(typed, F.col("l_partkey") == F.col("p_partkey")).groupBy("p_type", "p_name").agg(F.sum("rev").cast("double").alias("revenue"))


def product_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Net sales of every product within its category."""
    return product_sales(read_table(spark, root, "part"), read_table(spark, root, "lineitem"))


PRODUCT_SALES_BY_CATEGORY_SQL = """
SELECT p_type, p_name, CAST(SUM(CAST(l_extendedprice AS DECIMAL(18,2))
       * (1 - CAST(l_discount AS DECIMAL(6,4)))) AS DOUBLE) AS revenue
FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_type IS NOT NULL
GROUP BY p_type, p_name
"""
