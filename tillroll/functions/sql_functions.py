"""Functions callable from Spark SQL for application screens.

``get_customer_total(id)`` is a SQL scalar function and ``order_summary(id)`` a SQL
table function. Both are plain SQL bodies, so Catalyst inlines them: called per row
over a table, ``get_customer_total`` becomes one aggregate and one outer join, with
no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.rollups import completed_orders, order_line_totals
from tillroll.sources.tables import RetailTables

GET_CUSTOMER_TOTAL = """
CREATE OR REPLACE TEMPORARY FUNCTION get_customer_total(customer BIGINT)
RETURNS DECIMAL(38,2)
RETURN SELECT CAST(IFNULL(SUM(order_total) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(38,2)) FROM order_summary(customer)
"""

ORDER_SUMMARY = """
CREATE OR REPLACE TEMPORARY FUNCTION order_summary(customer BIGINT)
RETURNS TABLE (order_id BIGINT, order_date DATE, status STRING, line_count BIGINT, order_total DECIMAL(38,2))
RETURN SELECT o.order_id, o.order_date, o.status,
              CAST(COUNT(oi.order_id) AS BIGINT) AS line_count,
              CAST(COALESCE(SUM(CAST(oi.quantity AS DECIMAL(10,0)) * oi.unit_price), 0) AS DECIMAL(38,2)) AS order_total
       FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_id
       WHERE o.customer_id = customer
       GROUP BY o.order_id, o.order_date, o.status
"""


def register_sql_functions(spark: SparkSession, t: RetailTables) -> None:
    """Expose the tables as temp views and define both functions in this session."""
    t.register_views()
    spark.sql(ORDER_SUMMARY)
    spark.sql(GET_CUSTOMER_TOTAL)


def get_customer_total(spark: SparkSession, t: RetailTables, customer_id: int | None) -> DataFrame:
    """One row, ``total_spent``: the customer's lifetime completed spend through the SQL
    function; 0 for a null or unknown id."""
    register_sql_functions(spark, t)
    arg = "NULL" if customer_id is None else str(int(customer_id))
    return spark.sql(f"SELECT get_customer_total(CAST({arg} AS BIGINT)) AS total_spent")


def order_summary(spark: SparkSession, t: RetailTables, customer_id: int | None) -> DataFrame:
    """Every order of one customer, any status, with line count and total, through the
    SQL table function; no rows for a null or unknown id."""
    register_sql_functions(spark, t)
    arg = "NULL" if customer_id is None else str(int(customer_id))
    return spark.sql(f"SELECT * FROM order_summary(CAST({arg} AS BIGINT))")


ORDER_SUMMARY_SQL = """
SELECT o.order_id, o.order_date, o.status, COUNT(oi.order_id)::BIGINT AS line_count,
       COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS order_total
FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_id
WHERE o.customer_id = (SELECT customer_id FROM retail_orders WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY COUNT(*) DESC, customer_id LIMIT 1)
GROUP BY o.order_id, o.order_date, o.status
"""


def order_summary_frame(t: RetailTables, customer_id: int | None) -> DataFrame:
    """The same rows as the SQL table function, built with the DataFrame API."""
    lines = order_line_totals(t.order_items).select("order_id", "line_count", "order_total")
    mine = t.orders.filter(F.col("customer_id") == F.lit(customer_id).cast("long"))
    return mine.join(lines, "order_id", "left").select(
        "order_id",
        "order_date",
        "status",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("order_total", F.lit(0)).cast("decimal(38,2)").alias("order_total"),
    )


def customer_total_frame(t: RetailTables, customer_id: int | None) -> DataFrame:
    """The same figure as ``get_customer_total`` with the DataFrame API."""
    done = completed_orders(t.orders).filter(F.col("customer_id") == F.lit(customer_id).cast("long")).select("order_id")
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    return done.join(lines, "order_id", "inner").agg(F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(38,2)").alias("total_spent"))
