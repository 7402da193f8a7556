"""Key, reference and status checks, run as jobs because Parquet enforces none.

Each check aggregates the column it checks before comparing tables: child
references are counted per value first, so an order line key that repeats millions
of times becomes one row before the anti join against its parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import KEYS, REFERENCES, VALID_STATUSES

_VIOLATION_COLUMNS = ("table_name", "column_name", "key_value", "n_rows")


def _empty_violations(spark) -> DataFrame:
    return spark.createDataFrame([], "table_name string, column_name string, key_value bigint, n_rows bigint")


def key_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated values of the four referenced keys: one row per (table,
    column, value) with the number of rows holding it. Clean keys give no row."""
    parts = []
    for table in ("departments", "products", "customers", "retail_orders"):
        key = KEYS[table]
        counts = frames[table].groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(
            counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1)).select(
                F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), F.col(key).cast("long").alias("key_value"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS column_name, {k}::BIGINT AS key_value, COUNT(*)::BIGINT AS n_rows "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in (("departments", "dept_id"), ("products", "product_id"), ("customers", "customer_id"), ("retail_orders", "order_id"))
)


def foreign_key_violations(frames: dict[str, DataFrame]) -> DataFrame:
    """Non-null references with no parent row on the four relationships, with the
    number of child rows holding each missing value (repeated lines each counted)."""
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        counts = frames[child].filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        parents = frames[parent].select(F.col(parent_column).alias(column))
        parts.append(
            counts.join(parents, column, "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("long").alias("key_value"), "n_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col}::BIGINT AS key_value, COUNT(*)::BIGINT AS n_rows "
    f"FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col}) GROUP BY {col}"
    for c, col, p, pc in REFERENCES
)


def order_status_violations(orders: DataFrame) -> DataFrame:
    """Orders whose status is not exactly one of the three valid words."""
    bad = orders.filter(F.col("status").isNull() | ~F.col("status").isin(*VALID_STATUSES))
    return bad.select(
        "order_id", "status", F.when(F.col("status").isNull(), F.lit("null_status")).otherwise(F.lit("unknown_status")).alias("reason")
    )


ORDER_STATUS_VIOLATIONS_SQL = """
SELECT order_id, status, CASE WHEN status IS NULL THEN 'null_status' ELSE 'unknown_status' END AS reason
FROM retail_orders WHERE status IS NULL OR status NOT IN ('completed', 'cancelled', 'pending')
"""


def multiset_difference_count(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``rows_differing``: rows of ``left`` not matched in ``right`` plus rows
    of ``right`` not matched in ``left``, counting repeats (a multiset difference
    both ways). Each distinct row counts up on the left and down on the right in one
    grouping, so every row is shuffled once at most."""
    cols = left.columns
    both = left.withColumn("_n", F.lit(1)).unionByName(right.select(*cols, F.lit(-1).alias("_n")))
    surplus = both.groupBy(*cols).agg(F.sum("_n").alias("_n"))
    return surplus.agg(F.coalesce(F.sum(F.abs("_n")), F.lit(0)).cast("long").alias("rows_differing"))
