"""One spelling for cities and order statuses that differ in case or in white space around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import VALID_STATUSES


def without_outer_space(value: Column | str) -> Column:
    """``value`` without Unicode white space at its ends (Spark's ``trim`` takes spaces only)."""
    return F.regexp_replace(value, r"(?U)^\s+|\s+\z", "")


def city_spellings(customers: DataFrame) -> DataFrame:
    """(city, unified) for each stored city that is not the most frequent spelling among those
    that match it; the first in code point order wins a tie."""
    stored = customers.where("city IS NOT NULL").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    stored = stored.withColumn("spelling", without_outer_space("city")).withColumn("match", F.lower("spelling"))
    votes = stored.groupBy("match", "spelling").agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("match").agg(F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("unified"))
    return stored.join(chosen, "match").where("city != unified").select("city", "unified")


def unify_cities(customers: DataFrame, spellings: DataFrame) -> DataFrame:
    """``customers`` with each city in its unified spelling."""
    counts = customers.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    joined = join_splitting_hot_keys(customers, spellings, "city", counts, "left")
    return joined.withColumn("city", F.coalesce("unified", "city")).select(*customers.columns)


def unified_status(status: Column | str = "status") -> Column:
    """The valid status that a stored one matches, else the stored one."""
    match = F.lower(without_outer_space(status))
    return F.when(match.isin(*VALID_STATUSES), match).otherwise(F.col(status) if isinstance(status, str) else status)


def corrections(before: DataFrame, spellings: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stored value that changes, with its new spelling and the number of rows."""
    cities = before.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")).join(spellings, "city")
    statuses = orders.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("unified", unified_status()).where("status != unified")
    columns = ["table_name", "old_value", "new_value", "n_rows"]
    return (
        cities.select(F.lit("customers"), "city", "unified", "n_rows").toDF(*columns)
        .unionByName(statuses.select(F.lit("retail_orders"), "status", "unified", "n_rows").toDF(*columns))
    )


UNIFY_CITIES_AND_STATUSES_SQL = r"""
WITH stored AS (
  SELECT city, COUNT(*) AS n, regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS spelling
  FROM customers WHERE city IS NOT NULL GROUP BY city
), votes AS (
  SELECT lower(spelling) AS match, spelling, SUM(n) AS n FROM stored GROUP BY ALL
), chosen AS (
  SELECT match, spelling AS unified FROM votes QUALIFY ROW_NUMBER() OVER (PARTITION BY match ORDER BY n DESC, spelling) = 1
), statuses AS (
  SELECT status, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS unified, COUNT(*) AS n
  FROM retail_orders GROUP BY ALL
)
SELECT 'customers' AS table_name, s.city AS old_value, c.unified AS new_value, s.n AS n_rows
FROM stored s JOIN chosen c ON c.match = lower(s.spelling) WHERE s.city <> c.unified
UNION ALL
SELECT 'retail_orders', status, unified, n FROM statuses
WHERE unified IN ('completed', 'cancelled', 'pending') AND status <> unified
"""
