"""Catalogue price audit from a streamed, at-least-once price feed.

Per product, updates apply in order of (changed_at, update_id); an update that
changes the price in force gives one audit row (old price, new price). Updates can
arrive late, twice, or in any micro-batch, yet the audit must end up as if every
update had been applied in order.

Two paths:

* **In order** (almost every update). A small table, stored anew with each micro-batch,
  holds the last applied update and price of each product. An update after that one is
  audited against the price in force, or against the update before it in the micro-batch;
  nothing else is read.
* **Late or repeated** (an update at or before the product's last applied key).
  Such updates are few. For them the micro-batch handler reads the ledger of applied
  updates, partitioned by UTC month of changed_at, for only the months from the
  earliest late update on: it drops updates already applied, takes the stored updates of the
  same product after the late one, and recomputes old prices over that short run in
  order. The price in force before the late update is the stored old price of the
  first later update, so nothing before it is read.

Every ledger row carries its micro-batch id; the audit is the latest version of each
update id whose price differs from its predecessor. A micro-batch that runs again
after a stop writes the same rows again, which reading ignores, so no audit row is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import utc_month
from tillroll.sources import store
from tillroll.streaming.feeds import start_batches

LEDGER = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("new_price", T.DecimalType(12, 2)),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("old_price", T.DecimalType(12, 2)),
        T.StructField("is_change", T.BooleanType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.DateType()),
    ]
)

#: The last applied update of each product, as the stream stores it after each micro-batch.
LAST_APPLIED = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("new_price", T.DecimalType(12, 2)),
    ]
)

#: Files at most that a micro-batch adds to a month of the ledger.
WRITERS_PER_MONTH = 8

AUDIT_COLUMNS = ("update_id", "product_id", "old_price", "new_price", "changed_at")


def _key() -> F.Column:
    return F.struct(F.col("changed_at"), F.col("update_id"))


def applied_updates(updates: DataFrame, products: DataFrame, last: DataFrame) -> DataFrame:
    """One micro-batch of updates of known products, each once. Those after the product's
    update in ``last`` have the price in force before them as ``old_price``; the others are
    late or repeated."""
    known = updates.dropDuplicates(["update_id"]).join(products.select("product_id", F.col("unit_price").alias("_start")), "product_id")
    before = last.select("product_id", _key().alias("_last"), F.col("new_price").alias("_price"))
    rows = known.join(before, "product_id", "left").withColumn("is_late", F.coalesce(_key() <= F.col("_last"), F.lit(False)))
    in_order = Window.partitionBy("product_id", "is_late").orderBy("changed_at", "update_id")
    in_force = F.when(F.col("_last").isNull(), F.col("_start")).otherwise(F.col("_price"))
    old = F.when(F.row_number().over(in_order) == 1, in_force).otherwise(F.lag("new_price").over(in_order))
    return rows.select("update_id", "product_id", "new_price", "changed_at", F.when(~F.col("is_late"), old).cast("decimal(12,2)").alias("old_price"), "is_late")


def last_applied(last: DataFrame, applied: DataFrame) -> DataFrame:
    """``last`` after a micro-batch of applied updates."""
    fresh = applied.where(~F.col("is_late")).select(*LAST_APPLIED.fieldNames())
    latest = last.unionByName(fresh).groupBy("product_id").agg(F.max_by(F.struct("changed_at", "update_id", "new_price"), _key()).alias("_v"))
    return latest.select("product_id", "_v.*")


def _latest_versions(ledger: DataFrame) -> DataFrame:
    values = [c for c in LEDGER.fieldNames() if c not in ("update_id",)]
    latest = ledger.groupBy("update_id").agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select("update_id", *[F.col(f"_v.{v}").alias(v) for v in values])


def ledger_rows(applied: DataFrame, batch_id: int, ledger: DataFrame) -> DataFrame:
    """Ledger rows to append for one micro-batch of applied updates, given the ledger
    written by earlier micro-batches."""
    stamp = F.lit(batch_id).cast("long")
    in_order = applied.filter(~F.col("is_late")).select(
        "update_id", "product_id", "new_price", "changed_at", "old_price", (~F.col("old_price").eqNullSafe(F.col("new_price"))).alias("is_change")
    )
    late = applied.filter(F.col("is_late")).select("update_id", "product_id", "new_price", "changed_at")
    first_month = late.select(F.min(utc_month("changed_at"))).first()[0]
    if first_month is None:
        return in_order.withColumn("batch_id", stamp).withColumn("month", utc_month("changed_at")).select(*LEDGER.fieldNames())

    # Only ledger months from the earliest late update on can hold a copy of a late update
    # or a stored update after one; the ledger is partitioned by month, so only those are read.
    recent = ledger.filter((F.col("month") >= F.lit(first_month)) & (F.col("batch_id") < stamp))
    stored = _latest_versions(recent.join(late.select("product_id").distinct(), "product_id", "left_semi"))
    late_new = late.join(stored.select("update_id"), "update_id", "left_anti")
    first_late = late_new.groupBy("product_id").agg(F.min(_key()).alias("_k0"))
    later = (
        stored.join(first_late, "product_id", "inner")
        .filter(_key() > F.col("_k0"))
        .select("update_id", "product_id", "new_price", "changed_at", "old_price")
        .unionByName(in_order.join(first_late, "product_id", "left_semi").select("update_id", "product_id", "new_price", "changed_at", "old_price"))
    )
    # A late update has a stored update after it, whose recorded old price is the price
    # in force before the first late update.
    before = later.groupBy("product_id").agg(F.min_by("old_price", _key()).alias("_pred"))
    in_key_order = Window.partitionBy("product_id").orderBy("changed_at", "update_id")
    rerun = (
        later.unionByName(late_new.withColumn("old_price", F.lit(None).cast("decimal(12,2)")))
        .join(before, "product_id", "inner")
        .withColumn("_prev", F.lag("new_price").over(in_key_order))
        .withColumn("old_price", F.when(F.row_number().over(in_key_order) == 1, F.col("_pred")).otherwise(F.col("_prev")).cast("decimal(12,2)"))
        .withColumn("is_change", ~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select("update_id", "product_id", "new_price", "changed_at", "old_price", "is_change")
    )
    untouched = in_order.join(first_late, "product_id", "left_anti")
    return untouched.unionByName(rerun).withColumn("batch_id", stamp).withColumn("month", utc_month("changed_at")).select(*LEDGER.fieldNames())


def start_price_audit(updates: DataFrame, products: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Start the audit stream; the ledger lives in ``<target>/audit_ledger``."""
    ledger_dir, last_dir = f"{target}/audit_ledger", f"{target}/last_applied"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = store.read_batch_before(spark, last_dir, batch_id, LAST_APPLIED)
        applied = applied_updates(batch, products, last).persist()
        try:
            rows = ledger_rows(applied, batch_id, read_ledger(spark, ledger_dir))
            # Updates in order mostly fall in one month, so a month is spread over some tasks.
            spread = F.pmod(F.hash("update_id"), F.lit(WRITERS_PER_MONTH))
            rows.repartition("month", spread).write.mode("append").partitionBy("month").parquet(ledger_dir)
            store.append_batch(last_applied(last, applied), last_dir, batch_id)
        finally:
            applied.unpersist()

    return start_batches(updates, handle, f"{target}/_checkpoint", "append", available_now)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if not store.path_exists(spark, ledger_dir):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger_dir)


def audit_result(spark: SparkSession, target: str) -> DataFrame:
    """The audit: latest version of each update id that changed the price."""
    latest = _latest_versions(read_ledger(spark, f"{target}/audit_ledger"))
    return latest.filter(F.col("is_change")).select(*AUDIT_COLUMNS)


def audit_by_department_month(audit: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Price changes, rises and cuts per department and UTC month of changed_at."""
    from tillroll.functions.money import utc_month

    return (
        audit.join(products.select("product_id", "dept_id"), "product_id", "inner")
        .join(departments, "dept_id", "inner")
        .groupBy("dept_id", "dept_name", utc_month("changed_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_changes"),
            F.count_if(F.col("new_price") > F.col("old_price")).alias("n_increases"),
            F.count_if(F.col("new_price") < F.col("old_price")).alias("n_decreases"),
        )
    )


def batch_audit(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The same audit over a whole feed at once, for checking the stream: lag over
    each product's deduplicated updates in order."""
    in_order = Window.partitionBy("product_id").orderBy("changed_at", "update_id")
    feed = updates.dropDuplicates(["update_id"]).join(products.select("product_id", F.col("unit_price").alias("_start")), "product_id", "inner")
    old = F.when(F.row_number().over(in_order) == 1, F.col("_start")).otherwise(F.lag("new_price").over(in_order))
    return feed.withColumn("old_price", old.cast("decimal(12,2)")).filter(~F.col("old_price").eqNullSafe(F.col("new_price"))).select(*AUDIT_COLUMNS)


PRICE_CHANGE_AUDIT_STREAM_SQL = """
WITH f AS (SELECT DISTINCT update_id, product_id, new_price, changed_at FROM price_updates),
k AS (
  SELECT f.*, p.unit_price AS start_price,
         ROW_NUMBER() OVER (PARTITION BY f.product_id ORDER BY f.changed_at, f.update_id) AS rn,
         LAG(f.new_price) OVER (PARTITION BY f.product_id ORDER BY f.changed_at, f.update_id) AS prev
  FROM f JOIN products p ON p.product_id = f.product_id
), a AS (SELECT update_id, product_id, CASE WHEN rn = 1 THEN start_price ELSE prev END AS old_price, new_price, changed_at FROM k)
SELECT update_id, product_id, old_price, new_price, changed_at FROM a WHERE old_price IS DISTINCT FROM new_price
"""

PRICE_AUDIT_BY_DEPARTMENT_MONTH_SQL = f"""
WITH a AS ({PRICE_CHANGE_AUDIT_STREAM_SQL.strip()})
SELECT d.dept_id, d.dept_name, date_trunc('month', timezone('UTC', a.changed_at))::DATE AS month,
       COUNT(*)::BIGINT AS n_changes,
       COUNT(*) FILTER (WHERE a.new_price > a.old_price)::BIGINT AS n_increases,
       COUNT(*) FILTER (WHERE a.new_price < a.old_price)::BIGINT AS n_decreases
FROM a JOIN products p ON p.product_id = a.product_id JOIN departments d ON d.dept_id = p.dept_id
GROUP BY 1, 2, 3
"""
