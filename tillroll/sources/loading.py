"""Loading jobs: typed base tables with bad rows set aside, the price feed, CSV
imports and month-by-month order appends.

Keys and references are checked with aggregates and anti/semi joins against small
sets (the repeated keys, the missing parents), so a key that repeats on a third of
all order lines is counted inside each task and never gathered in one place.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import BASE_TABLES, KEYS, ORDER_ITEMS, ORDERS, PRICE_UPDATES, REFERENCES, SCHEMAS
from tillroll.operators.ranking import materialize
from tillroll.operators.skew import hot_key_salts, salted_join
from tillroll.sources import store
from tillroll.sources.tables import check_schema, read_table

log = logging.getLogger(__name__)

REJECT_COLUMNS = "table_name string, reason string, row_json string"
#: Repeated keys or missing parents are sent to all tasks up to this many (about 50 MB).
BROADCAST_VALUES = 500_000


def _reject(df: DataFrame, table: str, reason: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row_json"))


def _split_off(df: DataFrame, column: str, values: DataFrame, counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(others, found): rows of ``df`` whose ``column`` is not, or is, in the set ``values``. The set is
    usually tiny and sent to the rows, which then stay where they are. Rows meet a long one by a
    shuffle, with frequent values (from ``counts``: value, n) spread over several tasks."""
    values = materialize(values)
    if values.count() <= BROADCAST_VALUES:
        values, salts = F.broadcast(values), []
    else:
        salts = hot_key_salts(counts, column)
    return salted_join(df, values, column, salts, "left_anti"), salted_join(df, values, column, salts, "left_semi")


def split_bad_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows whose key is null or shared with another row are
    rejected, all of them. Keys are counted with partial aggregation, and rows are
    matched against the (usually tiny) set of repeated keys."""
    keyed = df.filter(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    accepted, repeated = _split_off(keyed, key, counts.filter(F.col("n") > 1).select(key), counts)
    return accepted, df.filter(F.col(key).isNull()).unionByName(repeated)


def split_orphans(child: DataFrame, column: str, parent_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows whose non-null ``column`` has no parent key are
    rejected; null references are accepted. Child values are counted first, so only
    one row per value meets the parent table, and child rows are then matched against
    the set of missing values."""
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    missing = counts.join(parent_keys.select(F.col(parent_keys.columns[0]).alias(column)), column, "left_anti").select(column)
    return _split_off(child, column, missing, counts)


def load_retail_tables(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Read the five base tables with their declared types (a column of another type
    fails the job), reject rows with a null or repeated key, then rows whose
    reference has no accepted parent, in dependency order so rejections cascade.
    Stores the accepted tables (orders partitioned by status) and the rejected rows
    with table name and reason under ``target``. Returns rows read, loaded and rejected
    per table.

    Parents are stored before their children are checked, and children are checked
    against the stored parents, so each table's checks start from written data
    rather than recomputing the parents' checks."""
    frames = {name: read_table(spark, root, name, check=True) for name in BASE_TABLES}
    stored: dict[str, DataFrame] = {}
    counts = []
    for name in BASE_TABLES:
        accepted = frames[name]
        rejected = []
        if name in KEYS:
            accepted, bad = split_bad_keys(accepted, KEYS[name])
            rejected.append(_reject(bad, name, "bad_key"))
        for child, column, parent, parent_column in REFERENCES:
            if child == name:
                accepted, bad = split_orphans(accepted, column, stored[parent].select(parent_column))
                rejected.append(_reject(bad, name, f"unknown_{column}"))
        loaded_obs, rejected_obs = Observation(f"{name}_loaded"), Observation(f"{name}_rejected")
        partition_by = ["status"] if name == "retail_orders" else None
        folder = store.write_snapshot(accepted.observe(loaded_obs, F.count(F.lit(1)).alias("n")), f"{target}/{name}", partition_by=partition_by)
        stored[name] = read_orders_snapshot(spark, folder) if partition_by else spark.read.schema(SCHEMAS[name]).parquet(folder)
        bad_rows = reduce(DataFrame.unionByName, rejected) if rejected else spark.createDataFrame([], REJECT_COLUMNS)
        store.write_snapshot(bad_rows.observe(rejected_obs, F.count(F.lit(1)).alias("n")), f"{target}/rejected/{name}")
        n_loaded, n_rejected = loaded_obs.get["n"], rejected_obs.get["n"]
        counts.append((name, n_loaded + n_rejected, n_loaded, n_rejected))
        log.info("loaded %s: %s rows, %s rejected", name, n_loaded, n_rejected)
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long")


def read_orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read an orders snapshot stored partitioned by status, keeping status exactly
    as written (no type inference on the folder names)."""
    return (
        spark.read.schema(ORDERS)
        .option("basePath", folder)
        .parquet(folder)
        .select(*ORDERS.fieldNames())
    )


def load_price_feed(feed: DataFrame, products: DataFrame, target: str, batch_id: str | None = None) -> dict[str, int]:
    """Store each update of an at-least-once price feed once. Copies of an update_id
    are dropped, updates already stored by an earlier run are skipped, and updates for
    unknown products go to a quarantine table. Returns the counts written."""
    spark = feed.sparkSession
    stored_dir, quarantine_dir = f"{target}/price_feed", f"{target}/price_feed_quarantine"
    seen = store.read_batches(spark, stored_dir, PRICE_UPDATES).select("update_id").unionByName(
        store.read_batches(spark, quarantine_dir, PRICE_UPDATES).select("update_id")
    )
    fresh = feed.dropDuplicates(["update_id"]).join(seen, "update_id", "left_anti")
    known = products.select("product_id")
    batch = batch_id or store.new_run_id()
    good_obs, bad_obs = Observation("feed_good"), Observation("feed_bad")
    good = fresh.join(known, "product_id", "left_semi").select(*PRICE_UPDATES.fieldNames()).observe(good_obs, F.count(F.lit(1)).alias("n"))
    bad = fresh.join(known, "product_id", "left_anti").select(*PRICE_UPDATES.fieldNames()).observe(bad_obs, F.count(F.lit(1)).alias("n"))
    wrote_good = store.append_batch(good, stored_dir, batch)
    wrote_bad = store.append_batch(bad, quarantine_dir, batch)
    return {"stored": good_obs.get["n"] if wrote_good else 0, "quarantined": bad_obs.get["n"] if wrote_bad else 0}


def read_csv_table(spark: SparkSession, path: str, name: str, line_sep: str | None = "\r\n") -> DataFrame:
    """Read one table from UTF-8 CSV files with a header, with the declared schema
    (never inferred). Quoted fields may hold commas, doubled quotes and line breaks;
    blanks around values are kept; a malformed line, or a header
    that does not name the columns in order, fails the read. ``line_sep`` is
    the files' record separator (CRLF by default); naming it keeps a line break
    inside a quoted field exactly as written."""
    reader = spark.read.schema(SCHEMAS[name])
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return (
        reader
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def import_csv_tables(spark: SparkSession, csv_root: str, target: str) -> dict[str, DataFrame]:
    """Import the five base tables from ``<csv_root>/<table>`` CSV folders, store each as
    a typed Parquet snapshot under ``target`` and return the stored tables."""
    out = {}
    for name in BASE_TABLES:
        df = read_csv_table(spark, f"{csv_root}/{name}", name)
        folder = store.write_snapshot(df, f"{target}/{name}")
        out[name] = spark.read.schema(SCHEMAS[name]).parquet(folder)
    return out


def blank_as_null(df: DataFrame) -> DataFrame:
    """Empty strings as null, the one difference a CSV round trip may introduce."""
    return df.select(
        *[F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name) for f in df.schema.fields]
    )


def append_order_batch(orders: DataFrame, lines: DataFrame, target: str, batch_id: str) -> bool:
    """Append one batch of order headers and their lines to the stored tables under
    ``target`` (orders partitioned by status). A batch already committed is skipped,
    so a run that stopped can be restarted from the first batch. The two tables are
    written side by side."""
    from concurrent.futures import ThreadPoolExecutor

    check_schema(orders.schema, ORDERS, "retail_orders")
    check_schema(lines.schema, ORDER_ITEMS, "order_items")
    with ThreadPoolExecutor(max_workers=2) as pool:
        wrote_lines = pool.submit(store.append_batch, lines.select(*ORDER_ITEMS.fieldNames()), f"{target}/order_items", batch_id)
        wrote_orders = pool.submit(store.append_batch, orders.select(*ORDERS.fieldNames()), f"{target}/retail_orders", batch_id, ["status"])
        return wrote_lines.result() | wrote_orders.result()


def read_appended(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The stored orders and lines after the appended batches."""
    stored = {"retail_orders": ORDERS, "order_items": ORDER_ITEMS}
    return {name: store.read_batches(spark, f"{target}/{name}", schema) for name, schema in stored.items()}


def insert_rows(rows: DataFrame, root: str, name: str, batch_id: str | None = None) -> DataFrame:
    """Append ``rows`` to the stored table ``name`` under ``root`` and return the whole table.
    Rows given again under the same ``batch_id`` are not added twice."""
    schema = SCHEMAS[name]
    check_schema(rows.schema, schema, name)
    store.append_batch(rows.select(*schema.fieldNames()), f"{root}/{name}", batch_id or store.new_run_id())
    return store.read_batches(rows.sparkSession, f"{root}/{name}", schema)


def _unique_keys_sql(table: str, key: str) -> str:
    return f"SELECT * FROM {table} WHERE {key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) = 1)"


LOAD_RETAIL_TABLES_SQL = f"""
WITH d AS ({_unique_keys_sql("departments", "dept_id")}),
p0 AS ({_unique_keys_sql("products", "product_id")}),
p AS (SELECT * FROM p0 WHERE dept_id IS NULL OR dept_id IN (SELECT dept_id FROM d)),
c AS ({_unique_keys_sql("customers", "customer_id")}),
o0 AS ({_unique_keys_sql("retail_orders", "order_id")}),
o AS (SELECT * FROM o0 WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c)),
i AS (SELECT * FROM order_items
      WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM o))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM p))),
n AS (
  SELECT 'departments' AS table_name, (SELECT COUNT(*) FROM departments) AS rows_read, (SELECT COUNT(*) FROM d) AS rows_loaded
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM p)
  UNION ALL SELECT 'customers', (SELECT COUNT(*) FROM customers), (SELECT COUNT(*) FROM c)
  UNION ALL SELECT 'retail_orders', (SELECT COUNT(*) FROM retail_orders), (SELECT COUNT(*) FROM o)
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM i)
)
SELECT table_name, rows_read::BIGINT AS rows_read, rows_loaded::BIGINT AS rows_loaded, (rows_read - rows_loaded)::BIGINT AS rows_rejected FROM n
"""

LOAD_PRICE_FEED_SQL = """
SELECT DISTINCT update_id, product_id, new_price, changed_at FROM price_updates
WHERE product_id IN (SELECT product_id FROM products)
"""
