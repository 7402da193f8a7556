"""Typed access to the retail tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files). It is read
with its declared schema; a stored column of another type is an error rather than a
silent cast, so a bad load never reaches a report.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schema import BASE_TABLES, SCHEMAS
from tillroll.session import size_shuffles
from tillroll.sources.store import path_exists, stored_bytes


class SchemaMismatch(ValueError):
    """A stored table does not have the declared column types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema. With ``check`` the stored Parquet
    schema (footer only, no data scan) must match the declared types."""
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if check:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class RetailTables:
    """The seven retail tables as lazily read DataFrames, and roll-ups of them that several
    reports share, where they are stored already (see ``operators.rollups``)."""

    departments: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    restock_requests: DataFrame | None = None
    price_updates: DataFrame | None = None
    product_totals: DataFrame | None = None
    customer_spend: DataFrame | None = None
    monthly_revenue: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        names = {"orders": "retail_orders"}
        found = {names.get(f.name, f.name): getattr(self, f.name) for f in fields(self)}
        return {name: df for name, df in found.items() if name in SCHEMAS and df is not None}

    def register_views(self) -> None:
        """Expose the tables to Spark SQL under their stored names."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name)


def load_tables(spark: SparkSession, root: str, check: bool = True) -> RetailTables:
    """Read the tables under ``root``; the feeds (restock_requests, price_updates) may be
    missing, as most reports do without them. Shuffles get as many partitions as the largest
    base table needs (see ``session.size_shuffles``)."""
    size_shuffles(spark, max(stored_bytes(spark, table_path(root, name)) for name in BASE_TABLES))

    def read(name: str) -> DataFrame:
        return read_table(spark, root, name, check)

    def read_feed(name: str) -> DataFrame | None:
        return read(name) if path_exists(spark, table_path(root, name)) else None

    return RetailTables(
        departments=read("departments"),
        products=read("products"),
        customers=read("customers"),
        orders=read("retail_orders"),
        order_items=read("order_items"),
        restock_requests=read_feed("restock_requests"),
        price_updates=read_feed("price_updates"),
    )


def tables_from_frames(frames: dict[str, DataFrame]) -> RetailTables:
    """Bundle DataFrames keyed by stored table name."""
    return RetailTables(
        departments=frames["departments"],
        products=frames["products"],
        customers=frames["customers"],
        orders=frames["retail_orders"],
        order_items=frames["order_items"],
        restock_requests=frames.get("restock_requests"),
        price_updates=frames.get("price_updates"),
    )
