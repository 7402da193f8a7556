from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tillroll import schema as S
from tillroll.sources.tables import RetailTables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tillroll-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tillroll-test-")


def D(x: str) -> Decimal:
    return Decimal(x)


def edge_rows():
    """A small retail dataset, made up for the tests, with one of each hard case:
    unsold products, repeated names and lines, an order without lines, a one-customer
    city, ties, a month gap, an order exactly on the stale boundary and a price feed
    that returns to its start."""
    departments = [(1, "Grocery"), (2, "Tech"), (3, "Garden")]
    products = [
        (1, "Rice", "staple", 1, D("10.00"), 50),
        (2, "Beans", "staple", 1, D("20.00"), 40),
        (3, "Oil", "pantry", 1, D("30.00"), 5),
        (4, "Rice", "premium", 1, D("20.00"), 0),
        (5, "Phone", "device", 2, D("100.00"), 7),
        (6, "Cable", "accessory", 2, D("5.00"), 90),
        (7, "Rake", "tool", 3, D("15.00"), 3),
    ]
    customers = [(1, "Ada", "Northtown"), (2, "Ben", "Northtown"), (3, "Cy", "Southport"), (4, "Di", "Southport"), (5, "Eli", "Westend")]
    d = dt.date.fromisoformat
    orders = [
        (101, 1, d("2024-01-10"), "completed"),
        (102, 1, d("2024-02-05"), "completed"),
        (103, 2, d("2024-04-20"), "completed"),
        (104, 2, d("2024-04-25"), "completed"),
        (105, 3, d("2024-02-14"), "cancelled"),
        (106, 3, d("2024-04-22"), "pending"),
        (107, 5, d("2024-04-23"), "pending"),
        (108, 5, d("2024-01-31"), "completed"),
    ]
    items = [
        (101, 1, 2, D("10.00")),
        (101, 2, 1, D("20.00")),
        (102, 5, 1, D("90.00")),
        (103, 3, 1, D("25.00")),
        (103, 3, 1, D("25.00")),
        (105, 1, 3, D("10.00")),
        (105, 5, 1, D("100.00")),
        (106, 2, 4, D("20.00")),
        (108, 4, 2, D("25.00")),
    ]
    at = dt.datetime(2024, 4, 30, 7, 0, tzinfo=dt.timezone.utc)
    requests = [(1, 3, 100, at), (2, 3, 1, at), (3, 1, 0, at), (4, 99, 5, at), (5, 99, -1, at), (6, 2, None, at)]

    def ts(hour: int) -> dt.datetime:
        return dt.datetime(2024, 5, 1, hour, 0, tzinfo=dt.timezone.utc)

    updates = [(1, 1, D("12.00"), ts(9)), (2, 1, D("12.00"), ts(10)), (3, 1, D("10.00"), ts(11)), (4, 5, D("95.00"), ts(12)), (5, 99, D("1.00"), ts(13))]
    return {
        "departments": departments,
        "products": products,
        "customers": customers,
        "retail_orders": orders,
        "order_items": items,
        "restock_requests": requests,
        "price_updates": updates,
    }


def frames_from_rows(spark, rows: dict) -> dict:
    return {name: spark.createDataFrame(r, S.SCHEMAS[name]) for name, r in rows.items()}


def bundle(frames: dict) -> RetailTables:
    return RetailTables(
        departments=frames["departments"],
        products=frames["products"],
        customers=frames["customers"],
        orders=frames["retail_orders"],
        order_items=frames["order_items"],
        restock_requests=frames["restock_requests"],
        price_updates=frames["price_updates"],
    )


@pytest.fixture(scope="session")
def edge(spark) -> RetailTables:
    return bundle(frames_from_rows(spark, edge_rows()))


def write_tables(frames: dict, root: str) -> str:
    for name, df in frames.items():
        df.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
