"""Reading the stored tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_files", "shop_orders", "order_attrs", "order_lines", "line_attrs",
    "web_buyers", "firms", "contacts", "catalog", "stock_lots", "invoices",
    "audit_log", "staff", "seller_details", "goods_moves", "contact_log", "events",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy DataFrame over ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Attribute access to the tables under one root: ``Tables(spark, root).shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
