"""Views and SQL functions registered for ad-hoc SQL."""

from __future__ import annotations

import os
from ordermill.plans.sql import register_sql
from ordermill.sources.tables import Tables


def test_register_sql(spark, small):
    names = register_sql(spark, small)
    assert "shop_orders" in names and "active_orders_view" in names
    row = spark.sql("SELECT digits_only('77-00 1') AS d, pad_sku(' 42') AS s, is_created(11) AS c").first()
    assert (row.d, row.s, row.c) == ("77001", "000000000042", True)
    n = spark.sql("SELECT count(*) AS n FROM order_labels_view WHERE is_created(outcome)").first().n
    assert n == Tables(spark, small).shop_orders.where("outcome in (1, 2, 6, 7, 10, 11, 13, 15)").count() > 0
    assert spark.sql("SELECT * FROM synced_catalog_view WHERE version <> 1 OR product_id IS NULL").isEmpty()


def test_a_folder_may_lack_a_table(spark, small, tmp_path):
    """The views need their own tables only."""
    for p in os.listdir(small):
        if not p.startswith("staff"):
            os.symlink(os.path.join(small, p), tmp_path / p)
    names = register_sql(spark, str(tmp_path))
    assert "staff" not in names and "invoices" in names


def test_missing_order_numbers_is_a_table_function(spark, small):
    register_sql(spark, small)
    stored = Tables(spark, small).shop_orders.where("order_no % 5 <> 2")
    stored.createOrReplaceTempView("shop_orders")
    numbers = {r.order_no for r in stored.select("order_no").collect()}
    gaps = {n + 1 for n in numbers if n + 1 not in numbers and n < max(numbers)}
    assert gaps and {r.order_no for r in spark.sql("SELECT * FROM missing_order_numbers(timestamp '2000-01-01')").collect()} == gaps
    assert spark.sql("SELECT * FROM missing_order_numbers(timestamp '2100-01-01')").isEmpty()
