"""Rules of the billing run and of the feed archive that must hold on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordermill.functions.words import integer_words
from ordermill.operators import stock
from ordermill.operators.catalog import matched_lines
from ordermill.operators.orders import payment_flags, route_orders, valid_orders
from ordermill.plans import billing, jobs
from ordermill.sources.tables import Tables


def test_new_invoices_use_known_sellers(spark, small):
    known = {r[0] for r in Tables(spark, small).invoices.select("seller").distinct().collect()}
    chosen = jobs.choose_seller(spark, small).select("seller").distinct().collect()
    assert chosen and {r[0] for r in chosen} <= known


def test_only_billable_orders_draw_on_stock(spark, small):
    t = Tables(spark, small)
    classified = billing.classify_lines(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)
    lines = billing.billable_lines(t.shop_orders, t.order_attrs, t.web_buyers, t.invoices, classified)
    orders = lines.select("order_no").distinct()
    routes = route_orders(t.shop_orders, t.order_attrs, t.invoices).where("route = 'bill'")
    valid = valid_orders(t.shop_orders, t.order_attrs, t.web_buyers).where("valid")
    assert 0 < orders.count() < classified.select("order_no").distinct().count()
    assert orders.join(routes, "order_no", "left_anti").isEmpty() and orders.join(valid, "order_no", "left_anti").isEmpty()


def test_skus_match_however_they_are_padded(spark, small):
    t = Tables(spark, small)
    bare = t.catalog.withColumn("sku", F.regexp_replace("sku", "^0+", ""))
    count = lambda catalog: matched_lines(t.order_lines, t.line_attrs, catalog).where("product_id is not null").count()
    assert count(bare) == count(t.catalog) > 0


@pytest.mark.parametrize("number, words", [(10 ** 12, "один триллион"), (2 * 10 ** 12 + 5, "два триллиона пять"), (10 ** 15, None)])
def test_large_numbers_in_words(spark, number, words):
    assert spark.range(1).select(integer_words(F.lit(number))).first()[0] == words


def test_invoice_lines_of_online_orders_carry_receipt_names(spark, medium):
    t = Tables(spark, medium)
    core = billing.billing_core(t, jobs.latest_load(spark, medium))
    online = {r.order_no for r in payment_flags(t.shop_orders, t.order_attrs).where("fiscal").collect()}
    receipts = {}
    for r in jobs.fiscal_names(spark, medium).collect():
        receipts.setdefault((r.order_no, r.line_no), set()).add(r.fiscal_name)
    lines = billing.invoice_line_drafts(core["headers"], t.order_attrs, t.firms, core["classified"]).collect()
    paid = [r for r in lines if r.order_no in online]
    assert paid and all(r.name in receipts[r.order_no, r.line_no] for r in paid)
    assert any(r.name not in receipts[r.order_no, r.line_no] for r in lines if r.order_no not in online)
    assert core["headers"].where("draft <> (outcome <> 1)").isEmpty()


def test_billing_reserves_all_it_counts_as_available(spark):
    """Made-up goods: 3 pieces in warehouse 2, 2 in warehouse 14, 4 to assemble, 9 where billing may not take them."""
    lots = spark.createDataFrame([(1, 7, 2, 0, "", 3, 0), (2, 7, 14, 0, "", 5, 3), (3, 7, 49, 0, "", 9, 0), (4, 8, 14, 0, "", 1, 0)],
                                 "lot_id long, product_id long, warehouse int, quality int, note string, on_hand int, reserved int")
    lots = lots.selectExpr("*", "cast(null as timestamp_ntz) as expected_at", "false as cancelled").withColumns(
        {c: F.col(c).cast("decimal(18,3)") for c in ("on_hand", "reserved")})
    goods = spark.createDataFrame([("a", 7, 4), ("b", 8, None)], "sku string, product_id long, buildable int").withColumn(
        "buildable", F.col("buildable").cast("decimal(18,3)"))
    lines = spark.createDataFrame([(1, 1, 7, 4, 796), (2, 1, 7, 5, 796), (3, 1, 7, 1, 796), (3, 2, 8, 1, 796)],
                                  "order_no long, line_no int, product_id long, quantity int, cat_unit int").withColumn(
        "quantity", F.col("quantity").cast("decimal(18,3)"))
    out = stock.allocate_matched(lines, lots, stock.billing_pools(lots, goods))
    got = {(r.order_no, r.line_no): ([(h.warehouse, h.note, h.lot_id, int(h.quantity)) for h in r.holds], int(r.short)) for r in out.collect()}
    assert got == {(1, 1): ([(2, "", None, 3), (14, "", 2, 1)], 0), (2, 1): ([(14, "", 2, 1), (None, "assembly", None, 4)], 0),
                   (3, 1): ([], 1), (3, 2): ([(14, "", 4, 1)], 0)}
    held = stock.reservation_rows_of(out, dt.datetime(2017, 1, 1))
    assert {r.product_id: r.buildable for r in stock.less_assembled(goods, held).collect()} == {7: 0, 8: None}
    left = {r.lot_id: int(r.on_hand - r.reserved) for r in stock.less_holds(lots, held).collect()}
    assert left == {1: 0, 2: 0, 3: 9, 4: 0}


def test_scheduled_lines_draw_on_stock_and_on_expected_supply(spark):
    """Made-up goods: 5 pieces in stock, 4 expected in July and 6 in August, and a cable with one coil."""
    july, august = dt.datetime(2017, 7, 10), dt.datetime(2017, 8, 1)
    lots = spark.createDataFrame(
        [(1, 7, 2, 5, None, False), (2, 7, 2, 4, july, False), (3, 7, 2, 6, august, False), (4, 7, 2, 9, july, True), (5, 8, 5, 50, None, False)],
        "lot_id long, product_id long, warehouse int, on_hand int, expected_at timestamp_ntz, cancelled boolean").selectExpr(
        "*", "0 as quality", "'' as note", "cast(0 as decimal(18,3)) as reserved").withColumn("on_hand", F.col("on_hand").cast("decimal(18,3)"))
    goods = spark.createDataFrame([("a", 7)], "sku string, product_id long").selectExpr("*", "cast(null as decimal(18,3)) as buildable")
    lines = spark.createDataFrame(
        [(1, 1, 7, 2, 796, None), (2, 1, 7, 7, 796, "со склада: 2; к 2017-08-01: 5"), (3, 1, 7, 3, 796, None),
         (4, 1, 7, 6, 796, "ожидается: 6;"), (4, 2, 7, 3, 796, "2-3 недель: 3"), (4, 3, None, 1, 796, None),
         (5, 1, 8, 60, 6, "со склада: 40; к 2017-09-09: 20"), (6, 1, 8, 20, 6, None)],
        "order_no long, line_no int, product_id long, quantity int, cat_unit int, schedule string").withColumn(
        "quantity", F.col("quantity").cast("decimal(18,3)"))
    out = stock.allocate_scheduled(lines, lots, stock.billing_pools(lots, goods))
    got = {(r.order_no, r.line_no): (r.method, [(h.lot_id, int(h.quantity), h.expected_at) for h in r.holds], int(r.short))
           for r in out.collect()}
    assert got == {
        (1, 1): ("piece", [(None, 2, None)], 0),
        (2, 1): ("schedule", [(None, 2, None), (3, 5, august)], 0),
        (3, 1): ("piece", [(None, 1, None)], 2),
        (4, 1): ("schedule", [(2, 4, july), (3, 1, august)], 1),
        (4, 2): ("schedule", [], 3),
        (4, 3): ("none", [], 0),
        (5, 1): ("schedule", [(5, 40, None)], 20),
        (6, 1): ("length", [], 20)}
    held = stock.reservation_rows_of(out, dt.datetime(2017, 7, 1))
    left = {r.lot_id: int(r.on_hand - r.reserved) for r in stock.less_holds(lots, held).collect()}
    assert left == {1: 0, 2: 0, 3: 0, 4: 9, 5: 10}
    ends = {r.lot_id: r.expires_at for r in held.where("order_no in (1, 4)").collect()}
    assert ends[None] == dt.datetime(2017, 7, 11) and ends[2] == dt.datetime(2017, 7, 20)


def test_a_failed_schedule_fails_the_reservation(spark):
    """Made-up lines: one schedule is held whole, one is short, one does not add up."""
    lines = spark.createDataFrame([(1, "со склада: 1; ожидается: 2"), (2, "ожидается: 3"), (3, "ожидается: 2")], "order_no long, schedule string") \
        .selectExpr("*", "1 as line_no", "1 as code", "cast(3 as decimal(18,3)) as quantity")
    short = spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 1, 0)], "order_no long, line_no int, short int")
    got = {r.order_no: [e.code for e in r._second] for r in billing.second_pass_events(lines, short).collect()}
    assert got == {1: [billing.CODE_SPLIT], 2: [billing.CODE_RESERVE_FAILED], 3: [billing.CODE_SCHEDULE]}


def test_lines_reserved_alone_do_not_fail_and_notices_list_them_once(spark, small):
    t = Tables(spark, small)
    out = billing.bill_orders(t, dt.datetime(2017, 7, 1))
    codes = {r.outcome for r in out["outcomes"].select("outcome").distinct().collect()}
    assert billing.CODE_COMPLETE in codes
    sizes = {r.order_no: r["count"] for r in t.order_lines.groupBy("order_no").count().collect()}
    notices = out["partial_messages"].where("coalesce(reserved, '') <> ''").collect()
    assert notices
    for r in notices:
        assert len(r.reserved.split("\n")) + len([x for x in (r.pending or "").split("\n") if x]) == sizes[r.order_no]
