"""Business rules on small hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ordermill.operators import invoicing, orders, parties
from ordermill.operators.catalog import line_skus
from ordermill.plans.billing import fold_codes

T0 = dt.datetime(2017, 3, 1, 10, 0)
ORDERS = ("order_no bigint, doc_id bigint, buyer_id bigint, loaded_at timestamp_ntz, order_date timestamp_ntz, "
          "order_time string, amount decimal(19,4), outcome int")
ATTRS = "order_no bigint, pos int, name string, value string, loaded_at timestamp_ntz"
FIRMS = ("firm_id bigint, short_name string, legal_name string, inn string, kpp string, dealer_discount int, "
         "statuses array<int>, managers array<struct<manager:int,priority:int,active:boolean>>, "
         "created_by bigint, created_at timestamp_ntz")
INVOICES = ("invoice_no bigint, order_no bigint, firm_id bigint, contact_id bigint, seller string, owner int, "
            "invoice_date date, amount decimal(19,4), vat_rate int, status int, is_internet boolean, "
            "is_dealer boolean, lines array<struct<position:int,product_id:bigint,name:string,unit_code:int,"
            "quantity:decimal(18,3),net_price:decimal(19,4),gross_price:decimal(19,4),discount:int>>")


def _orders(spark, nos):
    return spark.createDataFrame([(n, n, 1, T0, T0, "10:00:00", D(0), 0) for n in nos], ORDERS)


def test_outcome_fold_overwrites_and_raises(spark):
    # A slow-assembly line, then a short stop-listed line; the same two reversed.
    ev = "array<struct<line_no:int,code:int,overwrite:boolean>>"
    df = spark.createDataFrame([([(1, 15, False), (2, 11, True)],), ([(1, 11, True), (2, 15, False)],)],
                               f"e {ev}")
    got = [r.c for r in df.select(fold_codes(F.col("e"), -8).alias("c")).collect()]
    assert got == [11, 15]


def test_reply_email_precedence(spark):
    rows = [(1, 1, "Контактный Email", "a", T0), (1, 2, "EMail", "b", T0),
            (2, 1, "Контактный Email", "a", T0), (2, 2, "EMail", "shop@shop.test", T0),
            (3, 1, "EMail", "b", T0)]
    got = {r.order_no: r.email for r in
           orders.order_emails(_orders(spark, [1, 2, 3]), spark.createDataFrame(rows, ATTRS)).collect()}
    assert got == {1: "b", 2: "a", 3: None}


def test_line_skus_from_name_or_attribute(spark):
    lines = spark.createDataFrame([(1, 1, "7", "Sensor: 42"), (1, 2, "8", "Sensor")],
                                  "order_no bigint, line_no int, item_id string, name string")
    la = spark.createDataFrame([(1, "8", 1, "СвойствоКорзины#SKU_CODE", " 42")],
                               "order_no bigint, item_id string, pos int, name string, value string")
    got = {r.line_no: r.sku for r in line_skus(lines, la).collect()}
    assert got == {1: "42", 2: "000000000042"}


def test_prices_and_totals(spark):
    df = spark.createDataFrame([(D("1200"), 10, 20)], "p decimal(19,4), d int, v int")
    gross, net = invoicing.price_expr(F.col("p"), F.col("d"), F.col("v"))
    r = df.select(gross.alias("g"), net.alias("n")).first()
    assert (r.g, r.n) == (D("1080"), D("900.00"))
    inv = spark.createDataFrame(
        [(1, None, 1, None, "S", 41, dt.date(2017, 1, 1), D(0), 20, 1, True, False,
          [(1, 1, "x", 796, D("3"), D("27.78"), D("33.335"), 0)])], INVOICES)
    t = invoicing.invoice_totals(inv).first()
    assert (t.total, t.vat, t.n_lines) == (D("100.01"), D("16.67"), 1)


def test_first_invoice_number_of_a_year(spark):
    inv = spark.createDataFrame([], INVOICES)
    got = invoicing.assign_invoice_numbers(_orders(spark, [5]), inv, dt.datetime(2017, 6, 1)).first()
    assert (got.invoice_no, got.seq, got.overflow) == (41210001, 1, False)


def test_firm_resolution_codes(spark):
    # INN of 11 digits; KPP without INN; neither, paying cash; neither, by bank transfer.
    rows = [(1, 1, "ИНН", "12345678901", T0), (2, 1, "КПП", "770001001", T0),
            (3, 1, "Метод оплаты ИД", "22", T0), (4, 1, "Метод оплаты ИД", "24", T0)]
    firms = spark.createDataFrame([], FIRMS)
    got = {r.order_no: r.firm_id for r in parties.resolve_firms(
        _orders(spark, [1, 2, 3, 4]), spark.createDataFrame(rows, ATTRS), firms,
        spark.createDataFrame([], INVOICES)).collect()}
    assert got == {1: -3, 2: -4, 3: 223719, 4: -4}


def test_several_firms_without_preference(spark):
    firms = spark.createDataFrame([(10, "A", "A", "7700000007", None, 0, [], [], 1, T0),
                                   (11, "B", "B", "7700000007", None, 0, [], [], 1, T0)], FIRMS)
    keys = spark.createDataFrame([("7700000007", None)], "inn string, kpp string")
    got = parties.match_firms(keys, firms, spark.createDataFrame([], INVOICES)).first()
    assert got.firm_id == -2
