"""Printed documents and reservation top-ups on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from ordermill.functions.pages import fill_page
from ordermill.plans import jobs
from ordermill.sources.tables import Tables

LINE = "struct<position int, product_id bigint, name string, unit_code int, quantity decimal(18,3)>"
MOVE = "invoice_no bigint, product_id bigint, kind string, quantity decimal(18,3), released_at timestamp_ntz"


def test_every_slot_of_a_bank_slip_is_filled(spark, small):
    slips = {r.invoice_no: r for r in jobs.bank_slip_documents(spark, small).collect()}
    pages = jobs.bank_slip_pages(spark, small).collect()
    assert len(pages) == Tables(spark, small).invoices.count() > 0
    for r in pages:
        shown = [t.text or "" for t in ElementTree.fromstring(r.page).iter("{http://www.w3.org/2000/svg}tspan")]
        s = slips[r.invoice_no]
        half = [s.payee, s.payee_inn, s.payee_kpp, s.payee_account, s.payee_bik, s.bank_line1, s.bank_line2, s.payee_corr_account,
                s.purpose, s.payer_line1, s.payer_line2, s.address_line1, s.address_line2, str(s.roubles), s.kopecks]
        assert shown == half * 2


def test_page_values_are_escaped(spark):
    """A made-up firm name with markup in it, a control character, and no value at all."""
    template = '<page><b template-id="firm">sample <i>text</i></b> &amp; <b template-id="firm"/> <c template-id="sum" x="1">0</c></page>'
    rows = spark.createDataFrame([(1, "A<b> & \"C\" $1 \\", 5), (2, "x\x01y", None), (3, None, 0)], "n int, firm string, sum int")
    page = fill_page(template, {"firm": F.col("firm"), "sum": F.col("sum")})
    for r in rows.withColumn("page", page).collect():
        firm, again, total = ElementTree.fromstring(r.page)
        assert firm.text == again.text == ((r.firm or "").replace("\x01", "") or None)
        assert total.text == (None if r.sum is None else str(r.sum)) and total.attrib == {"x": "1"}
    with pytest.raises(ValueError, match="sum"):
        fill_page(template, {"firm": F.col("firm")})
