"""Changes to contacts and quantities in words, on rows made up for the tests."""

from __future__ import annotations

from ordermill import rules
from ordermill.operators import invoicing, parties


def test_buyers_with_one_email_share_one_contact(spark):
    logins = {1: "a@x.test", 2: " A@x.test", 3: "new@x.test", 4: "NEW@x.test", 5: "b@x.test", 6: "moved@x.test", 7: "kept@x.test", 8: "no address",
              9: "Kept@x.test"}
    buyers = spark.createDataFrame([(i, mail, f"name {i}") for i, mail in logins.items()], "buyer_id long, login string, name string").selectExpr(
        "*", "timestamp_ntz'2017-01-01 00:00:00' as loaded_at", "'' as inn", "'' as kpp")
    orders = buyers.selectExpr("buyer_id + 100 as order_no", "buyer_id", "loaded_at", "0 as outcome", "buyer_id + 100 as doc_id")
    attrs = spark.createDataFrame([], "order_no long, pos int, name string, value string, loaded_at timestamp_ntz")
    retail = rules.RETAIL_FIRM
    contacts = spark.createDataFrame([(50, retail, None, "a@X.test"), (51, retail, 6, "old@x.test"), (52, retail, 9, "kept@x.test"), (53, 1, None, "b@x.test")],
                                     "contact_id long, firm_id long, buyer_id long, email string")
    got = {r.buyer_id: (r.contact_id, r.action) for r in parties.sync_retail_contacts(buyers, orders, attrs, contacts).collect()}
    assert got == {1: (50, "set_buyer"), 2: (50, "same_contact"), 3: (None, "insert"), 4: (None, "same_contact"), 5: (None, "insert"),
                   6: (51, "update_email"), 7: (52, "same_contact"), 9: (52, "keep")}


def test_quantities_in_words(spark):
    lines = spark.createDataFrame([(1, 1, 796, "1"), (1, 2, 796, "22"), (1, 3, 6, "5"), (1, 4, 6, "2.5"), (1, 5, 166, "3"), (1, 6, 796, None)],
                                  "order_no long, line_no int, unit_code int, q string").selectExpr(
        "order_no", "line_no", "unit_code", "cast(q as decimal(18,3)) as quantity")
    words = {r.line_no: r.words for r in invoicing.quantities_in_words(lines).collect()}
    assert words == {1: "одна штука", 2: "двадцать две штуки", 3: "пять метров", 4: "две целых и пять десятых метра", 5: None, 6: None}
