"""Orders with their lines and attributes, on small hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest

from ordermill.operators.reports import order_details

T0, T1 = dt.datetime(2017, 3, 1, 10, 0), dt.datetime(2017, 3, 1, 11, 0)
VARIANT = "СвойствоКорзины#SKU_NAME"


@pytest.fixture
def tables(spark):
    orders = [(1, 1, T0, 0), (1, 1, T1, 0), (2, 2, T0, 0), (None, 3, T0, 0)]
    lines = [(1, 2, "b", "Relay", D(1), D(10)), (1, 1, "a", "Sensor", D(2), D(20)), (1, 1, "a", "Sensor", D(2), D(20)),
             (1, 3, None, "Cable", D(3), D(30)), (None, 1, "a", "Lost", D(1), D(1)), (9, 1, "a", "Orphan", D(1), D(1))]
    line_attrs = [(1, "a", 1, VARIANT, "late"), (1, "a", 0, VARIANT, "red"), (1, "b", 0, VARIANT, None),
                  (1, None, 0, VARIANT, "no item"), (1, "b", 0, "other", "x"), (None, "a", 0, VARIANT, "no order"),
                  (2, "a", 0, VARIANT, "no line")]
    attrs = [(1, 1, "EMail", "second", T0), (1, 0, "EMail", "first", T0), (1, 0, "EMail", "first", T0),
             (1, 0, "EMail", "reload", T1), (1, 0, "EMail", "undated", None), (2, 0, "EMail", "undated", None),
             (None, 0, "EMail", "lost", T0)]
    return (spark.createDataFrame(orders, "order_no bigint, doc_id bigint, loaded_at timestamp_ntz, outcome int"),
            spark.createDataFrame(lines, "order_no bigint, line_no int, item_id string, name string, "
                                         "quantity decimal(18,3), amount decimal(19,4)"),
            spark.createDataFrame(line_attrs, "order_no bigint, item_id string, pos int, name string, value string"),
            spark.createDataFrame(attrs, "order_no bigint, pos int, name string, value string, loaded_at timestamp_ntz"))


def test_lines_and_first_load_attributes_per_order(tables):
    got = {r.order_no: r for r in order_details(*tables).collect()}
    assert set(got) == {1, 2, None}
    assert [(x.line_no, x.name, x.modification) for x in got[1].lines] == [
        (1, "Sensor", "red"), (1, "Sensor", "red"), (2, "Relay", None), (3, "Cable", None)]
    assert [tuple(x) for x in got[1].attrs] == [("EMail", "first"), ("EMail", "first"), ("EMail", "second")]
    assert all((r.lines, r.attrs) == ([], []) for n, r in got.items() if n != 1)


def test_first_load_is_found_without_sorting_all_attributes(tables):
    plan = order_details(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "min(loaded_at" not in plan


def test_lines_are_shuffled_once(tables):
    plan = order_details(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(order_no" in plan
    # Only the attribute lookup, which has a row per item at most, is spread by item.
    assert len(re.findall(r"Exchange hashpartitioning\(order_no#\d+L, item_id", plan)) == 1
