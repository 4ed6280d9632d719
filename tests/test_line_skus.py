"""SKUs of stored order lines, on small hand-made tables (made up for the tests)."""

from __future__ import annotations

import re

import pytest

from ordermill.plans import jobs

CODE = "СвойствоКорзины#SKU_CODE"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    lines = [(1, 1, "a", "Relay: 42 "), (1, 2, "a", "Relay"), (1, 2, "a", "Relay"), (1, 3, "a", "Relay:42"),
             (1, 4, "a", None), (1, 5, None, "Relay"), (1, 6, "b", ""), (None, 7, "a", "Relay"), (None, 8, "a", "x: y: 7")]
    attrs = [(1, "a", 1, CODE, "99"), (1, "a", 0, CODE, " 7 "), (1, None, 0, CODE, "8"), (None, "a", 0, CODE, "9")]
    spark.createDataFrame(lines, "order_no bigint, line_no int, item_id string, name string").write.parquet(
        f"{tmp_path}/order_lines.parquet")
    spark.createDataFrame(attrs, "order_no bigint, item_id string, pos int, name string, value string").write.parquet(
        f"{tmp_path}/line_attrs.parquet")
    return str(tmp_path)


def test_every_line_keeps_its_sku(spark, folder):
    got = sorted((r.line_no, r.sku) for r in jobs.line_skus(spark, folder).collect())
    padded = "000000000007"
    assert got == [(1, "42"), (2, padded), (2, padded), (3, None), (4, padded), (5, None), (6, None), (7, None), (8, "7")]


def test_names_are_not_shuffled(spark, folder):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.line_skus(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One join, for the lines without a SKU in their name; what it reads of them has no name.
    assert plan.count("SortMergeJoin") == 1
    joined = plan[plan.index("SortMergeJoin"):]
    assert re.search(r"Exchange hashpartitioning.*\n\W*Project \[order_no#\d+L, line_no#\d+, item_id#\d+\]", joined)
