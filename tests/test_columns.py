"""Parsing and text helpers on hand-made rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F
from ordermill.functions.words import amount_in_words
from ordermill.operators import parties
from ordermill.sources import feed


def test_amounts_in_words(spark):
    df = spark.createDataFrame([(D("1021.02"),), (D("0.11"),), (D("2000000"),)], "a decimal(19,4)")
    got = [r.w for r in df.select(amount_in_words(F.col("a")).alias("w")).collect()]
    assert got == ["одна тысяча двадцать один рубль 02 копейки", "ноль рублей 11 копеек",
                   "два миллиона рублей 00 копеек"]


def test_short_names(spark):
    df = spark.createDataFrame([(1, 'ООО "Ромашка"'), (2, "АООТ Заря"), (3, "ИП Иванов"), (4, None)],
                               "firm_id bigint, legal_name string")
    got = {r.firm_id: r.short for r in parties.normalize_legal_names(df).collect()}
    assert got == {1: "РОМАШКА ООО", 2: "ЗАРЯ АООТ", 3: "ИП ИВАНОВ", 4: None}


def test_repair_is_idempotent_and_sets_aside_bad_files(spark):
    # Made-up feed texts for the test: one repairable, one with a bare "&".
    good = '<?xml version="1.0" encoding="windows-1251"?>\n<r>\n  <a>x &nbsp; y &amp; z</a>\n</r>'
    bad = "<r>\n<a>a & b</a>\n</r>"
    df = spark.createDataFrame([(1, good), (2, bad)], "file_id bigint, t string")
    once = df.select("file_id", feed.repair_text(F.col("t")).alias("t"))
    twice = once.select("file_id", feed.repair_text(F.col("t")).alias("t"))
    a = {r.file_id: r.t for r in once.collect()}
    assert a == {r.file_id: r.t for r in twice.collect()}
    assert "<a>x ; y ; z</a>" in a[1] and 'encoding="UTF-8"' in a[1]
    assert a[2] == bad
    parsed = {r.file_id: r.ok for r in feed.parse(once.withColumnRenamed("t", "text"))
              .select("file_id", F.col("parseable").alias("ok")).collect()}
    assert parsed == {1: True, 2: False}


def test_email_blocking_keys_cover_contained_addresses(spark):
    df = spark.createDataFrame([("u1.6@inbox.test; docu1.6@inbox.test", "u1.6@inbox.test"),
                                ("abc@x.test", "c@x.test")], "field string, email string")
    rows = df.select(parties.email_blocking_keys(F.col("field")).alias("keys"),
                     parties.email_key(F.col("email")).alias("key")).collect()
    for r in rows:
        assert r.key in r.keys
