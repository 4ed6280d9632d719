"""Feed files written to storage and read back give the same documents (exact round trip)."""

from __future__ import annotations


from pyspark.sql import functions as F

from ordermill.sources import feed
from ordermill.sources.tables import Tables


def test_landed_files_round_trip(spark, medium, tmp_path):
    files = Tables(spark, medium).feed_files
    rows = files.select("file_id", "site", "payload").collect()
    for r in rows:
        d = tmp_path / r.site
        d.mkdir(exist_ok=True)
        (d / f"{r.file_id}.xml").write_bytes(bytes(r.payload))
    landed = feed.read_landed_files(spark, str(tmp_path) + "/*/*.xml")
    assert landed.count() == len(rows)
    want = {(r.order_no, r.amount, r.counterparty) for r in
            feed.parse_feed_documents(feed.documents(files)).collect()}
    got = {(r.order_no, r.amount, r.counterparty) for r in
           feed.parse_feed_documents(feed.documents(landed)).collect()}
    assert got == want
    sites = {r.site for r in landed.select("site").distinct().collect()}
    assert sites == {r.site for r in rows}


def test_clean_files_read_as_xml(spark, medium, tmp_path):
    files = Tables(spark, medium).feed_files
    clean = feed.repair_report(files).where("parseable").select("file_id", "text").collect()
    for r in clean:
        (tmp_path / f"{r.file_id}.xml").write_text(r.text, encoding="utf-8")
    docs = feed.read_order_feed(spark, str(tmp_path))
    got = sorted(r[0] for r in docs.select(F.col(feed.NUMBER_TAG)).collect())
    want = sorted(r.order_no for r in feed.parse_feed_documents(feed.documents(files)).collect())
    assert got == want
