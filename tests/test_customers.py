"""Customers under several records, merged firms and baskets, against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from ordermill.functions.links import linked_groups
from ordermill.operators import identities


def groups_of(links: list[tuple[str, str]]) -> set[frozenset[str]]:
    """Groups found by walking from each node to all it reaches."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out, seen = set(), set()
    for start in near:
        if start not in seen:
            group, todo = {start}, [start]
            while todo:
                todo = [y for x in todo for y in near[x] if y not in group and not group.add(y)]
            seen |= group
            out.add(frozenset(group))
    return out


def test_groups_of_a_long_chain_and_a_common_node(spark):
    links = [(f"{i:04}", f"{i + 1:04}") for i in range(600)] + [("hub", f"x{i}") for i in range(500)] + [("x3", "y"), ("alone", "alone")]
    found = defaultdict(set)
    for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect():
        found[r.group].add(r.node)
    assert {frozenset(x) for x in found.values()} == groups_of(links)
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def plain_identities(buyers, contacts, firms) -> dict[tuple[str, int], tuple[str, int]]:
    members = {("buyer", b.buyer_id) for b in buyers} | {("contact", c.contact_id) for c in contacts}
    members |= {("firm", f.firm_id) for f in firms if f.firm_id > 0 and f.firm_id != 223719}
    links = [(m, m) for m in members]
    mails = lambda text: [("@", x) for x in re.split(r"[\s,;]+", (text or "").lower()) if "@" in x]
    inn = lambda text: [("#", x) for x in [re.sub(r"\D", "", text or "")] if x.strip("0")]
    for b in buyers:
        links += [(("buyer", b.buyer_id), x) for x in mails(b.login) + inn(b.inn)]
    for c in contacts:
        links += [(("contact", c.contact_id), x) for x in mails(c.email)]
        links += [(("contact", c.contact_id), x) for x in (("buyer", c.buyer_id), ("firm", c.firm_id)) if x in members]
    for f in firms:
        links += [(("firm", f.firm_id), x) for x in inn(f.inn) if ("firm", f.firm_id) in members]
    out = {}
    for group in groups_of(links):
        own = sorted((("firm", "buyer", "contact").index(k), i, k) for k, i in group & members)
        out |= {(k, i): (f"{own[0][2][0]}{own[0][1]}", len(own)) for _, i, k in own}
    return out


@pytest.mark.parametrize("size", ["small", "odd"])
def test_customers_match_a_plain_search(spark, small, size):
    if size == "small":
        tables = [spark.read.parquet(os.path.join(small, f"{t}.parquet")) for t in ("web_buyers", "contacts", "firms")]
    else:  # rows made up for the test
        tables = [spark.createDataFrame([(1, "A@x.test", None), (1, "other", "12-3"), (2, "b", "000"), (3, "c", "000"), (4, "Ж@x.test", "")],
                                        "buyer_id long, login string, inn string"),
                  spark.createDataFrame([(1, 223719, 9, "a@X.test;  ж@x.test"), (2, 7, None, "н/д"), (3, -1, 2, None), (4, 8, 9, "")],
                                        "contact_id long, firm_id long, buyer_id long, email string"),
                  spark.createDataFrame([(7, " 123"), (8, None), (-1, "123"), (223719, "123"), (6, "55")], "firm_id long, inn string")]
    rows = identities.customer_identities(*tables).collect()
    want = plain_identities(*(t.collect() for t in tables))
    assert len(rows) == len(want) and {(r.kind, r.id): (r.customer, r.members) for r in rows} == want


def test_master_of_made_up_firms(spark):
    firms = spark.createDataFrame([(1, "1", None, None), (2, "1", "", [10]), (3, "1 ", None, [3, 10]), (4, "2", "5", None), (5, "2", "5", []),
                                   (6, "0", None, None), (7, "0", None, None), (8, None, None, None), (9, "2", None, None)],
                                  "firm_id long, inn string, kpp string, statuses array<int>")
    contacts = spark.createDataFrame([(1, 1), (2, 4)], "contact_id long, firm_id long")
    invoices = spark.createDataFrame([(1, 5, dt.date(2017, 1, 1)), (2, 1, dt.date(2017, 1, 2))], "invoice_no long, firm_id long, invoice_date date")
    plan = identities.merge_plan(firms, contacts, invoices)
    assert sorted(map(tuple, plan.collect())) == [(1, 2, 1, 1), (2, 2, 0, 0), (3, 2, 0, 0), (4, 5, 1, 0), (5, 5, 0, 1)]
    assert {r.firm_id: r.statuses for r in identities.mark_masters(firms, plan).collect()}[5] == [10]
    assert {r.contact_id: r.firm_id for r in identities.move_to_masters(contacts, plan).collect()} == {1: 2, 2: 5}
