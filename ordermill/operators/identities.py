"""One customer under several records: buyers, contacts and firms that belong together, and firms to merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.columns import digits_only, empty_as_null
from ordermill.functions.links import linked_groups
from ordermill.session import materialize

#: Letter of each kind of member, in the order in which they name a customer.
KINDS = {"firm": "f", "buyer": "b", "contact": "c"}


def _node(kind: str, key: str) -> Column:
    return F.concat(F.lit(KINDS[kind]), F.col(key).cast("string"))


def addresses(text: str) -> Column:
    """The email addresses in a field that may hold several, in lower case."""
    parts = F.split(F.lower(text), r"(?U)[\s,;]+")
    return F.array_distinct(F.filter(parts, lambda x: x.contains("@")))


def customer_identities(buyers: DataFrame, contacts: DataFrame, firms: DataFrame) -> DataFrame:
    """Which web buyers, contacts and firms are one customer: ``kind, id, customer, members``.

    A contact belongs with its buyer and its firm; members with a common email
    address, and buyers and firms with a common tax id, belong together, and so do all
    that are linked through others.  Addresses and tax ids are nodes of
    their own, so a very common one adds a link for each member, not for each pair.
    The shared retail firm links nobody.  A customer is named by its
    smallest firm, else buyer, else contact.
    """
    b = buyers.select("buyer_id", "login", "inn")
    f = firms.where((F.col("firm_id") > 0) & (F.col("firm_id") != rules.RETAIL_FIRM)).select("firm_id", "inn")
    kinds = {"buyer": b.select("buyer_id").distinct(), "contact": contacts.select("contact_id"), "firm": f.select("firm_id")}
    members = None
    for kind, ids in kinds.items():
        one = ids.select(F.lit(kind).alias("kind"), F.col(ids.columns[0]).cast("bigint").alias("id"), _node(kind, ids.columns[0]).alias("node"))
        members = one if members is None else members.unionByName(one)

    def by_address(rows: DataFrame, node: Column, field: str) -> DataFrame:
        return rows.select(node.alias("a"), F.explode(addresses(field)).alias("b")).withColumn("b", F.concat(F.lit("@"), "b"))

    def by_tax_id(rows: DataFrame, node: Column) -> DataFrame:
        inn = digits_only("inn")
        return rows.where(inn.rlike("[1-9]")).select(node.alias("a"), F.concat(F.lit("#"), inn).alias("b"))

    contact, buyer, firm = _node("contact", "contact_id"), _node("buyer", "buyer_id"), _node("firm", "firm_id")
    links = (by_address(b, buyer, "login").unionByName(by_address(contacts, contact, "email"))
             .unionByName(by_tax_id(b, buyer)).unionByName(by_tax_id(f, firm))
             .unionByName(contacts.join(kinds["buyer"], "buyer_id", "left_semi").select(contact.alias("a"), buyer.alias("b")))
             .unionByName(contacts.join(kinds["firm"], "firm_id", "left_semi").select(contact.alias("a"), firm.alias("b"))))
    placed = materialize(members.join(linked_groups(links), "node", "left").select("kind", "id", F.coalesce("group", "node").alias("group")))
    smallest = [F.concat(F.lit(letter), F.min(F.when(F.col("kind") == kind, F.col("id"))).cast("string")) for kind, letter in KINDS.items()]
    named = placed.groupBy("group").agg(F.coalesce(*smallest).alias("customer"), F.count("*").alias("members"))
    return placed.join(named, "group").select("kind", "id", "customer", "members")


# --- Merging firms ---------------------------------------------------------------------------

def merge_plan(firms: DataFrame, contacts: DataFrame, invoices: DataFrame) -> DataFrame:
    """The master of every firm that shares its tax ids with others: ``firm_id, master_id, n_contacts, n_invoices``.

    The master is the firm marked as the master record, else the one invoiced last, else
    the oldest number; equals go to the smaller number.  The counts are what each
    firm has before the merge.
    """
    kpp = F.coalesce(empty_as_null(digits_only("kpp")), F.lit(""))
    f = firms.select("firm_id", digits_only("inn").alias("_inn"), kpp.alias("_kpp"),
                     F.coalesce(F.array_contains("statuses", rules.MASTER_STATUS), F.lit(False)).alias("_marked"))
    f = f.where(~F.coalesce("_inn", F.lit("")).isin("", "0"))
    shared = f.groupBy("_inn", "_kpp").agg(F.count("*").alias("_n")).where("_n > 1")
    f = f.join(shared, ["_inn", "_kpp"], "left_semi")
    billed = invoices.groupBy("firm_id").agg(F.count("*").alias("n_invoices"), F.max("invoice_date").alias("_last"))
    known = contacts.groupBy("firm_id").agg(F.count("*").alias("n_contacts"))
    f = materialize(f.join(billed, "firm_id", "left").join(known, "firm_id", "left"))
    age = F.when(F.col("_marked"), F.lit(0)).otherwise(F.coalesce(-F.unix_date("_last"), F.lit(2**31 - 1)))
    masters = f.groupBy("_inn", "_kpp").agg(F.min(F.struct(~F.col("_marked"), age, "firm_id"))["firm_id"].alias("master_id"))
    return f.join(masters, ["_inn", "_kpp"]).select(
        "firm_id", "master_id", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_contacts", "n_invoices")))


def move_to_masters(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the master's ``firm_id`` in place of a merged firm's."""
    moved = plan.where("firm_id <> master_id").select(F.col("firm_id").alias("_from"), F.col("master_id").alias("_to"))
    return (rows.join(moved, rows.firm_id == moved["_from"], "left")
            .withColumn("firm_id", F.coalesce("_to", "firm_id")).select(*rows.columns))


def mark_masters(firms: DataFrame, plan: DataFrame) -> DataFrame:
    """All firms, with every master marked as the master record."""
    masters = plan.select(F.col("master_id").alias("_master")).distinct()
    status = F.lit(rules.MASTER_STATUS)
    marked = F.array_union(F.coalesce("statuses", F.array().cast("array<int>")), F.array(status))
    new = F.col("_master").isNotNull() & ~F.coalesce(F.array_contains("statuses", status), F.lit(False))
    return (firms.join(masters, firms.firm_id == masters["_master"], "left")
            .withColumn("statuses", F.when(new, marked).otherwise(F.col("statuses"))).select(*firms.columns))


MERGE_DUPLICATE_FIRMS_SQL = """
WITH f AS (
  SELECT firm_id, regexp_replace(inn, '[^0-9]', '', 'g') AS inn, coalesce(regexp_replace(kpp, '[^0-9]', '', 'g'), '') AS kpp,
         coalesce(list_contains(statuses, 10), false) AS marked,
         (SELECT max(invoice_date) FROM invoices i WHERE i.firm_id = firms.firm_id) AS last_invoice,
         (SELECT count(*) FROM invoices i WHERE i.firm_id = firms.firm_id) AS n_invoices,
         (SELECT count(*) FROM contacts c WHERE c.firm_id = firms.firm_id) AS n_contacts
  FROM firms),
g AS (SELECT *, count(*) OVER (PARTITION BY inn, kpp) AS n FROM f WHERE inn NOT IN ('', '0'))
SELECT firm_id, first_value(firm_id) OVER (PARTITION BY inn, kpp ORDER BY marked DESC,
         CASE WHEN NOT marked THEN last_invoice END DESC NULLS LAST, firm_id) AS master_id, n_contacts, n_invoices
FROM g WHERE n > 1
"""
