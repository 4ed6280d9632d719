"""Who stands behind an invoice: the seller's bank details, its signatories and the manager.

Details and signatures are entered over time, each valid from a date.  They
are turned into periods, and an invoice meets the periods of its own seller
only; the period tables do not grow with the invoices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.operators import parties
from ordermill.operators.orders import first_copies

# Manager who receives mail for withheld invoices.
WITHHELD_MANAGER = 49
# Mail domain of the shop itself.
OWN_DOMAIN = "@shop.test"

DETAILS = ("short_name", "inn", "kpp", "account", "bank", "bank_city", "corr_account", "bik", "address")


def _periods(rows: DataFrame, newest_by: str, name: str) -> DataFrame:
    """``seller, since, until, <name>``: per seller and start date the row entered last, until the next one starts."""
    rest = [c for c in rows.columns if c not in ("seller", "valid_from", newest_by)]
    last = (rows.where(F.col("seller").isNotNull() & F.col("valid_from").isNotNull()).groupBy("seller", "valid_from")
            .agg(F.max(F.struct(newest_by, *rest)).alias(name)))
    following = F.lead("valid_from").over(Window.partitionBy("seller").orderBy("valid_from"))
    return last.select("seller", F.col("valid_from").alias("since"), following.alias("until"), name)


def _in_force(invoices: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the period row in force on the invoice date; NULL before a seller's first one."""
    p = periods.withColumnRenamed("seller", "_seller")
    day = F.col("invoice_date")
    found = ((F.col("seller") == F.col("_seller")) & (day >= F.col("since"))
             & (F.col("until").isNull() | (day < F.col("until"))))
    return invoices.join(p, found, "left").drop("_seller", "since", "until")


def _signatures(staff: DataFrame, document: str) -> DataFrame:
    """Active staff who sign ``document`` for a seller, from when and on what basis."""
    signs = staff.where("active").select("staff_id", "name", F.explode("signs").alias("s"))
    return (signs.where(F.col("s.document") == document)
            .select("staff_id", F.col("s.seller").alias("seller"), F.col("s.valid_from").alias("valid_from"),
                    "name", F.col("s.basis").alias("basis")))


def with_seller_details(invoices: DataFrame, details: DataFrame, staff: DataFrame) -> DataFrame:
    """Add structs ``bank_details``, ``invoice_signatory`` and ``contract_signatory`` as of each invoice's date."""
    active = details.where("active").select("detail_id", "seller", "valid_from", *DETAILS)
    out = _in_force(invoices, _periods(active, "detail_id", "bank_details"))
    for document in ("invoice", "contract"):
        out = _in_force(out, _periods(_signatures(staff, document), "staff_id", f"{document}_signatory"))
    return out


def current_seller_details(invoices: DataFrame, details: DataFrame, staff: DataFrame) -> DataFrame:
    """Bank details and signatories of the seller in force on each invoice's date.

    Inactive details and staff are left out; of several entered for one day the
    last one counts.  An invoice from before the seller's first details has NULLs.
    """
    j = with_seller_details(invoices.select("invoice_no", "seller", "invoice_date"), details, staff)
    return j.select("invoice_no", "seller", "invoice_date", *[F.col(f"bank_details.{c}").alias(c) for c in DETAILS],
                    F.col("invoice_signatory.name").alias("invoice_signatory"),
                    F.col("invoice_signatory.basis").alias("invoice_basis"),
                    F.col("contract_signatory.name").alias("contract_signatory"),
                    F.col("contract_signatory.basis").alias("contract_basis"))


def managers(staff: DataFrame) -> DataFrame:
    """One active employee per manager code: ``manager, name, phone, email``.

    Some codes passed from one person to another; the one who left is inactive.
    The mobile number stands in for a missing desk phone.
    """
    return (staff.where(F.col("active") & F.col("manager").isNotNull()).groupBy("manager")
            .agg(F.max(F.struct("staff_id", "name", F.coalesce("phone", "mobile").alias("phone"), "email")).alias("m"))
            .select("manager", "m.name", "m.phone", "m.email"))


def acting_manager(invoices: DataFrame, firms: DataFrame, orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Add ``acting`` and that manager's ``manager_name``, ``manager_phone`` and ``manager_email``.

    The owner acts for their own invoices and the first duty manager for the
    robot's.  Invoices of withheld orders (outcome above 100) go to one
    manager, if active.
    """
    first_duty, _ = parties.duty_managers(firms)
    people = managers(staff)
    takes_withheld = people.where(F.col("manager") == WITHHELD_MANAGER).select(F.count("*") > 0).scalar()
    held = (first_copies(orders).where(F.col("outcome") > rules.WITHHELD_BASE)
            .select("order_no", F.lit(True).alias("_held")))
    acting = (F.when(F.col("_held") & takes_withheld, F.lit(WITHHELD_MANAGER))
              .when(F.col("owner") == rules.ROBOT_MANAGER, F.coalesce(first_duty, F.lit(rules.ROBOT_MANAGER)))
              .otherwise(F.col("owner")))
    people = people.select(F.col("manager").alias("acting"), F.col("name").alias("manager_name"),
                           F.col("phone").alias("manager_phone"), F.col("email").alias("manager_email"))
    return (invoices.join(held, "order_no", "left").withColumn("acting", acting.cast("int")).drop("_held")
            .join(people, "acting", "left"))


def invoice_manager_contacts(invoices: DataFrame, firms: DataFrame, orders: DataFrame, staff: DataFrame) -> DataFrame:
    """Name, phone and email of the manager to print on each invoice."""
    j = acting_manager(invoices.select("invoice_no", "order_no", "owner", "seller"), firms, orders, staff)
    return j.select("invoice_no", "owner", "acting", F.col("manager_name").alias("name"),
                    F.col("manager_phone").alias("phone"), F.col("manager_email").alias("email"), "seller")


def invoice_creators(staff: DataFrame) -> DataFrame:
    """Staff who may create invoices: those with a manager code and database access."""
    return (staff.where(F.col("manager").isNotNull() & F.col("db_access"))
            .select("staff_id", "manager", "name", "phone", "email", "active"))


def _outside(recipient: Column) -> Column:
    return ~F.lower(F.trim(recipient)).endswith(OWN_DOMAIN)


def notification_latency(orders: DataFrame, invoices: DataFrame, contact_log: DataFrame) -> DataFrame:
    """Gap between loading a completely billed order and the robot's first order notice to the customer, longest first.

    Only notices that were sent (status 0) to an address outside the shop count.
    """
    o = first_copies(orders).where(F.col("outcome") == 1).select("order_no", "loaded_at")
    inv = invoices.where(F.col("order_no").isNotNull()).select("invoice_no", "order_no").distinct()
    sent = (contact_log.where((F.col("author") == "робот") & (F.col("kind") == "order_notice") & (F.col("status") == 0)
                              & _outside(F.col("recipient")))
            .groupBy("invoice_no").agg(F.min("contacted_at").alias("notified_at")))
    first = inv.join(sent, "invoice_no").groupBy("order_no").agg(F.min("notified_at").alias("notified_at"))
    micros = F.unix_micros(F.col("notified_at").cast("timestamp")) - F.unix_micros(F.col("loaded_at").cast("timestamp"))
    return (o.join(first, "order_no")
            .select("order_no", "loaded_at", "notified_at", F.floor(F.abs(micros) / 1_000_000).cast("bigint").alias("gap_s"))
            .orderBy(F.col("gap_s").desc(), "order_no"))


# --- Check SQL (DuckDB) -------------------------------------------------------------

_FIRST_COPIES = """o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1)"""

CURRENT_SELLER_DETAILS_SQL = """
WITH i AS (SELECT row_number() OVER () AS rid, invoice_no, seller, invoice_date FROM invoices),
d AS (
  SELECT i.rid, s.*, row_number() OVER (PARTITION BY i.rid ORDER BY s.valid_from DESC, s.detail_id DESC) AS rn
  FROM i JOIN seller_details s ON s.seller = i.seller AND s.valid_from <= i.invoice_date WHERE s.active),
p AS (
  SELECT i.rid, t.name, t.g.document AS document, t.g.basis AS basis,
    row_number() OVER (PARTITION BY i.rid, t.g.document ORDER BY t.g.valid_from DESC, t.staff_id DESC, t.g.basis DESC NULLS LAST) AS rn
  FROM i JOIN (SELECT staff_id, name, unnest(signs) AS g FROM staff WHERE active) t
    ON t.g.seller = i.seller AND t.g.valid_from <= i.invoice_date)
SELECT i.invoice_no, i.seller, i.invoice_date, d.short_name, d.inn, d.kpp, d.account, d.bank, d.bank_city,
  d.corr_account, d.bik, d.address, a.name, a.basis, c.name, c.basis
FROM i LEFT JOIN d ON d.rid = i.rid AND d.rn = 1
LEFT JOIN p a ON a.rid = i.rid AND a.rn = 1 AND a.document = 'invoice'
LEFT JOIN p c ON c.rid = i.rid AND c.rn = 1 AND c.document = 'contract'
"""

INVOICE_MANAGER_CONTACTS_SQL = f"""
WITH {_FIRST_COPIES},
d AS (SELECT list_sort(list_transform(list_filter(managers, lambda m: coalesce(m.active, false)),
                                      lambda m: {{'p': m.priority, 'm': m.manager}}))[1].m AS first_duty
      FROM firms WHERE firm_id = -1),
h AS (SELECT DISTINCT order_no FROM o WHERE outcome > 100),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY manager ORDER BY staff_id DESC) AS rn
                     FROM staff WHERE active AND manager IS NOT NULL) WHERE rn = 1),
a AS (
  SELECT i.invoice_no, i.owner, i.seller,
    CAST(CASE WHEN h.order_no IS NOT NULL AND EXISTS (SELECT 1 FROM s WHERE manager = 49) THEN 49
              WHEN i.owner = 41 THEN coalesce(d.first_duty, 41) ELSE i.owner END AS INTEGER) AS acting
  FROM invoices i LEFT JOIN h ON h.order_no = i.order_no LEFT JOIN d ON true)
SELECT a.invoice_no, a.owner, a.acting, s.name, coalesce(s.phone, s.mobile) AS phone, s.email, a.seller
FROM a LEFT JOIN s ON s.manager = a.acting
"""

INVOICE_CREATORS_SQL = """
SELECT staff_id, manager, name, phone, email, active FROM staff WHERE manager IS NOT NULL AND db_access
"""

NOTIFICATION_LATENCY_SQL = f"""
WITH {_FIRST_COPIES},
n AS (
  SELECT i.order_no, min(c.contacted_at) AS notified_at
  FROM invoices i JOIN contact_log c USING (invoice_no)
  WHERE c.author = 'робот' AND c.kind = 'order_notice' AND c.status = 0
    AND lower(trim(c.recipient)) NOT LIKE '%@shop.test'
  GROUP BY i.order_no)
SELECT o.order_no, o.loaded_at, n.notified_at,
  CAST(floor(abs(epoch_us(n.notified_at) - epoch_us(o.loaded_at)) / 1000000) AS BIGINT) AS gap_s
FROM o JOIN n USING (order_no) WHERE o.outcome = 1
"""
