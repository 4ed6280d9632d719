"""Stored orders and their attribute bags.

The order header table can hold an order twice (a later copy is re-loaded
with outcome 0); every job that speaks of "the" order uses the copy loaded
first.  Attributes are name/value rows whose names may repeat; "the"
attribute is the first row by (loaded_at, pos).

Everything here is keyed by ``order_no``: the attribute pivot and the order
copies are hash-partitioned on it, so joining them does not shuffle again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules

# Named attributes that the jobs read, as output column -> attribute name.
ORDER_ATTRS = {
    "site": rules.SITE_ATTR,
    "cancelled": rules.CANCELLED_ATTR,
    "contact_email": rules.CONTACT_EMAIL_ATTR,
    "account_email": rules.ACCOUNT_EMAIL_ATTR,
    "buyer_email": rules.BUYER_EMAIL_ATTR,
    "inn": rules.INN_ATTR,
    "kpp": rules.KPP_ATTR,
    "payment_id": rules.PAYMENT_ID_ATTR,
    "payment": rules.PAYMENT_ATTR,
    "delivery": rules.DELIVERY_ATTR,
    "company": rules.COMPANY_ATTR,
    "quick": rules.QUICK_ATTR,
}


def first_copies(orders: DataFrame) -> DataFrame:
    """One row per ``order_no``: the copy with the earliest ``loaded_at``.

    ``row_number() = 1`` lets Spark add a partial group limit before the
    shuffle, so repeated copies are cut down map-side.
    """
    w = Window.partitionBy("order_no").orderBy(
        F.col("loaded_at").asc(), F.col("outcome").desc(), F.col("doc_id").asc_nulls_last())
    return (orders.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def pending_order_nos(orders: DataFrame) -> DataFrame:
    """Order numbers whose every stored copy still has outcome 0."""
    return (orders.groupBy("order_no")
            .agg(F.bool_and(F.col("outcome") == 0).alias("_pending"))
            .where("_pending").select("order_no"))


def attr_values(attrs: DataFrame, names: dict[str, str] | None = None,
                extra: dict[str, str] | None = None) -> DataFrame:
    """Pivot named attributes into columns, one row per order that has any.

    Each output column holds the trimmed value of the first row with that
    exact name by (loaded_at, pos); ``has_<col>`` says whether such a row
    exists.  Only wanted names are read, so the filter reaches the scan.
    """
    names = dict(names or ORDER_ATTRS)
    names.update(extra or {})
    wanted = sorted(set(names.values()))
    first_order = F.struct("loaded_at", "pos")
    aggs = []
    for out, attr in names.items():
        hit = F.col("name") == attr
        aggs.append(F.min_by(F.trim("value"), F.when(hit, first_order)).alias(out))
        aggs.append(F.max(hit).alias(f"has_{out}"))
    return (attrs.where(F.col("name").isin(wanted))
            .groupBy("order_no").agg(*aggs))


def pivot_order_attrs(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """One row per stored order with the named attributes as columns."""
    first, second = rules.COMMENT_ATTRS
    p = attr_values(attrs, extra={"c1": first, "c2": second})
    o = first_copies(orders).select("order_no")
    j = o.join(p, "order_no", "left")
    return j.select(
        "order_no", "site", "cancelled",
        F.coalesce(F.col("has_cancelled"), F.lit(False)).alias("has_cancelled"),
        "contact_email", "account_email", "buyer_email", "inn", "kpp", "payment_id",
        "payment", "delivery", "company", "quick",
        F.when(F.col("has_c1"), F.col("c1")).otherwise(F.col("c2")).alias("comment"))


def _email_expr() -> F.Column:
    contact, account, buyer = F.col("contact_email"), F.col("account_email"), F.col("buyer_email")
    step1 = F.when(contact.isNotNull() & account.isNotNull()
                   & (account != rules.PLACEHOLDER_EMAIL), account).otherwise(contact)
    return F.when(step1.isNotNull() & buyer.isNotNull(), buyer).otherwise(step1)


def with_email(pivot: DataFrame) -> DataFrame:
    """Add ``email``: contact email, overridden by the account email unless it
    is the shop placeholder, overridden by the buyer email.  No contact email
    gives NULL whatever the others say, so this is not a ``coalesce``."""
    return pivot.withColumn("email", _email_expr())


def order_emails(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """The email to reply to per stored order."""
    p = attr_values(attrs, {k: ORDER_ATTRS[k] for k in
                            ("contact_email", "account_email", "buyer_email")})
    return (first_copies(orders).select("order_no").join(p, "order_no", "left")
            .select("order_no", _email_expr().alias("email")))


def _active_expr() -> F.Column:
    return F.coalesce(F.col("has_cancelled") & (F.col("cancelled") != "true"), F.lit(False))


def active_orders(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """Orders whose cancelled attribute exists and is not ``true``.

    An order without the attribute is not active, and neither is one whose
    attribute value is NULL.
    """
    p = attr_values(attrs, {"cancelled": rules.CANCELLED_ATTR})
    return (first_copies(orders).join(p, "order_no", "inner")
            .where(_active_expr())
            .select("order_no", "buyer_id", "amount"))


def latest_buyers(buyers: DataFrame) -> DataFrame:
    """One row per buyer: the most recently loaded one."""
    w = Window.partitionBy("buyer_id").orderBy(F.col("loaded_at").desc(), F.col("login").asc(),
                                               F.col("name").asc())
    return (buyers.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def valid_orders(orders: DataFrame, attrs: DataFrame, buyers: DataFrame) -> DataFrame:
    """Billable orders: active, known buyer, and some email attribute."""
    p = attr_values(attrs, {k: ORDER_ATTRS[k] for k in
                            ("cancelled", "contact_email", "account_email", "buyer_email")})
    b = latest_buyers(buyers).select("buyer_id", F.trim("name").alias("buyer_name"),
                                     F.lit(True).alias("_known"))
    o = first_copies(orders).select("order_no", "buyer_id")
    j = o.join(p, "order_no", "left").join(b, "buyer_id", "left")
    has_mail = (F.coalesce(F.col("has_contact_email"), F.lit(False))
                | F.coalesce(F.col("has_account_email"), F.lit(False))
                | F.coalesce(F.col("has_buyer_email"), F.lit(False)))
    valid = _active_expr() & F.coalesce(F.col("_known"), F.lit(False)) & has_mail
    return j.select("order_no", "buyer_id", "buyer_name", _email_expr().alias("email"),
                    valid.alias("valid"))


def payment_flags(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """Bank transfer (method 24), online fiscal (25) and bank-slip flags."""
    p = attr_values(attrs, {"payment_id": rules.PAYMENT_ID_ATTR, "payment": rules.PAYMENT_ATTR})
    j = first_copies(orders).select("order_no").join(p, "order_no", "left")
    return j.select(
        "order_no",
        F.coalesce(F.col("payment_id") == rules.BANK_PAYMENT_ID, F.lit(False)).alias("bank"),
        F.coalesce(F.col("payment_id") == rules.FISCAL_PAYMENT_ID, F.lit(False)).alias("fiscal"),
        F.coalesce(F.col("payment") == rules.SLIP_PAYMENT, F.lit(False)).alias("slip"))


def first_invoice_per_order(invoices: DataFrame) -> DataFrame:
    """Per web order, its invoice with the smallest number, with firm, owner and flags."""
    inv = invoices.where(F.col("order_no").isNotNull())
    return (inv.groupBy("order_no")
            .agg(F.min_by(F.struct("invoice_no", "firm_id", "contact_id", "owner",
                                   "is_dealer", "status", "seller", "invoice_date", "amount"),
                          F.col("invoice_no")).alias("_i"))
            .select("order_no", "_i.*"))


def route_orders(orders: DataFrame, attrs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Unprocessed orders routed to ``foreign``, ``invoiced`` or ``bill``."""
    p = attr_values(attrs, {"site": rules.SITE_ATTR})
    inv = invoices.where(F.col("order_no").isNotNull()).groupBy("order_no").agg(
        F.min("invoice_no").alias("first_invoice"))
    o = first_copies(orders).where(F.col("outcome") == 0).select("order_no")
    j = o.join(p, "order_no", "left").join(inv, "order_no", "left")
    foreign = F.col("site").isNull() | ~F.col("site").contains(rules.SHOP_SITE)
    route = (F.when(foreign, "foreign")
             .when(F.col("first_invoice").isNotNull(), "invoiced").otherwise("bill"))
    return j.select("order_no", route.alias("route"),
                    F.when(~foreign, F.col("first_invoice")).alias("invoice_no"))


def label_outcomes(orders: DataFrame) -> DataFrame:
    """Created, partial and withheld flags per processed order."""
    o = first_copies(orders).where(F.col("outcome") != 0)
    oc = F.col("outcome")
    return o.select("order_no", "outcome",
                    oc.isin(list(rules.CREATED_CODES)).alias("created"),
                    oc.isin(list(rules.PARTIAL_CODES)).alias("partial"),
                    (oc > rules.WITHHELD_BASE).alias("withheld"))


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header total against the exact sum of line amounts, per stored order.

    Lines are summed before the join (partial aggregation map-side), so the
    join sees one row per order on both sides.
    """
    sums = lines.groupBy("order_no").agg(F.sum("amount").alias("_total"),
                                         F.count(F.lit(1)).alias("_n"))
    j = first_copies(orders).select("order_no", "amount").join(sums, "order_no", "left")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(19,4)")
    return j.select("order_no", F.col("amount").alias("header"), total.alias("lines_total"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_lines"),
                    (F.col("amount") == total).alias("equal"))


# --- Check SQL (DuckDB) for the jobs above -------------------------------

FIRST_COPY_CTE = """
o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1)
"""

ATTR_CTE = """
a AS (
  SELECT order_no, name, trim(value) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, name ORDER BY loaded_at, pos) AS _rn
    FROM order_attrs) WHERE _rn = 1)
"""

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH {FIRST_COPY_CTE},
s AS (SELECT order_no, sum(amount) AS t, count(*) AS n FROM order_lines GROUP BY order_no)
SELECT o.order_no, o.amount AS header,
       CAST(coalesce(s.t, 0) AS DECIMAL(19,4)) AS lines_total,
       coalesce(s.n, 0) AS n_lines,
       o.amount = coalesce(s.t, 0) AS equal
FROM o LEFT JOIN s USING (order_no)
"""

PIVOT_ORDER_ATTRS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE}
SELECT o.order_no,
  max(CASE WHEN name = 'Сайт' THEN value END) AS site,
  max(CASE WHEN name = 'Отменен' THEN value END) AS cancelled,
  coalesce(bool_or(name = 'Отменен'), false) AS has_cancelled,
  max(CASE WHEN name = 'Контактный Email' THEN value END) AS contact_email,
  max(CASE WHEN name = 'EMail' THEN value END) AS account_email,
  max(CASE WHEN name = 'EMail покупателя' THEN value END) AS buyer_email,
  max(CASE WHEN name = 'ИНН' THEN value END) AS inn,
  max(CASE WHEN name = 'КПП' THEN value END) AS kpp,
  max(CASE WHEN name = 'Метод оплаты ИД' THEN value END) AS payment_id,
  max(CASE WHEN name = 'Метод оплаты' THEN value END) AS payment,
  max(CASE WHEN name = 'Способ доставки' THEN value END) AS delivery,
  max(CASE WHEN name = 'Название компании' THEN value END) AS company,
  max(CASE WHEN name = 'Быстрый заказ' THEN value END) AS quick,
  CASE WHEN bool_or(name = 'Комментарии покупателя')
       THEN max(CASE WHEN name = 'Комментарии покупателя' THEN value END)
       ELSE max(CASE WHEN name = 'Комментарий покупателя' THEN value END) END AS comment
FROM o LEFT JOIN a USING (order_no)
GROUP BY o.order_no
"""

ACTIVE_ORDERS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE}
SELECT o.order_no, o.buyer_id, o.amount
FROM o JOIN a ON a.order_no = o.order_no AND a.name = 'Отменен'
WHERE a.value <> 'true'
"""

ORDER_EMAILS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE},
p AS (
  SELECT o.order_no,
    max(CASE WHEN name = 'Контактный Email' THEN value END) AS c,
    max(CASE WHEN name = 'EMail' THEN value END) AS e,
    max(CASE WHEN name = 'EMail покупателя' THEN value END) AS b
  FROM o LEFT JOIN a USING (order_no) GROUP BY o.order_no),
s AS (SELECT order_no, b,
        CASE WHEN c IS NOT NULL AND e IS NOT NULL AND e <> 'shop@shop.test' THEN e ELSE c END AS s1
      FROM p)
SELECT order_no, CASE WHEN s1 IS NOT NULL AND b IS NOT NULL THEN b ELSE s1 END AS email FROM s
"""

PAYMENT_FLAGS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE}
SELECT o.order_no,
  coalesce(bool_or(name = 'Метод оплаты ИД' AND value = '24'), false) AS bank,
  coalesce(bool_or(name = 'Метод оплаты ИД' AND value = '25'), false) AS fiscal,
  coalesce(bool_or(name = 'Метод оплаты' AND value = 'Квитанция'), false) AS slip
FROM o LEFT JOIN a USING (order_no) GROUP BY o.order_no
"""

VALID_ORDERS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE},
p AS (
  SELECT o.order_no, o.buyer_id,
    max(CASE WHEN name = 'Контактный Email' THEN value END) AS c,
    max(CASE WHEN name = 'EMail' THEN value END) AS e,
    max(CASE WHEN name = 'EMail покупателя' THEN value END) AS b,
    coalesce(bool_or(name IN ('Контактный Email', 'EMail', 'EMail покупателя')), false) AS has_mail,
    coalesce(bool_or(name = 'Отменен' AND value <> 'true'), false) AS active
  FROM o LEFT JOIN a USING (order_no) GROUP BY o.order_no, o.buyer_id),
wb AS (SELECT buyer_id, trim(name) AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY loaded_at DESC, login, name) AS rn
  FROM web_buyers) WHERE rn = 1),
s AS (SELECT p.*, CASE WHEN c IS NOT NULL AND e IS NOT NULL AND e <> 'shop@shop.test'
                       THEN e ELSE c END AS s1 FROM p)
SELECT s.order_no, s.buyer_id, wb.name AS buyer_name,
  CASE WHEN s1 IS NOT NULL AND b IS NOT NULL THEN b ELSE s1 END AS email,
  s.active AND wb.buyer_id IS NOT NULL AND s.has_mail AS valid
FROM s LEFT JOIN wb ON wb.buyer_id = s.buyer_id
"""

ROUTE_ORDERS_SQL = f"""
WITH {FIRST_COPY_CTE}, {ATTR_CTE},
i AS (SELECT order_no, min(invoice_no) AS inv FROM invoices WHERE order_no IS NOT NULL GROUP BY order_no),
s AS (SELECT order_no, value AS site FROM a WHERE name = 'Сайт')
SELECT o.order_no,
  CASE WHEN s.site IS NULL OR NOT contains(s.site, 'ar') THEN 'foreign'
       WHEN i.inv IS NOT NULL THEN 'invoiced' ELSE 'bill' END AS route,
  CASE WHEN s.site IS NULL OR NOT contains(s.site, 'ar') THEN NULL ELSE i.inv END AS invoice_no
FROM o LEFT JOIN s USING (order_no) LEFT JOIN i USING (order_no)
WHERE o.outcome = 0
"""

LABEL_OUTCOMES_SQL = f"""
WITH {FIRST_COPY_CTE}
SELECT order_no, outcome,
  outcome IN (1, 2, 6, 7, 10, 11, 13, 15) AS created,
  outcome IN (2, 6, 7, 10, 11, 13, 15) AS partial,
  outcome > 100 AS withheld
FROM o WHERE outcome <> 0
"""
