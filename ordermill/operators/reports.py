"""Operational and data-quality reports over orders, invoices and the billing log.

Every report is one declarative plan: conditional aggregates in a single pass
instead of unions of counts, anti/semi joins instead of correlated
subqueries, and partial aggregation before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.numbering import number_rows
from ordermill.operators.orders import attr_values, first_copies, first_invoice_per_order

CREATED = list(rules.CREATED_CODES)
PARTIAL = list(rules.PARTIAL_CODES)
MONEY = "decimal(19,4)"


def _ts(x) -> F.Column:
    return F.lit(x).cast("timestamp_ntz") if isinstance(x, (dt.datetime, str)) else F.lit(x)


# --- Billing log ---------------------------------------------------------------------

def order_level(audit: DataFrame) -> DataFrame:
    """Order-level billing log rows (SKU ``-1``), exact repeats counted once."""
    return audit.where(F.col("sku") == "-1").distinct()


def failed_order_report(audit: DataFrame, start, end) -> DataFrame:
    """Order-level failure rows in [start, end) for orders never successfully billed."""
    lvl = order_level(audit)
    created = lvl.where(F.col("code").isin(CREATED)).select("order_no")
    return (lvl.where((F.col("logged_at") >= _ts(start)) & (F.col("logged_at") < _ts(end))
                      & ~F.col("code").isin(CREATED) & (F.col("code") < 99))
            .join(created, "order_no", "left_anti")
            .select("order_no", "seq", "logged_at", "code", "text"))


def order_audit_trails(audit: DataFrame, kind: str, start, end) -> DataFrame:
    """Coded log of partially billed orders (kind ``partial``), or code-1 rows of complete ones."""
    log = audit.distinct()
    codes = PARTIAL if kind == "partial" else [1]
    hit = (log.where((F.col("sku") == "-1") & (F.col("logged_at") >= _ts(start))
                     & (F.col("logged_at") < _ts(end)) & F.col("code").isin(codes))
           .select("order_no"))
    rows = log.join(hit, "order_no", "left_semi").where(F.col("code").isNotNull())
    if kind != "partial":
        rows = rows.where(F.col("code") == 1)
    return rows.select("order_no", "seq", "logged_at", "sku", "code", "text")


def withheld_invoice_report(audit: DataFrame, start, end) -> DataFrame:
    """Numbered order-level withheld rows (code above 100) of orders completed in [start, end).

    The numbering is distributed (see :func:`number_rows`), so a long period
    does not funnel the result through one task.
    """
    lvl = order_level(audit)
    done = (lvl.where((F.col("code") == 1) & (F.col("logged_at") >= _ts(start))
                      & (F.col("logged_at") < _ts(end))).select("order_no"))
    rows = (lvl.where(F.col("code") > rules.WITHHELD_BASE).join(done, "order_no", "left_semi")
            .select("order_no", "seq", "code", "text", "logged_at"))
    return number_rows(rows, ["logged_at", "order_no", "seq"]).select(
        "order_no", "seq", "code", "text", "rn")


# --- Orders -------------------------------------------------------------------------------

def billing_summary(orders: DataFrame, attrs: DataFrame, invoices: DataFrame, start, end) -> DataFrame:
    """Counts of processed orders loaded in [start, end] by billing result, zero counts kept.

    One aggregate pass computes every measure; ``stack`` turns the row into
    one row per measure.
    """
    o = first_copies(orders).where(
        (F.to_date("loaded_at") >= F.lit(start).cast("date"))
        & (F.to_date("loaded_at") <= F.lit(end).cast("date")) & (F.col("outcome") != 0))
    quick = attr_values(attrs, {"quick": rules.QUICK_ATTR}).select("order_no", "has_quick")
    inv = first_invoice_per_order(invoices).select("order_no", "firm_id", "owner", "is_dealer")
    j = o.join(quick, "order_no", "left").join(inv, "order_no", "left")
    oc = F.col("outcome")
    complete = oc == 1
    dealer = complete & F.coalesce(F.col("is_dealer"), F.lit(False))
    retail_firm = F.col("firm_id") == rules.RETAIL_FIRM
    company_firm = F.col("firm_id") != rules.RETAIL_FIRM
    is_quick = F.coalesce(F.col("has_quick"), F.lit(False))
    robot = F.col("owner") == rules.ROBOT_MANAGER
    measures = [
        ("not_created", ~oc.isin(CREATED) & (oc < 99)),
        ("partial", oc.isin(PARTIAL)),
        ("complete", complete),
        ("dealer", dealer),
        ("company", complete & company_firm & ~is_quick),
        ("company_quick", complete & company_firm & is_quick),
        ("retail", complete & retail_firm & ~is_quick),
        ("retail_quick", complete & retail_firm & is_quick),
        ("robot", complete & robot),
        ("manager", complete & ~F.coalesce(F.col("is_dealer"), F.lit(False)) & (F.col("owner") != rules.ROBOT_MANAGER)),
    ]
    agg = j.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(m) for m, c in measures])
    stack = "stack({}, {}) as (measure, n)".format(
        len(measures), ", ".join(f"'{m}', {m}" for m, _ in measures))
    return agg.selectExpr(stack).select("measure", F.col("n").cast("bigint"))


def daily_outcome_funnel(orders: DataFrame) -> DataFrame:
    """Orders and amounts per load day and outcome code."""
    return (first_copies(orders).groupBy(F.to_date("loaded_at").alias("load_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(29,4)").alias("amount")))


def late_loads(orders: DataFrame, hours: int = 24) -> DataFrame:
    """Order copies stored more than ``hours`` after they were placed."""
    placed = F.try_to_timestamp(
        F.concat_ws(" ", F.date_format("order_date", "yyyy-MM-dd"), F.col("order_time")),
        F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    o = orders.withColumn("placed_at", placed)
    delay_s = F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("placed_at").cast("timestamp"))
    return (o.where(F.col("placed_at").isNotNull() & (delay_s > hours * 3600 * 1_000_000))
            .select("order_no", "placed_at", "loaded_at",
                    F.floor(delay_s / F.lit(3600 * 1_000_000)).cast("bigint").alias("delay_h")))


def buyer_order_history(orders: DataFrame) -> DataFrame:
    """Per buyer: order count, first and last order date, total and completed orders."""
    return (first_copies(orders).where(F.col("buyer_id").isNotNull()).groupBy("buyer_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("first_date"),
                 F.max("order_date").alias("last_date"),
                 F.sum("amount").cast("decimal(29,4)").alias("total"),
                 F.count_if(F.col("outcome") == 1).alias("complete")))


def approx_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per order month (HyperLogLog++, ``rsd`` relative error)."""
    return (orders.where(F.col("buyer_id").isNotNull())
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.approx_count_distinct("buyer_id", rsd).cast("bigint").alias("buyers")))


def approx_line_amount_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line amounts per unit code."""
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (lines.where(F.col("amount").isNotNull()).groupBy("unit_code").agg(q.alias("_q"))
            .select("unit_code", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def recent_orders(orders: DataFrame, as_of, days: int = 2) -> DataFrame:
    """Order copies loaded since midnight ``days`` before ``as_of``."""
    since = F.date_sub(F.to_date(_ts(as_of)), days).cast("timestamp_ntz")
    return (orders.where(F.col("loaded_at") >= since)
            .select("order_no", "buyer_id", "loaded_at", "amount", "outcome"))


def missing_order_ids(orders: DataFrame, as_of=None, days: int = 2) -> DataFrame:
    """First order number of each gap in the stored sequence, less the highest.

    ``n + 1`` is reported for every stored ``n`` whose successor is not
    stored; this is an anti-join of the distinct numbers with themselves
    shifted by one, so it scales with the number of orders, not the range.
    """
    stored = orders.groupBy("order_no").agg(F.max("loaded_at").alias("_last"))
    cand = stored
    if as_of is not None:
        cand = cand.where(F.col("_last") >= _ts(as_of) - F.expr(f"INTERVAL {days} DAYS"))
    nxt = cand.select((F.col("order_no") + 1).alias("missing"))
    gaps = nxt.join(stored.select(F.col("order_no").alias("missing")), "missing", "left_anti")
    top = gaps.select(F.max("missing")).scalar()
    return gaps.where(F.col("missing") < top).select("missing")


def refetch_requests(missing: DataFrame) -> DataFrame:
    """Two queue rows per missing order: status ``O`` then ``N``, safe mode off."""
    steps = F.array(F.struct(F.lit(1).alias("step"), F.lit("O").alias("status")),
                    F.struct(F.lit(2).alias("step"), F.lit("N").alias("status")))
    return (missing.select(F.col("missing").alias("order_no"), F.explode(steps).alias("s"))
            .select("order_no", "s.step", "s.status", F.lit(False).alias("safe_mode")))


def constraint_violations(orders: DataFrame, buyers: DataFrame, attrs: DataFrame,
                          lines: DataFrame, line_attrs: DataFrame) -> DataFrame:
    """Rows that break the staging keys: repeated ids, orphans and id mismatches."""
    stored = orders.select("order_no").distinct()
    dup_order = (orders.groupBy("order_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select(F.lit("dup_order").alias("kind"), F.col("order_no").alias("id"), "n"))
    dup_buyer = (buyers.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                 .select(F.lit("dup_buyer").alias("kind"), F.col("buyer_id").alias("id"), "n"))

    def orphans(df: DataFrame, kind: str) -> DataFrame:
        return (df.groupBy("order_no").agg(F.count(F.lit(1)).alias("n"))
                .join(stored, "order_no", "left_anti")
                .select(F.lit(kind).alias("kind"), F.col("order_no").alias("id"), "n"))

    mismatch = (orders.where(F.col("doc_id") != F.col("order_no")).groupBy("order_no")
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("doc_mismatch").alias("kind"), F.col("order_no").alias("id"), "n"))
    return (dup_order.unionByName(dup_buyer).unionByName(orphans(attrs, "orphan_attr"))
            .unionByName(orphans(lines, "orphan_line")).unionByName(orphans(line_attrs, "orphan_line_attr"))
            .unionByName(mismatch).select("kind", "id", F.col("n").cast("bigint")))


def order_details(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                  attrs: DataFrame) -> DataFrame:
    """Per stored order: its lines (with SKU-name attribute) and its first-load attributes."""
    from ordermill.operators.catalog import first_line_attr
    # A join on (order_no, item_id) would shuffle every line by both keys and then again by order.
    # Instead lines, modifications and orders travel side by side, once, and meet in a window.
    mod = first_line_attr(line_attrs, rules.SKU_NAME_ATTR, "modification").dropna()
    parts = (lines.where(F.col("order_no").isNotNull())
             .select("order_no", "item_id", "line_no", "name", "quantity", "amount")
             .unionByName(mod, allowMissingColumns=True)
             .unionByName(first_copies(orders).select("order_no", F.lit(True).alias("_stored")), allowMissingColumns=True)
             .repartition("order_no"))
    same_item = Window.partitionBy("order_no", "item_id")
    line = F.struct("line_no", "name", "quantity", "amount", F.col("_mod").alias("modification"))
    o = (parts.withColumn("_mod", F.max("modification").over(same_item))
         .where(F.col("modification").isNull()).groupBy("order_no")
         .agg(F.array_sort(F.collect_list(F.when(F.col("_stored").isNull(), line))).alias("lines"),
              F.max("_stored").alias("_stored")).where("_stored"))
    # Spread by order_no alone, so that both groupings use this one shuffle.
    loads = (attrs.where(F.col("loaded_at").isNotNull()).repartition("order_no").groupBy("order_no", "loaded_at")
             .agg(F.collect_list(F.struct("pos", "name", "value")).alias("_a")))
    at = (loads.groupBy("order_no").agg(F.array_sort(F.min_by("_a", "loaded_at")).alias("_a"))
          .select("order_no", F.transform("_a", lambda x: F.struct(x["name"].alias("name"),
                                                                    x["value"].alias("value"))).alias("attrs")))
    return o.join(at, "order_no", "left").select(
        "order_no", "lines", F.coalesce("attrs", F.array().cast(at.schema["attrs"].dataType)).alias("attrs"))


# --- Invoices -------------------------------------------------------------------------

def orders_invoiced_twice(invoices: DataFrame, since) -> DataFrame:
    """All invoices of web orders invoiced more than once, one of them a recent internet invoice."""
    inv = invoices.where(F.col("order_no").isNotNull())
    w = Window.partitionBy("order_no")
    recent = F.col("is_internet") & (F.col("invoice_date") >= F.lit(since).cast("date"))
    return (inv.withColumn("n", F.count(F.lit(1)).over(w))
            .withColumn("_r", F.max(F.coalesce(recent, F.lit(False))).over(w))
            .where((F.col("n") > 1) & F.col("_r"))
            .select("order_no", "invoice_no", "invoice_date", "owner", "status", "amount", "n"))


def last_invoice_per_firm(firms: DataFrame, invoices: DataFrame, inns: list[str] | None = None) -> DataFrame:
    """Latest invoice date per firm for firms under the given tax ids (default: shared ones)."""
    if inns is None:
        keys = (firms.where(F.col("inn").isNotNull()).groupBy("inn").agg(F.count(F.lit(1)).alias("_n"))
                .where("_n > 1").select("inn"))
        f = firms.join(keys, "inn", "left_semi")
    else:
        f = firms.where(F.col("inn").isin(inns))
    last = invoices.groupBy("firm_id").agg(F.max("invoice_date").alias("last_invoice"))
    return f.join(last, "firm_id", "left").select("firm_id", "inn", "last_invoice")


def quick_order_payments(invoices: DataFrame, attrs: DataFrame, since) -> DataFrame:
    """Sum, count and mean of quick-order invoices, paid against unpaid; always two rows."""
    quick = attrs.where(F.col("name") == rules.QUICK_ATTR).select("order_no").distinct()
    inv = (invoices.where(F.col("invoice_date") >= F.lit(since).cast("date"))
           .join(quick, "order_no", "left_semi"))
    paid = F.coalesce(F.col("status") >= 2, F.lit(False))
    g = inv.agg(F.sum(F.when(paid, F.col("amount"))).alias("t1"), F.count_if(paid).alias("n1"),
                F.sum(F.when(~paid, F.col("amount"))).alias("t0"), F.count_if(~paid).alias("n0"))
    rows = g.selectExpr("stack(2, true, t1, n1, false, t0, n0) as (paid, total, n)")
    total = F.coalesce(F.col("total"), F.lit(0)).cast(MONEY)
    return rows.select("paid", total.alias("total"), F.col("n").cast("bigint").alias("n"),
                       F.round(F.try_divide(total, F.col("n")), 2).cast("decimal(19,2)").alias("mean"))


def invoice_details(invoices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Invoice, contact and lines per web order (invoices with a known contact)."""
    inv = invoices.where(F.col("order_no").isNotNull())
    c = contacts.select("contact_id", F.col("name").alias("contact_name"), F.col("email").alias("contact_email"))
    return (inv.join(c, "contact_id", "inner").select("order_no", "invoice_no", "contact_name", "contact_email",
                                                       F.explode("lines").alias("l"))
            .select("order_no", "invoice_no", "contact_name", "contact_email", "l.position", "l.name",
                    "l.quantity", "l.gross_price"))


# --- Stock-change queue (built by the caller) --------------------------------------------

def queue_send_delays(queue: DataFrame, after_id: int = -1) -> DataFrame:
    """Sent queue rows after ``after_id`` with status not -2: delay in whole seconds, longest first."""
    q = queue.where((F.col("id") > after_id) & F.col("sent_at").isNotNull() & (F.col("status") != -2))
    # Whole seconds, truncated toward zero.
    delay = ((F.unix_micros(F.col("sent_at").cast("timestamp"))
              - F.unix_micros(F.col("changed_at").cast("timestamp"))) / 1_000_000).cast("bigint")
    return q.select("id", "changed_at", "sent_at", delay.cast("bigint").alias("delay_s")) \
        .orderBy(F.col("delay_s").desc(), "id")


def stale_queue_count(queue: DataFrame, as_of) -> DataFrame:
    """Unsent status-0 changes of the ``as_of`` day older than five minutes."""
    t = _ts(as_of)
    q = queue.where((F.col("status") == 0) & F.col("sent_at").isNull()
                    & (F.to_date("changed_at") == F.to_date(t))
                    & (F.col("changed_at") < t - F.expr("INTERVAL 5 MINUTES")))
    return q.agg(F.count(F.lit(1)).alias("n"))


# --- Check SQL (DuckDB) ------------------------------------------------------------

_FIRST = """
o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1)
"""

FAILED_ORDER_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_log WHERE sku = '-1')
SELECT order_no, seq, logged_at, code, text FROM l
WHERE logged_at >= TIMESTAMP '{start}' AND logged_at < TIMESTAMP '{end}'
  AND code NOT IN (1, 2, 6, 7, 10, 11, 13, 15) AND code < 99
  AND order_no NOT IN (SELECT order_no FROM l WHERE code IN (1, 2, 6, 7, 10, 11, 13, 15))
"""

ORDER_AUDIT_TRAILS_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_log),
h AS (SELECT DISTINCT order_no FROM l WHERE sku = '-1'
      AND logged_at >= TIMESTAMP '{start}' AND logged_at < TIMESTAMP '{end}' AND code IN ({codes}))
SELECT order_no, seq, logged_at, sku, code, text FROM l
WHERE order_no IN (SELECT order_no FROM h) AND code IS NOT NULL {extra}
"""

WITHHELD_INVOICE_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM audit_log WHERE sku = '-1'),
d AS (SELECT DISTINCT order_no FROM l WHERE code = 1
      AND logged_at >= TIMESTAMP '{start}' AND logged_at < TIMESTAMP '{end}')
SELECT order_no, seq, code, text, row_number() OVER (ORDER BY logged_at, order_no, seq) AS rn
FROM l WHERE code > 100 AND order_no IN (SELECT order_no FROM d)
"""

BILLING_SUMMARY_SQL = f"""
WITH {_FIRST},
q AS (SELECT DISTINCT order_no FROM order_attrs WHERE name = 'Быстрый заказ'),
i AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_no ORDER BY invoice_no) AS rn
      FROM invoices WHERE order_no IS NOT NULL) WHERE rn = 1),
j AS (SELECT o.outcome AS oc, i.firm_id, i.owner, coalesce(i.is_dealer, false) AS dealer,
             q.order_no IS NOT NULL AS quick
      FROM o LEFT JOIN q USING (order_no) LEFT JOIN i USING (order_no)
      WHERE CAST(o.loaded_at AS DATE) BETWEEN DATE '{{start}}' AND DATE '{{end}}' AND o.outcome <> 0),
c AS (SELECT
  count(*) FILTER (WHERE oc NOT IN (1, 2, 6, 7, 10, 11, 13, 15) AND oc < 99) AS not_created,
  count(*) FILTER (WHERE oc IN (2, 6, 7, 10, 11, 13, 15)) AS partial,
  count(*) FILTER (WHERE oc = 1) AS complete,
  count(*) FILTER (WHERE oc = 1 AND dealer) AS dealer,
  count(*) FILTER (WHERE oc = 1 AND firm_id <> 223719 AND NOT quick) AS company,
  count(*) FILTER (WHERE oc = 1 AND firm_id <> 223719 AND quick) AS company_quick,
  count(*) FILTER (WHERE oc = 1 AND firm_id = 223719 AND NOT quick) AS retail,
  count(*) FILTER (WHERE oc = 1 AND firm_id = 223719 AND quick) AS retail_quick,
  count(*) FILTER (WHERE oc = 1 AND owner = 41) AS robot,
  count(*) FILTER (WHERE oc = 1 AND NOT dealer AND owner <> 41) AS manager
  FROM j)
SELECT measure, n FROM c UNPIVOT (n FOR measure IN (not_created, partial, complete, dealer, company,
  company_quick, retail, retail_quick, robot, manager))
"""

DAILY_OUTCOME_FUNNEL_SQL = f"""
WITH {_FIRST}
SELECT CAST(loaded_at AS DATE) AS load_date, outcome, count(*) AS orders,
       CAST(sum(amount) AS DECIMAL(29,4)) AS amount
FROM o GROUP BY ALL
"""

LATE_LOADS_SQL = """
WITH p AS (SELECT order_no, loaded_at,
  CAST(try_strptime(strftime(order_date, '%Y-%m-%d') || ' ' || order_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS placed_at
  FROM shop_orders)
SELECT order_no, placed_at, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(placed_at)) / 3600000000) AS BIGINT) AS delay_h
FROM p WHERE placed_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(placed_at) > 24 * 3600000000
"""

BUYER_ORDER_HISTORY_SQL = f"""
WITH {_FIRST}
SELECT buyer_id, count(*) AS orders, min(order_date) AS first_date, max(order_date) AS last_date,
  CAST(sum(amount) AS DECIMAL(29,4)) AS total, count(*) FILTER (WHERE outcome = 1) AS complete
FROM o WHERE buyer_id IS NOT NULL GROUP BY buyer_id
"""

RECENT_ORDERS_SQL = """
SELECT order_no, buyer_id, loaded_at, amount, outcome FROM shop_orders
WHERE loaded_at >= CAST(CAST((SELECT max(loaded_at) FROM shop_orders) AS DATE) - INTERVAL 2 DAY AS TIMESTAMP)
"""

MISSING_ORDER_IDS_SQL = """
WITH s AS (SELECT DISTINCT order_no FROM shop_orders),
g AS (SELECT order_no + 1 AS missing FROM s WHERE order_no + 1 NOT IN (SELECT order_no FROM s))
SELECT missing FROM g WHERE missing < (SELECT max(missing) FROM g)
"""

REFETCH_REQUESTS_SQL = f"""
WITH m AS ({MISSING_ORDER_IDS_SQL})
SELECT missing AS order_no, 1 AS step, 'O' AS status, false AS safe_mode FROM m
UNION ALL
SELECT missing, 2, 'N', false FROM m
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH s AS (SELECT DISTINCT order_no FROM shop_orders)
SELECT 'dup_order' AS kind, order_no AS id, count(*) AS n FROM shop_orders GROUP BY order_no HAVING count(*) > 1
UNION ALL SELECT 'dup_buyer', buyer_id, count(*) FROM web_buyers GROUP BY buyer_id HAVING count(*) > 1
UNION ALL SELECT 'orphan_attr', order_no, count(*) FROM order_attrs
  WHERE order_no NOT IN (SELECT order_no FROM s) GROUP BY order_no
UNION ALL SELECT 'orphan_line', order_no, count(*) FROM order_lines
  WHERE order_no NOT IN (SELECT order_no FROM s) GROUP BY order_no
UNION ALL SELECT 'orphan_line_attr', order_no, count(*) FROM line_attrs
  WHERE order_no NOT IN (SELECT order_no FROM s) GROUP BY order_no
UNION ALL SELECT 'doc_mismatch', order_no, count(*) FROM shop_orders WHERE doc_id <> order_no GROUP BY order_no
"""

ORDERS_INVOICED_TWICE_SQL = """
WITH i AS (SELECT *, count(*) OVER (PARTITION BY order_no) AS n,
  bool_or(coalesce(is_internet AND invoice_date >= DATE '2016-01-01', false)) OVER (PARTITION BY order_no) AS r
  FROM invoices WHERE order_no IS NOT NULL)
SELECT order_no, invoice_no, invoice_date, owner, status, amount, n FROM i WHERE n > 1 AND r
"""

LAST_INVOICE_PER_FIRM_SQL = """
WITH k AS (SELECT inn FROM firms WHERE inn IS NOT NULL GROUP BY inn HAVING count(*) > 1)
SELECT f.firm_id, f.inn, max(i.invoice_date) AS last_invoice
FROM firms f LEFT JOIN invoices i USING (firm_id)
WHERE f.inn IN (SELECT inn FROM k) GROUP BY f.firm_id, f.inn
"""

QUICK_ORDER_PAYMENTS_SQL = """
WITH i AS (SELECT amount, coalesce(status >= 2, false) AS paid FROM invoices
  WHERE invoice_date >= DATE '2016-01-01'
    AND order_no IN (SELECT order_no FROM order_attrs WHERE name = 'Быстрый заказ')),
p AS (SELECT * FROM (VALUES (true), (false)) t(paid))
SELECT p.paid, CAST(coalesce(sum(i.amount), 0) AS DECIMAL(19,4)) AS total, count(i.amount) AS n,
  CAST(round(CAST(coalesce(sum(i.amount), 0) AS DECIMAL(19,4)) / nullif(count(i.amount), 0), 2) AS DECIMAL(19,2)) AS mean
FROM p LEFT JOIN i USING (paid) GROUP BY p.paid
"""

INVOICE_DETAILS_SQL = """
SELECT i.order_no, i.invoice_no, c.name AS contact_name, c.email AS contact_email,
  l.position, l.name, l.quantity, l.gross_price
FROM invoices i JOIN contacts c USING (contact_id), unnest(i.lines) AS u(l)
WHERE i.order_no IS NOT NULL
"""

ORDER_DETAILS_SQL = f"""
WITH {_FIRST},
m AS (
  SELECT order_no, item_id, value AS modification FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_NAME') WHERE rn = 1),
l AS (
  SELECT l.order_no,
    list({{'line_no': l.line_no, 'name': l.name, 'quantity': l.quantity, 'amount': l.amount,
          'modification': m.modification}}
         ORDER BY l.line_no NULLS FIRST, l.name NULLS FIRST, l.quantity NULLS FIRST, l.amount NULLS FIRST,
                  m.modification NULLS FIRST) AS lines
  FROM order_lines l LEFT JOIN m USING (order_no, item_id) GROUP BY l.order_no),
a AS (
  SELECT order_no, list({{'name': name, 'value': value}} ORDER BY pos NULLS FIRST, name NULLS FIRST,
                        value NULLS FIRST) AS attrs
  FROM (SELECT *, min(loaded_at) OVER (PARTITION BY order_no) AS f FROM order_attrs) WHERE loaded_at = f
  GROUP BY order_no)
SELECT o.order_no, coalesce(l.lines, []) AS lines, coalesce(a.attrs, []) AS attrs
FROM o LEFT JOIN l USING (order_no) LEFT JOIN a USING (order_no)
"""
