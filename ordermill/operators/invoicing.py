"""Prices, invoice numbers, totals and print forms.

Money stays decimal end to end; rounding is half-up (Spark's decimal
``round``).  Invoice numbers are dense per manager and year: a new series
continues after the highest number already issued, and drafts are ranked
with the distributed numbering of :mod:`ordermill.functions.numbering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.numbering import number_rows
from ordermill.functions.words import amount_in_words, quantity_in_words
from ordermill.operators.catalog import matched_lines
from ordermill.operators.orders import pending_order_nos

MONEY = "decimal(19,4)"


def order_firms(invoices: DataFrame) -> DataFrame:
    """Firm of each web order: that of its invoice with the smallest number."""
    return (invoices.where(F.col("order_no").isNotNull()).groupBy("order_no")
            .agg(F.min_by("firm_id", "invoice_no").alias("firm_id")))


def firm_terms(firms: DataFrame) -> DataFrame:
    """Per firm: dealer discount (dealers only, else 0) and VAT exemption."""
    st = F.col("statuses")
    return firms.select(
        "firm_id",
        F.when(F.coalesce(F.array_contains(st, rules.DEALER_STATUS), F.lit(False)),
               F.coalesce("dealer_discount", F.lit(0))).otherwise(F.lit(0)).alias("firm_disc"),
        F.coalesce(F.array_contains(st, rules.VAT_EXEMPT_STATUS), F.lit(False)).alias("no_vat"))


def lines_with_terms(lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame,
                     firms: DataFrame, invoices: DataFrame) -> DataFrame:
    """Matched lines with the order's firm, its terms and the product discount."""
    m = matched_lines(lines, line_attrs, catalog)
    # Terms meet the orders first, so no line is shuffled to its firm.
    terms = order_firms(invoices).join(firm_terms(firms), "firm_id", "left")
    j = m.join(terms, "order_no", "left")
    prod_disc = F.when(F.coalesce(F.col("is_dealer"), F.lit(False)),
                       F.coalesce("prod_discount", F.lit(0))).otherwise(F.lit(0))
    return j.withColumn("discount", F.least(F.coalesce("firm_disc", F.lit(0)), prod_disc).cast("int"))


def dealer_discounts(lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame,
                     firms: DataFrame, invoices: DataFrame) -> DataFrame:
    """Discount per line: the smaller of the firm's dealer discount and the product's."""
    return lines_with_terms(lines, line_attrs, catalog, firms, invoices).select(
        "order_no", "line_no", "firm_id", "discount")


def price_expr(list_price: F.Column, discount: F.Column, vat: F.Column) -> tuple[F.Column, F.Column]:
    """(gross, net): gross = list * (100 - discount) / 100 unrounded; net = gross net of VAT, to kopecks."""
    gross = (list_price * (F.lit(100) - discount).cast("decimal(10,0)") / F.lit(100)).cast("decimal(25,8)")
    net = F.round(gross * F.lit(100) / (F.lit(100) + vat).cast("decimal(10,0)"), 2).cast("decimal(19,2)")
    return gross, net


def price_lines(lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame, firms: DataFrame,
                invoices: DataFrame, vat: int = rules.DEFAULT_VAT) -> DataFrame:
    """List, gross and net price per line; unmatched lines have no prices."""
    j = lines_with_terms(lines, line_attrs, catalog, firms, invoices)
    rate = F.when(F.coalesce("no_vat", F.lit(False)), F.lit(0)).otherwise(F.lit(vat))
    gross, net = price_expr(F.col("list_price"), F.col("discount"), rate)
    matched = F.col("product_id").isNotNull()
    return j.select("order_no", "line_no",
                    F.when(matched, F.col("list_price")).cast(MONEY).alias("list"),
                    F.when(matched, gross).alias("gross"), F.when(matched, net).alias("net"),
                    (-F.col("discount")).cast("int").alias("discount"))


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Totals from lines rounded to kopecks, line count, and VAT included in the total."""
    def line_sum(price: str) -> F.Column:
        """Sum over the invoice's lines of price times quantity, each rounded to kopecks."""
        return F.aggregate(
            F.coalesce(F.col("lines"), F.array()), F.lit(0).cast("decimal(19,2)"),
            lambda acc, x: (acc + F.round(x[price] * x["quantity"], 2)).cast("decimal(19,2)"))

    total = line_sum("gross_price")
    rate = F.col("vat_rate")
    t = invoices.select("invoice_no", total.alias("total"), line_sum("net_price").alias("net_total"),
                        F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("n_lines"), rate)
    vat = F.round(F.col("total") * rate.cast("decimal(10,0)") / (F.lit(100) + rate).cast("decimal(10,0)"), 2)
    return t.select("invoice_no", "total", "net_total", "n_lines",
                    F.when(F.col("n_lines") == 0, F.lit(0)).otherwise(vat).cast("decimal(19,2)").alias("vat"))


def series_base(year: F.Column, manager: F.Column) -> F.Column:
    """First number of a manager's yearly series: (manager * 100 + year - 1996) * 10000."""
    return ((manager.cast("bigint") * 100 + year - rules.INVOICE_YEAR_OFFSET)
            * rules.INVOICE_SERIAL_SPAN)


def series_maxima(invoices: DataFrame) -> DataFrame:
    """Highest serial per series (number div 10000), serial 0 excluded.

    ``base < number < base + 10000`` is the same as ``number div 10000 =
    base div 10000`` with a non-zero serial, so the lookup is an equi-join
    on the series key after a partial aggregation.
    """
    span = rules.INVOICE_SERIAL_SPAN
    return (invoices.where(F.col("invoice_no") % span != 0)
            .groupBy(F.floor(F.col("invoice_no") / span).alias("_series"))
            .agg(F.max(F.col("invoice_no") % span).alias("_last")))


def last_serials(invoices: DataFrame, managers: DataFrame, as_of) -> DataFrame:
    """Per manager: the highest serial already issued in the ``as_of`` year (0 if none)."""
    year = F.year(F.lit(as_of))
    m = managers.withColumn("_base", series_base(year, F.col("manager")))
    m = m.withColumn("_series", F.floor(F.col("_base") / rules.INVOICE_SERIAL_SPAN))
    j = m.join(series_maxima(invoices), "_series", "left")
    return j.select("manager", "_base", F.coalesce("_last", F.lit(0)).alias("_last"))


def invoice_counters(invoices: DataFrame, as_of, extra_manager: int = 66) -> DataFrame:
    """Next serial per manager for the year of ``as_of``."""
    managers = (invoices.select(F.col("owner").cast("int").alias("manager"))
                .unionByName(invoices.sparkSession.range(1).select(F.lit(extra_manager).alias("manager")))
                .where(F.col("manager").isNotNull()).distinct())
    last = last_serials(invoices, managers, as_of)
    return last.select("manager", (F.col("_last") + 1).cast("int").alias("next_seq"))


def assign_invoice_numbers(orders: DataFrame, invoices: DataFrame, as_of,
                           owner: int = rules.ROBOT_MANAGER) -> DataFrame:
    """Numbers for pending orders in ascending order, continuing the owner's yearly series."""
    drafts = pending_order_nos(orders)
    year = F.year(F.lit(as_of))
    base = series_base(year, F.lit(owner))
    last = (invoices.where((F.col("invoice_no") > base) & (F.col("invoice_no") < base + rules.INVOICE_SERIAL_SPAN))
            .select(F.coalesce(F.max(F.col("invoice_no") - base), F.lit(0))).scalar())
    ranked = number_rows(drafts, ["order_no"], "_rank")
    seq = (last + F.col("_rank")).cast("int")
    return ranked.select("order_no", seq.alias("seq"), (base + seq).cast("bigint").alias("invoice_no"),
                         (seq > rules.INVOICE_SERIAL_SPAN - 1).alias("overflow"))


def format_invoice_fields(invoices: DataFrame) -> DataFrame:
    """Invoice number as NNNN-NNNN, date as DD.MM.YYYY, amount with space groups and a decimal comma."""
    digits = F.lpad((F.col("invoice_no") % 100_000_000).cast("string"), 8, "0")
    number = F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 4))
    rounded = F.round(F.col("amount"), 2)
    amount = F.translate(F.format_number(rounded, 2), ",.", " ,")
    return invoices.select("invoice_no", number.alias("number_text"),
                           F.date_format("invoice_date", "dd.MM.yyyy").alias("date_text"),
                           amount.alias("amount_text"))


def amounts_in_words(invoices: DataFrame) -> DataFrame:
    """Each invoice amount in Russian words, as printed (first letter upper-case)."""
    return invoices.select("invoice_no", "amount",
                           amount_in_words(F.col("amount")).alias("words"),
                           amount_in_words(F.col("amount"), capitalize=True).alias("printed"))


# Unit words by unit code: piece (feminine) and metre (masculine), in the three forms.
UNIT_WORDS = {
    rules.PIECE_UNIT: (("штука", "штуки", "штук"), "f"),
    rules.METRE_UNIT: (("метр", "метра", "метров"), "m"),
}


def quantities_in_words(lines: DataFrame) -> DataFrame:
    """Each line quantity in words with its unit (pieces or metres), gender and plural form."""
    unit = F.col("unit_code")
    forms = []
    for i in range(3):
        f = F.lit(None).cast("string")
        for code, (words, _) in UNIT_WORDS.items():
            f = F.when(unit == code, F.lit(words[i])).otherwise(f)
        forms.append(f)
    gender = F.lit("m")
    for code, (_, g) in UNIT_WORDS.items():
        gender = F.when(unit == code, F.lit(g)).otherwise(gender)
    known = unit.isin(list(UNIT_WORDS))
    words = F.when(known & F.col("quantity").isNotNull(), quantity_in_words(F.col("quantity"), tuple(forms), gender))
    return lines.select("order_no", "line_no", "unit_code", "quantity", words.alias("words"))


# --- Check SQL (DuckDB) ----------------------------------------------------------

INVOICE_TOTALS_SQL = """
WITH l AS (SELECT invoice_no, vat_rate, coalesce(len(lines), 0) AS n,
  coalesce(list_sum([round(x.gross_price * x.quantity, 2) for x in lines]), 0) AS total,
  coalesce(list_sum([round(x.net_price * x.quantity, 2) for x in lines]), 0) AS net_total
  FROM invoices)
SELECT invoice_no, CAST(total AS DECIMAL(19,2)) AS total, CAST(net_total AS DECIMAL(19,2)) AS net_total,
  CAST(n AS INTEGER) AS n_lines,
  CAST(CASE WHEN n = 0 THEN 0 ELSE
    (2 * CAST(total * 100 AS HUGEINT) * vat_rate + (100 + vat_rate)) // (2 * (100 + vat_rate)) / 100.0 END
    AS DECIMAL(19,2)) AS vat
FROM l
"""

FORMAT_INVOICE_FIELDS_SQL = """
SELECT invoice_no,
  substr(lpad(CAST(invoice_no % 100000000 AS VARCHAR), 8, '0'), 1, 4) || '-' ||
  substr(lpad(CAST(invoice_no % 100000000 AS VARCHAR), 8, '0'), 5, 4) AS number_text,
  strftime(invoice_date, '%d.%m.%Y') AS date_text,
  replace(replace(format('{:,.2f}', CAST(round(amount, 2) AS DECIMAL(19,2))), ',', ' '), '.', ',') AS amount_text
FROM invoices
"""

_MATCHED = """
c AS (
  SELECT order_no, item_id, value AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_CODE') WHERE rn = 1),
s AS (
  SELECT l.*,
    CASE WHEN contains(l.name, ':') THEN
           CASE WHEN contains(l.name, ': ') THEN trim(regexp_extract(l.name, '^.*: (.*)$', 1)) END
         ELSE lpad(trim(c.code), 12, '0') END AS sku
  FROM order_lines l LEFT JOIN c USING (order_no, item_id)),
of AS (SELECT order_no, arg_min(firm_id, invoice_no) AS firm_id FROM invoices
       WHERE order_no IS NOT NULL GROUP BY order_no),
t AS (
  SELECT s.order_no, s.line_no, of.firm_id, cat.product_id, cat.price,
    least(CASE WHEN coalesce(list_contains(f.statuses, 3), false) THEN coalesce(f.dealer_discount, 0) ELSE 0 END,
          CASE WHEN coalesce(cat.is_dealer, false) THEN coalesce(cat.dealer_discount, 0) ELSE 0 END) AS discount,
    CASE WHEN coalesce(list_contains(f.statuses, 12), false) THEN 0 ELSE 18 END AS vat
  FROM s LEFT JOIN catalog cat ON cat.sku = lpad(s.sku, 12, '0')
  LEFT JOIN of USING (order_no) LEFT JOIN firms f ON f.firm_id = of.firm_id)
"""

DEALER_DISCOUNTS_SQL = f"""
WITH {_MATCHED}
SELECT order_no, line_no, firm_id, CAST(discount AS INTEGER) AS discount FROM t
"""

PRICE_LINES_SQL = f"""
WITH {_MATCHED},
g AS (SELECT *, CAST(CAST(price AS DECIMAL(38,8)) * (100 - discount) / 100 AS DECIMAL(25,8)) AS gross FROM t)
SELECT order_no, line_no,
  CASE WHEN product_id IS NOT NULL THEN CAST(price AS DECIMAL(19,4)) END AS list,
  CASE WHEN product_id IS NOT NULL THEN gross END AS gross,
  CASE WHEN product_id IS NOT NULL THEN CAST(
    (2 * CAST(gross * 100000000 AS HUGEINT) * 100 + (100 + vat) * 1000000)
      // (2 * (100 + vat) * 1000000) / 100.0 AS DECIMAL(19,2)) END AS net,
  CAST(-discount AS INTEGER) AS discount
FROM g
"""

INVOICE_COUNTERS_SQL = """
WITH m AS (SELECT DISTINCT owner AS manager FROM invoices WHERE owner IS NOT NULL UNION SELECT 66),
y AS (SELECT year(max(loaded_at)) AS y FROM shop_orders),
b AS (SELECT manager, (CAST(manager AS BIGINT) * 100 + y - 1996) * 10000 AS base FROM m, y)
SELECT b.manager, CAST(coalesce(max(i.invoice_no - b.base), 0) + 1 AS INTEGER) AS next_seq
FROM b LEFT JOIN invoices i ON i.invoice_no > b.base AND i.invoice_no < b.base + 10000
GROUP BY b.manager
"""

ASSIGN_INVOICE_NUMBERS_SQL = """
WITH y AS (SELECT year(max(loaded_at)) AS y FROM shop_orders),
b AS (SELECT (41 * 100 + y - 1996) * 10000 AS base FROM y),
l AS (SELECT coalesce(max(invoice_no - base), 0) AS last FROM invoices, b
      WHERE invoice_no > base AND invoice_no < base + 10000),
d AS (SELECT order_no FROM shop_orders GROUP BY order_no HAVING bool_and(outcome = 0)),
r AS (SELECT order_no, CAST((SELECT coalesce(max(last), 0) FROM l) + row_number() OVER (ORDER BY order_no) AS INTEGER) AS seq FROM d)
SELECT order_no, seq, CAST((SELECT base FROM b) + seq AS BIGINT) AS invoice_no, seq > 9999 AS overflow FROM r
"""
