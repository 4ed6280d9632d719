"""Ad-hoc SQL over the stored tables and the main views.

:func:`register_sql` registers every table and the common views as
temporary views, and helpers as SQL functions (``CREATE TEMPORARY FUNCTION …
RETURN``), so analysts can write reports in SQL that Catalyst plans like the
DataFrame jobs::

    SELECT invoice_no, amount_in_words(amount) FROM invoices;
    SELECT order_no, schedule_total(value) FROM line_attrs WHERE name = …;
    SELECT * FROM missing_order_numbers(timestamp '2017-06-01');
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ordermill.functions import words
from ordermill.functions.schedules import NUMBER_RE
from ordermill.operators import catalog, orders, parties, reports
from ordermill.sources.tables import TABLE_NAMES, Tables



def _list(values: tuple[str, ...]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _group(size: int, forms: tuple[str, str, str], feminine: bool = False) -> str:
    """The words of one group of three digits of ``n`` and its unit, NULL when the group is 0."""
    n = f"n div {size} % 1000"
    return f"if({n} > 0, concat_ws(' ', hundreds_in_words({n}, {feminine}), plural_form({n}, {_list(forms)})), NULL)"


# Each function may use those above it.
SQL_FUNCTIONS = (
    # The digits of a tax id.
    "digits_only(s STRING) RETURNS STRING RETURN regexp_replace(s, '[^0-9]', '')",
    # A zero-padded SKU.
    "pad_sku(s STRING) RETURNS STRING RETURN if(length(trim(s)) < 12, lpad(trim(s), 12, '0'), trim(s))",
    # Whether an outcome code means that an invoice was created.
    "is_created(code INT) RETURNS BOOLEAN RETURN code IN (1, 2, 6, 7, 10, 11, 13, 15)",
    # The form of a Russian noun after a number: after 1, after 2 to 4, after others.
    """plural_form(n BIGINT, one STRING, few STRING, many STRING) RETURNS STRING RETURN CASE
      WHEN n % 100 BETWEEN 11 AND 14 THEN many WHEN n % 10 = 1 THEN one WHEN n % 10 BETWEEN 2 AND 4 THEN few ELSE many END""",
    # A number from 1 to 999 in words.
    f"""hundreds_in_words(n BIGINT, feminine BOOLEAN) RETURNS STRING RETURN concat_ws(' ',
      nullif(elt(int(n div 100) + 1, {_list(words.HUNDREDS)}), ''),
      nullif(if(n div 10 % 10 = 1, elt(int(n % 10) + 1, {_list(words.TEENS)}), elt(int(n div 10 % 10) + 1, {_list(words.TENS)})), ''),
      nullif(CASE WHEN n div 10 % 10 = 1 THEN '' WHEN feminine THEN elt(int(n % 10) + 1, {_list(words.ONES_FEM)})
             ELSE elt(int(n % 10) + 1, {_list(words.ONES_MASC)}) END, ''))""",
    # A whole number in words; NULL below 0 and from 10^15 up.
    f"""number_in_words(n BIGINT, feminine BOOLEAN DEFAULT false) RETURNS STRING RETURN CASE
      WHEN n = 0 THEN '{words.ZERO}' WHEN n BETWEEN 1 AND 999999999999999 THEN concat_ws(' ',
        {_group(10 ** 12, words.TRILLIONS)}, {_group(10 ** 9, words.BILLIONS)}, {_group(10 ** 6, words.MILLIONS)},
        {_group(1000, words.THOUSANDS, True)}, nullif(hundreds_in_words(n % 1000, feminine), '')) END""",
    f"""kopecks_in_words(n BIGINT) RETURNS STRING RETURN number_in_words(n div 100) || ' ' || plural_form(n div 100, {_list(words.ROUBLES)})
      || ' ' || lpad(string(n % 100), 2, '0') || ' ' || plural_form(n % 100, {_list(words.KOPECKS)})""",
    # Roubles in words and kopecks in digits, as printed on invoices.
    """amount_in_words(amount DECIMAL(19,4)) RETURNS STRING
      RETURN if(amount < 0, 'минус ', '') || kopecks_in_words(bigint(round(abs(amount), 2) * 100))""",
    # The quantity of each part of a delivery schedule, NULL where it is not a number.
    f"""schedule_quantities(schedule STRING) RETURNS ARRAY<DECIMAL(18,3)> RETURN transform(
      transform(split(regexp_replace(schedule, '^[ ;]+|[ ;]+$', ''), ';'), part -> trim(regexp_extract(trim(part), '(?s):([^:]*)$', 1))),
      qty -> if(qty RLIKE '{NUMBER_RE}', try_cast(replace(qty, ',', '.') AS DECIMAL(18,3)), NULL))""",
    # Their sum up to the first that is not a number.
    """schedule_total(schedule STRING) RETURNS DECIMAL(18,3) RETURN aggregate(schedule_quantities(schedule),
      named_struct('total', cast(0 AS DECIMAL(18,3)), 'valid', true),
      (sum, qty) -> named_struct('total', cast(sum.total + if(sum.valid, coalesce(qty, 0), 0) AS DECIMAL(18,3)),
                                 'valid', sum.valid AND qty IS NOT NULL), sum -> sum.total)""",
    # The first number of each gap after an order loaded at or after a time.
    """missing_order_numbers(loaded_since TIMESTAMP) RETURNS TABLE (order_no BIGINT) RETURN
      SELECT next.order_no FROM (SELECT DISTINCT o.order_no + 1 AS order_no FROM shop_orders o
                                 WHERE o.loaded_at >= missing_order_numbers.loaded_since) next
      LEFT ANTI JOIN shop_orders stored ON stored.order_no = next.order_no
      WHERE next.order_no < (SELECT max(order_no) FROM shop_orders)""",
)


def register_sql(spark: SparkSession, root: str) -> list[str]:
    """Register tables, views and functions; return the view names."""
    t = Tables(spark, root)
    names = []
    for name in TABLE_NAMES:
        try:
            table = getattr(t, name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            continue  # a folder need not hold every table
        table.createOrReplaceTempView(name)
        names.append(name)
    views = {
        "active_orders_view": orders.active_orders(t.shop_orders, t.order_attrs),
        "order_labels_view": orders.label_outcomes(t.shop_orders),
        "order_attrs_pivot_view": orders.pivot_order_attrs(t.shop_orders, t.order_attrs),
        "dealer_goods_view": catalog.import_or_dealer_goods(t.catalog),
        "order_sync_coverage_view": catalog.order_sync_coverage(t.order_lines, t.catalog),
        "personal_buyers_view": parties.personal_buyers(t.shop_orders, t.order_attrs, t.web_buyers),
        "synced_catalog_view": catalog.synced_catalog(t.catalog),
        # The first number of each gap.
        "missing_order_ids_view": reports.missing_order_ids(t.shop_orders),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for function in SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")
    return names
