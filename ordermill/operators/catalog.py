"""Order lines against the catalog: SKUs, product matches and catalog views.

The catalog is fixed-size master data (it does not grow with orders), so
Spark's size-checked broadcast (``autoBroadcastJoinThreshold`` and AQE's
runtime conversion) keeps the hot product's lines from funnelling into one
shuffle partition.  The line-attribute lookup is aggregated per (order,
item) before it meets the lines, so the join sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.columns import pad_sku


def first_line_attr(line_attrs: DataFrame, name: str, alias: str) -> DataFrame:
    """Per (order_no, item_id), the value of attribute ``name`` with the smallest pos.

    A product on two lines shares the (order_no, item_id) key, so rows can
    tie on pos; a non-null value wins, then the smaller one.
    """
    return first_line_attrs(line_attrs, {alias: name})


def first_line_attrs(line_attrs: DataFrame, names: dict[str, str]) -> DataFrame:
    """:func:`first_line_attr` for several attributes (output column -> name) in one pass."""
    wanted = sorted(set(names.values()))
    aggs = [F.min_by("value", F.when(F.col("name") == attr,
                                     F.struct("pos", F.col("value").isNull(), "value"))).alias(out)
            for out, attr in names.items()]
    return (line_attrs.where(F.col("name").isin(wanted))
            .groupBy("order_no", "item_id").agg(*aggs))


def line_skus(lines: DataFrame, line_attrs: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """SKU of every order line (all copies kept).

    A name with a colon carries the SKU after its last ``": "`` (trimmed, not
    padded; NULL without ``": "``).  Otherwise the line's SKU-code attribute is
    used, trimmed and zero-padded to 12.  ``extra`` (output column -> name)
    adds other line attributes from the same pass over the attribute table.
    """
    code = first_line_attrs(line_attrs, {"_code": rules.SKU_CODE_ATTR, **(extra or {})})
    j = lines.join(code, ["order_no", "item_id"], "left")
    after_colon = F.regexp_extract(F.col("name"), r"(?s)^.*: (.*)$", 1)
    from_name = F.when(F.col("name").contains(": "), F.trim(after_colon))
    from_attr = pad_sku(F.trim("_code"))
    sku = F.when(F.col("name").contains(":"), from_name).otherwise(from_attr)
    return j.withColumn("sku", sku).drop("_code")


def match_lines(lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product and vendor per order line, the miss reason, and single-vendor orders."""
    return matched_lines(lines, line_attrs, catalog).select(
        "order_no", "line_no", "item_id", "sku", "product_id", "vendor_id", "miss",
        "single_vendor")


def matched_lines(lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame,
                  extra: dict[str, str] | None = None) -> DataFrame:
    """All order-line columns plus sku, the catalog row's fields and the miss reason
    (and any ``extra`` line attributes, see :func:`line_skus`)."""
    cat = catalog.select(
        pad_sku("sku").alias("_csku"), "product_id", "vendor_id", "family_id",
        F.col("invoice_name").alias("cat_name"), F.col("price").alias("list_price"),
        F.col("unit_code").alias("cat_unit"), "is_dealer",
        F.col("dealer_discount").alias("prod_discount"), "stop", "buildable",
        F.col("version").alias("cat_version"), F.col("active").alias("cat_active"),
        F.lit(True).alias("_in_cat"))
    s = line_skus(lines, line_attrs, extra)
    j = s.join(cat, pad_sku("sku") == F.col("_csku"), "left")
    miss = (F.when(F.col("product_id").isNotNull(), F.lit(None).cast("string"))
            .when(F.col("_in_cat"), "not_in_master").otherwise("not_synced"))
    per_order = Window.partitionBy("order_no")
    matched = F.col("product_id").isNotNull()
    any_matched = F.max(matched).over(per_order)
    all_single = F.bool_and(F.when(matched, F.col("vendor_id") == rules.SINGLE_VENDOR)).over(per_order)
    single = any_matched & F.coalesce(all_single, F.lit(False))
    return j.withColumn("miss", miss).withColumn("single_vendor", single).drop("_csku", "_in_cat")


def variant_names(lines: DataFrame, line_attrs: DataFrame) -> DataFrame:
    """Variant name of each order line from its SKU-name attribute."""
    v = first_line_attr(line_attrs, rules.SKU_NAME_ATTR, "variant")
    return lines.join(v, ["order_no", "item_id"], "left").select("order_no", "line_no", "variant")


def product_flags(catalog: DataFrame) -> DataFrame:
    """Stop-listed and slow-assembly flags per catalog product."""
    return (catalog.where(F.col("product_id").isNotNull())
            .select("product_id", "sku", F.col("stop").isNotNull().alias("stopped"),
                    (F.coalesce(F.col("family_id") == rules.SLOW_FAMILY, F.lit(False))).alias("slow")))


def import_or_dealer_goods(catalog: DataFrame, vendor: int = rules.SINGLE_VENDOR) -> DataFrame:
    """Active, not stop-listed dealer goods or goods of ``vendor``, with a draft marker."""
    c = catalog.where(F.col("product_id").isNotNull() & F.col("active") & F.col("stop").isNull()
                      & (F.coalesce(F.col("is_dealer"), F.lit(False))
                         | F.coalesce(F.col("vendor_id") == vendor, F.lit(False))))
    return c.select("sku", "product_id", "family_id", (F.col("version") == 0).alias("draft"))


def synced_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows the shop's site shows: active, current and tied to a product."""
    return catalog.where(F.col("active") & (F.col("version") == 1) & F.col("product_id").isNotNull())


def order_sync_coverage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per order: plain lines (no colon) and how many of them match the synced catalog by name."""
    synced_names = (synced_catalog(catalog).select(F.col("invoice_name").alias("_n")).distinct()
                    .withColumn("_hit", F.lit(True)))
    plain = ~F.col("name").contains(":")
    j = lines.join(synced_names, F.col("name") == F.col("_n"), "left")
    return (j.groupBy("order_no")
            .agg(F.count_if(plain).alias("plain"),
                 F.count_if(plain & F.coalesce(F.col("_hit"), F.lit(False))).alias("synced"))
            .withColumn("equal", F.col("plain") == F.col("synced")))


def unsynced_lines(orders_first: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                   catalog: DataFrame, since) -> DataFrame:
    """Lines of outcome-2 orders loaded since ``since`` whose SKU has no current product.

    The SKU is the SKU-code attribute, else the digits after the last colon of
    the name, trimmed and zero-padded to 12.
    """
    o = orders_first.where((F.col("outcome") == 2) & (F.col("loaded_at") >= F.lit(since)))
    code = first_line_attr(line_attrs, rules.SKU_CODE_ATTR, "_code")
    ls = lines.join(o.select("order_no"), "order_no", "left_semi").join(code, ["order_no", "item_id"], "left")
    digits = F.regexp_extract(F.col("name"), r"(?s)^.*:\s*([0-9]+)\s*$", 1)
    raw = F.coalesce(F.col("_code"), F.when(digits != "", digits))
    ls = ls.withColumn("sku", pad_sku(F.trim(raw)))
    current = (catalog.where(F.col("product_id").isNotNull() & (F.col("version") == 1))
               .select(F.col("sku").alias("_csku")))
    return (ls.join(current, F.col("sku") == F.col("_csku"), "left_anti")
            .select("order_no", "line_no", "name", "sku"))


def skipped_skus(audit: DataFrame, catalog: DataFrame, since) -> DataFrame:
    """Current catalog SKUs that the billing log reported missing (code 2) since ``since``."""
    log = (audit.where((F.col("code") == 2) & (F.col("sku") != "-1")
                       & (F.col("logged_at") >= F.lit(since))).distinct())
    counts = log.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    current = catalog.where((F.col("version") == 1) & F.col("product_id").isNotNull())
    return current.join(counts, "sku", "inner").select("sku", "product_id", "n")


def apply_catalog_updates(catalog: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ``updates`` (sku, new_price) to the catalog.

    Updates aimed at archived rows (version above 1) are rejected and keep the
    old price.  Returns (report, updated catalog, rejected updates); the report
    has one row per update with its status and the resulting price.
    """
    j = updates.join(catalog.select("sku", "price", "version"), "sku", "inner")
    rejected = F.col("version") > 1
    report = j.select("sku", F.when(rejected, "rejected").otherwise("applied").alias("status"),
                      F.when(rejected, F.col("price")).otherwise(F.col("new_price"))
                      .cast("decimal(19,4)").alias("new_price"))
    applied = report.where(F.col("status") == "applied").select("sku", F.col("new_price").alias("_np"))
    updated = (catalog.join(applied, "sku", "left")
               .withColumn("price", F.coalesce(F.col("_np"), F.col("price")).cast("decimal(19,4)"))
               .drop("_np").select(*catalog.columns))
    return report, updated, j.where(rejected).select("sku", "new_price", "version")


# --- Check SQL (DuckDB) ---------------------------------------------------

LINE_SKUS_SQL = """
WITH c AS (
  SELECT order_no, item_id, value AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_CODE') WHERE rn = 1)
SELECT l.order_no, l.line_no, l.item_id,
  CASE WHEN contains(l.name, ':') THEN
         CASE WHEN contains(l.name, ': ') THEN trim(regexp_extract(l.name, '^.*: (.*)$', 1)) END
       ELSE lpad(trim(c.code), 12, '0') END AS sku
FROM order_lines l LEFT JOIN c USING (order_no, item_id)
"""

MATCH_LINES_SQL = f"""
WITH s AS ({LINE_SKUS_SQL}),
m AS (
  SELECT s.*, c.product_id, c.vendor_id,
    CASE WHEN c.product_id IS NOT NULL THEN NULL
         WHEN c.sku IS NOT NULL THEN 'not_in_master' ELSE 'not_synced' END AS miss
  FROM s LEFT JOIN catalog c ON c.sku = lpad(s.sku, 12, '0'))
SELECT m.*,
  coalesce(bool_or(product_id IS NOT NULL) OVER w, false)
  AND coalesce(bool_and(CASE WHEN product_id IS NOT NULL THEN vendor_id = 30049 END) OVER w, false)
    AS single_vendor
FROM m WINDOW w AS (PARTITION BY order_no)
"""

VARIANT_NAMES_SQL = """
WITH v AS (
  SELECT order_no, item_id, value AS variant FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_NAME') WHERE rn = 1)
SELECT l.order_no, l.line_no, v.variant FROM order_lines l LEFT JOIN v USING (order_no, item_id)
"""

PRODUCT_FLAGS_SQL = """
SELECT product_id, sku, stop IS NOT NULL AS stopped, coalesce(family_id = 110021, false) AS slow
FROM catalog WHERE product_id IS NOT NULL
"""

IMPORT_OR_DEALER_GOODS_SQL = """
SELECT sku, product_id, family_id, version = 0 AS draft FROM catalog
WHERE product_id IS NOT NULL AND active AND stop IS NULL
  AND (coalesce(is_dealer, false) OR coalesce(vendor_id = 30049, false))
"""

ORDER_SYNC_COVERAGE_SQL = """
WITH n AS (SELECT DISTINCT invoice_name FROM catalog
           WHERE active AND version = 1 AND product_id IS NOT NULL)
SELECT l.order_no,
  count(*) FILTER (WHERE NOT contains(l.name, ':')) AS plain,
  count(*) FILTER (WHERE NOT contains(l.name, ':') AND n.invoice_name IS NOT NULL) AS synced,
  count(*) FILTER (WHERE NOT contains(l.name, ':'))
    = count(*) FILTER (WHERE NOT contains(l.name, ':') AND n.invoice_name IS NOT NULL) AS equal
FROM order_lines l LEFT JOIN n ON n.invoice_name = l.name
GROUP BY l.order_no
"""

SKIPPED_SKUS_SQL = """
WITH g AS (SELECT sku, count(*) AS n FROM (
  SELECT DISTINCT * FROM audit_log
  WHERE code = 2 AND sku <> '-1' AND logged_at >= TIMESTAMP '2016-01-01') GROUP BY sku)
SELECT c.sku, c.product_id, g.n FROM catalog c JOIN g USING (sku)
WHERE c.version = 1 AND c.product_id IS NOT NULL
"""

UNSYNCED_LINES_SQL = """
WITH o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1),
c AS (
  SELECT order_no, item_id, value AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_CODE') WHERE rn = 1),
s AS (
  SELECT l.order_no, l.line_no, l.name,
    lpad(trim(coalesce(c.code, nullif(regexp_extract(l.name, '^.*:\\s*([0-9]+)\\s*$', 1), ''))), 12, '0') AS sku
  FROM order_lines l JOIN o ON o.order_no = l.order_no AND o.outcome = 2
    AND o.loaded_at >= TIMESTAMP '2016-01-01'
  LEFT JOIN c ON c.order_no = l.order_no AND c.item_id = l.item_id)
SELECT order_no, line_no, name, sku FROM s
WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM catalog WHERE product_id IS NOT NULL AND version = 1)
"""
