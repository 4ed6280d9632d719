"""From pending web orders to invoices, reservations, messages and audit rows.

The chain, all over whole tables:

1. route and validate orders (attributes pivoted once per order);
2. :func:`classify_lines`: each pending line against the opening stock;
3. :func:`first_pass`: fold the line events into one code per order;
4. firms and contacts resolved over distinct keys;
5. :func:`order_outcomes`: totals check, party failures and the second
   pass (split delivery, schedule mismatch, failed reservation);
6. invoice headers and lines, withholding codes, customer messages, audit rows.

Orders in one run are classified against the same opening stock and then
allocated in (order_no, line_no) order, so a line that loses stock to an
earlier order is caught as a failed reservation (code 7).  A scheduled line
is reserved part by part, from stock and from expected supply.  Per-order folds
are ``aggregate`` over the order's own sorted events: the work per order is
bounded by its number of lines, and orders are spread by order number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.numbering import number_rows
from ordermill.functions.schedules import schedule_part_count, schedule_total
from ordermill.operators import documents, invoicing, messages, parties, stock
from ordermill.operators.orders import (attr_values, first_copies, pending_order_nos,
                                        reconcile_order_totals, route_orders, valid_orders)
from ordermill.session import materialize

QTY = "decimal(18,3)"

# Codes of the second pass and of failures.
CODE_COMPLETE, CODE_UNMATCHED, CODE_INVALID, CODE_TOTALS = 1, 2, 4, 5
CODE_SHORT, CODE_RESERVE_FAILED, CODE_NO_CONTACT, CODE_NO_FIRM = 6, 7, 8, 9
CODE_SPLIT, CODE_STOPPED, CODE_SCHEDULE, CODE_SLOW = 10, 11, 13, 15
CODE_FOREIGN, CODE_NO_LINES = 99, -8
# Withholding flags added to 100: customer comment, courier delivery, schedule.
HOLD_COMMENT, HOLD_COURIER, HOLD_SCHEDULE = 1, 4, 8
COURIER_WORD = "урьер"
# Lead time written on split deliveries, in days.
SPLIT_LEAD_DAYS = 100


# --- Classification -------------------------------------------------------------------------

def classify_lines(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame, catalog: DataFrame,
                   lots: DataFrame) -> DataFrame:
    """First-pass verdict per pending line against the opening stock.

    available = free good stock in warehouses 2, 5 and 14 plus the buildable
    quantity.  Unmatched → 2; enough → 1 (15 for slow assembly); short and
    stop-listed → 11 (overwrites); short with a schedule → 1; otherwise 6.
    """
    # The schedule and the variant are read in the same pass over line attributes as the SKU.
    pl = stock.pending_lines(orders, lines, line_attrs, catalog,
                             {"_sched": rules.TIME_QNT_ATTR, "variant": rules.SKU_NAME_ATTR})
    free = stock.billing_stock(lots)
    j = pl.join(free, "product_id", "left")
    matched = F.col("product_id").isNotNull()
    available = F.when(matched, (F.coalesce("free", F.lit(0)) + F.coalesce("buildable", F.lit(0))).cast(QTY))
    j = j.withColumn("available", available)
    enough = F.col("quantity") <= F.col("available")
    slow = F.coalesce(F.col("family_id") == rules.SLOW_FAMILY, F.lit(False))
    code = (F.when(~matched, F.lit(CODE_UNMATCHED))
            .when(enough, F.when(slow, F.lit(CODE_SLOW)).otherwise(F.lit(CODE_COMPLETE)))
            .when(F.col("stop").isNotNull(), F.lit(CODE_STOPPED))
            .when(F.col("_sched").isNotNull(), F.lit(CODE_COMPLETE))
            .otherwise(F.lit(CODE_SHORT)))
    short = matched & ~enough
    return j.select("order_no", "line_no", "item_id", "product_id", "quantity", "cat_unit", "family_id",
                    "vendor_id", "name", "unit_code", "cat_name", "list_price", "is_dealer", "prod_discount", "sku",
                    "variant", "cat_version", "available", code.cast("int").alias("code"),
                    (matched & ~enough & F.col("stop").isNotNull()).alias("overwrite"),
                    F.when(short, F.col("_sched")).alias("schedule"))


def fold_codes(events: Column, start: Column | int) -> Column:
    """Fold (code, overwrite) events in order: an overwriting code replaces, others raise."""
    start_col = F.lit(start) if isinstance(start, int) else start
    return F.aggregate(events, start_col.cast("int"),
                       lambda acc, e: F.when(e["overwrite"], e["code"]).otherwise(F.greatest(acc, e["code"])))


def first_pass(classified: DataFrame) -> DataFrame:
    """Per pending order with lines: the code folded over its lines in line order, from -8."""
    ev = F.array_sort(F.collect_list(F.struct("line_no", "code", "overwrite")))
    return (classified.groupBy("order_no").agg(ev.alias("_ev"))
            .select("order_no", fold_codes(F.col("_ev"), CODE_NO_LINES).alias("first_pass")))


# --- Parties -----------------------------------------------------------------------------------

def pending_parties(orders: DataFrame, attrs: DataFrame, firms: DataFrame, contacts: DataFrame,
                    invoices: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Firm and contact per pending order, creating the missing ones.

    A 10- or 12-digit tax id with no firm gets a new firm; an order whose
    firm has no matching contact gets a new contact.  Failures stay negative:
    firm -2 (several, none preferred), -3 (bad tax id), -4 (no tax id but not
    retail); contact -2 (several, none on an invoice).  Returns (parties, new
    firms, new contacts); orders sharing a new key share the new row.
    """
    firm = materialize(parties.resolve_firms(orders.join(pending_order_nos(orders), "order_no", "left_semi"),
                                             attrs, firms, invoices))
    new_firms = parties.create_firms(firm, attrs, firms)
    made = new_firms.select(F.col("inn").alias("_ni"), F.col("kpp").alias("_nk"), F.col("firm_id").alias("_nf"))
    firm = (firm.join(made, (F.col("inn") == F.col("_ni")) & F.col("kpp").eqNullSafe(F.col("_nk")), "left")
            .withColumn("firm_id", F.when(F.col("create"), F.col("_nf")).otherwise(F.col("firm_id")))
            .drop("_ni", "_nk", "_nf"))
    o = first_copies(orders).select("order_no", "buyer_id").join(firm.select("order_no", "firm_id", "create"),
                                                                 "order_no", "inner")
    o = materialize(parties.order_emails_of(o, attrs))
    known = o.where(F.col("firm_id") > 0)
    found = parties.match_contacts(known.select("order_no", "buyer_id", "firm_id", "email"), contacts, invoices)
    o = o.join(found.select("order_no", "contact_id"), "order_no", "left")
    unmatched = o.where((F.col("firm_id") > 0) & (F.coalesce("contact_id", F.lit(-1)) == -1))
    new_contacts = parties.create_contacts(
        unmatched.select("order_no", "firm_id", "buyer_id", "email"), attrs, contacts)
    made_c = new_contacts.select(F.col("firm_id").alias("_cf"), F.col("email").alias("_ce"),
                                 F.col("contact_id").alias("_nc"))
    out = (o.join(made_c, (F.col("firm_id") == F.col("_cf"))
                  & (F.coalesce("email", F.lit(parties.NOT_GIVEN)) == F.col("_ce")), "left")
           .withColumn("contact_id", F.when(F.coalesce("contact_id", F.lit(-1)) == -1, F.col("_nc"))
                       .otherwise(F.col("contact_id"))))
    return (out.select("order_no", "buyer_id", "firm_id", "create", "email",
                       F.coalesce("contact_id", F.lit(-1)).cast("bigint").alias("contact_id")),
            new_firms, new_contacts)


# --- Outcomes --------------------------------------------------------------------------------

def billable_lines(orders: DataFrame, attrs: DataFrame, buyers: DataFrame, invoices: DataFrame,
                   classified: DataFrame) -> DataFrame:
    """Classified lines of the orders that may get an invoice: only these draw on stock."""
    routes = route_orders(orders, attrs, invoices).where("route = 'bill'")
    valid = valid_orders(orders, attrs, buyers).where("valid")
    chosen = first_pass(classified).where(F.col("first_pass").isin(list(rules.CREATED_CODES)))
    keep = routes.select("order_no").join(valid, "order_no", "left_semi").join(chosen, "order_no", "left_semi")
    return classified.join(keep, "order_no", "left_semi")


def order_outcomes(orders: DataFrame, attrs: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                   buyers: DataFrame, catalog: DataFrame, lots: DataFrame, firms: DataFrame,
                   contacts: DataFrame, invoices: DataFrame, classified: DataFrame | None = None,
                   allocated: DataFrame | None = None, party: DataFrame | None = None) -> DataFrame:
    """Final billing outcome per unprocessed order, with the first-pass code kept.

    Foreign-site orders get 99 and orders already invoiced keep their invoice
    number (route ``invoiced``).  For the rest: invalid → 4; no lines → -8;
    otherwise the first pass; a complete order whose header total differs
    from its lines becomes 5; a created code with an unresolved firm becomes
    9, else with an unresolved contact 8; then per line, in order: a split
    delivery for a non-dealer raises to 10, a schedule whose quantities
    differ from the line sets 13, a failed reservation sets 7.
    """
    routes = route_orders(orders, attrs, invoices)
    pend = pending_order_nos(orders)
    valid = valid_orders(orders, attrs, buyers).select("order_no", "valid")
    if classified is None:
        classified = materialize(classify_lines(orders, lines, line_attrs, catalog, lots))
    if allocated is None:
        allocated = stock.allocate_scheduled(billable_lines(orders, attrs, buyers, invoices, classified), lots,
                                             stock.billing_pools(lots, catalog))
    fp = first_pass(classified)
    totals = reconcile_order_totals(orders, lines).select("order_no", "equal")
    if party is None:
        party, _, _ = pending_parties(orders, attrs, firms, contacts, invoices)
    dealer = firms.select("firm_id", F.coalesce(F.array_contains("statuses", rules.DEALER_STATUS),
                                                F.lit(False)).alias("dealer"))
    second = second_pass_events(classified, allocated)
    j = (routes.join(pend, "order_no", "left_semi").join(valid, "order_no", "left")
         .join(fp, "order_no", "left").join(totals, "order_no", "left")
         .join(party.select("order_no", "firm_id", "contact_id"), "order_no", "left")
         .join(dealer, "firm_id", "left").join(second, "order_no", "left"))

    def created(c: Column) -> Column:
        return c.isin(list(rules.CREATED_CODES))

    base = (F.when(~F.coalesce("valid", F.lit(False)), F.lit(CODE_INVALID))
            .when(F.col("first_pass").isNull(), F.lit(CODE_NO_LINES))
            .when((F.col("first_pass") == CODE_COMPLETE) & ~F.coalesce("equal", F.lit(False)), F.lit(CODE_TOTALS))
            .otherwise(F.col("first_pass")))
    with_party = (F.when(created(base) & (F.coalesce("firm_id", F.lit(-1)) < 0), F.lit(CODE_NO_FIRM))
                  .when(created(base) & (F.coalesce("contact_id", F.lit(-1)) < 0), F.lit(CODE_NO_CONTACT))
                  .otherwise(base))
    non_dealer_events = F.filter(F.coalesce("_second", F.array()),
                                 lambda e: (e["code"] != CODE_SPLIT) | ~F.coalesce(F.col("dealer"), F.lit(False)))
    final = F.when(created(with_party), fold_codes(non_dealer_events, with_party)).otherwise(with_party)
    outcome = (F.when(F.col("route") == "foreign", F.lit(CODE_FOREIGN))
               .when(F.col("route") == "invoiced", F.lit(None)).otherwise(final))
    return j.select("order_no", "route", "invoice_no",
                    F.when(F.col("route") == "bill", base).alias("first_code"),
                    outcome.cast("int").alias("outcome"), "firm_id", "contact_id")


def second_pass_events(classified: DataFrame, allocated: DataFrame) -> DataFrame:
    """Per order, the sorted second-pass events of its lines.

    A short line delivered in several schedule parts is a split delivery
    (10, raise); a schedule whose total differs from the line quantity sets
    13; a line in stock at classification, or a scheduled line, that the
    allocation leaves short sets 7.
    """
    res = allocated.select("order_no", "line_no", F.col("short").alias("_short"))
    c = classified.join(res, ["order_no", "line_no"], "left")
    reservable = F.col("code").isin(CODE_COMPLETE, CODE_SLOW)
    split = F.col("schedule").isNotNull() & (schedule_part_count(F.col("schedule")) > 1)
    mismatch = F.col("schedule").isNotNull() & (schedule_total(F.col("schedule")) != F.col("quantity"))
    failed = reservable & (F.coalesce("_short", F.lit(0)) > 0)
    ev = F.filter(F.array(
        F.when(split, F.struct(F.col("line_no"), F.lit(1).alias("step"), F.lit(CODE_SPLIT).alias("code"),
                               F.lit(False).alias("overwrite"))),
        F.when(mismatch, F.struct(F.col("line_no"), F.lit(2).alias("step"), F.lit(CODE_SCHEDULE).alias("code"),
                                  F.lit(True).alias("overwrite"))),
        F.when(failed, F.struct(F.col("line_no"), F.lit(3).alias("step"), F.lit(CODE_RESERVE_FAILED).alias("code"),
                                F.lit(True).alias("overwrite")))), lambda e: e.isNotNull())
    return (c.select("order_no", F.explode(ev).alias("e")).groupBy("order_no")
            .agg(F.array_sort(F.collect_list("e")).alias("_second")))


# --- Sellers, terms, headers -------------------------------------------------------------------

def choose_seller(orders: DataFrame, attrs: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                  catalog: DataFrame, firms: DataFrame, invoices: DataFrame, party: DataFrame,
                  classified: DataFrame | None = None) -> DataFrame:
    """Seller per pending order, chosen among the sellers of past invoices.

    First match: VAT-exempt firm, private buyer (by cash or other payment),
    dealer, single-vendor order, each with the seller used most for its kind;
    else the firm's latest seller, else the one used most of all.
    ``classified`` (from :func:`classify_lines`) saves matching the lines again.
    """
    from ordermill.operators.catalog import matched_lines

    pay = attr_values(attrs, {"payment_id": rules.PAYMENT_ID_ATTR}).select("order_no", "payment_id")
    if classified is None:
        classified = matched_lines(lines.join(party.select("order_no"), "order_no", "left_semi"),
                                   line_attrs, catalog)
    matched = F.col("product_id").isNotNull()
    single = (classified.groupBy("order_no").agg(
        (F.max(matched) & F.coalesce(F.bool_and(F.when(matched, F.col("vendor_id") == rules.SINGLE_VENDOR)),
                                     F.lit(False))).alias("single_vendor")))
    terms = invoicing.firm_terms(firms)
    dealer = firms.select("firm_id", F.coalesce(F.array_contains("statuses", rules.DEALER_STATUS),
                                                F.lit(False)).alias("dealer"))
    sold = invoices.where(F.col("seller").isNotNull())
    last = sold.groupBy("firm_id").agg(F.max_by("seller", F.struct("invoice_date", "invoice_no")).alias("last_seller"))
    j = (party.select("order_no", "firm_id").join(pay, "order_no", "left").join(single, "order_no", "left")
         .join(terms, "firm_id", "left").join(dealer, "firm_id", "left").join(last, "firm_id", "left"))

    def usual(past: DataFrame) -> Column:
        """The seller on most of these invoices, as a value; ties go to the first name."""
        return past.groupBy("seller").count().orderBy(F.desc("count"), "seller").limit(1).select("seller").scalar()

    private = sold.where(F.col("firm_id") == rules.RETAIL_FIRM)
    cash = F.coalesce(F.col("payment_id") == rules.CASH_PAYMENT_ID, F.lit(False))
    paid = private.join(pay, "order_no")
    goods = sold.select("invoice_no", "seller", F.explode("lines.product_id").alias("product_id"))
    vendors = catalog.where("product_id is not null").groupBy("product_id").agg(
        F.bool_and(F.coalesce(F.col("vendor_id") == rules.SINGLE_VENDOR, F.lit(False))).alias("one"))
    one_vendor = goods.join(vendors, "product_id").groupBy("invoice_no", "seller").agg(F.bool_and("one").alias("one")).where("one")
    default = usual(sold)
    pick = (F.when(F.coalesce("no_vat", F.lit(False)), usual(sold.where("vat_rate = 0")))
            .when(F.col("firm_id") == rules.RETAIL_FIRM,
                  F.coalesce(F.when(cash, usual(paid.where(cash))).otherwise(usual(paid.where(~cash))), usual(private)))
            .when(F.coalesce("dealer", F.lit(False)), usual(sold.where("is_dealer")))
            .when(F.coalesce("single_vendor", F.lit(False)), usual(one_vendor))
            .otherwise(F.col("last_seller")))
    return j.select("order_no", "firm_id", F.coalesce(pick, default).alias("seller"))


# Delivery texts (Russian, as printed on invoices).
PICKUP_TEXT = "Самовывоз со склада"
SHIPMENT_TEXT = "Доставка: %s"
PAYER_BUYER = "Покупатель"
SPLIT_TEXT = "Срок поставки до %d дней."
DEFAULT_LEAD_TIME = "1-3 рабочих дня"


def delivery_terms(orders: DataFrame, attrs: DataFrame, split_orders: DataFrame | None = None,
                   lead_time: str = DEFAULT_LEAD_TIME) -> DataFrame:
    """Delivery terms per order: pickup or shipment, carrier, lead time, payer (none for pickups), terms and info (the customer's comment).  Orders in ``split_orders``
    get the long lead time of a split delivery."""
    first, second = rules.COMMENT_ATTRS
    p = attr_values(attrs, {"delivery": rules.DELIVERY_ATTR, "c1": first, "c2": second})
    o = first_copies(orders).select("order_no").join(p, "order_no", "left")
    if split_orders is not None:
        o = o.join(split_orders.select("order_no").distinct().withColumn("_split", F.lit(True)), "order_no", "left")
    else:
        o = o.withColumn("_split", F.lit(False))
    delivery = F.col("delivery")
    pickup = F.coalesce(delivery == rules.PICKUP_DELIVERY, F.lit(False))
    courier = F.coalesce(delivery.contains(COURIER_WORD), F.lit(False))
    carrier = F.when(~pickup & ~courier, delivery)
    comment = F.when(F.col("has_c1"), F.col("c1")).otherwise(F.col("c2"))
    lead = F.when(F.coalesce("_split", F.lit(False)), F.lit(SPLIT_TEXT % SPLIT_LEAD_DAYS)).otherwise(F.lit(lead_time))
    terms = F.concat_ws("; ", F.when(pickup, F.lit(PICKUP_TEXT)).otherwise(
        F.format_string(SHIPMENT_TEXT, F.coalesce(delivery, F.lit("")))), lead)
    info = F.coalesce(comment, F.lit(""))
    return o.select("order_no", pickup.alias("pickup"), carrier.alias("carrier"), lead.alias("lead_time"),
                    F.when(~pickup, F.lit(PAYER_BUYER)).alias("payer"), terms.alias("terms"), info.alias("info"),
                    courier.alias("courier"), F.coalesce(F.col("has_c1") | F.col("has_c2"), F.lit(False)).alias("has_comment"))


def invoice_headers(outcomes: DataFrame, orders: DataFrame, attrs: DataFrame, lines: DataFrame,
                    line_attrs: DataFrame, catalog: DataFrame, firms: DataFrame, invoices: DataFrame,
                    party: DataFrame, classified: DataFrame, as_of) -> DataFrame:
    """One header per order whose outcome created an invoice.

    Owner: for dealers or automatic invoices (first pass 1, no comment,
    courier or schedule) the firm's owner; for other first-pass-1 orders
    without a schedule the robot; otherwise the duty manager.  Numbers
    continue each owner's yearly series; the amount is the web order's total.
    An invoice that covers its order only in part is a ``draft`` for the manager.
    """
    created = outcomes.where(F.col("outcome").isin(list(rules.CREATED_CODES)))
    sched = classified.groupBy("order_no").agg(F.max(F.col("schedule").isNotNull()).alias("has_schedule"))
    terms = delivery_terms(orders, attrs, classified.where(F.col("schedule").isNotNull()))
    mgr = parties.assign_managers(firms)
    dealer = firms.select("firm_id", F.coalesce(F.array_contains("statuses", rules.DEALER_STATUS),
                                                F.lit(False)).alias("is_dealer"))
    seller = choose_seller(orders, attrs, lines, line_attrs, catalog, firms, invoices,
                           created.select("order_no", "firm_id"), classified)
    vat = invoicing.firm_terms(firms).select("firm_id", "no_vat")
    o = first_copies(orders).select("order_no", "amount")
    j = (created.select("order_no", "first_code", "outcome", "firm_id", "contact_id")
         .join(o, "order_no", "inner").join(sched, "order_no", "left").join(terms, "order_no", "left")
         .join(mgr, "firm_id", "left").join(dealer, "firm_id", "left")
         .join(seller.select("order_no", "seller"), "order_no", "left").join(vat, "firm_id", "left"))
    has_sched = F.coalesce("has_schedule", F.lit(False))
    automatic = ((F.col("first_code") == CODE_COMPLETE) & ~F.coalesce("has_comment", F.lit(False))
                 & ~F.coalesce("courier", F.lit(False)) & ~has_sched)
    is_dealer = F.coalesce("is_dealer", F.lit(False))
    owner = (F.when(is_dealer | automatic, F.coalesce("owner", F.lit(rules.ROBOT_MANAGER)))
             .when((F.col("first_code") == CODE_COMPLETE) & ~has_sched, F.lit(rules.ROBOT_MANAGER))
             .otherwise(F.coalesce("duty", F.lit(rules.ROBOT_MANAGER))))
    j = j.withColumn("owner", owner.cast("int")).withColumn("automatic", automatic)
    numbered = number_invoices(j, invoices, as_of)
    vat_rate = F.when(F.coalesce("no_vat", F.lit(False)), F.lit(0)).otherwise(F.lit(rules.DEFAULT_VAT))
    return numbered.select(
        "invoice_no", "order_no", "firm_id", "contact_id", "owner", "seller",
        F.lit(as_of).cast("date").alias("invoice_date"), F.col("amount").cast("decimal(19,4)").alias("amount"),
        vat_rate.cast("int").alias("vat_rate"), is_dealer.alias("is_dealer"), F.lit(True).alias("is_internet"),
        "first_code", "outcome", "automatic", "courier", "has_comment", F.col("has_schedule").alias("has_schedule"),
        "terms", "info", "carrier", "lead_time", "payer", "overflow", (F.col("outcome") != CODE_COMPLETE).alias("draft"))


def number_invoices(headers: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """Add ``invoice_no`` (and ``overflow``): per owner, continuing the owner's yearly series
    in ascending order number.  Ranks come from the distributed numbering per owner."""
    owners = headers.select(F.col("owner").alias("manager")).distinct()
    last = invoicing.last_serials(invoices, owners, as_of).withColumnRenamed("manager", "owner")
    ranked = number_rows(headers, ["owner", "order_no"], "_gr")
    first = ranked.groupBy("owner").agg(F.min("_gr").alias("_first"))
    j = ranked.join(first, "owner", "inner").join(last, "owner", "inner")
    seq = (F.col("_last") + F.col("_gr") - F.col("_first") + 1).cast("int")
    return (j.withColumn("_seq", seq)
            .withColumn("invoice_no", (F.col("_base") + F.col("_seq")).cast("bigint"))
            .withColumn("overflow", F.col("_seq") > rules.INVOICE_SERIAL_SPAN - 1)
            .drop("_gr", "_first", "_last", "_base", "_seq"))


def withheld_invoices(headers: DataFrame) -> DataFrame:
    """Non-dealer invoices of first-pass-1 orders held back from the customer.

    Code 100 + 1 (comment) + 4 (courier) + 8 (schedule); the number is
    negated when the final outcome is not complete.
    """
    h = headers.where(~F.col("is_dealer") & (F.col("first_code") == CODE_COMPLETE) & ~F.col("automatic"))
    code = (F.lit(rules.WITHHELD_BASE)
            + F.when(F.coalesce("has_comment", F.lit(False)), HOLD_COMMENT).otherwise(0)
            + F.when(F.coalesce("courier", F.lit(False)), HOLD_COURIER).otherwise(0)
            + F.when(F.coalesce("has_schedule", F.lit(False)), HOLD_SCHEDULE).otherwise(0))
    reasons = F.concat_ws("; ", F.when(F.col("has_comment"), F.lit("комментарий покупателя")),
                          F.when(F.col("courier"), F.lit("курьерская доставка")),
                          F.when(F.col("has_schedule"), F.lit("поставка по графику")))
    number = F.when(F.col("outcome") == CODE_COMPLETE, F.col("invoice_no")).otherwise(-F.col("invoice_no"))
    return h.select("order_no", number.alias("invoice_no"), code.cast("int").alias("reason_code"),
                    reasons.alias("reason"))


# Unit code of pieces, used when neither the catalog nor the line gives one.
DEFAULT_UNIT = rules.PIECE_UNIT
IN_STOCK_TEXT = "в наличии"


def invoice_line_drafts(headers: DataFrame, attrs: DataFrame, firms: DataFrame, classified: DataFrame) -> DataFrame:
    """Invoice lines per new invoice: position, product, catalog name and unit (site name
    and unit for unmatched lines), quantity, prices, and the schedule or "in stock".
    Orders paid online carry the names that print on the fiscal receipt."""
    fterms = invoicing.firm_terms(firms).select("firm_id", F.col("firm_disc").alias("_fd"))
    online = (attr_values(attrs, {"payment_id": rules.PAYMENT_ID_ATTR})
              .select("order_no", (F.col("payment_id") == rules.FISCAL_PAYMENT_ID).alias("_online")))
    h = (headers.select("order_no", "invoice_no", "firm_id", "vat_rate").join(fterms, "firm_id", "left")
         .join(online, "order_no", "left"))
    j = classified.join(h, "order_no", "inner")
    prod_disc = F.when(F.coalesce("is_dealer", F.lit(False)), F.coalesce("prod_discount", F.lit(0))).otherwise(0)
    disc = F.least(F.coalesce("_fd", F.lit(0)), prod_disc)
    gross, net = invoicing.price_expr(F.col("list_price"), disc, F.col("vat_rate"))
    matched = F.col("product_id").isNotNull()
    numbered = j.withColumn("position", F.row_number().over(
        Window.partitionBy("invoice_no").orderBy("line_no")))
    return numbered.select(
        "invoice_no", "order_no", "line_no", F.col("position").cast("int"), "product_id",
        F.when(F.col("_online"), documents.fiscal_name(F.col("variant")))
        .when(matched, F.col("cat_name")).otherwise(F.col("name")).alias("name"),
        F.coalesce(F.when(matched, F.col("cat_unit")), F.col("unit_code"), F.lit(DEFAULT_UNIT)).alias("unit_code"),
        "quantity", F.when(matched, net).alias("net_price"), F.when(matched, gross).alias("gross_price"),
        (-disc).cast("int").alias("discount"),
        F.coalesce("schedule", F.when(matched, F.lit(IN_STOCK_TEXT))).alias("lead_time"))


# --- Audit -----------------------------------------------------------------------------------

# Audit texts (Russian, as written to the billing log).
AUDIT_TEXT = {
    CODE_COMPLETE: "счёт создан", CODE_UNMATCHED: "позиция не найдена в каталоге",
    CODE_INVALID: "заказ отменён или неполон", CODE_TOTALS: "сумма заказа не равна сумме позиций",
    CODE_SHORT: "недостаточно на складе", CODE_RESERVE_FAILED: "резерв не поставлен",
    CODE_NO_CONTACT: "контакт не найден", CODE_NO_FIRM: "фирма не найдена",
    CODE_SPLIT: "поставка частями", CODE_STOPPED: "позиция в стоп-листе",
    CODE_SCHEDULE: "график поставки не совпадает с количеством", CODE_SLOW: "требует сборки",
    CODE_FOREIGN: "заказ другого сайта", CODE_NO_LINES: "в заказе нет позиций",
}


def _audit_text(code: Column) -> Column:
    m = F.create_map(*[x for k, v in AUDIT_TEXT.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(m, code), F.format_string("код %d", code))


def billing_audit_log(outcomes: DataFrame, classified: DataFrame, as_of) -> DataFrame:
    """Log rows of a billing run: per line its verdict and availability, then the order-level
    outcome (SKU ``-1``), numbered per order in run order."""
    line_rows = classified.select("order_no", "line_no", "sku", "code", "available")
    order_rows = (outcomes.where(F.col("outcome").isNotNull())
                  .select("order_no", F.lit(1 << 30).alias("line_no"), F.lit("-1").alias("sku"),
                          F.col("outcome").alias("code"), F.lit(None).cast(QTY).alias("available")))
    rows = line_rows.unionByName(order_rows)
    w = Window.partitionBy("order_no").orderBy("line_no")
    return rows.select("order_no", F.row_number().over(w).cast("int").alias("seq"),
                       F.lit(as_of).cast("timestamp_ntz").alias("logged_at"), "sku",
                       _audit_text(F.col("code")).alias("text"), F.col("code").cast("int"), "available")


# --- The whole run ---------------------------------------------------------------------------

def billing_core(t, as_of: dt.datetime) -> dict[str, DataFrame]:
    """The shared stages of a billing run: classified lines, their allocation, the
    parties (with new firms and contacts), outcomes and invoice headers."""
    classified = materialize(classify_lines(t.shop_orders, t.order_lines, t.line_attrs, t.catalog,
                                            t.stock_lots))
    allocated = stock.allocate_scheduled(
        billable_lines(t.shop_orders, t.order_attrs, t.web_buyers, t.invoices, classified), t.stock_lots,
        stock.billing_pools(t.stock_lots, t.catalog))
    found, new_firms, new_contacts = pending_parties(t.shop_orders, t.order_attrs, t.firms, t.contacts,
                                                     t.invoices)
    outcomes = materialize(order_outcomes(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs,
                                          t.web_buyers, t.catalog, t.stock_lots, t.firms, t.contacts,
                                          t.invoices, classified, allocated, found))
    party = outcomes.select("order_no", "firm_id", "contact_id")
    headers = materialize(invoice_headers(outcomes, t.shop_orders, t.order_attrs, t.order_lines,
                                          t.line_attrs, t.catalog, t.firms, t.invoices, party,
                                          classified, as_of))
    return {"classified": classified, "allocated": allocated, "new_firms": new_firms,
            "new_contacts": new_contacts, "outcomes": outcomes, "headers": headers}


def bill_orders(t, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Bill every pending order of the tables ``t`` (attribute access by table name).

    Returns the outcome per order and every output table: invoices (status 0
    when a customer message is queued), invoice lines, new firms and contacts,
    reservations, withheld invoices, customer messages and outbox, partial
    billing notices, owner notices and audit rows.
    """
    core = billing_core(t, as_of)
    classified, allocated, outcomes, headers = (core["classified"], core["allocated"], core["outcomes"],
                                                core["headers"])
    new_firms, new_contacts = core["new_firms"], core["new_contacts"]
    drafts = invoice_line_drafts(headers, t.order_attrs, t.firms, classified)
    held = withheld_invoices(headers)
    # Customer messages are decided on the final outcome and the new invoices.
    new_inv = headers.select("invoice_no", "order_no", "firm_id", "contact_id", "owner", "amount",
                             "seller", "invoice_date", "is_dealer", F.lit(1).alias("status"))
    fc = first_copies(t.shop_orders).drop("outcome").join(
        outcomes.select("order_no", "outcome"), "order_no", "inner")
    decisions = messages.message_decisions(fc, t.order_attrs, new_inv)
    # A queued customer message sets the invoice status to 0 (waiting to be sent).
    queued = decisions.where("queued").select("invoice_no", F.lit(True).alias("_queued"))
    invoices_out = (headers.join(queued, "invoice_no", "left")
                    .withColumn("status", F.when(F.col("_queued"), F.lit(0)).otherwise(F.lit(1)))
                    .drop("_queued"))
    # Holds of lines whose order got an invoice; the others are released with the run.
    reservations = stock.reservation_rows_of(
        allocated.join(headers.select("order_no", "invoice_no"), "order_no", "inner"), as_of)
    # New firms and contacts are kept only where an invoice was made for them.
    billed = headers.select("order_no")
    firms_out = new_firms.join(billed, "order_no", "left_semi")
    contacts_out = new_contacts.join(billed, "order_no", "left_semi")
    audit = materialize(billing_audit_log(outcomes, classified, as_of))
    # Notices for the run: partial billing to the customer, every new invoice to its owner.
    line_struct = F.struct("position", "product_id", "name", "unit_code", "quantity",
                           F.col("net_price").cast("decimal(19,4)").alias("net_price"),
                           F.col("gross_price").cast("decimal(19,4)").alias("gross_price"), "discount")
    # For the partial notice, an invoice line counts as reserved when its hold covers it.
    covered = allocated.where((F.col("short") <= 0) & (F.size("holds") > 0)).select("order_no", "line_no")
    reserved = drafts.join(covered, ["order_no", "line_no"], "left_semi")
    with_lines = new_inv.join(reserved.groupBy("invoice_no").agg(F.collect_list(line_struct).alias("lines")),
                              "invoice_no", "left")
    partial = documents.partial_messages(fc, t.order_attrs, t.order_lines, t.line_attrs, with_lines,
                                         reserved.select("order_no", "line_no"))
    notices = documents.manager_notifications(fc, audit, new_inv, decisions)
    return {
        "outcomes": outcomes, "invoices": invoices_out, "invoice_lines": drafts, "withheld": held,
        "new_firms": firms_out, "new_contacts": contacts_out,
        "messages": decisions, "outbox": messages.outbox(decisions),
        "partial_messages": partial, "manager_notifications": notices,
        "reservations": reservations, "audit": audit,
    }


# --- Check SQL (DuckDB) -----------------------------------------------------------

CLASSIFY_LINES_SQL = """
WITH pend AS (SELECT order_no FROM shop_orders GROUP BY order_no HAVING bool_and(outcome = 0)),
c AS (
  SELECT order_no, item_id, value AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_CODE') WHERE rn = 1),
t AS (
  SELECT order_no, item_id, value AS sched FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#TIME_QNT') WHERE rn = 1),
s AS (
  SELECT l.*,
    CASE WHEN contains(l.name, ':') THEN
           CASE WHEN contains(l.name, ': ') THEN trim(regexp_extract(l.name, '^.*: (.*)$', 1)) END
         ELSE lpad(trim(c.code), 12, '0') END AS sku
  FROM order_lines l JOIN pend USING (order_no) LEFT JOIN c USING (order_no, item_id)),
f AS (SELECT product_id, sum(on_hand - reserved) AS free FROM stock_lots
      WHERE expected_at IS NULL AND quality = 0 AND warehouse IN (2, 5, 14) GROUP BY product_id),
m AS (
  SELECT s.order_no, s.line_no, s.quantity, cat.product_id, cat.family_id, cat.stop, t.sched,
    CASE WHEN cat.product_id IS NOT NULL
         THEN CAST(coalesce(f.free, 0) + coalesce(cat.buildable, 0) AS DECIMAL(18,3)) END AS available
  FROM s LEFT JOIN catalog cat ON cat.sku = lpad(s.sku, 12, '0')
  LEFT JOIN f ON f.product_id = cat.product_id
  LEFT JOIN t ON t.order_no = s.order_no AND t.item_id = s.item_id)
SELECT order_no, line_no, available,
  CAST(CASE WHEN product_id IS NULL THEN 2
       WHEN quantity <= available THEN CASE WHEN coalesce(family_id = 110021, false) THEN 15 ELSE 1 END
       WHEN stop IS NOT NULL THEN 11
       WHEN sched IS NOT NULL THEN 1 ELSE 6 END AS INTEGER) AS code,
  product_id IS NOT NULL AND NOT (quantity <= available) AND stop IS NOT NULL AS overwrite,
  CASE WHEN product_id IS NOT NULL AND NOT (quantity <= available) THEN sched END AS schedule
FROM m
"""

DELIVERY_TERMS_SQL = """
WITH o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1),
a AS (
  SELECT order_no, name, trim(value) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, name ORDER BY loaded_at, pos) AS _rn
    FROM order_attrs) WHERE _rn = 1),
p AS (SELECT o.order_no,
    max(CASE WHEN name = 'Способ доставки' THEN value END) AS delivery,
    bool_or(name = 'Комментарии покупателя') AS h1,
    max(CASE WHEN name = 'Комментарии покупателя' THEN value END) AS c1,
    bool_or(name = 'Комментарий покупателя') AS h2,
    max(CASE WHEN name = 'Комментарий покупателя' THEN value END) AS c2
  FROM o LEFT JOIN a USING (order_no) GROUP BY o.order_no),
q AS (SELECT *, coalesce(delivery = 'Самовывоз', false) AS pickup,
        coalesce(contains(delivery, 'урьер'), false) AS courier,
        CASE WHEN h1 THEN c1 ELSE c2 END AS comment FROM p)
SELECT order_no, pickup,
  CASE WHEN NOT pickup AND NOT courier THEN delivery END AS carrier,
  '1-3 рабочих дня' AS lead_time, CASE WHEN NOT pickup THEN 'Покупатель' END AS payer,
  concat_ws('; ', CASE WHEN pickup THEN 'Самовывоз со склада'
                              ELSE 'Доставка: ' || coalesce(delivery, '') END, '1-3 рабочих дня') AS terms,
  coalesce(comment, '') AS info,
  courier, coalesce(h1 OR h2, false) AS has_comment
FROM q
"""
