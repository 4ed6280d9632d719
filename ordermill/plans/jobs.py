"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet dataset per table (``<root>/<table>.parquet``).
The jobs read only what they need; Catalyst prunes columns and pushes
filters into the scans.  Parameters that the business rules fix are given
their usual defaults here; the operator functions take them explicitly.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import catalog as cat
from ordermill.operators import orders as ords
from ordermill.operators import baskets, documents, fulfilment, identities, invoicing, messages, parties, reports, sellers, stock
from ordermill.functions import schedules
from ordermill.plans import billing, ingest
from ordermill.session import checkpoint_dir, materialize
from ordermill.sources import feed, store
from ordermill.sources.tables import Tables

DEFAULT_SINCE = dt.datetime(2016, 1, 1)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# --- Orders and attributes --------------------------------------------------------

def reconcile_order_totals(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.reconcile_order_totals(t.shop_orders, t.order_lines)


def pivot_order_attrs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.pivot_order_attrs(t.shop_orders, t.order_attrs)


def active_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.active_orders(t.shop_orders, t.order_attrs)


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.valid_orders(t.shop_orders, t.order_attrs, t.web_buyers)


def order_emails(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.order_emails(t.shop_orders, t.order_attrs)


def payment_flags(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.payment_flags(t.shop_orders, t.order_attrs)


def route_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ords.route_orders(t.shop_orders, t.order_attrs, t.invoices)


def label_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ords.label_outcomes(_t(spark, root).shop_orders)


# --- Catalog ----------------------------------------------------------------------

def line_skus(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    # A name with a colon settles the SKU, so without attributes to join those lines need no shuffle.
    # Any other name says nothing about it and need not travel with its line.
    in_name = F.coalesce(F.col("name").contains(":"), F.lit(False))
    named = cat.line_skus(t.order_lines.where(in_name), t.line_attrs.where(F.lit(False)))
    plain = cat.line_skus(t.order_lines.where(~in_name).withColumn("name", F.lit("")), t.line_attrs)
    columns = ["order_no", "line_no", "item_id", "sku"]
    return named.select(columns).unionByName(plain.select(columns))


def match_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.match_lines(t.order_lines, t.line_attrs, t.catalog)


def variant_names(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.variant_names(t.order_lines, t.line_attrs)


def product_flags(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_flags(_t(spark, root).catalog)


def import_or_dealer_goods(spark: SparkSession, root: str) -> DataFrame:
    return cat.import_or_dealer_goods(_t(spark, root).catalog)


def order_sync_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.order_sync_coverage(t.order_lines, t.catalog)


def unsynced_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.unsynced_lines(ords.first_copies(t.shop_orders), t.order_lines, t.line_attrs,
                              t.catalog, DEFAULT_SINCE)


def skipped_skus(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cat.skipped_skus(t.audit_log, t.catalog, DEFAULT_SINCE)


# --- Stock --------------------------------------------------------------------------

def usable_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock.usable_stock(_t(spark, root).stock_lots)


def stock_on_hand(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_on_hand(_t(spark, root).stock_lots)


def nonstandard_stock(spark: SparkSession, root: str) -> DataFrame:
    return stock.nonstandard_stock(_t(spark, root).stock_lots)


def warehouse_imbalance(spark: SparkSession, root: str) -> DataFrame:
    return stock.warehouse_imbalance(_t(spark, root).stock_lots)


def stock_sufficiency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.stock_sufficiency(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def product_demand_vs_stock(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.product_demand_vs_stock(t.shop_orders, t.order_lines, t.line_attrs, t.catalog,
                                         t.stock_lots)


def allocate_pieces(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.allocate_pieces(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def allocate_lengths(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.allocate_lengths(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def allocate_incoming(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.allocate_incoming(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def reserve_lines(spark: SparkSession, root: str) -> DataFrame:
    """Allocate pending lines, store one reservation row per hold, and return each line's shortfall."""
    t = _t(spark, root)
    allocated = stock.allocate_matched(
        stock.pending_lines(t.shop_orders, t.order_lines, t.line_attrs, t.catalog), t.stock_lots)
    as_of = latest_load(spark, root)
    _store_run(spark, root, "reserve_lines", as_of, {"reservations": stock.reservation_rows_of(allocated, as_of)})
    return allocated.select("order_no", "line_no", "method", "short")


def reserve_schedules(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return stock.reserve_schedules(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def explode_schedules(spark: SparkSession, root: str) -> DataFrame:
    return schedules.explode_schedules(_t(spark, root).line_attrs)


def schedule_quantities(spark: SparkSession, root: str) -> DataFrame:
    return schedules.schedule_quantities(_t(spark, root).line_attrs)


# --- Reports ----------------------------------------------------------------------------

REPORT_START = dt.datetime(2017, 1, 1)
REPORT_END = dt.datetime(2018, 1, 1)


def failed_order_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.failed_order_report(_t(spark, root).audit_log, REPORT_START, REPORT_END)


def order_audit_trails(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_audit_trails(_t(spark, root).audit_log, "partial", REPORT_START, REPORT_END)


def withheld_invoice_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.withheld_invoice_report(_t(spark, root).audit_log, REPORT_START, REPORT_END)


def billing_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.billing_summary(t.shop_orders, t.order_attrs, t.invoices,
                                   REPORT_START.date(), (REPORT_END - dt.timedelta(days=1)).date())


def daily_outcome_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_outcome_funnel(_t(spark, root).shop_orders)


def late_loads(spark: SparkSession, root: str) -> DataFrame:
    return reports.late_loads(_t(spark, root).shop_orders)


def buyer_order_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.buyer_order_history(_t(spark, root).shop_orders)


def approx_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_buyers_by_month(_t(spark, root).shop_orders)


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_line_amount_quantiles(_t(spark, root).order_lines)


def latest_load(spark: SparkSession, root: str) -> dt.datetime:
    """The latest order load time: the "now" of jobs that look back from today."""
    return _t(spark, root).shop_orders.agg(F.max("loaded_at")).first()[0]


def recent_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_orders(_t(spark, root).shop_orders, latest_load(spark, root))


def missing_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return reports.missing_order_ids(_t(spark, root).shop_orders)


def refetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.refetch_requests(reports.missing_order_ids(_t(spark, root).shop_orders))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.constraint_violations(t.shop_orders, t.web_buyers, t.order_attrs, t.order_lines,
                                         t.line_attrs)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.order_details(t.shop_orders, t.order_lines, t.line_attrs, t.order_attrs)


def orders_invoiced_twice(spark: SparkSession, root: str) -> DataFrame:
    return reports.orders_invoiced_twice(_t(spark, root).invoices, DEFAULT_SINCE.date())


def last_invoice_per_firm(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.last_invoice_per_firm(t.firms, t.invoices)


def quick_order_payments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.quick_order_payments(t.invoices, t.order_attrs, DEFAULT_SINCE.date())


def invoice_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.invoice_details(t.invoices, t.contacts)


# --- Parties ----------------------------------------------------------------------------

def clean_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return parties.clean_tax_ids(_t(spark, root).web_buyers)


def normalize_legal_names(spark: SparkSession, root: str) -> DataFrame:
    return parties.normalize_legal_names(_t(spark, root).firms)


def legal_name_drift(spark: SparkSession, root: str) -> DataFrame:
    return parties.legal_name_drift(_t(spark, root).firms)


def vat_exemptions(spark: SparkSession, root: str) -> DataFrame:
    return parties.vat_exemptions(_t(spark, root).firms)


def assign_managers(spark: SparkSession, root: str) -> DataFrame:
    return parties.assign_managers(_t(spark, root).firms)


def duplicate_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    return parties.duplicate_tax_ids(_t(spark, root).firms, "pair")


def dormant_duplicate_firms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.dormant_duplicate_firms(t.firms, t.invoices)


def active_duplicate_firms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.active_duplicate_firms(t.firms, t.invoices, dt.date(2017, 1, 1))


def match_firms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.match_firms(parties.order_tax_keys(t.shop_orders, t.order_attrs), t.firms, t.invoices)


def resolve_firms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.resolve_firms(t.shop_orders, t.order_attrs, t.firms, t.invoices)


def create_firms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    resolved = parties.resolve_firms(t.shop_orders, t.order_attrs, t.firms, t.invoices)
    return parties.create_firms(resolved, t.order_attrs, t.firms)


def resolve_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.resolve_contacts(t.shop_orders, t.order_attrs, t.contacts, t.invoices)


def personal_buyers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.personal_buyers(t.shop_orders, t.order_attrs, t.web_buyers)


def orders_without_tax_id(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.orders_without_tax_id(t.shop_orders, t.order_attrs, t.web_buyers)


def contact_name_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.contact_name_mismatches(t.web_buyers, t.contacts)


def buyers_at(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.buyers_at(t.shop_orders, t.web_buyers)


def sync_retail_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.sync_retail_contacts(t.web_buyers, t.shop_orders, t.order_attrs, t.contacts)


def maintain_contact_bridge(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return parties.maintain_contact_bridge(t.firms, t.contacts, t.web_buyers)


# --- Invoicing ----------------------------------------------------------------------------

def price_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return invoicing.price_lines(t.order_lines, t.line_attrs, t.catalog, t.firms, t.invoices)


def dealer_discounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return invoicing.dealer_discounts(t.order_lines, t.line_attrs, t.catalog, t.firms, t.invoices)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    return invoicing.invoice_totals(_t(spark, root).invoices)


def invoice_counters(spark: SparkSession, root: str) -> DataFrame:
    return invoicing.invoice_counters(_t(spark, root).invoices, latest_load(spark, root))


def assign_invoice_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return invoicing.assign_invoice_numbers(t.shop_orders, t.invoices, latest_load(spark, root))


def format_invoice_fields(spark: SparkSession, root: str) -> DataFrame:
    return invoicing.format_invoice_fields(_t(spark, root).invoices)


def amounts_in_words(spark: SparkSession, root: str) -> DataFrame:
    return invoicing.amounts_in_words(_t(spark, root).invoices)


def quantities_in_words(spark: SparkSession, root: str) -> DataFrame:
    return invoicing.quantities_in_words(_t(spark, root).order_lines)


# --- Feed ---------------------------------------------------------------------------------

def store_root(spark: SparkSession, root: str) -> str:
    """Where the feed jobs keep their staging batches: under the session's shared
    checkpoint folder, one folder per source table folder."""
    tag = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/ordermill-store-{tag}"


def repair_feed(spark: SparkSession, root: str) -> DataFrame:
    return feed.repair_report(_t(spark, root).feed_files)


def parse_feed_documents(spark: SparkSession, root: str) -> DataFrame:
    return feed.parse_feed_documents(feed.documents(_t(spark, root).feed_files))


def extract_buyers(spark: SparkSession, root: str) -> DataFrame:
    return feed.extract_buyers(feed.documents(_t(spark, root).feed_files))


def extract_orders(spark: SparkSession, root: str) -> DataFrame:
    return feed.extract_orders(feed.documents(_t(spark, root).feed_files))


def extract_order_attrs(spark: SparkSession, root: str) -> DataFrame:
    return feed.extract_order_attrs(feed.documents(_t(spark, root).feed_files))


def extract_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed.extract_lines(feed.documents(_t(spark, root).feed_files))


def extract_line_attrs(spark: SparkSession, root: str) -> DataFrame:
    return feed.extract_line_attrs(feed.documents(_t(spark, root).feed_files))


def discover_feed_columns(spark: SparkSession, root: str) -> DataFrame:
    return feed.discover_feed_columns(_t(spark, root).feed_files)


def new_orders(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    winners = ingest.new_orders(feed.documents(t.feed_files), t.shop_orders)
    return winners.select("order_no", "file_id", "doc_pos", F.col("doc")[feed.VERSION_TAG].alias("version"))


def _store_run(spark: SparkSession, root: str, job: str, as_of: dt.datetime, tables: dict[str, DataFrame]) -> None:
    """Store what a job writes as one committed batch named for its time; the same run again changes nothing."""
    target = f"{store_root(spark, root)}/{job}"
    bid = as_of.strftime("%Y%m%dT%H%M%S")
    if store.is_committed(spark, target, bid):
        return
    for name, df in tables.items():
        store.write_batch(df, target, name, bid)
    store.commit(spark, target, bid, list(tables))


def upsert_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Merge the buyers of new feed orders into the stored ones and store the merged table with its load time."""
    t = _t(spark, root)
    winners = materialize(ingest.new_orders(feed.documents(t.feed_files), t.shop_orders))
    incoming = feed.extract_buyers(winners).join(
        winners.select("file_id", "doc_pos", "received_at"), ["file_id", "doc_pos"], "inner")
    merged = materialize(ingest.upsert_buyers(incoming, t.web_buyers))
    as_of = t.feed_files.agg(F.max("received_at")).first()[0]
    if as_of is not None:
        _store_run(spark, root, "upsert_buyers", as_of,
                   {"buyers": merged.withColumn("loaded_at", F.lit(as_of).cast("timestamp_ntz"))})
    return merged


def ingest_order_feed(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return ingest.ingest_order_feed(spark, t.feed_files, t.shop_orders, t.web_buyers,
                                    store_root(spark, root))


# --- Customers ------------------------------------------------------------------------------

def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Which buyers, contacts and firms are one customer."""
    t = _t(spark, root)
    return identities.customer_identities(t.web_buyers, t.contacts, t.firms)


def merge_duplicate_firms(spark: SparkSession, root: str) -> DataFrame:
    """Merge firms with the same tax ids: store contacts and invoices with their master's
    number and firms with their masters marked, published together, and return who went where."""
    t = _t(spark, root)
    plan = materialize(identities.merge_plan(t.firms, t.contacts, t.invoices))
    _store_run(spark, root, "merge_duplicate_firms", latest_load(spark, root),
               {"contacts": identities.move_to_masters(t.contacts, plan),
                "invoices": identities.move_to_masters(t.invoices, plan), "firms": identities.mark_masters(t.firms, plan)})
    return plan


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """The ten products most often ordered with each product."""
    t = _t(spark, root)
    return baskets.products_bought_together(t.order_lines, t.line_attrs, t.catalog)


def reconcile_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    """Goods ordered, invoiced and shipped per web order and product."""
    t = _t(spark, root)
    return fulfilment.reconcile_fulfilment(t.order_lines, t.line_attrs, t.catalog, t.invoices, t.goods_moves)


def order_timelines(spark: SparkSession, root: str) -> DataFrame:
    """The time of every stage of each web order."""
    t = _t(spark, root)
    return fulfilment.order_timelines(t.shop_orders, t.invoices, t.contact_log, t.goods_moves)


# --- Billing --------------------------------------------------------------------------------

def classify_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.classify_lines(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots).select(
        "order_no", "line_no", "available", "code", "overwrite", "schedule")


def order_outcomes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.order_outcomes(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs, t.web_buyers,
                                  t.catalog, t.stock_lots, t.firms, t.contacts, t.invoices)


def _core(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return billing.billing_core(_t(spark, root), latest_load(spark, root))


def invoice_headers(spark: SparkSession, root: str) -> DataFrame:
    return _core(spark, root)["headers"]


def withheld_invoices(spark: SparkSession, root: str) -> DataFrame:
    return billing.withheld_invoices(_core(spark, root)["headers"])


def invoice_line_drafts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    core = _core(spark, root)
    return billing.invoice_line_drafts(core["headers"], t.order_attrs, t.firms, core["classified"])


def billing_audit_log(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    as_of = latest_load(spark, root)
    classified = billing.classify_lines(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)
    outcomes = billing.order_outcomes(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs, t.web_buyers,
                                      t.catalog, t.stock_lots, t.firms, t.contacts, t.invoices)
    return billing.billing_audit_log(outcomes, classified, as_of)


def choose_seller(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    out = billing.order_outcomes(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs, t.web_buyers,
                                 t.catalog, t.stock_lots, t.firms, t.contacts, t.invoices)
    party = out.where(F.col("route") == "bill").select("order_no", "firm_id")
    return billing.choose_seller(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs, t.catalog,
                                 t.firms, t.invoices, party)


def delivery_terms(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return billing.delivery_terms(t.shop_orders, t.order_attrs)


def customer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decide the customer messages; store the outbox and status 0 for invoices whose message is queued."""
    t = _t(spark, root)
    decided = materialize(messages.message_decisions(ords.first_copies(t.shop_orders), t.order_attrs, t.invoices))
    waiting = decided.where("queued").select("invoice_no", F.lit(0).alias("status"))
    _store_run(spark, root, "customer_messages", latest_load(spark, root),
               {"outbox": messages.outbox(decided), "invoice_status": waiting})
    return decided.select("order_no", "invoice_no", "msg_type", "queued")


def attachment_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    d = messages.message_decisions(ords.first_copies(t.shop_orders), t.order_attrs, t.invoices)
    return messages.attachment_manifest(d).select("invoice_no", "doc")


def staff_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return messages.staff_alerts(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.invoices)


def bill_pending_orders(spark: SparkSession, root: str) -> DataFrame:
    """Run billing over all pending orders, store every output table as one committed
    batch, and return the outcome per order with its new invoice number."""
    as_of = latest_load(spark, root)
    out = billing.bill_orders(_t(spark, root), as_of)
    _store_run(spark, root, "billing", as_of, out)
    return (out["outcomes"].join(out["invoices"].select("order_no", F.col("invoice_no").alias("new_invoice_no"),
                                                        "owner", "seller"), "order_no", "left"))


# --- Documents and notices --------------------------------------------------------------

def invoice_documents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.invoice_documents(t.invoices, t.firms, t.contacts, t.shop_orders, t.seller_details, t.staff)


def order_form_documents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.order_form_documents(t.invoices, t.firms, t.contacts, t.shop_orders, t.seller_details, t.staff)


def bank_slip_documents(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.bank_slip_documents(t.invoices, t.firms, t.seller_details, t.staff)


def bank_slip_pages(spark: SparkSession, root: str) -> DataFrame:
    """A printable payment slip per invoice, as an SVG page."""
    return documents.bank_slip_pages(bank_slip_documents(spark, root))


def invoice_manager_contacts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sellers.invoice_manager_contacts(t.invoices, t.firms, t.shop_orders, t.staff)


def current_seller_details(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sellers.current_seller_details(t.invoices, t.seller_details, t.staff)


def invoice_creators(spark: SparkSession, root: str) -> DataFrame:
    return sellers.invoice_creators(_t(spark, root).staff)


def notification_latency(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sellers.notification_latency(t.shop_orders, t.invoices, t.contact_log)


def default_lead_times(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.default_lead_times(t.shop_orders, t.order_lines)


def fiscal_names(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.fiscal_names(t.order_lines, t.line_attrs, t.catalog)


def item_status_lists(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.item_status_lists(t.shop_orders, t.order_lines, t.line_attrs, t.catalog, t.stock_lots)


def partial_messages(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.partial_messages(t.shop_orders, t.order_attrs, t.order_lines, t.line_attrs, t.invoices)


def manager_notifications(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    d = messages.message_decisions(ords.first_copies(t.shop_orders), t.order_attrs, t.invoices)
    return documents.manager_notifications(t.shop_orders, t.audit_log, t.invoices, d)


def top_up_reservations(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return documents.top_up_reservations(t.invoices, t.catalog, t.stock_lots, t.goods_moves)


def feed_file_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_file_report(_t(spark, root).feed_files)


def repeated_feed_orders(spark: SparkSession, root: str) -> DataFrame:
    return feed.repeated_feed_orders(feed.documents(_t(spark, root).feed_files))


def duplicate_inns(spark: SparkSession, root: str) -> DataFrame:
    return parties.duplicate_tax_ids(_t(spark, root).firms, "inn")
