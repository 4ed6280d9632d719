"""Stock views, demand against stock, and reservation of stock and supply.

Lots are fixed master data; order lines are the data that grows.  Demand is
always aggregated or allocated per product with the hot product split into
order-number buckets (see :mod:`ordermill.functions.allocation`), and lots
are pooled or ranked per product before they meet the demand.
"""

from __future__ import annotations

import functools
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import rules
from ordermill.functions import allocation
from ordermill.functions.schedules import explode_parts
from ordermill.operators.catalog import first_line_attr, matched_lines
from ordermill.operators.orders import pending_order_nos
from ordermill.session import materialize

QTY = "decimal(18,3)"
# Order numbers per allocation bucket: a hot product's demand is windowed in
# slices of this many order numbers, each in its own task.
ORDERS_PER_BUCKET = 100_000
# Cable lines of one product that one task cuts before the rest are looked at again.
LINES_PER_WALK = 500_000


def _free() -> F.Column:
    return (F.col("on_hand") - F.col("reserved")).cast(QTY)


def on_hand_lots(lots: DataFrame) -> DataFrame:
    """Lots physically in stock (no expected date), with ``free``."""
    return lots.where(F.col("expected_at").isNull()).withColumn("free", _free())


def usable_stock(lots: DataFrame, user_id: int = rules.ROBOT_USER) -> DataFrame:
    """Lots a user may draw on: warehouses 2, 5, 14, and 49 for anyone but the robot."""
    whs = list(rules.BILLING_WAREHOUSES) + ([] if user_id == rules.ROBOT_USER
                                            else [rules.STAFF_WAREHOUSE])
    return (on_hand_lots(lots).where(F.col("warehouse").isin(whs))
            .select("lot_id", "product_id", "warehouse", "quality", "note", "free"))


def good_lots(lots: DataFrame) -> DataFrame:
    """Good (quality 0) on-hand lots with ``free``."""
    return on_hand_lots(lots).where(F.col("quality") == 0)


def stock_on_hand(lots: DataFrame) -> DataFrame:
    """On-hand, reserved and free stock per product, warehouse, quality and note."""
    g = (lots.where(F.col("expected_at").isNull())
         .groupBy("product_id", "warehouse", "quality", "note")
         .agg(F.sum("on_hand").cast(QTY).alias("on_hand"), F.sum("reserved").cast(QTY).alias("reserved")))
    return g.select("product_id", "warehouse", "quality", "note", "on_hand", "reserved",
                    (F.col("on_hand") - F.col("reserved")).cast(QTY).alias("free"),
                    ((F.col("quality") == 0) & F.col("warehouse").isin(2, 5)).alias("in_stock_view"))


# Notes on warehouse-2 lots that mark a missing item: no packaging, no
# passport, no warranty.
NONSTANDARD_NOTES = ("без упаковки", "без паспорта", "без гарантии")


def nonstandard_stock(lots: DataFrame) -> DataFrame:
    """Free good lots in warehouse 2 whose note marks a missing item."""
    note = F.lower(F.col("note"))
    hit = F.lit(False)
    for n in NONSTANDARD_NOTES:
        hit = hit | note.contains(n)
    return (good_lots(lots).where((F.col("warehouse") == 2) & (F.col("free") > 0) & hit)
            .select("lot_id", "product_id", "note", "free"))


def warehouse_imbalance(lots: DataFrame, warehouse: int = rules.STAFF_WAREHOUSE,
                        threshold: int = 5) -> DataFrame:
    """Products with under ``threshold`` free in ``warehouse`` but stock elsewhere (not 9)."""
    g = good_lots(lots)
    here = F.col("warehouse") == warehouse
    other = ~F.col("warehouse").isin(warehouse, 9)
    agg = g.groupBy("product_id").agg(
        F.sum(F.when(here, F.col("free"))).cast(QTY).alias("here"),
        F.sum(F.when(other, F.col("free"))).cast(QTY).alias("elsewhere"),
        F.max(here).alias("_h"), F.max(other).alias("_o"))
    return (agg.where(F.col("_h") & F.col("_o") & (F.col("here") < threshold))
            .select("product_id", "here", "elsewhere"))


def pending_lines(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                  catalog: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Lines of orders whose every copy is unprocessed, matched to the catalog."""
    pend = pending_order_nos(orders)
    return matched_lines(lines.join(pend, "order_no", "left_semi"), line_attrs, catalog, extra)


def billing_stock(lots: DataFrame) -> DataFrame:
    """Free good stock per product over the billing warehouses 2, 5 and 14."""
    return (good_lots(lots).where(F.col("warehouse").isin(list(rules.BILLING_WAREHOUSES)))
            .groupBy("product_id").agg(F.sum("free").alias("free")))


def stock_sufficiency(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                      catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Whether free good stock in warehouse 2 with an empty note covers each pending line."""
    s2 = (good_lots(lots).where((F.col("warehouse") == 2) & (F.col("note") == ""))
          .groupBy("product_id").agg(F.sum("free").alias("_f2")))
    pl = pending_lines(orders, lines, line_attrs, catalog)
    j = pl.join(s2, "product_id", "left")
    free2 = F.coalesce(F.col("_f2"), F.lit(0)).cast(QTY)
    return j.select("order_no", "line_no", "item_id", "product_id", free2.alias("free2"),
                    (F.col("product_id").isNotNull() & (free2 >= F.col("quantity"))).alias("enough"))


def product_demand_vs_stock(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                            catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Pending demand per product against free stock, buildable quantity and incoming supply.

    Demand is summed per product with partial aggregation, so the hot
    product costs one row per map task before the shuffle.
    """
    pl = pending_lines(orders, lines, line_attrs, catalog).where(F.col("product_id").isNotNull())
    demand = pl.groupBy("product_id").agg(F.sum("quantity").alias("demand"))
    free = billing_stock(lots)
    incoming = (lots.where(F.col("expected_at").isNotNull() & ~F.coalesce(F.col("cancelled"), F.lit(False)))
                .groupBy("product_id").agg(F.sum(_free()).alias("incoming")))
    build = (catalog.where(F.col("product_id").isNotNull()).groupBy("product_id")
             .agg(F.max("buildable").alias("buildable")))
    j = demand.join(free, "product_id", "left").join(incoming, "product_id", "left") \
        .join(build, "product_id", "left")
    z = F.lit(0)
    d28 = "decimal(28,3)"
    free_c = F.coalesce(F.col("free"), z).cast(d28)
    build_c = F.coalesce(F.col("buildable"), z).cast(QTY)
    inc_c = F.coalesce(F.col("incoming"), z).cast(d28)
    return j.select("product_id", F.col("demand").cast(d28).alias("demand"), free_c.alias("free"),
                    build_c.alias("buildable"), inc_c.alias("incoming"),
                    (F.col("demand") - free_c - build_c - inc_c).cast(d28).alias("gap"))


# --- Piece allocation -----------------------------------------------------------

# Note on goods that are held for assembly and lie in no warehouse.
ASSEMBLY = "assembly"


def piece_pools(lots: DataFrame, warehouses: tuple[int, ...] = (2, 5), catalog: DataFrame | None = None) -> DataFrame:
    """Good free stock of the given warehouses, in fill order per product.

    Warehouse 2 pools its lots per note (lot_id NULL); other lots stay
    single.  Fill order: warehouse, empty note first, note, lot id.  With a
    ``catalog``, what can be assembled of a product is its last pool, which has no warehouse.
    """
    g = good_lots(lots).where(F.col("warehouse").isin(list(warehouses)) & (F.col("free") > 0))
    pooled = (g.where(F.col("warehouse") == 2).groupBy("product_id", "warehouse", "note")
              .agg(F.sum("free").alias("free")).withColumn("lot_id", F.lit(None).cast("bigint")))
    single = g.where(F.col("warehouse") != 2).select("product_id", "warehouse", "note", "free", "lot_id")
    pools = pooled.unionByName(single)
    if catalog is not None:
        built = catalog.where("product_id is not null").groupBy("product_id").agg(F.max("buildable").alias("free")).where("free > 0")
        pools = pools.unionByName(built.select("product_id", F.lit(None).cast("int").alias("warehouse"), F.lit(ASSEMBLY).alias("note"),
                                               "free", F.lit(None).cast("bigint").alias("lot_id")))
    w = Window.partitionBy("product_id").orderBy(F.col("warehouse").asc_nulls_last(), (F.col("note") != "").cast("int"), "note",
                                                 F.col("lot_id").asc_nulls_first())
    return pools.withColumn("pool_no", F.row_number().over(w))


def billing_pools(lots: DataFrame, catalog: DataFrame) -> DataFrame:
    """What billing counts as available, as pools: the billing warehouses, then assembly."""
    return piece_pools(lots, rules.BILLING_WAREHOUSES, catalog)


def allocate_demand(demand: DataFrame, pools: DataFrame,
                    orders_per_bucket: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Serve ``demand`` (order_no, line_no, product_id, quantity) in (order_no, line_no)
    order from ``pools`` (product_id, pool_no, free, warehouse, note, lot_id).

    Returns one row per demand line with ``holds`` (array of
    struct(warehouse, note, lot_id, quantity), in fill order) and ``short``.
    """
    # Lines are served in (order_no, line_no) order; copies of a line (an order
    # stored twice) are each served, in (product, quantity) order, and told
    # apart by an id fixed when the demand is written out.
    d = materialize(demand.withColumn("_need", F.greatest(F.col("quantity"), F.lit(0)).cast(QTY))
                    .withColumn("_seq", F.monotonically_increasing_id()))
    d = d.withColumn("_did", F.struct("order_no", "line_no", "product_id", "quantity", "_seq"))
    pools = materialize(pools)
    d = allocation.running_total(d, "product_id", F.floor(F.col("order_no") / orders_per_bucket),
                                 [F.col("_did")], "_need")
    s = allocation.running_total(pools, "product_id", F.lit(0), [F.col("pool_no")], "free")
    pieces = allocation.overlap(d, s, "product_id", "_did", "pool_no")
    pieces = (pieces.groupBy("product_id", "_did", "pool_no").agg(F.sum("quantity").alias("quantity"))
              .join(pools.select("product_id", "pool_no", "warehouse", "note", "lot_id"),
                    ["product_id", "pool_no"], "inner"))
    held = (pieces.groupBy("_did").agg(
        F.array_sort(F.collect_list(F.struct("pool_no", "warehouse", "note", "lot_id",
                                             F.col("quantity").cast(QTY).alias("quantity"))))
        .alias("_h"), F.sum("quantity").alias("_held")))
    out = d.select("order_no", "line_no", "product_id", "quantity", "_did").join(held, "_did", "left")
    holds = F.transform(F.coalesce(F.col("_h"), F.array()),
                        lambda x: F.struct(x["warehouse"].alias("warehouse"), x["note"].alias("note"),
                                           x["lot_id"].alias("lot_id"), x["quantity"].alias("quantity")))
    return out.select("order_no", "line_no", "product_id", holds.alias("holds"),
                      (F.col("quantity") - F.coalesce(F.col("_held"), F.lit(0))).cast(QTY).alias("short"))


def allocate_pieces(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                    catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Reserve good stock of warehouses 2 and 5 for piece-counted pending lines, in order."""
    pl = pending_lines(orders, lines, line_attrs, catalog)
    demand = pl.where(F.col("product_id").isNotNull() & (F.col("cat_unit") == rules.PIECE_UNIT)) \
        .select("order_no", "line_no", "product_id", "quantity")
    return allocate_demand(demand, piece_pools(lots))


# --- Length allocation ------------------------------------------------------------

_LENGTH_OUT = T.StructType([
    T.StructField("order_no", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("holds", T.ArrayType(T.StructType([
        T.StructField("lot_id", T.LongType()), T.StructField("quantity", T.DecimalType(18, 3))]))),
    T.StructField("short", T.DecimalType(18, 3)),
])


def _cut_lengths(batches, min_cut: Decimal):
    """Walk rows sorted by (product, coils first, order_no, line_no) and cut coils.

    Only the coils of the current product are held in memory, as a list
    sorted by (free, lot_id); the largest coil and the smallest coil that
    covers a remainder are found by bisection.  Demand rows stream through.
    After each product comes a row without ``short`` whose holds are what is
    left of its coils.
    """
    from bisect import bisect_left, insort

    product = None
    coils: list[tuple[Decimal, int]] = []

    def take_from(i: int, amount: Decimal) -> int:
        free, lot = coils.pop(i)
        insort(coils, (free - amount, lot))
        return lot

    def left() -> tuple:
        return 0, 0, product, [{"lot_id": lot, "quantity": free} for free, lot in coils], None

    columns = _LENGTH_OUT.fieldNames()
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            if r.product_id != product:
                if product is not None:
                    out.append(left())
                product, coils = r.product_id, []
            if r.kind == 0:
                insort(coils, (Decimal(r.qty), int(r.lot_id)))
                continue
            need = max(Decimal(r.qty) if r.qty is not None else Decimal(0), Decimal(0))
            holds = []
            while need >= min_cut and coils and coils[-1][0] >= min_cut:
                top = coils[-1][0]
                i = bisect_left(coils, (top, float("-inf")))  # smallest lot id among the largest coils
                take = min(top, need)
                holds.append((take_from(i, take), take))
                need -= take
            if need > 0:
                i = bisect_left(coils, (need, float("-inf")))  # smallest coil that covers the rest
                if i < len(coils):
                    holds.append((take_from(i, need), need))
                    need = Decimal(0)
            out.append((r.order_no, r.line_no, r.product_id,
                        [{"lot_id": lot, "quantity": q} for lot, q in holds], need))
        yield pd.DataFrame(out, columns=columns)
    if product is not None:
        yield pd.DataFrame([left()], columns=columns)


def allocate_length_demand(demand: DataFrame, lots: DataFrame, lines_per_walk: int = LINES_PER_WALK,
                           orders_per_bucket: int = ORDERS_PER_BUCKET) -> DataFrame:
    """Cut metre-measured ``demand`` (order_no, line_no, product_id, quantity) from coils.

    While 100 m or more is needed, the largest coil with at least 100 m free
    gives what it can; the remainder must come wholly from one coil, the
    smallest that covers it, or it is short.  Each cut depends on what earlier
    cuts left, so the walk is sequential within a product and parallel across
    products.

    A product with very many lines is walked in blocks of order numbers, each a
    task of its own that hands its remaining coils on as a table.  Coils only get shorter, so
    before each block a join takes out all lines that no remaining coil can serve: the number
    of blocks follows the cable in stock and not the number of lines.
    """
    min_cut = F.lit(rules.MIN_CUT)
    need = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast(QTY)
    waiting = materialize(demand.select("order_no", "line_no", "product_id", F.col("quantity").cast(QTY).alias("quantity"),
                                        F.coalesce(F.floor(F.col("order_no") / orders_per_bucket), F.lit(-1)).alias("_bucket")))
    coils = materialize(good_lots(lots).join(waiting.select("product_id").distinct(), "product_id", "left_semi")
                        .select("product_id", "lot_id", F.col("free").cast(QTY).alias("quantity")))
    earlier = Window.partitionBy("product_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    served = []
    while True:
        longest = coils.groupBy("product_id").agg(F.max("quantity").alias("_longest"))
        judged = waiting.join(longest, "product_id", "left").withColumn(
            "_hopeless", F.coalesce("_longest", F.lit(0)) < F.least(need, min_cut))
        served.append(judged.where("_hopeless").select(
            "order_no", "line_no", "product_id", F.array().cast(_LENGTH_OUT["holds"].dataType).alias("holds"), need.alias("short")))
        hopeful = judged.where("not _hopeless").drop("_longest", "_hopeless")
        now = (hopeful.groupBy("product_id", "_bucket").agg(F.count(F.lit(1)).alias("_lines"))
               .select("product_id", "_bucket", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) < lines_per_walk).alias("_now")))
        hopeful = hopeful.join(now, ["product_id", "_bucket"])
        walked = _walk_coils(hopeful.where("_now"), coils)
        later = hopeful.where("not _now").drop("_now")
        if later.isEmpty():
            served.append(walked.where("short is not null"))
            return functools.reduce(DataFrame.unionByName, served)
        walked, waiting = materialize(walked), materialize(later)
        served.append(walked.where("short is not null"))
        coils = walked.where("short is null").select("product_id", F.inline("holds"))


def _walk_coils(demand: DataFrame, coils: DataFrame) -> DataFrame:
    """Cut ``demand`` from ``coils`` (product_id, lot_id, quantity), one product after another in each task."""
    supply = coils.select("product_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("order_no"),
                          F.lit(None).cast("int").alias("line_no"), "lot_id", F.col("quantity").alias("qty"))
    lines = demand.select("product_id", F.lit(1).alias("kind"), "order_no", "line_no",
                          F.lit(None).cast("bigint").alias("lot_id"), F.col("quantity").alias("qty"))
    # Spread by a hash of the product, since Spark leaves out a repartition by a column that its
    # inputs are already joined on, and adaptive execution may then spread them differently.
    rows = (supply.unionByName(lines).repartition(F.hash("product_id"))
            .sortWithinPartitions("product_id", "kind", "order_no", "line_no", "qty", "lot_id"))
    min_cut = Decimal(rules.MIN_CUT)
    return rows.mapInPandas(lambda it: _cut_lengths(it, min_cut), _LENGTH_OUT)


def allocate_lengths(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                     catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Reserve cable lengths for metre-measured pending lines."""
    pl = pending_lines(orders, lines, line_attrs, catalog)
    demand = pl.where(F.col("product_id").isNotNull() & (F.col("cat_unit") == rules.METRE_UNIT)) \
        .select("order_no", "line_no", "product_id", "quantity")
    return allocate_length_demand(demand, lots).select("order_no", "line_no", "holds", "short")


def reserve_lines(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                  catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Route each pending line to length or piece allocation and report its shortfall."""
    return reserve_matched(pending_lines(orders, lines, line_attrs, catalog), lots)


# What a reservation says about the goods it holds; only holds on expected supply have a date.
HOLD_COLUMNS = {"warehouse": "int", "note": "string", "lot_id": "bigint", "quantity": QTY, "expected_at": "timestamp_ntz"}


def _no_holds() -> F.Column:
    return F.array().cast("array<struct<" + ",".join(f"{c}:{t}" for c, t in HOLD_COLUMNS.items()) + ">>").alias("holds")


def _full_holds(*known: str) -> F.Column:
    """The ``holds`` of an allocation with all of :data:`HOLD_COLUMNS`, NULL where not ``known``."""
    return F.transform("holds", lambda h: F.struct(*[(h[c] if c in known else F.lit(None)).cast(t).alias(c)
                                                     for c, t in HOLD_COLUMNS.items()])).alias("holds")


def _allocate(pl: DataFrame, lots: DataFrame, pools: DataFrame) -> DataFrame:
    """:func:`allocate_matched` over stored lines, as a plan that is not stored yet."""
    matched = F.col("product_id").isNotNull()
    metre = F.coalesce(F.col("cat_unit") == rules.METRE_UNIT, F.lit(False))
    lengths = allocate_length_demand(pl.where(matched & metre), lots).select(
        "order_no", "line_no", "product_id", F.lit("length").alias("method"), _full_holds("lot_id", "quantity"), "short")
    pieces = allocate_demand(pl.where(matched & ~metre), pools).select(
        "order_no", "line_no", "product_id", F.lit("piece").alias("method"),
        _full_holds("warehouse", "note", "lot_id", "quantity"), "short")
    none = pl.where(~matched).select("order_no", "line_no", "product_id", F.lit("none").alias("method"),
                                     _no_holds(), F.lit(0).cast(QTY).alias("short"))
    return lengths.unionByName(pieces).unionByName(none)


def allocate_matched(pending: DataFrame, lots: DataFrame, pools: DataFrame | None = None) -> DataFrame:
    """Allocate matched pending lines (order_no, line_no, product_id, quantity, cat_unit):
    metre products from coils, others from ``pools``, by default those of warehouses 2 and 5.

    One row per line with ``method`` (length, piece or none), ``holds`` (array of
    struct of :data:`HOLD_COLUMNS`) and ``short``.  The result is materialized, since
    reports and reservation rows both read it.
    """
    pl = materialize(pending.select("order_no", "line_no", "product_id", "quantity", "cat_unit"))
    return materialize(_allocate(pl, lots, piece_pools(lots) if pools is None else pools))


def allocate_scheduled(pending: DataFrame, lots: DataFrame, pools: DataFrame) -> DataFrame:
    """Allocate lines as :func:`allocate_matched` does, those with a ``schedule`` part by part.

    Plain lines and schedule parts are served in one order (order, line, part) from two
    ledgers: parts from stock compete with plain lines for coils and ``pools``, dated and
    undated parts take expected supply.  Parts of any other kind cannot be reserved and are
    wholly short.  One row per line; ``method`` is ``schedule`` for scheduled lines.
    """
    plain = F.col("schedule").isNull()
    lines = (pending.select("order_no", "line_no", "product_id", "quantity", "cat_unit", "schedule")
             .withColumn("_copy", F.monotonically_increasing_id()))
    # A plain line is one part, wanted from stock.
    served = Window.partitionBy("order_no").orderBy("line_no", "product_id", "quantity", "_copy", "part_no")
    parts = explode_parts(lines.withColumn("_text", F.coalesce("schedule", F.lit(""))), "_text")
    parts = materialize(parts.select(
        "order_no", "line_no", "_copy", "product_id", "cat_unit", "due_date", plain.alias("plain"),
        F.when(plain, F.lit("stock")).otherwise(F.col("kind")).alias("kind"),
        F.when(plain, F.col("quantity")).otherwise(F.greatest("qty", F.lit(0))).cast(QTY).alias("quantity"),
        F.row_number().over(served).alias("seq")))
    from_stock = _allocate(parts.where("kind = 'stock'").select(
        "order_no", F.col("seq").alias("line_no"), "product_id", "quantity", "cat_unit"), lots, pools)
    awaited = allocate_incoming_demand(parts.where("kind in ('incoming', 'dated')").select(
        "order_no", "seq", "product_id", "due_date", "quantity", F.struct("order_no", "seq").alias("demand_key")),
        incoming_supply(lots))
    other = parts.where("kind not in ('stock', 'incoming', 'dated')")
    # A residual of -1 says that no supply matches the part at all.
    missing = F.when(F.col("residual") < 0, F.col("quantity")).otherwise(F.col("residual"))
    method = F.lit("schedule").alias("method")
    found = (from_stock.select("order_no", F.col("line_no").alias("seq"), "method", "holds", "short")
             .unionByName(awaited.select("order_no", "seq", method, _full_holds("lot_id", "quantity", "expected_at"),
                                         missing.cast(QTY).alias("short")))
             .unionByName(other.select("order_no", "seq", method, _no_holds(), F.col("quantity").alias("short"))))
    by_part = F.array_sort(F.collect_list(F.struct("seq", "holds")))
    return materialize(
        parts.select("order_no", "seq", "line_no", "_copy", "product_id", "plain").join(found, ["order_no", "seq"])
        .groupBy("order_no", "line_no", "_copy", "product_id")
        .agg(F.max(F.when(F.col("plain"), F.col("method")).otherwise(F.lit("schedule"))).alias("method"),
             F.flatten(F.transform(by_part, lambda p: p["holds"])).alias("holds"), F.sum("short").cast(QTY).alias("short"))
        .drop("_copy"))


def reserve_matched(pending: DataFrame, lots: DataFrame) -> DataFrame:
    """:func:`reserve_lines` over already matched pending lines."""
    return allocate_matched(pending, lots).select("order_no", "line_no", "method", "short")


def reservation_rows_of(allocated: DataFrame, as_of) -> DataFrame:
    """Reservation rows from allocated lines: one per hold, expiring after the hold period,
    which starts on arrival for goods that are still expected."""
    created = F.lit(as_of).cast("timestamp_ntz")
    return (allocated.select("order_no", "line_no", "product_id", F.explode("holds").alias("h"))
            .select("order_no", "line_no", "product_id", *[f"h.{c}" for c in HOLD_COLUMNS])
            .withColumn("created_at", created)
            .withColumn("expires_at", F.greatest(created, "expected_at") + F.expr(f"INTERVAL {rules.HOLD_DAYS} DAYS")))


def reservation_rows(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                     catalog: DataFrame, lots: DataFrame, as_of) -> DataFrame:
    """Reservation rows for pending lines: one per hold, expiring after the hold period."""
    return reservation_rows_of(allocate_matched(pending_lines(orders, lines, line_attrs, catalog), lots), as_of)


def less_holds(lots: DataFrame, held: DataFrame) -> DataFrame:
    """``lots`` after earlier holds (product_id, warehouse, note, lot_id, quantity).

    A hold on a lot is added to what the lot has reserved.  A hold on a pool (no
    lot id) is spread over the pool's free lots in lot order.
    """
    by_lot = (held.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("quantity").alias("_lot")))
    by_pool = (held.where(F.col("lot_id").isNull()).groupBy("product_id", "warehouse", "note")
               .agg(F.sum("quantity").alias("_pool")))
    j = (lots.join(by_lot, "lot_id", "left").join(by_pool, ["product_id", "warehouse", "note"], "left")
         .withColumn("reserved", F.col("reserved") + F.coalesce("_lot", F.lit(0))))
    usable = F.col("expected_at").isNull() & (F.col("quality") == 0) & (_free() > 0)
    free = F.when(usable, _free()).otherwise(0)
    earlier = (Window.partitionBy("product_id", "warehouse", "note").orderBy("lot_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    rest = F.coalesce("_pool", F.lit(0)) - F.coalesce(F.sum(free).over(earlier), F.lit(0))
    taken = F.least(free, F.greatest(rest, F.lit(0)))
    return j.withColumn("reserved", (F.col("reserved") + taken).cast(QTY)).select(*lots.columns)


def less_assembled(catalog: DataFrame, held: DataFrame) -> DataFrame:
    """``catalog`` with what earlier holds leave to assemble of each product."""
    taken = (held.where(F.col("warehouse").isNull() & F.col("lot_id").isNull())
             .groupBy(F.col("product_id").alias("_held_id")).agg(F.sum("quantity").alias("_taken")))
    left = F.greatest(F.col("buildable") - F.coalesce("_taken", F.lit(0)), F.lit(0)).cast(QTY)
    return (catalog.join(taken, F.col("product_id") == F.col("_held_id"), "left")
            .withColumn("buildable", F.when(F.col("_taken").isNull(), F.col("buildable")).otherwise(left)).select(*catalog.columns))


# --- Incoming supply ---------------------------------------------------------------


def incoming_supply(lots: DataFrame) -> DataFrame:
    """Open, uncancelled expected deliveries with free quantity, earliest first per product."""
    s = (lots.where(F.col("expected_at").isNotNull() & ~F.coalesce(F.col("cancelled"), F.lit(False)))
         .withColumn("free", _free()).where(F.col("free") > 0))
    w = Window.partitionBy("product_id").orderBy("expected_at", "lot_id")
    return s.select("product_id", "lot_id", "expected_at", "free").withColumn("supply_no", F.row_number().over(w))


def allocate_incoming_demand(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Serve incoming-supply demand: dated parts first, on their exact date, then undated.

    ``demand``: demand_key struct (orderable, unique), product_id, due_date
    (NULL for undated), quantity.  ``supply``: from :func:`incoming_supply`.
    Returns demand rows with ``holds`` (array of struct(lot_id, expected_at,
    quantity)) and ``residual``: what is still missing, or -1 when no supply
    row matches the part at all.
    """
    demand = materialize(demand)
    supply = materialize(supply)
    dsub = demand.withColumn("_need", F.greatest(F.col("quantity"), F.lit(0)).cast(QTY))
    dated = dsub.where(F.col("due_date").isNotNull()).withColumn(
        "_key", F.concat_ws("|", F.col("product_id").cast("string"), F.col("due_date").cast("string")))
    s_dated = supply.withColumn("_key", F.concat_ws("|", F.col("product_id").cast("string"),
                                                    F.to_date("expected_at").cast("string")))
    w = Window.partitionBy("_key").orderBy("expected_at", "lot_id")
    s_dated = s_dated.withColumn("_sno", F.row_number().over(w))
    dd = allocation.running_total(dated, "_key", F.floor(F.col("order_no") / ORDERS_PER_BUCKET),
                                  [F.col("order_no"), F.col("demand_key")], "_need")
    ss = allocation.running_total(s_dated, "_key", F.lit(0), [F.col("_sno")], "free")
    p1 = allocation.overlap(dd, ss, "_key", "demand_key", "_sno").join(
        s_dated.select("_key", "_sno", "lot_id", "expected_at"), ["_key", "_sno"], "inner") \
        .select("demand_key", "lot_id", "expected_at", "quantity")
    used = p1.groupBy("lot_id").agg(F.sum("quantity").alias("_used"))
    left = (supply.join(used, "lot_id", "left")
            .withColumn("free", (F.col("free") - F.coalesce(F.col("_used"), F.lit(0))).cast(QTY))
            .where(F.col("free") > 0).drop("_used"))
    undated = dsub.where(F.col("due_date").isNull())
    ud = allocation.running_total(undated, "product_id", F.floor(F.col("order_no") / ORDERS_PER_BUCKET),
                                  [F.col("order_no"), F.col("demand_key")], "_need")
    us = allocation.running_total(left, "product_id", F.lit(0), [F.col("supply_no")], "free")
    p2 = allocation.overlap(ud, us, "product_id", "demand_key", "supply_no").join(
        left.select("product_id", "supply_no", "lot_id", "expected_at"), ["product_id", "supply_no"], "inner") \
        .select("demand_key", "lot_id", "expected_at", "quantity")
    pieces = p1.unionByName(p2)
    held = pieces.groupBy("demand_key").agg(
        F.array_sort(F.collect_list(F.struct("expected_at", "lot_id", F.col("quantity").cast(QTY).alias("quantity"))))
        .alias("_h"), F.sum("quantity").alias("_held"))
    has_dated = s_dated.select(F.col("_key").alias("_mk")).distinct().withColumn("_m1", F.lit(True))
    has_any = supply.select(F.col("product_id").alias("_mp")).distinct().withColumn("_m2", F.lit(True))
    out = (demand.join(held, "demand_key", "left")
           .withColumn("_mk", F.concat_ws("|", F.col("product_id").cast("string"), F.col("due_date").cast("string")))
           .join(has_dated, "_mk", "left").join(has_any, F.col("product_id") == F.col("_mp"), "left"))
    matches = F.when(F.col("due_date").isNotNull(), F.coalesce(F.col("_m1"), F.lit(False))) \
        .otherwise(F.coalesce(F.col("_m2"), F.lit(False)))
    residual = F.when(~matches, F.lit(-1).cast(QTY)).otherwise(
        (F.col("quantity") - F.coalesce(F.col("_held"), F.lit(0))).cast(QTY))
    holds = F.transform(F.coalesce(F.col("_h"), F.array()),
                        lambda x: F.struct(x["lot_id"].alias("lot_id"), x["expected_at"].alias("expected_at"),
                                           x["quantity"].alias("quantity")))
    return (out.withColumn("holds", holds).withColumn("residual", residual)
            .drop("_h", "_held", "_mk", "_m1", "_mp", "_m2", "_need"))


def schedule_parts_of_pending(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                              catalog: DataFrame) -> DataFrame:
    """Schedule parts of pending matched lines: order_no, line_no, product_id, part_no, kind, due_date, qty.

    ``seq`` numbers the parts of an order in the order they are served; copies of
    a line have parts of their own.
    """
    pl = pending_lines(orders, lines, line_attrs, catalog).where(F.col("product_id").isNotNull())
    sched = first_line_attr(line_attrs, rules.TIME_QNT_ATTR, "schedule")
    j = pl.select("order_no", "line_no", "item_id", "product_id", "cat_unit").join(
        sched, ["order_no", "item_id"], "inner")
    parts = explode_parts(j.withColumn("_copy", F.monotonically_increasing_id()))
    served = Window.partitionBy("order_no").orderBy("line_no", "part_no", "_copy")
    return materialize(parts.select("order_no", "line_no", "item_id", "product_id", "cat_unit",
                                    "part_no", "kind", "due_date", "qty",
                                    F.row_number().over(served).alias("seq")))


def allocate_incoming(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                      catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Reserve expected supply for pending schedule parts waiting on incoming goods."""
    parts = schedule_parts_of_pending(orders, lines, line_attrs, catalog).where(
        F.col("kind").isin("incoming", "dated"))
    demand = parts.select("order_no", "line_no", "part_no", "product_id", "kind", "due_date",
                          F.col("qty").alias("quantity"), F.struct("order_no", "seq").alias("demand_key"))
    r = allocate_incoming_demand(demand, incoming_supply(lots))
    return r.select("order_no", "line_no", "part_no", "product_id", "kind", "due_date", "quantity",
                    "holds", "residual")


def reserve_schedules(orders: DataFrame, lines: DataFrame, line_attrs: DataFrame,
                      catalog: DataFrame, lots: DataFrame) -> DataFrame:
    """Route schedule parts to stock, incoming supply or short; sum shortfalls and reasons per line.

    Stock parts are served from warehouse 2 and 5 pools (or coils for metre
    products), incoming and dated parts from expected supply; every other
    kind is wholly short.  A part with no matching supply at all counts as
    wholly short.
    """
    parts = schedule_parts_of_pending(orders, lines, line_attrs, catalog)
    metre = F.coalesce(F.col("cat_unit") == rules.METRE_UNIT, F.lit(False))
    # Each part is a demand line of its own, at its place in the order.
    wanted = parts.where(F.col("kind") == "stock").select(
        "order_no", F.col("seq").alias("line_no"), "product_id", F.col("qty").alias("quantity"), metre.alias("metre"))
    short = (allocate_demand(wanted.where(~F.col("metre")).drop("metre"), piece_pools(lots))
             .select("order_no", F.col("line_no").alias("seq"), "short")
             .unionByName(allocate_length_demand(wanted.where("metre").drop("metre"), lots)
                          .select("order_no", F.col("line_no").alias("seq"), "short")))
    stock_res = parts.select("order_no", "line_no", "part_no", "seq").join(short, ["order_no", "seq"]).select(
        "order_no", "line_no", "part_no", "short", F.when(F.col("short") > 0, F.lit("нет в наличии")).alias("reason"))
    inc = parts.where(F.col("kind").isin("incoming", "dated")).select(
        "order_no", "line_no", "part_no", "product_id", "due_date", F.col("qty").alias("quantity"),
        F.struct("order_no", "seq").alias("demand_key"))
    inc_res = allocate_incoming_demand(inc, incoming_supply(lots)).select(
        "order_no", "line_no", "part_no",
        F.when(F.col("residual") < 0, F.col("quantity")).otherwise(F.col("residual")).cast(QTY).alias("short"),
        F.when((F.col("residual") < 0) | (F.col("residual") > 0), F.lit("нехватка в идущих")).alias("reason"))
    other = parts.where(~F.col("kind").isin("stock", "incoming", "dated")).select(
        "order_no", "line_no", "part_no", F.col("qty").cast(QTY).alias("short"),
        F.concat(F.lit("не резервируется: "), F.col("kind")).alias("reason"))
    res = stock_res.unionByName(inc_res).unionByName(other)
    pos = F.col("short") > 0
    return (res.groupBy("order_no", "line_no")
            .agg(F.sum(F.when(pos, F.col("short")).otherwise(F.lit(0))).cast("decimal(28,3)").alias("short"),
                 F.array_join(F.transform(
                     F.array_sort(F.collect_list(F.when(pos, F.struct("part_no", "reason")))),
                     lambda x: x["reason"]), "/").alias("reasons")))


# --- Check SQL (DuckDB) ----------------------------------------------------------

STOCK_ON_HAND_SQL = """
SELECT product_id, warehouse, quality, note,
  CAST(sum(on_hand) AS DECIMAL(18,3)) AS on_hand, CAST(sum(reserved) AS DECIMAL(18,3)) AS reserved,
  CAST(sum(on_hand) - sum(reserved) AS DECIMAL(18,3)) AS free,
  quality = 0 AND warehouse IN (2, 5) AS in_stock_view
FROM stock_lots WHERE expected_at IS NULL
GROUP BY product_id, warehouse, quality, note
"""

USABLE_STOCK_SQL = """
SELECT lot_id, product_id, warehouse, quality, note, CAST(on_hand - reserved AS DECIMAL(18,3)) AS free
FROM stock_lots WHERE expected_at IS NULL AND warehouse IN (2, 5, 14)
"""

NONSTANDARD_STOCK_SQL = """
SELECT lot_id, product_id, note, CAST(on_hand - reserved AS DECIMAL(18,3)) AS free
FROM stock_lots
WHERE expected_at IS NULL AND quality = 0 AND warehouse = 2 AND on_hand - reserved > 0
  AND (contains(lower(note), 'без упаковки') OR contains(lower(note), 'без паспорта')
       OR contains(lower(note), 'без гарантии'))
"""

WAREHOUSE_IMBALANCE_SQL = """
WITH g AS (
  SELECT product_id,
    sum(CASE WHEN warehouse = 49 THEN on_hand - reserved END) AS here,
    sum(CASE WHEN warehouse NOT IN (49, 9) THEN on_hand - reserved END) AS elsewhere,
    bool_or(warehouse = 49) AS h, bool_or(warehouse NOT IN (49, 9)) AS o
  FROM stock_lots WHERE expected_at IS NULL AND quality = 0 GROUP BY product_id)
SELECT product_id, CAST(here AS DECIMAL(18,3)) AS here, CAST(elsewhere AS DECIMAL(18,3)) AS elsewhere
FROM g WHERE h AND o AND here < 5
"""

_PENDING_MATCHED_CTE = """
pend AS (SELECT order_no FROM shop_orders GROUP BY order_no HAVING bool_and(outcome = 0)),
c AS (
  SELECT order_no, item_id, value AS code FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, item_id ORDER BY pos, value NULLS LAST) AS rn
    FROM line_attrs WHERE name = 'СвойствоКорзины#SKU_CODE') WHERE rn = 1),
s AS (
  SELECT l.*,
    CASE WHEN contains(l.name, ':') THEN
           CASE WHEN contains(l.name, ': ') THEN trim(regexp_extract(l.name, '^.*: (.*)$', 1)) END
         ELSE lpad(trim(c.code), 12, '0') END AS sku
  FROM order_lines l JOIN pend USING (order_no) LEFT JOIN c USING (order_no, item_id)),
pl AS (
  SELECT s.*, cat.product_id, cat.unit_code AS cat_unit, cat.family_id, cat.stop, cat.buildable
  FROM s LEFT JOIN catalog cat ON cat.sku = lpad(s.sku, 12, '0'))
"""

STOCK_SUFFICIENCY_SQL = f"""
WITH {_PENDING_MATCHED_CTE},
f2 AS (SELECT product_id, sum(on_hand - reserved) AS f FROM stock_lots
       WHERE expected_at IS NULL AND quality = 0 AND warehouse = 2 AND note = '' GROUP BY product_id)
SELECT pl.order_no, pl.line_no, pl.item_id, pl.product_id,
  CAST(coalesce(f2.f, 0) AS DECIMAL(18,3)) AS free2,
  pl.product_id IS NOT NULL AND coalesce(f2.f, 0) >= pl.quantity AS enough
FROM pl LEFT JOIN f2 USING (product_id)
"""

PRODUCT_DEMAND_VS_STOCK_SQL = f"""
WITH {_PENDING_MATCHED_CTE},
d AS (SELECT product_id, sum(quantity) AS demand FROM pl WHERE product_id IS NOT NULL GROUP BY product_id),
f AS (SELECT product_id, sum(on_hand - reserved) AS free FROM stock_lots
      WHERE expected_at IS NULL AND quality = 0 AND warehouse IN (2, 5, 14) GROUP BY product_id),
i AS (SELECT product_id, sum(on_hand - reserved) AS inc FROM stock_lots
      WHERE expected_at IS NOT NULL AND NOT coalesce(cancelled, false) GROUP BY product_id),
b AS (SELECT product_id, max(buildable) AS buildable FROM catalog WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT d.product_id, CAST(d.demand AS DECIMAL(28,3)) AS demand,
  CAST(coalesce(f.free, 0) AS DECIMAL(28,3)) AS free,
  CAST(coalesce(b.buildable, 0) AS DECIMAL(18,3)) AS buildable,
  CAST(coalesce(i.inc, 0) AS DECIMAL(28,3)) AS incoming,
  CAST(d.demand - coalesce(f.free, 0) - coalesce(b.buildable, 0) - coalesce(i.inc, 0) AS DECIMAL(28,3)) AS gap
FROM d LEFT JOIN f USING (product_id) LEFT JOIN i USING (product_id) LEFT JOIN b USING (product_id)
"""
