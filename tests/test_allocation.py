"""Allocation against a sequential model, on small rows built here."""

from __future__ import annotations

import random
from decimal import Decimal as D

from pyspark.sql import functions as F
from ordermill.operators import stock


def _pieces(spark, demand_rows, pool_rows, per_bucket):
    demand = spark.createDataFrame(demand_rows, "order_no bigint, line_no int, product_id bigint, quantity decimal(18,3)")
    pools = spark.createDataFrame(
        pool_rows, "product_id bigint, pool_no int, warehouse int, note string, lot_id bigint, free decimal(18,3)")
    out = stock.allocate_demand(demand, pools, orders_per_bucket=per_bucket).collect()
    return {(r.order_no, r.line_no): ([(h.warehouse, h.note, h.lot_id, h.quantity) for h in r.holds], r.short)
            for r in out}


def _sequential(demand_rows, pool_rows):
    """Serve lines one by one, in (order_no, line_no) order, from pools in pool order."""
    left = {}
    for p, no, wh, note, lot, free in sorted(pool_rows, key=lambda r: (r[0], r[1])):
        left.setdefault(p, []).append([no, wh, note, lot, free])
    result = {}
    for o, l, p, q in sorted(demand_rows):
        need = max(q, D(0))
        holds = []
        for pool in left.get(p, []):
            if need <= 0:
                break
            take = min(pool[4], need)
            if take > 0:
                holds.append((pool[1], pool[2], pool[3], take))
                pool[4] -= take
                need -= take
        result[(o, l)] = (holds, q - sum((h[3] for h in holds), D(0)))
    return result


def test_example_from_the_rules(spark):
    # Pools: 5 (warehouse 2), 3 (warehouse 2, with a note), lot 4 (warehouse 5); demands 7 then 6.
    pools = [(1, 1, 2, "", None, D(5)), (1, 2, 2, "x", None, D(3)), (1, 3, 5, "", 77, D(4))]
    demand = [(10, 1, 1, D(7)), (11, 1, 1, D(6))]
    got = _pieces(spark, demand, pools, 1)
    assert got[(10, 1)] == ([(2, "", None, D(5)), (2, "x", None, D(2))], D(0))
    assert got[(11, 1)] == ([(2, "x", None, D(1)), (5, "", 77, D(4))], D(1))


def test_matches_sequential_model_with_hot_product_split(spark):
    rnd = random.Random(7)
    pools, demand = [], []
    for p in range(1, 5):
        for n in range(1, rnd.randint(1, 6)):
            pools.append((p, n, 2, f"n{n}", None, D(rnd.randint(0, 30))))
    # Product 1 is hot: most lines, spread over many order-number buckets.
    for o in range(1, 400):
        for l in range(rnd.randint(0, 3)):
            p = 1 if rnd.random() < 0.6 else rnd.randint(2, 5)
            demand.append((o, l, p, D(rnd.randint(0, 9))))
    want = _sequential(demand, pools)
    for per_bucket in (7, 50, 10_000):
        got = _pieces(spark, demand, pools, per_bucket)
        assert got == want


def test_length_cutting(spark):
    # Coils 300, 120, 40 and demand 450; coils 40, 40 and demand 60.
    lots = spark.createDataFrame(
        [(1, 1, 2, 0, "", D(300), D(0), None, None), (2, 1, 2, 0, "", D(120), D(0), None, None),
         (3, 1, 5, 0, "", D(40), D(0), None, None), (4, 2, 2, 0, "", D(40), D(0), None, None),
         (5, 2, 2, 0, "", D(40), D(0), None, None)],
        "lot_id bigint, product_id bigint, warehouse int, quality int, note string, on_hand decimal(18,3), "
        "reserved decimal(18,3), expected_at timestamp_ntz, cancelled boolean")
    demand = spark.createDataFrame([(1, 1, 1, D(450)), (2, 1, 2, D(60))],
                                   "order_no bigint, line_no int, product_id bigint, quantity decimal(18,3)")
    got = {(r.order_no, r.line_no): ([(h.lot_id, h.quantity) for h in r.holds], r.short)
           for r in stock.allocate_length_demand(demand, lots).collect()}
    assert got[(1, 1)] == ([(1, D(300)), (2, D(120)), (3, D(30))], D(0))
    assert got[(2, 1)] == ([], D(60))


def test_long_cable_products_are_cut_in_blocks(spark):
    """Made-up demand, nearly all for one product: blocks cut as one walk over all lines does."""
    rng = random.Random(5)
    coils = {1: {1: 400, 2: 250, 3: 90, 4: 30}, 2: {5: 120}, 3: {}}
    demand = [(o, l, 1 if o % 9 else rng.choice([2, 3]), rng.choice([0, 3, 8, 20, 45, 130, 260]))
              for o in range(1, 91) for l in range(2)]
    want, stock_left = {}, {p: dict(c) for p, c in coils.items()}
    for o, l, p, need in demand:
        left, holds = stock_left[p], []
        while need >= 100 and left and max(left.values()) >= 100:
            lot = min(left, key=lambda c: (-left[c], c))
            holds.append((lot, min(left[lot], need)))
            left[lot] -= holds[-1][1]
            need -= holds[-1][1]
        fits = [c for c in left if left[c] >= need > 0]
        if fits:
            lot = min(fits, key=lambda c: (left[c], c))
            holds.append((lot, need))
            left[lot] -= need
            need = 0
        want[o, l] = (holds, need)
    lots = spark.createDataFrame([(c, p, D(f)) for p, cs in coils.items() for c, f in cs.items()],
                                 "lot_id long, product_id long, on_hand decimal(18,3)").selectExpr(
        "*", "2 as warehouse", "0 as quality", "cast(0 as decimal(18,3)) as reserved", "cast(null as timestamp_ntz) as expected_at")
    lines = spark.createDataFrame([(o, l, p, D(q)) for o, l, p, q in demand],
                                  "order_no long, line_no int, product_id long, quantity decimal(18,3)")
    for sizes in ({}, {"lines_per_walk": 12, "orders_per_bucket": 4}):
        out = stock.allocate_length_demand(lines, lots, **sizes).collect()
        assert len(out) == len(demand)
        assert {(r.order_no, r.line_no): ([(h.lot_id, int(h.quantity)) for h in r.holds], int(r.short)) for r in out} == want


def test_incoming_dated_and_undated(spark):
    import datetime as dt
    # Supply 5 on 10 Jan and 10 on 20 Jan; demand 8 undated, or demand dated 15 Jan.
    supply = spark.createDataFrame(
        [(1, 11, dt.datetime(2017, 1, 10), D(5), 1), (1, 12, dt.datetime(2017, 1, 20), D(10), 2)],
        "product_id bigint, lot_id bigint, expected_at timestamp_ntz, free decimal(18,3), supply_no int")
    demand = spark.createDataFrame(
        [(1, 1, 1, 1, None, D(8)), (2, 1, 1, 1, dt.date(2017, 1, 15), D(3))],
        "order_no bigint, line_no int, part_no int, product_id bigint, due_date date, quantity decimal(18,3)")
    demand = demand.withColumn("demand_key", F.struct("order_no", "line_no", "part_no"))
    got = {r.order_no: ([(h.lot_id, h.quantity) for h in r.holds], r.residual)
           for r in stock.allocate_incoming_demand(demand, supply).collect()}
    assert got[1] == ([(11, D(5)), (12, D(3))], D(0))
    assert got[2] == ([], D(-1))


def test_conservation_laws_hold_for_random_inputs(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    line = st.tuples(st.integers(1, 60), st.integers(0, 3), st.integers(1, 3), st.integers(-2, 12))
    pool = st.tuples(st.integers(1, 3), st.integers(0, 15))

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=1, max_size=40, unique_by=lambda x: (x[0], x[1])),
           st.lists(pool, max_size=8), st.integers(1, 20))
    def check(lines, pool_rows, per_bucket):
        demand = [(o, l, p, D(q)) for o, l, p, q in lines]
        pools = [(p, i + 1, 2, f"n{i}", None, D(f)) for i, (p, f) in enumerate(pool_rows)]
        got = _pieces(spark, demand, pools, per_bucket)
        given_out = {}
        for (o, l, p, q) in demand:
            holds, short = got[(o, l)]
            assert sum((h[3] for h in holds), D(0)) + short == q
            for h in holds:
                given_out[h[1]] = given_out.get(h[1], D(0)) + h[3]
        for p, _, _, note, _, free in pools:
            assert given_out.get(note, D(0)) <= free
        assert got == _sequential(demand, pools)

    check()


def test_earlier_holds_reduce_lots_and_pools(spark):
    lots = spark.createDataFrame([
        (1, 10, 2, 0, "", D(5), D(1), None), (2, 10, 2, 0, "", D(5), D(0), None),
        (3, 10, 5, 0, "", D(7), D(0), None), (4, 11, 2, 0, "", D(3), D(0), None)],
        "lot_id bigint, product_id bigint, warehouse int, quality int, note string, on_hand decimal(18,3), "
        "reserved decimal(18,3), expected_at timestamp_ntz")
    held = spark.createDataFrame([
        (10, 2, "", None, D(6)), (10, None, None, 3, D(2)), (10, 5, "", 3, D(1))],
        "product_id bigint, warehouse int, note string, lot_id bigint, quantity decimal(18,3)")
    left = {r.lot_id: r.on_hand - r.reserved for r in stock.less_holds(lots, held).collect()}
    assert left == {1: 0, 2: 3, 3: 4, 4: 3}
