"""Jobs without a SQL statement of their result, checked against brute-force Python
models over the same stored tables."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermill.operators import stock
from ordermill.plans import jobs
from ordermill.sources import feed
from ordermill.sources.tables import Tables

from compare import duck

_PENDING_MATCHED = "WITH " + stock._PENDING_MATCHED_CTE + """
SELECT order_no, line_no, product_id, quantity, cat_unit FROM pl WHERE product_id IS NOT NULL
ORDER BY order_no, line_no
"""


def _lots(con):
    return con.execute("""
        SELECT lot_id, product_id, warehouse, note, on_hand - reserved AS free FROM stock_lots
        WHERE expected_at IS NULL AND quality = 0""").fetchall()


def _odd_dir(data_dir):
    import os
    return os.path.join(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else \
        os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")




@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_piece_allocation_matches_sequential_model(spark, data_dir, which):
    import os
    medium = os.path.join(data_dir, "sf0.01") if which == "sf0.01" else _odd_dir(data_dir)
    con = duck(medium)
    demand = sorted((r for r in con.execute(_PENDING_MATCHED).fetchall() if r[4] == 796),
                    key=lambda r: (r[0], r[1], r[2], r[3]))
    pools = {}
    for lot, p, wh, note, free in _lots(con):
        if wh in (2, 5) and free > 0:
            key = (wh, note, None) if wh == 2 else (wh, note, lot)
            pools.setdefault(p, {}).setdefault(key, D(0))
            pools[p][key] += free
    # Fill order: warehouse, then no note (NULL), empty note, other notes, then lot id.
    order = {p: sorted(v, key=lambda k: (k[0], -1 if k[1] is None else int(k[1] != ""), k[1] or "",
                                         -1 if k[2] is None else k[2]))
             for p, v in pools.items()}
    want = []
    for o, l, p, q, _ in demand:
        need, holds = max(q, D(0)), []
        for key in order.get(p, []):
            take = min(pools[p][key], need)
            if take > 0:
                holds.append((key[0], key[1], key[2], take))
                pools[p][key] -= take
                need -= take
        want.append((o, l, p, tuple(holds), q - sum((h[3] for h in holds), D(0))))
    got = [(r.order_no, r.line_no, r.product_id,
            tuple((h.warehouse, h.note, h.lot_id, h.quantity) for h in r.holds), r.short)
           for r in jobs.allocate_pieces(spark, medium).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_length_allocation_matches_sequential_model(spark, data_dir, which):
    import os
    medium = os.path.join(data_dir, "sf0.01") if which == "sf0.01" else _odd_dir(data_dir)
    con = duck(medium)
    demand = sorted((r for r in con.execute(_PENDING_MATCHED).fetchall() if r[4] == 6),
                    key=lambda r: (r[0], r[1], r[3]))
    coils = {}
    for lot, p, _, _, free in _lots(con):
        coils.setdefault(p, {})[lot] = free
    want = []
    for o, l, p, q, _ in demand:
        c, need, holds = coils.get(p, {}), max(q, D(0)), []
        while need >= 100:
            big = [(f, lot) for lot, f in c.items() if f >= 100]
            if not big:
                break
            f, lot = max(big, key=lambda t: (t[0], -t[1]))
            take = min(f, need)
            c[lot] -= take
            need -= take
            holds.append((lot, take))
        if need > 0:
            fits = sorted((f, lot) for lot, f in c.items() if f >= need)
            if fits:
                c[fits[0][1]] -= need
                holds.append((fits[0][1], need))
                need = D(0)
        want.append((o, l, tuple(holds), need))
    got = [(r.order_no, r.line_no, tuple((h.lot_id, h.quantity) for h in r.holds), r.short)
           for r in jobs.allocate_lengths(spark, medium).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_feed_extraction_matches_element_tree(spark, medium):
    files = Tables(spark, medium).feed_files
    texts = feed.repair_report(files).where("parseable").select("file_id", "text").collect()
    want_orders, want_lines, want_attrs = set(), 0, 0
    for r in texts:
        root = ET.fromstring(r.text.encode("utf-8"))
        for pos, doc in enumerate(root.findall(feed.DOC_TAG), start=1):
            want_orders.add((r.file_id, pos, doc.findtext(feed.NUMBER_TAG), doc.findtext(feed.AMOUNT_TAG)))
            pairs = doc.findall(f"{feed.ATTRS_TAG}/{feed.ATTR_TAG}")
            want_attrs += len(pairs)
            site = [p.findtext(feed.ATTR_VALUE_TAG) for p in pairs
                    if p.findtext(feed.ATTR_NAME_TAG) == "Сайт"]
            if "ar" in site:
                want_lines += len(doc.findall(f"{feed.GOODS_TAG}/{feed.GOOD_TAG}"))
    docs = feed.parse_feed_documents(feed.documents(files))
    got_orders = {(r.file_id, r.doc_pos, r.order_no, r.amount) for r in docs.collect()}
    assert got_orders == want_orders
    assert jobs.extract_order_attrs(spark, medium).count() == want_attrs
    assert jobs.extract_lines(spark, medium).count() == want_lines


def test_approximate_counts_within_bounds(spark, medium):
    con = duck(medium)
    exact = dict(con.execute("""SELECT date_trunc('month', order_date)::DATE, count(DISTINCT buyer_id)
                                FROM shop_orders WHERE buyer_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.month: r.buyers for r in jobs.approx_buyers_by_month(spark, medium).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= max(0.02 * n, 0.5 if n < 1000 else 0.05 * n)
    ranks = {}
    for unit, amount in con.execute("SELECT unit_code, CAST(amount AS DOUBLE) FROM order_lines "
                                    "WHERE amount IS NOT NULL ORDER BY 1, 2").fetchall():
        ranks.setdefault(unit, []).append(amount)
    for r in jobs.approx_line_amount_quantiles(spark, medium).collect():
        vals = ranks[r.unit_code]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi else n) <= 0.01 * n + 1


def test_schedule_totals_match_python(spark, medium):
    rows = (Tables(spark, medium).line_attrs.where((F.col("name") == "СвойствоКорзины#TIME_QNT")
                                                  & F.col("value").isNotNull()).collect())
    import re
    want = {}
    for r in rows:
        body = re.sub(r"^[ ;]+|[ ;]+$", "", r.value)
        total, stop, first = D(0), False, None
        for i, part in enumerate(body.split(";")):
            part = part.strip()
            qty_txt = part.rsplit(":", 1)[1].strip() if ":" in part else None
            ok = qty_txt is not None and re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", qty_txt)
            qty = D(qty_txt.replace(",", ".")) if ok else D(0)
            if i == 0:
                when = part.rsplit(":", 1)[0].strip() if ":" in part else part
                first = qty if when.startswith("со склада") and ok and qty > 0 else None
            if not ok:
                stop = True
            if not stop:
                total += qty
        want[(r.order_no, r.item_id, r.pos)] = (total, first)
    got = {(r.order_no, r.item_id, r.pos): (r.total, r.from_stock)
           for r in jobs.schedule_quantities(spark, medium).collect()}
    assert got == want


def _python_repair(payload: bytes, encoding: str) -> str:
    import re
    text = payload.decode("cp1251" if encoding.lower().strip() in ("windows-1251", "cp1251") else "utf-8")
    out = []
    for line in text.split("\n"):
        line = re.sub(r"^\s+", "", line)
        if re.search(r"&(?!(amp|lt|gt|quot|apos);)", line):
            line = re.sub(r"&[^\W\d_]+", "", line)
        out.append(line)
    fixed = "\n".join(out)
    return re.sub(r"""(<\?xml[^>]*?encoding\s*=\s*["'])[^"']*(["'])""", r"\1UTF-8\2", fixed)


def test_repair_matches_python(spark, data_dir):
    import os
    d = os.path.join(data_dir, "sf0.1")
    files = Tables(spark, d).feed_files
    want = {}
    for r in files.select("file_id", "encoding", "payload").collect():
        text = _python_repair(bytes(r.payload), r.encoding)
        try:
            ET.fromstring(text.encode("utf-8"))
            ok = True
        except ET.ParseError:
            ok = False
        want[r.file_id] = (text, ok)
    got = {r.file_id: (r.text, r.parseable) for r in feed.repair_report(files).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}


def test_feed_file_report_matches_python(spark, medium):
    files = Tables(spark, medium).feed_files
    want = {}
    for r in files.select("file_id", "site", "received_at", "encoding", "payload").collect():
        text = _python_repair(bytes(r.payload), r.encoding)
        try:
            ET.fromstring(text.encode("utf-8"))
            bad = 0
        except ET.ParseError:
            bad = 1
        import re
        docs = len(re.findall(r"<Документ[\s>/]", text))
        k = (r.site, r.received_at.date())
        f, u, e, d = want.get(k, (0, 0, 0, 0))
        want[k] = (f + 1, u + bad, e + (docs == 0), d + docs)
    got = {(r.site, r.received_date): (r.files, r.unparseable, r.empty, r.documents)
           for r in jobs.feed_file_report(spark, medium).collect()}
    assert got == want


def _py_docs(spark, d):
    """(file_id, doc_pos, element) for every document of parseable repaired files."""
    files = Tables(spark, d).feed_files
    out = []
    for r in feed.repair_report(files).where("parseable").select("file_id", "text").collect():
        root = ET.fromstring(r.text.encode("utf-8"))
        for pos, doc in enumerate(root.findall(feed.DOC_TAG), start=1):
            out.append((r.file_id, pos, doc))
    return out


def _int(t):
    import re
    return int(t.strip()) if t is not None and re.fullmatch(r"[+-]?[0-9]+", t.strip()) else None


def _dec(t, scale):
    from decimal import InvalidOperation
    if t is None:
        return None
    try:
        v = D(t.strip())
    except InvalidOperation:
        return None
    return v.quantize(D(1).scaleb(-scale)) if v.is_finite() else None


def test_flattening_matches_element_tree(spark, medium):
    docs = _py_docs(spark, medium)
    want_buyers, want_attrs, want_lines, want_lattrs = set(), set(), set(), set()
    for fid, pos, doc in docs:
        num = _int(doc.findtext(feed.NUMBER_TAG))
        party = doc.find(f"{feed.PARTIES_TAG}/{feed.PARTY_TAG}")
        cp = party.findtext(feed.ID_TAG) if party is not None else None
        parts = (cp or "").split("#")
        def part(i, parts=parts):
            return parts[i] if i < len(parts) else ""
        inn = (party.findtext(feed.INN_TAG) if party is not None else None) or ""
        kpp = (party.findtext(feed.KPP_TAG) if party is not None else None) or ""
        want_buyers.add((fid, pos, _int(part(0)), part(1), part(2).strip(), inn, kpp, "OrderUser" in part(1)))
        pairs = doc.findall(f"{feed.ATTRS_TAG}/{feed.ATTR_TAG}")
        site = False
        for i, p in enumerate(pairs, start=1):
            v = p.findtext(feed.ATTR_VALUE_TAG)
            v = v.replace("\r\n", "/").replace("\n", "/") if v is not None else None
            want_attrs.add((fid, pos, num, i, p.findtext(feed.ATTR_NAME_TAG), v or None))
            site = site or (p.findtext(feed.ATTR_NAME_TAG) == "Сайт" and p.findtext(feed.ATTR_VALUE_TAG) == "ar")
        if not site:
            continue
        for n, g in enumerate(doc.findall(f"{feed.GOODS_TAG}/{feed.GOOD_TAG}"), start=1):
            item = g.findtext(feed.ID_TAG) or "NO_ID"
            want_lines.add((fid, pos, num, n, item, _int(g.findtext(feed.CATALOG_ID_TAG)),
                            g.findtext(feed.NAME_TAG), _int(g.findtext(f"{feed.UNIT_TAG}/{feed.UNIT_CODE_TAG}")),
                            g.findtext(f"{feed.UNIT_TAG}/{feed.UNIT_NAME_TAG}"),
                            _dec(g.findtext(feed.FACTOR_TAG), 3), _dec(g.findtext(feed.PRICE_TAG), 4),
                            _dec(g.findtext(feed.QTY_TAG), 3), _dec(g.findtext(feed.AMOUNT_TAG), 4)))
            for k, p in enumerate(g.findall(f"{feed.ATTRS_TAG}/{feed.ATTR_TAG}"), start=1):
                v = p.findtext(feed.ATTR_VALUE_TAG)
                if v is not None:
                    v = v.replace("\r\n", "/").replace("\n", "/").replace("&nbsp;", " ")
                want_lattrs.add((fid, pos, num, n, item, k, p.findtext(feed.ATTR_NAME_TAG), v or None))
    assert {tuple(r) for r in jobs.extract_buyers(spark, medium).collect()} == want_buyers
    assert {tuple(r) for r in jobs.extract_order_attrs(spark, medium).collect()} == want_attrs
    assert {tuple(r) for r in jobs.extract_lines(spark, medium).collect()} == want_lines
    assert {tuple(r) for r in jobs.extract_line_attrs(spark, medium).collect()} == want_lattrs


def test_new_orders_and_buyer_merge_match_python(spark, medium):
    t = Tables(spark, medium)
    arrival = {r.file_id: r.received_at for r in t.feed_files.select("file_id", "received_at").collect()}
    stored = {r.order_no for r in t.shop_orders.select("order_no").collect()}
    first = {}
    for fid, pos, doc in sorted(_py_docs(spark, medium), key=lambda x: (arrival[x[0]], x[0], x[1])):
        num = _int(doc.findtext(feed.NUMBER_TAG))
        if num is None or num in stored or num in first:
            continue
        first[num] = (fid, pos, doc)
    want = {(n, f, p, d.findtext(feed.VERSION_TAG)) for n, (f, p, d) in first.items()}
    assert {tuple(r) for r in jobs.new_orders(spark, medium).collect()} == want
    # Buyer merge: last incoming copy per buyer wins; known buyers keep their login.
    latest = {}
    for r in sorted(t.web_buyers.collect(), key=lambda r: (r.loaded_at, r.login or "", r.name or "")):
        cur = latest.get(r.buyer_id)
        if cur is None or r.loaded_at > cur.loaded_at:
            latest[r.buyer_id] = r
    incoming = {}
    for n, (f, p, d) in sorted(first.items(), key=lambda kv: (arrival[kv[1][0]], kv[1][0], kv[1][1])):
        party = d.find(f"{feed.PARTIES_TAG}/{feed.PARTY_TAG}")
        parts = ((party.findtext(feed.ID_TAG) if party is not None else None) or "").split("#")
        bid = _int(parts[0])
        if bid is None:
            continue
        incoming[bid] = (parts[1] if len(parts) > 1 else "", (parts[2] if len(parts) > 2 else "").strip(),
                         (party.findtext(feed.INN_TAG) or ""), (party.findtext(feed.KPP_TAG) or ""))
    want_b = set()
    for bid in set(latest) | set(incoming):
        s, i = latest.get(bid), incoming.get(bid)
        if s is not None and i is not None:
            want_b.add((bid, s.login, i[1], i[2], i[3], "update"))
        elif i is not None:
            want_b.add((bid, i[0], i[1], i[2], i[3], "insert"))
        else:
            want_b.add((bid, s.login, s.name, s.inn, s.kpp, "keep"))
    assert {tuple(r) for r in jobs.upsert_buyers(spark, medium).collect()} == want_b


def test_first_pass_codes_match_python_fold(spark, medium):
    from ordermill.operators import orders as o_sql
    from ordermill.plans import billing
    con = duck(medium)
    lines = {}
    for order_no, line_no, _, code, overwrite, _ in con.execute(billing.CLASSIFY_LINES_SQL).fetchall():
        lines.setdefault(order_no, []).append((line_no, code, overwrite))
    valid = {r[0]: r[4] for r in con.execute(o_sql.VALID_ORDERS_SQL).fetchall()}
    equal = {r[0]: r[4] for r in con.execute(o_sql.RECONCILE_ORDER_TOTALS_SQL).fetchall()}
    got = {r.order_no: r.first_code for r in jobs.order_outcomes(spark, medium).where("route = 'bill'").collect()}
    assert got
    for order_no, code in got.items():
        if not valid.get(order_no):
            want = 4
        elif order_no not in lines:
            want = -8
        else:
            want = -8
            for _, c, overwrite in sorted(lines[order_no]):
                want = c if overwrite else max(want, c)
            if want == 1 and not equal.get(order_no):
                want = 5
        assert code == want, order_no


def test_new_invoice_numbers_are_unique_and_dense(spark, medium):
    t = Tables(spark, medium)
    heads = jobs.invoice_headers(spark, medium).select("invoice_no", "owner", "order_no").collect()
    assert heads
    year = t.shop_orders.agg(F.max("loaded_at")).first()[0].year
    existing = [r.invoice_no for r in t.invoices.select("invoice_no").collect()]
    by_owner = {}
    for r in heads:
        by_owner.setdefault(r.owner, []).append(r)
    for owner, rows in by_owner.items():
        base = (owner * 100 + year - 1996) * 10000
        last = max([n - base for n in existing if base < n < base + 10000], default=0)
        serials = [r.invoice_no - base for r in sorted(rows, key=lambda r: r.order_no)]
        assert serials == list(range(last + 1, last + 1 + len(rows)))
    assert len({r.invoice_no for r in heads}) == len(heads)


def _py_words(n: int, feminine: bool = False) -> str:
    """Russian words for 0 <= n < 10**12, written independently of the Spark expression."""
    ones_m = "ноль один два три четыре пять шесть семь восемь девять".split()
    ones_f = ["ноль", "одна", "две"] + ones_m[3:]
    teens = ("десять одиннадцать двенадцать тринадцать четырнадцать пятнадцать шестнадцать "
             "семнадцать восемнадцать девятнадцать").split()
    tens = ["", ""] + "двадцать тридцать сорок пятьдесят шестьдесят семьдесят восемьдесят девяносто".split()
    hundreds = [""] + "сто двести триста четыреста пятьсот шестьсот семьсот восемьсот девятьсот".split()

    def form(k, forms):
        if 11 <= k % 100 <= 14:
            return forms[2]
        return forms[0] if k % 10 == 1 else forms[1] if 2 <= k % 10 <= 4 else forms[2]

    def triple(k, fem):
        words = [hundreds[k // 100]] if k >= 100 else []
        t, o = (k % 100) // 10, k % 10
        if t == 1:
            words.append(teens[o])
        else:
            if t > 1:
                words.append(tens[t])
            if o:
                words.append((ones_f if fem else ones_m)[o])
        return words

    if n == 0:
        return "ноль"
    out = []
    for scale, forms, fem in ((10**9, ("миллиард", "миллиарда", "миллиардов"), False),
                              (10**6, ("миллион", "миллиона", "миллионов"), False),
                              (10**3, ("тысяча", "тысячи", "тысяч"), True)):
        k = (n // scale) % 1000
        if k:
            out += triple(k, fem) + [form(k, forms)]
    if n % 1000:
        out += triple(n % 1000, feminine)
    return " ".join(out)


def test_amounts_in_words_match_python(spark, medium):
    from decimal import ROUND_HALF_UP
    rows = jobs.amounts_in_words(spark, medium).collect()
    assert rows
    for r in rows:
        a = abs(r.amount).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        rub, kop = int(a), int((a - int(a)) * 100)
        rub_forms = ("рубль", "рубля", "рублей")
        kop_forms = ("копейка", "копейки", "копеек")

        def form(k, f):
            return f[2] if 11 <= k % 100 <= 14 else f[0] if k % 10 == 1 else f[1] if 2 <= k % 10 <= 4 else f[2]

        want = f"{_py_words(rub)} {form(rub, rub_forms)} {kop:02d} {form(kop, kop_forms)}"
        if r.amount < 0:
            want = "минус " + want
        assert r.words == want, (r.amount, r.words, want)
