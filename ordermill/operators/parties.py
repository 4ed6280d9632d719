"""Customer firms, their contacts and web buyers: cleaning, matching and creation.

Firm matching runs over the distinct tax-id keys of the orders, not over the
orders, so repeated keys cost one lookup.  Contact matching by email avoids
the quadratic "contains" join inside the shared retail firm (a third of all
contacts) by blocking on the characters that end the address's local part
(see :func:`email_blocking_keys`), then verifying the literal match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill import rules
from ordermill.functions.columns import digits_only, empty_as_null
from ordermill.functions.numbering import number_rows
from ordermill.operators.orders import (attr_values, first_copies, latest_buyers,
                                        with_email)

# Legal forms at the start of a firm name, longest first, with their abbreviation:
# closed joint-stock company, limited liability company, and the short forms.
LEGAL_FORMS = (
    ("ЗАКРЫТОЕ АКЦИОНЕРНОЕ ОБЩЕСТВО", "ЗАО"),
    ("ОБЩЕСТВО С ОГРАНИЧЕННОЙ ОТВЕТСТВЕННОСТЬЮ", "ООО"),
    ("АООТ", "АООТ"), ("ОАО", "ОАО"), ("ЗАО", "ЗАО"), ("ООО", "ООО"),
    ("ПАО", "ПАО"), ("АО", "АО"), ("ИП", "ИП"),
)
# A sole trader keeps the form in front.
SOLE_TRADER = "ИП"
QUOTES = "\"«»"


# --- Tax ids and names -------------------------------------------------------------------

def clean_tax_ids(buyers: DataFrame) -> DataFrame:
    """Buyer INN and KPP with every non-digit removed (NULL stays NULL)."""
    return buyers.select("buyer_id", "loaded_at", digits_only("inn").alias("inn"),
                         digits_only("kpp").alias("kpp"))


def short_name_expr(legal_name: Column) -> tuple[Column, Column]:
    """(short name, legal form found) for a legal name.

    Quotes are removed, the text upper-cased and trimmed; a leading legal
    form followed by a space moves to the end, abbreviated (a sole trader's
    stays in front).
    """
    base = F.trim(F.upper(F.translate(legal_name, QUOTES, "")))
    out = base
    found = F.lit(False)
    for form, abbr in reversed(LEGAL_FORMS):
        starts = base.startswith(form + " ")
        rest = F.trim(F.substr(base, F.lit(len(form) + 2)))
        moved = (F.concat(F.lit(abbr + " "), rest) if form == SOLE_TRADER
                 else F.concat(rest, F.lit(" " + abbr)))
        out = F.when(starts, moved).otherwise(out)
        found = found | starts
    return out, found


def normalize_legal_names(firms: DataFrame) -> DataFrame:
    """Recomputed short name of every firm."""
    short, _ = short_name_expr(F.col("legal_name"))
    return firms.select("firm_id", short.alias("short"))


def legal_name_drift(firms: DataFrame, n: int = 400) -> DataFrame:
    """Of the newest ``n`` firms whose name normalizes, those whose stored short name differs.

    ``orderBy().limit()`` is a top-k: each task keeps its best ``n`` rows
    before the merge, so no task sees more than ``n`` rows per input split.
    """
    short, _ = short_name_expr(F.col("legal_name"))
    f = firms.withColumn("recomputed", short).where(F.col("recomputed") != F.upper("legal_name"))
    newest = f.orderBy(F.col("created_at").desc(), F.col("firm_id").desc()).limit(n)
    return (newest.where(~F.upper("short_name").eqNullSafe(F.col("recomputed")))
            .select("firm_id", "short_name", "recomputed"))


def vat_exemptions(firms: DataFrame) -> DataFrame:
    """Firms billed without VAT (status 12)."""
    no_vat = F.coalesce(F.array_contains("statuses", rules.VAT_EXEMPT_STATUS), F.lit(False))
    return firms.select("firm_id", no_vat.alias("no_vat"),
                        F.when(no_vat, F.lit(0)).cast("int").alias("vat"))


# --- Managers ----------------------------------------------------------------------------

def _active_managers(col: str = "managers") -> Column:
    act = F.filter(col, lambda m: F.coalesce(m["active"], F.lit(False)))
    return F.array_sort(F.transform(act, lambda m: F.struct(m["priority"].alias("p"),
                                                            m["manager"].alias("m"))))


def duty_managers(firms: DataFrame) -> tuple[Column, Column]:
    """(first active manager of the duty pseudo-firm, duty manager) as scalar subqueries."""
    duty_row = firms.where(F.col("firm_id") == rules.DUTY_FIRM).select(
        _active_managers().alias("a"))
    first = duty_row.select(F.col("a")[0]["m"]).scalar()
    actives = duty_row.select(F.transform("a", lambda x: x["m"]).alias("ms"))
    pick = F.lit(None).cast("int")
    for m in reversed(rules.DUTY_MANAGERS):
        pick = F.when(F.array_contains("ms", m), F.lit(m)).otherwise(pick)
    duty = actives.select(pick).scalar()
    return first, duty


def assign_managers(firms: DataFrame) -> DataFrame:
    """Owner, acting and duty manager per firm."""
    first_duty, duty = duty_managers(firms)
    a = _active_managers()
    dealer = F.coalesce(F.array_contains("statuses", rules.DEALER_STATUS), F.lit(False))
    owner = F.when(dealer & (F.size(a) > 0), a[0]["m"]).otherwise(F.lit(rules.ROBOT_MANAGER))
    robot = F.lit(rules.ROBOT_MANAGER)
    return firms.select(
        "firm_id", owner.cast("int").alias("owner"),
        F.when(owner == rules.ROBOT_MANAGER, F.coalesce(first_duty, robot)).otherwise(owner)
        .cast("int").alias("acting"),
        F.coalesce(duty, robot).cast("int").alias("duty"))


# --- Duplicates --------------------------------------------------------------------------

def duplicate_tax_ids(firms: DataFrame, mode: str = "pair") -> DataFrame:
    """(INN, KPP) pairs held by more than one firm, or INNs held by more than four."""
    if mode == "pair":
        g = firms.groupBy("inn", "kpp").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    else:
        g = (firms.where(F.col("inn").isNotNull() & (F.col("inn") != "0")).groupBy("inn")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 4")
             .withColumn("kpp", F.lit(None).cast("string")))
    return g.select("inn", "kpp", "n").orderBy(F.col("n").desc(), "inn", "kpp")


def dormant_duplicate_firms(firms: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every firm of a duplicate (INN, KPP) group found among firms without invoices."""
    used = invoices.select("firm_id").distinct().withColumn("used", F.lit(True))
    f = firms.join(used, "firm_id", "left").withColumn("used", F.coalesce("used", F.lit(False)))
    groups = (f.where(~F.col("used") & F.col("inn").isNotNull()).groupBy("inn", "kpp")
              .agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
              .select(F.col("inn").alias("_inn"), F.col("kpp").alias("_kpp")))
    cond = (F.col("inn") == F.col("_inn")) & F.col("kpp").eqNullSafe(F.col("_kpp"))
    return f.join(groups, cond, "inner").select("firm_id", "inn", "kpp", "created_by", "used")


def active_duplicate_firms(firms: DataFrame, invoices: DataFrame, since) -> DataFrame:
    """Firms sharing an INN where each has a recent non-empty invoice of status 7 or more."""
    act = (invoices.where((F.col("invoice_date") >= F.lit(since).cast("date")) & (F.col("status") >= 7)
                          & (F.coalesce(F.size("lines"), F.lit(0)) > 0))
           .select("firm_id").distinct())
    f = firms.where(F.col("inn").isNotNull()).join(act, "firm_id", "left_semi")
    w = Window.partitionBy("inn")
    return (f.withColumn("n", F.count(F.lit(1)).over(w)).where("n > 1")
            .select("firm_id", "inn", "n"))


# --- Firm matching -------------------------------------------------------------------------

def order_tax_keys(orders: DataFrame, attrs: DataFrame) -> DataFrame:
    """Per stored order: digits-only INN and KPP from its attributes ('' as NULL)."""
    p = attr_values(attrs, {"inn": rules.INN_ATTR, "kpp": rules.KPP_ATTR,
                            "payment_id": rules.PAYMENT_ID_ATTR})
    o = first_copies(orders).select("order_no", "buyer_id")
    return o.join(p, "order_no", "left").select(
        "order_no", "buyer_id", empty_as_null(digits_only("inn")).alias("inn"),
        empty_as_null(digits_only("kpp")).alias("kpp"),
        F.coalesce(F.col("payment_id") == rules.BANK_PAYMENT_ID, F.lit(False)).alias("bank"))


def last_invoice_dates(invoices: DataFrame) -> DataFrame:
    """Latest invoice date per firm."""
    return invoices.groupBy("firm_id").agg(F.max("invoice_date").alias("_last"))


def match_firms(keys: DataFrame, firms: DataFrame, invoices: DataFrame) -> DataFrame:
    """Firm per distinct (inn, kpp): unique match, -1 none, preferred of several, or -2.

    Several candidates: the master record (status 10, lowest id), else the
    firm with the latest invoice (ties: lowest id), else -2.
    """
    k = keys.where(F.col("inn").isNotNull()).select("inn", "kpp").distinct()
    f = (firms.select("firm_id", empty_as_null(digits_only("inn")).alias("_finn"),
                      empty_as_null(digits_only("kpp")).alias("_fkpp"),
                      F.coalesce(F.array_contains("statuses", rules.MASTER_STATUS), F.lit(False)).alias("_master"))
         .where(F.col("_finn").isNotNull())
         .join(last_invoice_dates(invoices), "firm_id", "left"))
    cond = (F.col("inn") == F.col("_finn")) & (F.col("kpp").isNull() | (F.col("kpp") == F.col("_fkpp")))
    j = k.join(f, cond, "left")
    g = j.groupBy("inn", "kpp").agg(
        F.count("firm_id").alias("_n"), F.min("firm_id").alias("_only"),
        F.min(F.when(F.col("_master"), F.col("firm_id"))).alias("_m"),
        F.max_by("firm_id", F.struct(F.col("_last"), -F.col("firm_id"))).alias("_latest"),
        F.max("_last").alias("_any_last"))
    fid = (F.when(F.col("_n") == 0, F.lit(-1)).when(F.col("_n") == 1, F.col("_only"))
           .when(F.col("_m").isNotNull(), F.col("_m"))
           .when(F.col("_any_last").isNotNull(), F.col("_latest")).otherwise(F.lit(-2)))
    return g.select("inn", "kpp", fid.cast("bigint").alias("firm_id"))


def resolve_firms(orders: DataFrame, attrs: DataFrame, firms: DataFrame, invoices: DataFrame,
                  registry: DataFrame | None = None) -> DataFrame:
    """Firm (or failure code) per stored order from its tax ids.

    INN of 10 or 12 digits: match; if none, retry with the registry's KPP for
    the INN (when a registry is given), else mark the key for creation
    (``create``).  INN of 9 digits: match only.  12 and 9 digits drop the KPP.
    Other INN lengths: -3.  No INN and no KPP, not paying by bank transfer:
    the shared retail firm; otherwise -4.
    """
    keys = order_tax_keys(orders, attrs)
    ln = F.length("inn")
    keys = keys.withColumn("kpp", F.when(ln.isin(9, 12), F.lit(None).cast("string")).otherwise(F.col("kpp")))
    m1 = match_firms(keys, firms, invoices).select(F.col("inn").alias("_i"), F.col("kpp").alias("_k"),
                                                   F.col("firm_id").alias("_f1"))
    j = keys.join(m1, (F.col("inn") == F.col("_i")) & F.col("kpp").eqNullSafe(F.col("_k")), "left")
    if registry is not None:
        reg = registry.select(F.col("inn").alias("_ri"), F.col("kpp").alias("_rk"))
        j = j.join(reg, F.col("inn") == F.col("_ri"), "left")
        retry_keys = j.where((F.col("_f1") == -1) & ln.isin(10, 12)).select(
            "inn", F.coalesce("_rk", "kpp").alias("kpp"))
        m2 = match_firms(retry_keys, firms, invoices).select(
            F.col("inn").alias("_i2"), F.col("kpp").alias("_k2"), F.col("firm_id").alias("_f2"))
        j = j.withColumn("_kpp2", F.coalesce("_rk", "kpp")).join(
            m2, (F.col("inn") == F.col("_i2")) & F.col("_kpp2").eqNullSafe(F.col("_k2")), "left")
    else:
        j = j.withColumn("_f2", F.col("_f1")).withColumn("_kpp2", F.col("kpp"))
    long_inn = ln.isin(10, 12)
    firm = (F.when(F.col("inn").isNotNull() & long_inn,
                   F.when(F.col("_f1") != -1, F.col("_f1")).otherwise(F.col("_f2")))
            .when(F.col("inn").isNotNull() & (ln == 9), F.col("_f1"))
            .when(F.col("inn").isNotNull(), F.lit(-3))
            .when(F.col("kpp").isNull() & ~F.col("bank"), F.lit(rules.RETAIL_FIRM))
            .otherwise(F.lit(-4)))
    create = F.col("inn").isNotNull() & long_inn & (firm == -1)
    return j.select("order_no", "inn", F.when(create, F.col("_kpp2")).otherwise(F.col("kpp")).alias("kpp"),
                    firm.cast("bigint").alias("firm_id"), create.alias("create"))


# Order attributes that describe a new firm.
FIRM_ATTRS = {
    "company": rules.COMPANY_ATTR, "consignee": "Грузополучатель", "bank": "Банк",
    "account": "Расчетный счет", "corr_account": "КорСчет", "legal_address": rules.LEGAL_ADDRESS_ATTR,
    "address": rules.ADDRESS_ATTR, "postcode": rules.POSTCODE_ATTR, "fax": "Факс",
}


def create_firms(resolved: DataFrame, attrs: DataFrame, firms: DataFrame) -> DataFrame:
    """New firm rows for keys marked ``create``, one per (inn, kpp), from the key's first order.

    Names: the short name is :func:`short_name_expr` of the company name, the
    legal name abbreviates the two spelled-out forms; both are NULL when the
    order names no company.  The postcode keeps digits only.  Ids continue after the highest firm id, in
    (inn, kpp) order, numbered without a single-task window.
    """
    todo = resolved.where("create")
    w = Window.partitionBy("inn", "kpp").orderBy("order_no")
    first = todo.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    a = attr_values(attrs, FIRM_ATTRS)
    j = first.join(a, "order_no", "left")
    name = F.col("company")
    short, _ = short_name_expr(name)
    legal = F.regexp_replace(F.regexp_replace(name, "(?iu)Общество с ограниченной ответственностью", "ООО"),
                             "(?iu)Индивидуальный Предприниматель", "ИП")
    base = firms.select(F.max("firm_id")).scalar()
    rows = j.select(
        "inn", "kpp", "order_no", short.alias("short_name"), legal.alias("legal_name"),
        F.coalesce(digits_only("postcode"), F.lit("")).alias("postcode"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.concat_ws(" ", "account", "bank").alias("account"),
        F.col("corr_account"), "legal_address",
        "consignee", "fax")
    numbered = number_rows(rows, ["inn", F.col("kpp").asc_nulls_first(), "order_no"], "_rn")
    return (numbered.withColumn("firm_id", (F.coalesce(F.lit(base), F.lit(0)) + F.col("_rn")).cast("bigint"))
            .withColumn("created_by", F.lit(rules.ROBOT_USER).cast("bigint")).drop("_rn"))


# Attributes that describe a new contact, and the text for a missing value ("n/a").
CONTACT_ATTRS = {"person": rules.CONTACT_PERSON_ATTR, "phone": rules.PHONE_ATTR,
                 "postcode": rules.POSTCODE_ATTR, "location": rules.LOCATION_ATTR,
                 "address": rules.ADDRESS_ATTR}
NOT_GIVEN = "н/д"


def create_contacts(unmatched: DataFrame, attrs: DataFrame, contacts: DataFrame) -> DataFrame:
    """New contact rows for orders whose firm has no matching contact.

    One contact per (firm, email), from its first order: the name is the
    contact-person attribute, else the email; email and phone default to
    ``н/д``; the note is postcode, location and address.  Ids
    continue after the highest contact id.
    """
    key_mail = F.coalesce(F.col("email"), F.lit(""))
    w = Window.partitionBy("firm_id", key_mail).orderBy("order_no")
    first = unmatched.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    a = attr_values(attrs, CONTACT_ATTRS)
    j = first.join(a, "order_no", "left")
    note = F.concat_ws(", ", "postcode", "location", "address")
    rows = j.select("order_no", "firm_id", "buyer_id",
                    F.coalesce("person", "email", F.lit(NOT_GIVEN)).alias("name"),
                    F.coalesce("phone", F.lit(NOT_GIVEN)).alias("phone"),
                    F.coalesce("email", F.lit(NOT_GIVEN)).alias("email"), note.alias("note"))
    base = contacts.select(F.max("contact_id")).scalar()
    numbered = number_rows(rows, ["firm_id", "email", "order_no"], "_rn")
    return numbered.withColumn("contact_id", (F.coalesce(F.lit(base), F.lit(0)) + F.col("_rn")).cast("bigint")) \
        .drop("_rn")


# --- Contacts -----------------------------------------------------------------------------

# Characters of an address's local part used to block the email match.
EMAIL_KEY_CHARS = 8


def email_blocking_keys(field: Column, max_chars: int = EMAIL_KEY_CHARS) -> Column:
    """Array of every key ``right(local, k) + '@'`` (k = 1..max_chars) for each ``@`` in ``field``.

    If address ``e`` occurs in ``field``, the ``@`` of ``e`` is some ``@`` of
    the field and the characters before it end with ``e``'s local part, so
    ``e``'s own key (:func:`email_key`) is among these.
    """
    parts = F.split(field, "@")
    body = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    per_part = F.transform(body, lambda p: F.transform(
        F.sequence(F.lit(1), F.greatest(F.least(F.length(p), F.lit(max_chars)), F.lit(1))),
        lambda k: F.concat(F.substring(p, -k, k), F.lit("@"))))
    return F.array_distinct(F.flatten(per_part))


def email_key(email: Column, max_chars: int = EMAIL_KEY_CHARS) -> Column:
    """Blocking key of one address: the last ``max_chars`` characters of its local part and ``@``."""
    local = F.substring_index(email, "@", 1)
    k = F.least(F.length(local), F.lit(max_chars))
    return F.when(F.instr(email, "@") > 1, F.concat(F.substring(local, -k, k), F.lit("@")))


def resolve_contacts(orders: DataFrame, attrs: DataFrame, contacts: DataFrame,
                     invoices: DataFrame) -> DataFrame:
    """Contact per invoiced web order: by buyer link within the firm, else by email.

    Several candidates: the one on the newest invoice (date, number) with
    status above 0, else -2.  None, or no email to look for: -1.
    """
    inv = invoices.where(F.col("order_no").isNotNull())
    firm = inv.groupBy("order_no").agg(F.min_by("firm_id", "invoice_no").alias("firm_id"))
    o = first_copies(orders).select("order_no", "buyer_id").join(firm, "order_no", "inner")
    return match_contacts(order_emails_of(o, attrs), contacts, invoices)


def order_emails_of(o: DataFrame, attrs: DataFrame) -> DataFrame:
    """Add the lower-cased reply email (as :func:`orders.order_emails`) to order rows."""
    p = attr_values(attrs, {"contact_email": rules.CONTACT_EMAIL_ATTR,
                            "account_email": rules.ACCOUNT_EMAIL_ATTR,
                            "buyer_email": rules.BUYER_EMAIL_ATTR})
    j = with_email(o.join(p, "order_no", "left"))
    return j.select(*o.columns, F.lower("email").alias("email"))


def match_contacts(o: DataFrame, contacts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Contact per order row (order_no, buyer_id, firm_id, email).

    By buyer link within the firm first, else by the email contained in the
    contact's address field; several: the one on the newest invoice with
    status above 0, else -2; none: -1.
    """
    c = contacts.select(F.col("contact_id"), F.col("firm_id").alias("_cf"),
                        F.col("buyer_id").alias("_cb"), F.lower("email").alias("_ce"))
    by_buyer = (o.join(c, (F.col("firm_id") == F.col("_cf")) & (F.col("buyer_id") == F.col("_cb")), "inner")
                .select("order_no", "contact_id", F.lit(1).alias("_src")))
    ck = c.select("contact_id", "_cf", "_ce", F.explode(email_blocking_keys(F.col("_ce"))).alias("_ckey"))
    ok = o.where(F.col("email").isNotNull()).withColumn("_key", email_key(F.col("email")))
    by_key = (ok.where(F.col("_key").isNotNull())
              .join(ck, (F.col("firm_id") == F.col("_cf")) & (F.col("_key") == F.col("_ckey")), "inner")
              .select("order_no", "email", "contact_id", "_ce"))
    # Text without a usable "@" cannot be blocked; it is matched within its firm directly.
    by_text = (ok.where(F.col("_key").isNull())
               .join(c, F.col("firm_id") == F.col("_cf"), "inner")
               .select("order_no", "email", "contact_id", "_ce"))
    by_mail = (by_key.unionByName(by_text).where(F.instr(F.col("_ce"), F.col("email")) > 0)
               .select("order_no", "contact_id", F.lit(2).alias("_src")).distinct())
    cand = by_buyer.unionByName(by_mail)
    best_src = Window.partitionBy("order_no")
    cand = cand.withColumn("_min", F.min("_src").over(best_src)).where(F.col("_src") == F.col("_min"))
    last = (invoices.where(F.col("status") > 0).where(F.col("contact_id").isNotNull())
            .groupBy("contact_id").agg(F.max(F.struct("invoice_date", "invoice_no")).alias("_newest")))
    g = (cand.join(last, "contact_id", "left").groupBy("order_no")
         .agg(F.count(F.lit(1)).alias("_n"), F.min("contact_id").alias("_only"),
              F.max_by("contact_id", F.struct(F.col("_newest"), -F.col("contact_id"))).alias("_pick"),
              F.max("_newest").alias("_any")))
    cid = (F.when(F.col("_n").isNull(), F.lit(-1)).when(F.col("_n") == 1, F.col("_only"))
           .when(F.col("_any").isNotNull(), F.col("_pick")).otherwise(F.lit(-2)))
    return o.join(g, "order_no", "left").select("order_no", "firm_id", cid.cast("bigint").alias("contact_id"))


def personal_buyers(orders: DataFrame, attrs: DataFrame, buyers: DataFrame) -> DataFrame:
    """Buyers with at least one order that has no tax-id attribute."""
    with_inn = attrs.where(F.col("name") == rules.INN_ATTR).select("order_no").distinct()
    ids = (orders.join(with_inn, "order_no", "left_anti").select("buyer_id").distinct())
    return (latest_buyers(buyers).join(ids, "buyer_id", "left_semi")
            .select("buyer_id", "login", "name"))


def orders_without_tax_id(orders: DataFrame, attrs: DataFrame, buyers: DataFrame,
                          ignore: list[int] | None = None) -> DataFrame:
    """Stored orders with no tax-id attribute, with buyer login and name, less ``ignore``."""
    with_inn = attrs.where(F.col("name") == rules.INN_ATTR).select("order_no").distinct()
    o = first_copies(orders).join(with_inn, "order_no", "left_anti")
    if ignore:
        o = o.where(~F.col("buyer_id").isin(list(ignore)) | F.col("buyer_id").isNull())
    b = latest_buyers(buyers).select("buyer_id", "login", "name")
    return o.join(b, "buyer_id", "left").select("order_no", "buyer_id", "login", "name", "amount")


def contact_name_mismatches(buyers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Buyers and contacts with the same email (any case) but different upper-cased names."""
    b = (latest_buyers(buyers).where(F.col("login").contains("@"))
         .select("buyer_id", F.col("name").alias("buyer_name"), F.lower(F.trim("login")).alias("_k")))
    c = contacts.select("contact_id", "firm_id", F.col("name").alias("contact_name"),
                        F.lower(F.trim("email")).alias("_k"))
    j = b.join(c, "_k", "inner").where(F.upper(F.trim("buyer_name")) != F.upper(F.trim("contact_name")))
    kind = F.when(F.col("firm_id") != rules.RETAIL_FIRM, "Firm").otherwise("Person")
    return j.select("buyer_id", "contact_id", "buyer_name", "contact_name", kind.alias("kind"))


def buyers_at(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per stored order copy: the buyer row loaded at exactly the order's load time."""
    b = (buyers.groupBy("buyer_id", "loaded_at")
         .agg(F.min_by(F.struct("login", "name"), F.struct("login", "name")).alias("_b")))
    return (orders.select("order_no", "buyer_id", "loaded_at").join(b, ["buyer_id", "loaded_at"], "left")
            .select("order_no", "loaded_at", F.col("_b.login").alias("login"), F.col("_b.name").alias("name")))


def sync_retail_contacts(buyers: DataFrame, orders: DataFrame, attrs: DataFrame,
                         contacts: DataFrame) -> DataFrame:
    """Planned changes to retail-firm contacts from personal web buyers.

    Buyers with ``@`` in the login who placed an order without a tax id are
    matched to retail contacts by email (login, any case): a match without a
    buyer link gets ``set_buyer``.  Unmatched by email, a contact linked to
    the buyer id gets ``update_email`` (or ``update_name`` when the email
    already agrees); otherwise a new contact is ``insert``-ed.

    Buyers with one email share one contact.  The buyer it is linked to, else the
    smallest with a contact of their own, else the smallest, decides what happens to it;
    the others get ``same_contact``, with no number while the contact is new.
    """
    pb = personal_buyers(orders, attrs, buyers).where(F.col("login").contains("@"))
    pb = pb.select("buyer_id", F.trim("login").alias("login"), F.trim("name").alias("name"),
                   F.lower(F.trim("login")).alias("_mail"))
    rc = contacts.where(F.col("firm_id") == rules.RETAIL_FIRM)
    by_mail = (pb.join(rc.select(F.col("contact_id").alias("_mc"), F.lower(F.trim("email")).alias("_mail"),
                                 F.col("buyer_id").alias("_mb")), "_mail", "left")
               .groupBy("buyer_id").agg(F.min("_mc").alias("_mc"),
                                        F.min_by("_mb", "_mc").alias("_mb")))
    by_id = rc.groupBy("buyer_id").agg(F.min("contact_id").alias("_ic"),
                                       F.min_by(F.lower(F.trim("email")), "contact_id").alias("_ie"))
    j = pb.join(by_mail, "buyer_id", "left").join(by_id, "buyer_id", "left")
    action = (F.when(F.col("_mc").isNotNull(),
                     F.when(F.col("_mb").isNull() | (F.col("_mb") != F.col("buyer_id")), "set_buyer")
                     .otherwise("keep"))
              .when(F.col("_ic").isNotNull(),
                    F.when(F.col("_ie").eqNullSafe(F.col("_mail")), "update_name").otherwise("update_email"))
              .otherwise("insert"))
    same_mail = Window.partitionBy("_mail").orderBy(
        F.coalesce(F.col("_mb") == F.col("buyer_id"), F.lit(False)).desc(), F.col("_ic").isNull(), "buyer_id")
    return (j.withColumn("_place", F.row_number().over(same_mail))
            .withColumn("contact_id", F.first(F.coalesce("_mc", "_ic")).over(same_mail))
            .select("buyer_id", "contact_id", "login", "name",
                    F.when(F.col("_place") == 1, action).otherwise("same_contact").alias("action")))


def maintain_contact_bridge(firms: DataFrame, contacts: DataFrame, buyers: DataFrame) -> DataFrame:
    """The firm-contact bridge rebuilt from current contacts.

    Every (firm, contact) pair of an existing firm is present; for firms other
    than the retail firm, the contact's web buyer id is carried (retail
    contacts are shared and carry none).  ``status`` tells whether the pair
    links a known web buyer.
    """
    known = buyers.select("buyer_id").distinct().withColumn("_known", F.lit(True))
    c = contacts.join(firms.select("firm_id"), "firm_id", "left_semi")
    j = c.join(known, "buyer_id", "left")
    bid = F.when(F.col("firm_id") != rules.RETAIL_FIRM, F.col("buyer_id"))
    return j.select("firm_id", "contact_id", bid.cast("bigint").alias("buyer_id"),
                    F.when(bid.isNotNull() & F.coalesce("_known", F.lit(False)), "linked")
                    .otherwise("plain").alias("status"))


# --- Check SQL (DuckDB) -------------------------------------------------------------

CLEAN_TAX_IDS_SQL = """
SELECT buyer_id, loaded_at, regexp_replace(inn, '[^0-9]', '', 'g') AS inn,
       regexp_replace(kpp, '[^0-9]', '', 'g') AS kpp FROM web_buyers
"""

_SHORT = """
CASE
  WHEN starts_with(b, 'ИП ') THEN 'ИП ' || trim(substr(b, 4))
  WHEN starts_with(b, 'АО ') THEN trim(substr(b, 4)) || ' АО'
  WHEN starts_with(b, 'ПАО ') THEN trim(substr(b, 5)) || ' ПАО'
  WHEN starts_with(b, 'ООО ') THEN trim(substr(b, 5)) || ' ООО'
  WHEN starts_with(b, 'ЗАО ') THEN trim(substr(b, 5)) || ' ЗАО'
  WHEN starts_with(b, 'ОАО ') THEN trim(substr(b, 5)) || ' ОАО'
  WHEN starts_with(b, 'АООТ ') THEN trim(substr(b, 6)) || ' АООТ'
  WHEN starts_with(b, 'ОБЩЕСТВО С ОГРАНИЧЕННОЙ ОТВЕТСТВЕННОСТЬЮ ') THEN trim(substr(b, 42)) || ' ООО'
  WHEN starts_with(b, 'ЗАКРЫТОЕ АКЦИОНЕРНОЕ ОБЩЕСТВО ') THEN trim(substr(b, 31)) || ' ЗАО'
  ELSE b END
"""

NORMALIZE_LEGAL_NAMES_SQL = f"""
WITH f AS (SELECT firm_id, trim(upper(translate(legal_name, '"«»', ''))) AS b FROM firms)
SELECT firm_id, {_SHORT} AS short FROM f
"""

LEGAL_NAME_DRIFT_SQL = f"""
WITH f AS (SELECT *, trim(upper(translate(legal_name, '"«»', ''))) AS b FROM firms),
r AS (SELECT *, {_SHORT} AS recomputed FROM f),
n AS (SELECT * FROM r WHERE recomputed <> upper(legal_name)
      ORDER BY created_at DESC, firm_id DESC LIMIT 400)
SELECT firm_id, short_name, recomputed FROM n WHERE upper(short_name) IS DISTINCT FROM recomputed
"""

VAT_EXEMPTIONS_SQL = """
SELECT firm_id, coalesce(list_contains(statuses, 12), false) AS no_vat,
  CASE WHEN coalesce(list_contains(statuses, 12), false) THEN 0 END AS vat FROM firms
"""

DUPLICATE_TAX_IDS_SQL = """
SELECT inn, kpp, count(*) AS n FROM firms GROUP BY inn, kpp HAVING count(*) > 1
"""

DORMANT_DUPLICATE_FIRMS_SQL = """
WITH u AS (SELECT * FROM firms WHERE firm_id NOT IN (SELECT firm_id FROM invoices WHERE firm_id IS NOT NULL)),
g AS (SELECT inn, kpp FROM u WHERE inn IS NOT NULL GROUP BY inn, kpp HAVING count(*) > 1)
SELECT f.firm_id, f.inn, f.kpp, f.created_by,
  f.firm_id IN (SELECT firm_id FROM invoices WHERE firm_id IS NOT NULL) AS used
FROM firms f JOIN g ON f.inn = g.inn AND f.kpp IS NOT DISTINCT FROM g.kpp
"""

ACTIVE_DUPLICATE_FIRMS_SQL = """
WITH a AS (SELECT * FROM firms WHERE inn IS NOT NULL AND firm_id IN (
  SELECT firm_id FROM invoices WHERE invoice_date >= DATE '2017-01-01' AND status >= 7
    AND coalesce(len(lines), 0) > 0))
SELECT firm_id, inn, n FROM (SELECT firm_id, inn, count(*) OVER (PARTITION BY inn) AS n FROM a) WHERE n > 1
"""

MATCH_FIRMS_SQL = """
WITH o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1),
a AS (
  SELECT order_no, name, trim(value) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, name ORDER BY loaded_at, pos) AS _rn
    FROM order_attrs WHERE name IN ('ИНН', 'КПП')) WHERE _rn = 1),
k AS (
  SELECT DISTINCT
    nullif(regexp_replace(max(CASE WHEN name = 'ИНН' THEN value END), '[^0-9]', '', 'g'), '') AS inn,
    nullif(regexp_replace(max(CASE WHEN name = 'КПП' THEN value END), '[^0-9]', '', 'g'), '') AS kpp
  FROM o JOIN a USING (order_no) GROUP BY o.order_no),
f AS (
  SELECT firm_id, nullif(regexp_replace(inn, '[^0-9]', '', 'g'), '') AS finn,
    nullif(regexp_replace(kpp, '[^0-9]', '', 'g'), '') AS fkpp,
    coalesce(list_contains(statuses, 10), false) AS master,
    (SELECT max(invoice_date) FROM invoices i WHERE i.firm_id = firms.firm_id) AS last
  FROM firms),
j AS (SELECT k.inn, k.kpp, f.* FROM k LEFT JOIN f ON f.finn = k.inn AND (k.kpp IS NULL OR f.fkpp = k.kpp)
      WHERE k.inn IS NOT NULL),
g AS (SELECT inn, kpp, count(firm_id) AS n, min(firm_id) AS sole,
        min(CASE WHEN master THEN firm_id END) AS m, max(last) AS any_last,
        arg_max(firm_id, (last, -firm_id)) FILTER (WHERE last IS NOT NULL) AS latest
      FROM j GROUP BY inn, kpp)
SELECT inn, kpp, CASE WHEN n = 0 THEN -1 WHEN n = 1 THEN sole WHEN m IS NOT NULL THEN m
                      WHEN any_last IS NOT NULL THEN latest ELSE -2 END AS firm_id
FROM g
"""

PERSONAL_BUYERS_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY buyer_id
             ORDER BY loaded_at DESC, login, name) AS rn FROM web_buyers) WHERE rn = 1)
SELECT buyer_id, login, name FROM b WHERE buyer_id IN (
  SELECT buyer_id FROM shop_orders WHERE order_no NOT IN (
    SELECT order_no FROM order_attrs WHERE name = 'ИНН') AND buyer_id IS NOT NULL)
"""

ORDERS_WITHOUT_TAX_ID_SQL = """
WITH o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY buyer_id
             ORDER BY loaded_at DESC, login, name) AS rn FROM web_buyers) WHERE rn = 1)
SELECT o.order_no, o.buyer_id, b.login, b.name, o.amount FROM o LEFT JOIN b USING (buyer_id)
WHERE o.order_no NOT IN (SELECT order_no FROM order_attrs WHERE name = 'ИНН')
"""

CONTACT_NAME_MISMATCHES_SQL = """
WITH b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY buyer_id
             ORDER BY loaded_at DESC, login, name) AS rn FROM web_buyers) WHERE rn = 1 AND contains(login, '@'))
SELECT b.buyer_id, c.contact_id, b.name AS buyer_name, c.name AS contact_name,
  CASE WHEN c.firm_id <> 223719 THEN 'Firm' ELSE 'Person' END AS kind
FROM b JOIN contacts c ON lower(trim(b.login)) = lower(trim(c.email))
WHERE upper(trim(b.name)) <> upper(trim(c.name))
"""

BUYERS_AT_SQL = """
WITH b AS (SELECT buyer_id, loaded_at, login, name FROM (
  SELECT *, row_number() OVER (PARTITION BY buyer_id, loaded_at ORDER BY login, name) AS rn
  FROM web_buyers) WHERE rn = 1)
SELECT o.order_no, o.loaded_at, b.login, b.name FROM shop_orders o LEFT JOIN b USING (buyer_id, loaded_at)
"""

RESOLVE_CONTACTS_SQL = """
WITH o AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no
        ORDER BY loaded_at, outcome DESC, doc_id NULLS LAST) AS _rn
    FROM shop_orders) WHERE _rn = 1),
a AS (
  SELECT order_no, name, trim(value) AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_no, name ORDER BY loaded_at, pos) AS _rn
    FROM order_attrs) WHERE _rn = 1),
p AS (SELECT o.order_no, o.buyer_id,
    max(CASE WHEN name = 'Контактный Email' THEN value END) AS c,
    max(CASE WHEN name = 'EMail' THEN value END) AS e,
    max(CASE WHEN name = 'EMail покупателя' THEN value END) AS b
  FROM o LEFT JOIN a USING (order_no) GROUP BY o.order_no, o.buyer_id),
s AS (SELECT *, CASE WHEN c IS NOT NULL AND e IS NOT NULL AND e <> 'shop@shop.test' THEN e ELSE c END AS s1 FROM p),
m AS (SELECT order_no, buyer_id, lower(CASE WHEN s1 IS NOT NULL AND b IS NOT NULL THEN b ELSE s1 END) AS email FROM s),
f AS (SELECT order_no, arg_min(firm_id, invoice_no) AS firm_id FROM invoices WHERE order_no IS NOT NULL GROUP BY order_no),
q AS (SELECT m.*, f.firm_id FROM m JOIN f USING (order_no)),
c1 AS (SELECT q.order_no, c.contact_id FROM q JOIN contacts c ON c.firm_id = q.firm_id AND c.buyer_id = q.buyer_id),
c2 AS (SELECT q.order_no, c.contact_id FROM q JOIN contacts c ON c.firm_id = q.firm_id
       AND q.email IS NOT NULL AND contains(lower(c.email), q.email)
       WHERE q.order_no NOT IN (SELECT order_no FROM c1)),
cand AS (SELECT * FROM c1 UNION SELECT * FROM c2),
lst AS (SELECT contact_id, max((invoice_date, invoice_no)) AS newest FROM invoices
        WHERE status > 0 AND contact_id IS NOT NULL GROUP BY contact_id),
g AS (SELECT cand.order_no, count(*) AS n, min(cand.contact_id) AS sole,
        arg_max(cand.contact_id, (lst.newest, -cand.contact_id)) FILTER (WHERE lst.newest IS NOT NULL) AS pick,
        max(lst.newest) AS anyl
      FROM cand LEFT JOIN lst USING (contact_id) GROUP BY cand.order_no)
SELECT q.order_no, q.firm_id,
  CASE WHEN g.n IS NULL THEN -1 WHEN g.n = 1 THEN g.sole WHEN g.anyl IS NOT NULL THEN g.pick ELSE -2 END AS contact_id
FROM q LEFT JOIN g USING (order_no)
"""

ASSIGN_MANAGERS_SQL = """
WITH a AS (
  SELECT firm_id, statuses,
    list_sort(list_transform(list_filter(managers, lambda m: coalesce(m.active, false)),
                             lambda m: {'p': m.priority, 'm': m.manager})) AS act
  FROM firms),
d AS (SELECT act[1].m AS first_duty,
        CASE WHEN list_contains(list_transform(act, lambda x: x.m), 38) THEN 38
             WHEN list_contains(list_transform(act, lambda x: x.m), 89) THEN 89
             WHEN list_contains(list_transform(act, lambda x: x.m), 12) THEN 12 END AS duty
      FROM a WHERE firm_id = -1),
o AS (SELECT a.firm_id,
        CASE WHEN coalesce(list_contains(a.statuses, 3), false) AND len(a.act) > 0 THEN a.act[1].m ELSE 41 END AS owner
      FROM a)
SELECT o.firm_id, CAST(o.owner AS INTEGER) AS owner,
  CAST(CASE WHEN o.owner = 41 THEN coalesce(d.first_duty, 41) ELSE o.owner END AS INTEGER) AS acting,
  CAST(coalesce(d.duty, 41) AS INTEGER) AS duty
FROM o LEFT JOIN d ON true
"""

DUPLICATE_INNS_SQL = """
SELECT inn, CAST(NULL AS VARCHAR) AS kpp, count(*) AS n FROM firms
WHERE inn IS NOT NULL AND inn <> '0' GROUP BY inn HAVING count(*) > 4
"""

MAINTAIN_CONTACT_BRIDGE_SQL = """
SELECT c.firm_id, c.contact_id,
  CASE WHEN c.firm_id <> 223719 THEN c.buyer_id END AS buyer_id,
  CASE WHEN c.firm_id <> 223719 AND c.buyer_id IS NOT NULL
        AND c.buyer_id IN (SELECT buyer_id FROM web_buyers) THEN 'linked' ELSE 'plain' END AS status
FROM contacts c WHERE c.firm_id IN (SELECT firm_id FROM firms)
"""
