"""The web-shop order feed: landed XML files, repaired, parsed and flattened.

One feed file is one row (``file_id``, ``site``, ``received_at``,
``encoding``, ``payload`` bytes).  Everything below is a column expression
over those rows, so files are repaired and parsed in parallel, each in the
task that reads it; only de-duplication across files shuffles.

* :func:`repair` decodes the payload and fixes it line by line;
* :func:`parse` turns the repaired text into a nested row with ``from_xml``
  and a fixed schema (files that still do not parse keep a corrupt-record
  text instead);
* :func:`documents` gives one row per order document, and the ``extract_*``
  functions flatten documents into the staging tables' shapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import rules
from ordermill.functions.columns import text_to_long

# Element names of the feed (the shop's exchange format).
ROOT_TAG = "КоммерческаяИнформация"
DOC_TAG = "Документ"
ID_TAG = "Ид"
NUMBER_TAG = "Номер"
VERSION_TAG = "НомерВерсии"
DATE_TAG = "Дата"
TIME_TAG = "Время"
OPERATION_TAG = "ХозОперация"
ROLE_TAG = "Роль"
CURRENCY_TAG = "Валюта"
RATE_TAG = "Курс"
AMOUNT_TAG = "Сумма"
PARTIES_TAG = "Контрагенты"
PARTY_TAG = "Контрагент"
INN_TAG = "ИНН"
KPP_TAG = "КПП"
ATTRS_TAG = "ЗначенияРеквизитов"
ATTR_TAG = "ЗначениеРеквизита"
ATTR_NAME_TAG = "Наименование"
ATTR_VALUE_TAG = "Значение"
GOODS_TAG = "Товары"
GOOD_TAG = "Товар"
CATALOG_ID_TAG = "ИдКаталога"
NAME_TAG = "Наименование"
UNIT_TAG = "Единица"
UNIT_CODE_TAG = "Код"
UNIT_NAME_TAG = "НаименованиеПолное"
FACTOR_TAG = "Коэффициент"
PRICE_TAG = "ЦенаЗаЕдиницу"
QTY_TAG = "Количество"

# Marker of a quick order in the buyer login.
QUICK_LOGIN = "OrderUser"
# Item id used for lines that arrive without one.
NO_ID = "NO_ID"
CORRUPT = "_corrupt"

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_PAIRS = T.ArrayType(_struct((ATTR_NAME_TAG, _S), (ATTR_VALUE_TAG, _S)))
_LINE = _struct(
    (ID_TAG, _S), (CATALOG_ID_TAG, _S), (NAME_TAG, _S),
    (UNIT_TAG, _struct((UNIT_CODE_TAG, _S), (UNIT_NAME_TAG, _S))),
    (FACTOR_TAG, _S), (PRICE_TAG, _S), (QTY_TAG, _S), (AMOUNT_TAG, _S),
    (ATTRS_TAG, _struct((ATTR_TAG, _PAIRS))),
)
DOCUMENT_SCHEMA = _struct(
    (ID_TAG, _S), (NUMBER_TAG, _S), (VERSION_TAG, _S), (DATE_TAG, _S), (TIME_TAG, _S),
    (OPERATION_TAG, _S), (ROLE_TAG, _S), (CURRENCY_TAG, _S), (RATE_TAG, _S), (AMOUNT_TAG, _S),
    (PARTIES_TAG, _struct((PARTY_TAG, T.ArrayType(_struct((ID_TAG, _S), (INN_TAG, _S), (KPP_TAG, _S)))))),
    (ATTRS_TAG, _struct((ATTR_TAG, _PAIRS))),
    (GOODS_TAG, _struct((GOOD_TAG, T.ArrayType(_LINE)))),
)
FILE_SCHEMA = _struct((DOC_TAG, T.ArrayType(DOCUMENT_SCHEMA)), (CORRUPT, _S))
XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
               "ignoreSurroundingSpaces": "false"}

# An "&" that starts none of the five predefined XML entities.
BARE_AMP = r"&(?!(amp|lt|gt|quot|apos);)"
DOC_START = r"<Документ[\s>/]"


# --- Repair ---------------------------------------------------------------------------

def decode_payload(payload: Column, encoding: Column) -> Column:
    """Payload bytes as text, by the file's encoding (UTF-8 or windows-1251)."""
    enc = F.lower(F.trim(encoding))
    return (F.when(enc.isin("windows-1251", "cp1251"), F.decode(payload, "windows-1251"))
            .otherwise(F.decode(payload, "UTF-8")))


def repair_text(text: Column) -> Column:
    """Fix a feed text line by line.

    Each line loses its leading white space; a line holding an ``&`` that
    starts no predefined entity loses every ``&`` followed by letters (a
    following ``;`` stays).  The XML declaration is relabelled UTF-8, since
    the text is decoded.  Applying it twice changes nothing.
    """
    lines = F.split(text, "\n")

    def fix(line: Column) -> Column:
        line = F.regexp_replace(line, r"^\s+", "")
        return F.when(line.rlike(BARE_AMP), F.regexp_replace(line, r"&\p{L}+", "")).otherwise(line)

    fixed = F.array_join(F.transform(lines, fix), "\n")
    return F.regexp_replace(fixed, r"""(<\?xml[^>]*?encoding\s*=\s*["'])[^"']*(["'])""", "$1UTF-8$2")


def count_documents(text: Column) -> Column:
    """Number of ``<Документ>`` start tags."""
    return (F.size(F.split(text, DOC_START)) - 1).cast("int")


def repair(files: DataFrame) -> DataFrame:
    """Per file: repaired ``text`` and ``n_docs`` (other columns kept, payload dropped)."""
    # windows-1251 is outside the charsets Spark decodes by default.
    files.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    text = repair_text(decode_payload(F.col("payload"), F.col("encoding")))
    return (files.withColumn("text", text).drop("payload")
            .withColumn("n_docs", count_documents(F.col("text"))))


def parse(repaired: DataFrame) -> DataFrame:
    """Add ``parsed`` (the file as a nested row) and ``parseable``."""
    p = repaired.withColumn("parsed", F.from_xml("text", FILE_SCHEMA, XML_OPTIONS))
    return p.withColumn("parseable", F.col(f"parsed.{CORRUPT}").isNull())


def repair_report(files: DataFrame) -> DataFrame:
    """Per file: repaired text, document count, and whether it parses."""
    p = parse(repair(files))
    return p.select("file_id", "text", "n_docs", "parseable", (F.col("n_docs") == 0).alias("empty"))


def documents(files: DataFrame) -> DataFrame:
    """One row per document of every parseable file: file_id, site, received_at, doc_pos, doc."""
    return documents_of(parse(repair(files)))


def documents_of(parsed: DataFrame) -> DataFrame:
    """:func:`documents` of files that are parsed already."""
    return (parsed.where("parseable").select("file_id", "site", "received_at",
                     F.posexplode(F.col(f"parsed.{DOC_TAG}")).alias("_p", "doc"))
            .withColumn("doc_pos", (F.col("_p") + 1).cast("int")).drop("_p"))


# --- Flattening ---------------------------------------------------------------------------

def _d(tag: str) -> Column:
    return F.col("doc")[tag]


def _party(tag: str) -> Column:
    return F.get(_d(PARTIES_TAG)[PARTY_TAG], 0)[tag]


def _header_pairs() -> Column:
    return F.coalesce(_d(ATTRS_TAG)[ATTR_TAG], F.array().cast(_PAIRS))


def _lines() -> Column:
    return F.coalesce(_d(GOODS_TAG)[GOOD_TAG], F.array().cast(T.ArrayType(_LINE)))


def buyer_id_of(counterparty: Column) -> Column:
    """Buyer id: the digits before the first ``#`` of the packed counterparty id."""
    return text_to_long(F.substring_index(counterparty, "#", 1))


def parse_feed_documents(docs: DataFrame) -> DataFrame:
    """Documents with header fields as text, attributes in order and the line count."""
    pairs = F.transform(_header_pairs(), lambda x: F.struct(x[ATTR_NAME_TAG].alias("name"),
                                                           x[ATTR_VALUE_TAG].alias("value")))
    return docs.select(
        "file_id", "doc_pos", _d(ID_TAG).alias("doc_id"), _d(NUMBER_TAG).alias("order_no"),
        _d(VERSION_TAG).alias("version"), _d(DATE_TAG).alias("order_date"),
        _d(AMOUNT_TAG).alias("amount"), _party(ID_TAG).alias("counterparty"),
        _party(INN_TAG).alias("inn"), _party(KPP_TAG).alias("kpp"), pairs.alias("attrs"),
        F.size(_lines()).cast("int").alias("n_lines"))


def extract_buyers(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Buyer rows: packed counterparty id split, tax ids defaulted to '', quick orders flagged.

    Columns of ``docs`` named in ``keep`` follow.
    """
    cp = _party(ID_TAG)
    parts = F.split(F.coalesce(cp, F.lit("")), "#")

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i), F.lit(""))

    login = part(1)
    return docs.select(
        "file_id", "doc_pos", buyer_id_of(part(0)).alias("buyer_id"), login.alias("login"),
        F.trim(part(2)).alias("name"), F.coalesce(_party(INN_TAG), F.lit("")).alias("inn"),
        F.coalesce(_party(KPP_TAG), F.lit("")).alias("kpp"), login.contains(QUICK_LOGIN).alias("quick"), *keep)


def extract_orders(docs: DataFrame, version: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Typed order headers with outcome 0; optionally only documents of one version.

    Columns of ``docs`` named in ``keep`` follow.
    """
    d = docs if version is None else docs.where(_d(VERSION_TAG) == version)

    def dec(tag: str) -> Column:
        return F.trim(_d(tag)).try_cast("decimal(19,4)")

    return d.select(
        "file_id", "doc_pos", text_to_long(_d(NUMBER_TAG)).alias("order_no"),
        text_to_long(_d(ID_TAG)).alias("doc_id"), buyer_id_of(_party(ID_TAG)).alias("buyer_id"),
        F.try_to_date(F.trim(_d(DATE_TAG)), "yyyy-MM-dd").alias("order_date"),
        _d(TIME_TAG).alias("order_time"), _d(OPERATION_TAG).alias("operation"),
        _d(ROLE_TAG).alias("role"), _d(CURRENCY_TAG).alias("currency"),
        dec(RATE_TAG).alias("rate"), dec(AMOUNT_TAG).alias("amount"),
        _d(VERSION_TAG).alias("version"), F.lit(0).alias("outcome"), *keep)


def _slash_newlines(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\n|\n", "/")


def extract_order_attrs(docs: DataFrame) -> DataFrame:
    """One row per header attribute; line breaks in values become ``/``, empty is NULL."""
    e = docs.select("file_id", "doc_pos", text_to_long(_d(NUMBER_TAG)).alias("order_no"),
                    F.posexplode(_header_pairs()).alias("_p", "a"))
    value = _slash_newlines(F.col("a")[ATTR_VALUE_TAG])
    return e.select("file_id", "doc_pos", "order_no", (F.col("_p") + 1).cast("int").alias("pos"),
                    F.col("a")[ATTR_NAME_TAG].alias("name"), F.when(value != "", value).alias("value"))


def _site_docs(docs: DataFrame, site: str) -> DataFrame:
    has_site = F.exists(_header_pairs(), lambda x: (x[ATTR_NAME_TAG] == rules.SITE_ATTR)
                        & (x[ATTR_VALUE_TAG] == site))
    return docs.where(has_site)


def _line_rows(docs: DataFrame, site: str) -> DataFrame:
    d = _site_docs(docs, site)
    return d.select("file_id", "doc_pos", text_to_long(_d(NUMBER_TAG)).alias("order_no"),
                    F.posexplode(_lines()).alias("_p", "l")).withColumn(
        "line_no", (F.col("_p") + 1).cast("int")).drop("_p")


def _item_id() -> Column:
    i = F.col("l")[ID_TAG]
    return F.when(i.isNull() | (i == ""), F.lit(NO_ID)).otherwise(i)


def extract_lines(docs: DataFrame, site: str = rules.SHOP_SITE) -> DataFrame:
    """One flattened row per line of documents from ``site``; bad numbers are NULL."""
    l = F.col("l")

    def num(c: Column, t: str) -> Column:
        return F.trim(c).try_cast(t)

    return _line_rows(docs, site).select(
        "file_id", "doc_pos", "order_no", "line_no", _item_id().alias("item_id"),
        num(l[CATALOG_ID_TAG], "int").alias("catalog_id"), l[NAME_TAG].alias("name"),
        num(l[UNIT_TAG][UNIT_CODE_TAG], "int").alias("unit_code"),
        l[UNIT_TAG][UNIT_NAME_TAG].alias("unit_name"),
        num(l[FACTOR_TAG], "decimal(18,3)").alias("factor"),
        num(l[PRICE_TAG], "decimal(19,4)").alias("unit_price"),
        num(l[QTY_TAG], "decimal(18,3)").alias("quantity"),
        num(l[AMOUNT_TAG], "decimal(19,4)").alias("amount"))


def extract_line_attrs(docs: DataFrame, site: str = rules.SHOP_SITE) -> DataFrame:
    """One row per line attribute; line breaks become ``/``, ``&nbsp;`` a space, empty NULL."""
    rows = _line_rows(docs, site).select(
        "file_id", "doc_pos", "order_no", "line_no", _item_id().alias("item_id"),
        F.posexplode(F.coalesce(F.col("l")[ATTRS_TAG][ATTR_TAG], F.array().cast(_PAIRS))).alias("_p", "a"))
    value = F.replace(_slash_newlines(F.col("a")[ATTR_VALUE_TAG]), F.lit("&nbsp;"), F.lit(" "))
    return rows.select("file_id", "doc_pos", "order_no", "line_no", "item_id",
                       (F.col("_p") + 1).cast("int").alias("pos"), F.col("a")[ATTR_NAME_TAG].alias("name"),
                       F.when(value != "", value).alias("value"))


# --- Tags carrying text -------------------------------------------------------------------

_TAGS_OUT = _struct(("file_id", T.LongType()), ("doc", T.IntegerType()), ("line", T.IntegerType()),
                    ("table", _S), ("tag", _S))


def _tag_rows(batches):
    """Per document and per line: each direct child tag whose text is non-empty after trimming."""
    import xml.etree.ElementTree as ET

    import pandas as pd

    def filled(e) -> bool:
        return bool((e.text or "").strip())

    for pdf in batches:
        out = []
        for fid, text in zip(pdf["file_id"], pdf["text"]):
            try:
                root = ET.fromstring(text.encode("utf-8"))
            except ET.ParseError:
                continue
            for d, doc in enumerate(root.iter(DOC_TAG)):
                out.extend((fid, d, -1, "order", c.tag) for c in doc if filled(c))
                for n, good in enumerate(doc.iter(GOOD_TAG)):
                    for child in good:
                        if filled(child):
                            out.append((fid, d, n, "line", child.tag))
                        if child.tag == UNIT_TAG:
                            out.extend((fid, d, n, "line", s.tag) for s in child if filled(s))
        yield pd.DataFrame(out, columns=["file_id", "doc", "line", "table", "tag"])


def discover_feed_columns(files: DataFrame) -> DataFrame:
    """Header and line tags that carry text anywhere in the feed, with the number of
    documents (header) or lines (line) where they do.

    Every document is scanned, not only the first.  Tags are read per file in
    Python (``mapInPandas``, one small helper per file); counting is Spark's.
    """
    p = parse(repair(files)).where("parseable").select("file_id", "text")
    tags = p.mapInPandas(_tag_rows, _TAGS_OUT)
    # A tag counts once per document (header) or per line, however often it repeats there.
    return (tags.groupBy("table", "tag")
            .agg(F.count_distinct("file_id", "doc", "line").alias("docs")))


def feed_file_report(files: DataFrame) -> DataFrame:
    """Feed health per site and arrival day: files, files that do not parse even after
    repair, files without documents, and documents."""
    p = parse(repair(files))
    return (p.groupBy("site", F.to_date("received_at").alias("received_date"))
            .agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("parseable")).alias("unparseable"),
                 F.count_if(F.col("n_docs") == 0).alias("empty"),
                 F.sum("n_docs").cast("bigint").alias("documents")))


def repeated_feed_orders(docs: DataFrame) -> DataFrame:
    """Orders sent more than once in the feed: copies, distinct versions and amounts, and
    the first and last arrival; the first copy is the one that is stored."""
    d = docs.select("file_id", "received_at", text_to_long(_d(NUMBER_TAG)).alias("order_no"),
                    _d(VERSION_TAG).alias("version"), F.trim(_d(AMOUNT_TAG)).alias("amount"))
    return (d.where(F.col("order_no").isNotNull()).groupBy("order_no")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("version").alias("versions"),
                 F.count_distinct("amount").alias("amounts"), F.min("received_at").alias("first_at"),
                 F.max("received_at").alias("last_at"))
            .where(F.col("copies") > 1))


# --- Landed files --------------------------------------------------------------------------

# The encoding named in an XML declaration, read from the first bytes (ASCII-compatible).
_DECLARED = r"""(?i)<\?xml[^>]*encoding\s*=\s*["']([^"']+)["']"""


def read_landed_files(spark, path: str, site: str | None = None) -> DataFrame:
    """Feed files as landed on storage, in the feed-file shape.

    Files are read whole with the ``binaryFile`` source (one row per file, in
    parallel); the encoding comes from the XML declaration (UTF-8 when there
    is none), the arrival time is the file's modification time, and the site
    is the folder above the file unless given.  ``file_id`` is a stable hash
    of the path, so a file read again keeps its id.
    """
    raw = spark.read.format("binaryFile").load(path)
    head = F.substring_index(F.decode("content", "ISO-8859-1"), "?>", 1)
    enc = F.lower(F.regexp_extract(head, _DECLARED, 1))
    folder = F.element_at(F.split("path", "/"), -2)
    return raw.select(
        F.abs(F.xxhash64("path")).alias("file_id"),
        (F.lit(site) if site else folder).alias("site"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.when(enc.isin("windows-1251", "cp1251"), F.lit("windows-1251")).otherwise(F.lit("utf-8")).alias("encoding"),
        F.col("content").alias("payload"))


def read_order_feed(spark, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Clean feed files read directly as XML: one nested row per ``Документ``.

    For files known to be well-formed; dirty files go through
    :func:`read_landed_files` and :func:`documents`, which repair them first.
    """
    return (spark.read.format("xml").option("rowTag", DOC_TAG).option("encoding", encoding)
            .option("ignoreSurroundingSpaces", "false").schema(DOCUMENT_SCHEMA).load(path))
