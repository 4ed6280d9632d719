"""XML pages, such as SVG forms, filled from columns.

Elements of a template that carry a ``template-id`` attribute are its slots.  The
template is read once and becomes one expression that joins its fixed text
with the escaped values, so Spark fills a page per row without parsing XML again.
"""

from __future__ import annotations

from xml.etree import ElementTree

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT = "template-id"
SVG = "http://www.w3.org/2000/svg"
# A character that no XML text may hold marks the places of the values.
MARK = "\ufffe"
INVALID = r"[\x00-\x08\x0B\x0C\x0E-\x1F\ufffe\uffff]"


def escaped(value: Column) -> Column:
    """``value`` as XML text: NULL is empty, characters that XML does not allow are left out."""
    text = F.regexp_replace(F.coalesce(value.cast("string"), F.lit("")), INVALID, "")
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def fill_page(template: str, values: dict[str, Column]) -> Column:
    """The page of each row: ``template`` with its slots filled from ``values``.

    A name may stand on several slots.  A slot without a value is an error, so no page
    is printed with sample text left in it.
    """
    ElementTree.register_namespace("", SVG)
    page = ElementTree.fromstring(template)
    names = []
    for element in page.iter():
        name = element.attrib.pop(SLOT, None)
        if name is None:
            continue
        if name not in values:
            raise ValueError(f"no value for slot {name!r} of the template; known: {', '.join(sorted(values))}")
        for child in list(element):
            element.remove(child)
        element.text = MARK
        names.append(name)
    fixed = ElementTree.tostring(page, encoding="unicode").split(MARK)
    parts = [F.lit(fixed[0])]
    for name, text in zip(names, fixed[1:]):
        parts += [escaped(values[name]), F.lit(text)]
    return F.concat(*parts)
