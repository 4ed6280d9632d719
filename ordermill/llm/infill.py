"""Fill-in-the-middle examples: each text is cut into three parts that change places, so that a model learns to fill gaps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_LOW, _HIGH, _ONES = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080), np.uint64(0x0101010101010101)


def _ends_of_lines(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is a line feed; sums stay within their byte, so none is marked wrongly."""
    x = words ^ (_ONES * np.uint64(ord("\n")))
    return ~(((x & _LOW) + _LOW) | x | _LOW)


def _starts_of_characters(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that starts a code point, which are all but 10xxxxxx."""
    return (~words | (words << np.uint64(1))) & _HIGH


class Marked:
    """Marked bytes of a buffer, counted per 64-bit word, so that marks are counted and found by binary search."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def count(self, at: np.ndarray) -> np.ndarray:
        """How many bytes before each place are marked."""
        word, bits = at >> 3, ((at & 7) << 3).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((np.uint64(1) << bits) - np.uint64(1)))

    def find(self, number: np.ndarray) -> np.ndarray:
        """Place of the marked byte with each number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, marks = number - self.before[word], self.marks[word]
        for _ in range(7):  # a word has eight bytes: clear the marks before the wanted one
            marks = np.where(left > 1, marks & (marks - np.uint64(1)), marks)
            left = left - 1
        return (word << 3) + (np.bitwise_count((marks & (~marks + np.uint64(1))) - np.uint64(1)) >> 3)


@F.arrow_udf(StructType().add("n", "long").add("prefix_chars", "long").add("middle_chars", "long"))
def _cuts(text: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Lines of each text, and the code points before and between two cuts, each drawn as a number modulo lines + 1."""
    text = pc.cast(text, pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    first, last = int(ends[0]), int(ends[-1])
    buffer = np.zeros((last - first) // 8 + 1, "<u8")
    if last > first:
        buffer.view(np.uint8)[:last - first] = np.frombuffer(text.buffers()[2], np.uint8)[first:last]
    start, stop = ends[:-1] - first, ends[1:] - first
    lines, characters = Marked(_ends_of_lines(buffer)), Marked(_starts_of_characters(buffer))
    ended = lines.count(start)
    full = lines.count(stop) - ended
    closed = (stop == start) | (buffer.view(np.uint8)[stop - 1] == ord("\n"))
    n = full + ~closed

    def place(cut: np.ndarray) -> np.ndarray:
        at = np.where(cut == 0, start, stop)
        inner = (cut > 0) & (cut <= full)
        at[inner] = lines.find((ended + cut)[inner]) + 1
        return characters.count(at)

    a, b = one.to_numpy(zero_copy_only=False) % (n + 1), other.to_numpy(zero_copy_only=False) % (n + 1)
    head, tail = place(np.minimum(a, b)), place(np.maximum(a, b))
    return pa.StructArray.from_arrays([pa.array(x) for x in (n, head - characters.count(start), tail - head)],
                                      ["n", "prefix_chars", "middle_chars"])


def infill_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7,
                     percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Rearrange whole texts for fill-in-the-middle training, cut between lines.

    Two cuts are drawn from a hash of ``seed`` and the document's id, so a run
    gives the same rows again.  ``percent`` of the texts are rearranged, and
    ``spm_percent`` of these have the suffix first; empty texts and those that
    hold one of ``MARKS`` stay as they are, so that ``restore`` is exact.
    Lines are found in the text's bytes, eight at a time and for a whole batch
    at once.

    Returns ``doc_id, n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars, middle_chars`` (code points, null if plain) and ``output``.
    Other columns are left out.  A null text counts as empty and a null id
    as an empty string; repeated rows give equal rows; an empty table gives
    none.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(drawn, 8 * k + 1, 8), 16, 10).cast("long")
    cut = (docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
                       *(number(k).alias(f"h{k + 1}") for k in range(4)))
           .withColumn("cut", _cuts("text", "h1", "h2")))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    head, inner = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    part = lambda mark, start, *size: F.concat(F.lit(mark), F.substr("text", start.cast("int"), *(x.cast("int") for x in size)))
    prefix, middle = part(MARKS[0], F.lit(1), head), part(MARKS[2], head + 1, inner)
    suffix = part(MARKS[1], head + inner + 1)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    return (cut.withColumn("form", form)
            .select("doc_id", "cut.n", "form",
                    *(F.when(F.col("form") != "plain", F.col(f"cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")),
                    F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
                    .otherwise(F.concat(suffix, prefix, middle)).alias("output")))


def restore(output: str | Column, form: str | Column) -> Column:
    """The text that ``infill_documents`` rearranged."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKS), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
