"""Main text of web pages: a linear-chain conditional random field over the page's text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.sampling import bounded_sample

#: Elements that stand within a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as prose.
HIDDEN = frozenset("head script style noscript template title svg select textarea iframe object button".split())
#: Elements that may stand in a head; anything else ends a head whose closing tag is left out.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())

_NAMES = re.compile(r"[a-z]+")
_CUT_OFF = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Blocks(HTMLParser):
    """Leaf blocks of a page in order: ``(ancestor marks, text, characters in links)``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        self._open: list[tuple[str, list[str]]] = []
        self._marks: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._links = self._hidden = 0
        self.feed(_CUT_OFF.sub("", html))
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.found.append((tuple(sorted(x for x, n in self._marks.items() if n)), text, self._linked))
        self._text, self._linked = [], 0

    def _in_head(self) -> bool:
        return bool(self._open) and self._open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in IN_HEAD and self._in_head():
            self._close("head")
        if tag not in INLINE:
            self._end_block()
            if tag == "p" or tag == "li":  # these end an open element of their kind
                self._close(tag, "ul" if tag == "li" else None)
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        marks = [] if tag in INLINE else [tag]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                marks += ["." + x for x in _NAMES.findall(value.lower())]
        self._open.append((tag, marks))
        self._marks.update(marks)
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def _close(self, tag: str, within: str | None = None) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                for name, marks in self._open[at:]:
                    self._marks.subtract(marks)
                    self._hidden -= name in HIDDEN
                    self._links -= name == "a"
                del self._open[at:]
                return
            if self._open[at][0] == within or self._open[at][0] not in INLINE and tag == "p":
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self._close("head")
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data) if self._links else 0


def block_features(marks: tuple[str, ...], text: str, linked: int) -> list[str]:
    """What the model sees of a block: its ancestors, length, links and punctuation."""
    words = text.count(" ") + 1
    return [*marks, "always", f"words{min(5, words.bit_length())}", f"links{round(2 * linked / max(len(text), linked, 1))}",
            "ends" if text[-1] in ".!?…:" else "open", *(["sign"] if "©" in text else [])]


class BlockTagger:
    """Two labels, main text or not, with weights for features and for neighbouring labels."""

    def __init__(self):
        self.number: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.next = np.zeros((2, 2))

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        return np.array([self.weights[f].sum(0) for f in features])

    def fit(self, pages: list[list[tuple[list[str], int]]], rounds: int = 8, rate: float = 0.3, ridge: float = 1e-4) -> BlockTagger:
        """Maximum likelihood by stochastic gradient; ``pages`` holds features and label of every block."""
        for page in pages:
            for features, _ in page:
                for f in features:
                    self.number.setdefault(f, len(self.number))
        self.weights = np.zeros((len(self.number), 2))
        coded = [([[self.number[f] for f in fs] for fs, _ in page], np.array([y for _, y in page])) for page in pages if page]
        draw = np.random.default_rng(2)
        for turn in range(rounds):
            step = rate / (1 + turn)
            for k in draw.permutation(len(coded)):
                features, y = coded[k]
                s = self._scores(features)
                ahead, back = np.zeros_like(s), np.zeros_like(s)
                ahead[0] = s[0]
                for i in range(1, len(s)):
                    ahead[i] = s[i] + np.logaddexp(*(ahead[i - 1][:, None] + self.next))
                for i in range(len(s) - 2, -1, -1):
                    back[i] = np.logaddexp(*(self.next + s[i + 1] + back[i + 1]).T)
                total = np.logaddexp(*ahead[-1])
                wrong = np.exp(ahead + back - total)
                wrong[np.arange(len(y)), y] -= 1
                for f, w in zip(features, wrong):
                    self.weights[f] -= step * w
                if len(y) > 1:
                    pair = np.exp(ahead[:-1, :, None] + self.next + (s + back)[1:, None, :] - total).sum(0)
                    np.subtract.at(pair, (y[:-1], y[1:]), 1)
                    self.next -= step * pair / len(y)
            self.weights *= 1 - ridge
        return self

    def label(self, page: list[list[str]]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi); features never seen are passed over."""
        if not page:
            return []
        s = self._scores([[self.number[f] for f in fs if f in self.number] for fs in page]).tolist()
        (aa, ab), (ba, bb) = self.next.tolist()
        (x, y), came = s[0], []
        for p, q in s[1:]:
            came.append((x + aa < y + ba, x + ab < y + bb))
            x, y = p + max(x + aa, y + ba), q + max(x + ab, y + bb)
        out = [int(y > x)]
        for back in reversed(came):
            out.append(int(back[out[-1]]))
        return out[::-1]


#: Marks around main text and around the rest, as pages commonly have them.
MAIN = ["article", "main", "main article", "div .content", "div .post", "div .entry .content", "section .article .body", "div .main article",
        "div .story"]
REST = ["nav ul li", "nav", "div .menu ul li", "header", "div .header", "footer", "div .footer", "aside", "div .sidebar",
        "div .ad", "div .advert", "div .ads .banner", "div .promo", "div .sponsored", "div .notice", "div .cookie .notice", "div .cookie .banner",
        "div .alert", "div .popup", "form", "form label", "div .newsletter form", "section .comments", "div .comments .comment", "ul .comments li",
        "div .comment", "div .related ul li", "div .share", "div .breadcrumbs", "div .login form", "div .subscribe"]


def laid_out_pages(texts: list[str], pages: int = 600, seed: int = 4) -> list[list[tuple[list[str], int]]]:
    """Labelled pages for training: real sentences set into made-up page layouts.

    The same sentences serve as main text and as anything else, so that the
    model learns from a block's surroundings; other blocks also stand inside
    the element that holds the main text.
    """
    draw = np.random.default_rng(seed)
    texts = [t for t in texts if t] or ["Text."]
    pick = lambda options: options[int(draw.integers(len(options)))]

    def block(marks: str, label: int, short: bool, links: bool) -> tuple[list[str], int]:
        text = pick(texts)
        text = " ".join(text.split()[:int(draw.integers(1, 9))]) if short else text
        return block_features(tuple({"html", "body", *marks.split()}), text or "Text", len(text) if links else 0), label

    def others(inside: str = "") -> list[tuple[list[str], int]]:
        marks = pick(REST)
        links = "li" in marks.split() or draw.random() < 0.2
        return [block(f"{inside} {marks} {pick(['', '', 'p'])}", 0, links or draw.random() < 0.5, links) for _ in range(int(draw.integers(1, 7)))]

    out = []
    for _ in range(pages):
        around, page = pick(MAIN), []
        for _ in range(int(draw.integers(0, 4))):
            page += others()
        if draw.random() < 0.9:
            page.append(block(f"{around} {pick(['h1', 'h1', 'header h1'])}", 1, True, False))
        for _ in range(int(draw.integers(1, 12))):
            page.append(block(f"{around} {pick(['p', 'p', 'p', 'p', 'h2', 'ul li', 'blockquote', 'pre', 'table tr td', ''])}", 1, draw.random() < 0.25, draw.random() < 0.03))
            if draw.random() < 0.08:
                page += others(around)
        for _ in range(int(draw.integers(0, 4))):
            page += others(pick(["", "", around]))
        out.append(page)
    return out


def train_tagger(pages: DataFrame, html: str = "html", key: str = "page_id", sample_pages: int = 200) -> BlockTagger:
    """Fit a tagger on made-up layouts of the sentences of at most ``sample_pages`` pages."""
    sample = bounded_sample(pages.select(key, html).where(F.col(html).isNotNull()), key, sample_pages).toPandas()
    texts = [text for page in sample[html] for _, text, _ in Blocks(page).found]
    return BlockTagger().fit(laid_out_pages(sorted(texts)))


def extract_text(pages: DataFrame, tagger: BlockTagger | None = None, html: str = "html", key: str = "page_id") -> DataFrame:
    """``pages`` with the ``text`` of each page's main part and ``n_chars``, its length in code points.

    White space inside a block becomes one space, and so does the border of two
    blocks; character references are decoded.  Null and empty pages, and pages
    without main text, give an empty text.  Columns named ``text`` and
    ``n_chars`` are replaced; repeated rows are kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(tagger or train_tagger(pages, html, key))

    @F.pandas_udf("string")
    def main_text(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in column:
            out = []
            for page in batch:
                blocks = Blocks(page or "").found
                labels = shared.value.label([block_features(*b) for b in blocks])
                out.append(" ".join(b[1] for b, y in zip(blocks, labels) if y))
            yield pd.Series(out, dtype=object)

    return pages.withColumn("text", main_text(F.col(html))).withColumn("n_chars", F.char_length("text").cast("long"))
