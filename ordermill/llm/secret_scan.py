"""Secrets in texts: candidate strings, judged by a random forest that removes false findings."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Long unbroken strings, and shorter ones that are assigned to a telling name.  "=" belongs to them only as padding at
#: the end, else it stands between a name and its value; a value in a URL also ends where "&" starts the next name.
CANDIDATE = re.compile(r"""(?:[A-Za-z0-9+/_-]{16,}|(?:(?<=[=:]\ )|(?<=[=:]\ ["'])|(?<=[=:]["']))[^\s"'=]{8,}
                           |(?<=[=:])(?:(?!&[\w.-]+=)[^\s"'/=]){8,})(?:={1,2}(?!["']?[\w+/=-]))?""", re.VERBOSE)
SECRET_WORDS = frozenset("token secret password passwd pwd pass key apikey auth bearer credential credentials private access".split())
DIGEST_WORDS = frozenset("commit sha md5 sha1 sha256 checksum digest hash revision blob tree etag uuid guid id build version".split())
FEATURES = ("length", "digits", "capitals", "signs", "changes", "hex", "variety", "vowels", "repeats", "dictionary",
            "in_path", "assigned", "quoted", "secret_word", "digest_word", "names_value")

_WORD = re.compile(r"[A-Za-z]+")


def dictionary_share(text: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words of four letters or more cover, longest first."""
    covered = 0
    for run in _WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", text)):
        run, at = run.lower(), 0
        while at < len(run) - 3:
            size = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at:at + n] in words), 0)
            covered += size
            at += size or 1
    return covered / len(text)


def describe(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """The values of ``FEATURES`` for one candidate in its text."""
    found = text[start:end]
    n = len(found)
    kinds = "".join("d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found)
    before = text[max(0, start - 48):start]
    near = {w.lower() for w in _WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", before))[-3:]}
    near |= {w.lower() for w in re.findall(r"[A-Za-z0-9]+", before)[-2:]}
    return [n, kinds.count("d") / n, kinds.count("u") / n, kinds.count("s") / n,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / n, sum(c in "0123456789abcdefABCDEF" for c in found) / n,
            len(set(found)) / min(n, 64), sum(c in "aeiouAEIOU" for c in found) / n,
            sum(a == b for a, b in zip(found, found[1:])) / n, dictionary_share(found, words),
            float(found.count("/") > 1 or before[-1:] in ("/", "\\", ".", "@") or text[end:end + 1] in ("/", "\\", "@")),
            float(before.rstrip(" \"'")[-1:] in ("=", ":")), float(before[-1:] in ("\"", "'")),
            float(bool(near & SECRET_WORDS)), float(bool(near & DIGEST_WORDS)),
            float(found[-1] == "=" and text[end:end + 1] in ("\"", "'") or text[end:end + 3].lstrip(" \"'")[:1] == "=")]


class Forest:
    """Decision trees on random rows and features; a tree is a list of ``(feature, limit, left, right, share)``."""

    def __init__(self, trees: int = 40, depth: int = 9, seed: int = 6):
        self.size, self.depth, self.draw = trees, depth, np.random.default_rng(seed)
        self.trees: list[np.ndarray] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> Forest:
        for _ in range(self.size):
            rows, nodes = self.draw.integers(len(x), size=len(x)), []
            self._grow(x[rows], y[rows].astype(float), 0, nodes)
            self.trees.append(np.array(nodes))
        return self

    def _grow(self, x: np.ndarray, y: np.ndarray, depth: int, nodes: list) -> int:
        at = len(nodes)
        nodes.append((-1, 0.0, at, at, y.mean()))
        if depth == self.depth or len(y) < 6 or y.min() == y.max():
            return at
        best = (np.inf, -1, 0.0)
        for f in self.draw.permutation(x.shape[1])[:max(1, round(x.shape[1] ** 0.5))]:
            for limit in np.unique(np.quantile(x[:, f], np.linspace(0.05, 0.95, 15))):
                low = x[:, f] <= limit
                n = low.sum()
                if 0 < n < len(y):
                    p, q = y[low].mean(), y[~low].mean()
                    best = min(best, (n * p * (1 - p) + (len(y) - n) * q * (1 - q), int(f), float(limit)))
        if best[1] >= 0:
            low = x[:, best[1]] <= best[2]
            left = self._grow(x[low], y[low], depth + 1, nodes)
            nodes[at] = (best[1], best[2], left, self._grow(x[~low], y[~low], depth + 1, nodes), y.mean())
        return at

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean share of secrets in the leaves that each row reaches."""
        total = np.zeros(len(x))
        for tree in self.trees:
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = tree[at]
                inner = node[:, 0] >= 0
                low = x[np.arange(len(x)), node[:, 0].astype(int)] <= node[:, 1]
                at = np.where(inner, np.where(low, node[:, 2], node[:, 3]).astype(int), at)
            total += tree[at, 4]
        return total / len(self.trees)


def made_up_findings(words: list[str], count: int = 4000, seed: int = 8) -> pd.DataFrame:
    """Labelled findings for training: ``text, start, end, secret``.  All strings are random and open nothing."""
    draw = np.random.default_rng(seed)
    pick = lambda options: options[int(draw.integers(len(options)))]
    words = words or ["some", "words", "without", "meaning"]
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    chars = lambda letters, n: "".join(pick(letters) for _ in range(n))
    prose = lambda n: " ".join(pick(words) for _ in range(n))
    digits = "0123456789"
    out = []
    for i in range(count):
        secret = i % 2 == 0
        hexed = chars(pick(["0123456789abcdef", "0123456789ABCDEF"]), pick([32, 40, 48, 64]))
        if secret:
            value = pick([hexed, hexed, chars(alphabet, int(draw.integers(20, 65))), chars(alphabet + "+/", 40), chars(alphabet + "_-", 36),
                          chars(alphabet, int(draw.integers(10, 20)))])
            name = pick(sorted(SECRET_WORDS))
            name = pick([name, name.upper(), f"api_{name}", f"{pick(words)}_{name}"])
            lead = pick([f'{name} = "', f"{name}='", f"{name}: ", f"{name}=", f"{name} ", f"\n{pick(words)}_{name}=".upper(),
                         f"https://{pick(words)}.example/{pick(words)}?{pick(words)}=1&{name}=", "", "", "\n"])
        else:
            value, lead = pick([
                (hexed, f"{pick(sorted(DIGEST_WORDS))}{pick([' ', ': ', '='])}"),
                (pick(["", "_", "-"]).join(pick(words) for _ in range(int(draw.integers(3, 7)))), pick(["", "name = ", "see "])),
                ("".join(pick(words).title() for _ in range(4)), pick(["", "class ", "key = "])),
                (chars(digits, int(draw.integers(16, 24))), pick(["", "no. ", "id: "])),
                ("/".join(pick(words) for _ in range(5)), pick(["/", "path=", "../"])),
                (pick("xX*0a") * int(draw.integers(16, 40)), pick(["token = ", "password: ", ""])),
                (pick(["your-token-goes-here", "example-secret-value", "insert_password_here"]), pick(["token = ", 'secret = "'])),
                (pick(["-", "=", "_"]) * int(draw.integers(16, 60)), ""),
                ("_".join([*(pick(words) for _ in range(int(draw.integers(1, 4)))), pick(sorted(SECRET_WORDS))]).upper(), pick(["", "\n", "export "])),
                ("_".join(pick(words) for _ in range(3)), f"\n{pick(words)}_{pick(words)}=".upper()),
                (pick(words) * 3 + pick(words) * 2, "")])
        start = f"{prose(4)} {lead}"
        after = f"={chars(alphabet, 24)}" if value.isupper() and "_" in value and not secret else pick(["", chr(34)]) if lead.strip() else ""
        out.append((f"{start}{value}{after} {prose(3)}", len(start), len(start) + len(value), secret))
    return pd.DataFrame(out, columns=["text", "start", "end", "secret"])


def common_words(docs: DataFrame, text: str = "text", count: int = 20_000) -> list[str]:
    """The ``count`` most frequent words of four letters or more in all texts: the dictionary."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit("[a-z]{4,16}"), F.lit(0))).alias("w"))
    return [r["w"] for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(count).select("w").collect()]


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", findings: pd.DataFrame | None = None,
                 least: float = 0.5) -> DataFrame:
    """A row for each secret in the whole texts: ``doc_id, start, length`` (in characters), ``score``.

    Every candidate string is described by its length, character transitions,
    dictionary coverage, path and neighbouring words; the forest, trained on
    labelled ``findings`` (``text, start, end, secret``), keeps those with a
    score of ``least`` or more.  Without ``findings``, made-up ones are used.
    Null and empty texts have none; repeated rows repeat theirs.  The strings
    themselves are not returned.
    """
    words = common_words(docs, text)
    known = frozenset(words)
    labelled = made_up_findings(words[:3000]) if findings is None else findings
    x = np.array([describe(*row, known) for row in zip(labelled.text, labelled.start, labelled.end)])
    model = docs.sparkSession.sparkContext.broadcast((Forest().fit(x, labelled.secret.to_numpy()), known))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, dictionary = model.value
        for batch in batches:
            spans, values = [], []
            for i, body in zip(batch.doc_id, batch.text):
                for m in CANDIDATE.finditer(body or ""):
                    spans.append((i, m.start(), m.end() - m.start()))
                    values.append(describe(body, m.start(), m.end(), dictionary))
            if spans:
                out = pd.DataFrame(spans, columns=["doc_id", "start", "length"])
                out["score"] = forest.predict(np.array(values))
                yield out[out.score >= least]

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(scan, "doc_id long, start long, length long, score double"))
