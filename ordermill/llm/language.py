"""Language identification: sparse multinomial regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.textcodes import code_points, letters, mixed

#: Hash buckets of the n-grams, and their lengths.
FEATURES_BITS, ORDERS = 15, (1, 2, 3, 4)
_SPAN = 1 << 20
UNKNOWN = "und"


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams occur in the whole text; None without a letter.

    Runs of anything but letters count as one space.
    """
    total, tail = None, np.array([32], np.uint32)
    for at in range(0, len(text or ""), _SPAN):
        c = code_points(text[at:at + _SPAN])
        c = np.where(letters()[c], c, np.uint32(32))
        c = np.concatenate([tail, c] if at + _SPAN < len(text) else [tail, c, [np.uint32(32)]])
        c = c[np.concatenate([[True], (c[1:] != 32) | (c[:-1] != 32)])]
        tail = c[-1:]
        if len(c) < 2:
            continue
        wide = c.astype(np.uint64)
        grams, h = [], np.zeros(len(c), np.uint64)
        for n in ORDERS:
            if len(c) < n:
                break
            h = h[:len(c) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + wide[n - 1:]
            grams.append((mixed(h + np.uint64(n)) >> np.uint64(64 - FEATURES_BITS)).astype(np.int64))
        found = np.bincount(np.concatenate(grams), minlength=1 << FEATURES_BITS)
        total = found if total is None else total + found
    return total


def sparse_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    counts = ngram_counts(text)
    if counts is None:
        return None
    at = np.flatnonzero(counts)
    return at, 1 + np.log(counts[at])


class LanguageModel:
    """Weights by n-gram bucket and language, fitted with follow-the-regularised-leader."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf = languages, idf
        self.weights = np.zeros((len(idf), len(languages)))
        self.temperature = 1.0

    def vector(self, at: np.ndarray, tf: np.ndarray) -> np.ndarray:
        x = tf * self.idf[at]
        return x / max(np.sqrt(x @ x), 1e-12)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 1.0, lasso: float = 1e-3,
            ridge: float = 1e-3, rounds: int = 3) -> None:
        """Elastic-net penalties: ``lasso`` leaves small weights at zero, ``ridge`` shrinks the rest.

        Every fifth row is kept for the temperature, which is chosen to make
        their probabilities most likely.
        """
        learn = [(at, self.vector(at, tf).astype(np.float32), y) for i, (at, tf, y) in enumerate(rows) if i % 5]
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)

        def solved(z_: np.ndarray, n_: np.ndarray) -> np.ndarray:
            return np.where(np.abs(z_) <= lasso, 0, (np.sign(z_) * lasso - z_) / ((1 + np.sqrt(n_)) / rate + ridge))

        order = np.random.default_rng(3)
        for _ in range(rounds):
            for k in order.permutation(len(learn)):
                at, x, y = learn[k]
                z_, n_ = z[at], n[at]
                w = solved(z_, n_)
                p = softmax(x @ w)
                p[y] -= 1
                g = x[:, None] * p
                g2 = g * g
                z[at] = z_ + g - (np.sqrt(n_ + g2) - np.sqrt(n_)) / rate * w
                n[at] = n_ + g2
        self.weights = solved(z, n).astype(np.float32)
        kept = [(self.scores(at, tf), y) for at, tf, y in rows[::5]]
        if kept:
            s, y = np.stack([k[0] for k in kept]), np.array([k[1] for k in kept])
            tried = np.geomspace(0.05, 20, 60)
            self.temperature = float(min(tried, key=lambda t: -np.log(softmax(s / t)[np.arange(len(y)), y] + 1e-12).mean()))

    def scores(self, at: np.ndarray, tf: np.ndarray) -> np.ndarray:
        return self.vector(at, tf) @ self.weights[at]

    def predict(self, text: str | None) -> tuple[str, float]:
        found = sparse_counts(text)
        if found is None or not self.languages:
            return UNKNOWN, 0.0
        p = softmax(self.scores(*found) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    rows_per_language: int = 500) -> LanguageModel:
    """Fit a model on ``labelled`` documents; rows without text or language are passed over.

    Document frequencies come from all of them.  The weights are fitted on at
    most ``rows_per_language`` documents of each language, picked by a hash of
    ``key``.
    """
    rows = labelled.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(
        subset=["text", "lang"])

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        df, docs = np.zeros(1 << FEATURES_BITS, np.int64), 0
        for batch in batches:
            for body in batch.text:
                counts = ngram_counts(body)
                if counts is not None:
                    df += counts > 0
                    docs += 1
        at = np.flatnonzero(df)
        yield pd.DataFrame({"b": np.append(at, -1), "n": np.append(df[at], docs)})

    df = dict(rows.select("text").mapInPandas(spread, "b int, n long").groupBy("b").agg(F.sum("n")).collect())
    docs = df.pop(-1, 0)
    idf = np.full(1 << FEATURES_BITS, np.log(1.0 + docs) + 1)
    for b, n in df.items():
        idf[b] = np.log((1 + docs) / (1 + n)) + 1

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(y, x[0].astype("<i4").tobytes(), x[1].astype("<f4").tobytes())
                   for y, x in zip(batch.lang, map(sparse_counts, batch.text)) if x]
            yield pd.DataFrame(out, columns=["lang", "at", "tf"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    picked = rows.select("key", "lang", "text").withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= rows_per_language)
    sample = picked.select("lang", "text").mapInPandas(features, "lang string, at binary, tf binary").toPandas()
    sample = sample.sort_values(["at", "lang"], ignore_index=True).sample(frac=1, random_state=1)
    model = LanguageModel(sorted(sample.lang.unique()), idf)
    number = {x: i for i, x in enumerate(model.languages)}
    model.fit([(np.frombuffer(a, "<i4"), np.frombuffer(t, "<f4").astype(float), number[y])
               for y, a, t in zip(sample.lang, sample["at"], sample.tf)])
    return model


def guess_language(model: LanguageModel, docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the calibrated probability) for every whole text.

    Texts that are null or hold no letter get ``und`` with score 0, as do all
    texts if nothing could be learned.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets times languages

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(x) for x in batch], columns=["lang_pred", "score"])

    out = docs.drop("lang_pred", "score").withColumn("_guess", guess(F.col(text)))
    return out.withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")}).drop("_guess")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Learn from the labelled documents that are not held out, then add ``lang_pred`` and ``score`` to all.

    See ``guess_language`` for null and empty texts; repeated rows are judged
    alike; an empty table gives no rows.
    """
    return guess_language(learn_languages(docs.where(~held_out(doc_id)), text, lang, doc_id), docs, text)
