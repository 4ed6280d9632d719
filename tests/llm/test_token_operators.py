"""Runs, byte pairs and fill-in-the-middle against plain versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from ordermill.llm.byte_pairs import decode, encode_documents
from ordermill.llm.infill import infill_documents, restore
from ordermill.llm.periodicity import collapse_runs, describe_runs

SCHEMA = "doc_id long, text string, ids string, runs int, n string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random letters, signs and spaces of many kinds; words that repeat with a period; null, empty and long texts."""
    draw = random.Random(5)
    signs = "aabbcc eeht  \n\n\t'sre'll.,;!?0123éüßжц中あ🙂½Ⅷ_\x1c\x85\xa0՘<|>"
    out = [None, "", "\n", "\n\n", "a", "a\n", "a\nb", "<P>x\ny", "<|endoftext|>", "a<|endoftext|>b <|endoftext|>", " ", "a" * 500]
    out += ["".join(draw.choices(signs, k=draw.randint(1, 120))) for _ in range(150)]
    for _ in range(150):
        words = [draw.choice("ab") for _ in range(draw.randint(1, 9))]
        while len(words) < 90:
            period = draw.randint(1, len(words))
            words += [words[-period]] if draw.random() < 0.1 else [words[i % period - period] for i in range(draw.randint(1, 40))]
            words += draw.choices("abcde", k=draw.randint(0, 3))
        out.append(draw.choice([" ", "\n ", "\t"]).join(words))
    return out + ["same words " * 4000, "\n".join(f"line {i}é" for i in range(3000)), out[40], out[-1], out[-1]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in enumerate(texts)], SCHEMA).repartition(5)


def plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by comparing all words for every period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(least, 2 * q):
                found.setdefault((i, end - i + q), q)
            i = end + 1
    return sorted((i, q, n) for (i, n), q in found.items())


def test_runs_match_a_comparison_of_all_words(docs, texts):
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if len(text or "") > 5000:
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        gone = {k for start, q, n in runs for k in range(start + q, start + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].text, got[i].ids, got[i].n) == (text, "x", "y")
    long = got[len(texts) - 5]
    assert [tuple(r) for r in long.runs] == [(0, 2, 8000)] and long.collapsed == "same words"
    assert collapse_runs(docs.limit(0)).count() == 0


def test_run_summary(spark):
    text = "x a b c a b c a b c a b c y z z z z z z z z z z z z"
    row = describe_runs(spark.createDataFrame([(4, text), (5, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0][:6] == (4, 2, 1, 12, 3, 4000)
    assert row[0].runs_sha256 == hashlib.sha256(b"1,12,3\n14,12,1\n").hexdigest()
    assert row[0].collapsed_sha256 == hashlib.sha256(b"x a b c y z").hexdigest()
    assert row[1][:6] == (5, 0, None, None, None, None) and row[1].runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_byte_pairs_match_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = encode_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text and r.runs == 7
    odd = [[], [0, 200, 50256, 130], [225], None, [99999]]
    rows = spark.createDataFrame(list(enumerate(odd)), "i int, ids array<int>").withColumn("t", decode("ids")).collect()
    assert {r.i: r.t for r in rows} == {i: library.decode(x or [], skip_special_tokens=False) for i, x in enumerate(odd)}
    assert encode_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [100, 40])
def test_infill_matches_a_plain_version(docs, texts, percent):
    rows = infill_documents(docs, percent=percent).withColumn("back", restore("output", "form")).collect()
    assert len(rows) == len(texts)
    forms = set()
    for r in rows:
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        draws = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h = [int(draws[k:k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
            want = "plain", None, None, text
        elif h[3] % 100 < 50:
            want = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            want = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert r.n == len(lines) and (r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.back == text
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert infill_documents(docs.limit(0)).count() == 0


def test_infill_of_a_null_id(spark):
    rows = spark.createDataFrame([(None, "a\nb"), (None, "a\nb")], "doc_id long, text string")
    one, other = infill_documents(rows).collect()
    assert one == other and one.form != "plain"
