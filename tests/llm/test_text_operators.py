"""Document operators against plain models, on small rows that hold nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import random
import re

import pytest

from ordermill.llm.jaccard_join import similar_documents
from ordermill.llm.language import guess_language, learn_languages
from ordermill.llm.mixing import mix_sources, mixture_exponent
from ordermill.llm.secret_scan import find_secrets
from ordermill.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, h string, no int, rep long"


def made_up_documents() -> list[tuple]:
    """Random words as documents, made up for the test: copies, near copies, null, empty and short texts."""
    draw = random.Random(1)
    words = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    texts = ["\n".join(" ".join(draw.choices(words, k=draw.randint(3, 40))) for _ in range(4)) for _ in range(40)]
    for i in range(12):
        edited = texts[i].split(" ")
        edited[draw.randrange(len(edited))] = "changed"
        texts.append(" ".join(edited) if i % 3 else texts[i])
    texts += [None, "", " \n ", "one two", "One, two!", "...", texts[0]]
    return [(i, t, "xx" if t else None, None if i % 9 == 0 else f"s{min(i % 7, 3)}", "x", 7, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


def _words(text):
    return re.findall(r"\w+", (text or "").lower())


def test_similar_documents_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in made_up_documents():
        w = _words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    got = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert {i: len(x) for i, x in links.items()} == {i: r.n_links for i, r in got.items()}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo = [y for x in todo for y in links[x] if y not in seen and not seen.add(y)]
        assert got[i].group_id == min(seen) and got[i].kept == (i == min(seen))


def test_mixture_reads_every_document_and_keeps_to_the_limit(spark, docs):
    rows = mix_sources(docs, max_repeats=2.0, block_tokens=500).toPandas()
    assert set(rows.doc_id) == {r[0] for r in made_up_documents()}
    assert not rows.duplicated(["doc_id", "pass"]).any() and rows["pass"].max() <= 1
    tokens = rows.groupby("source", dropna=False).tokens.sum()
    share = rows.groupby("source", dropna=False).weight.first()
    assert ((tokens / tokens.sum() - share).abs() < 0.05).all()
    shares = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("d", 0)], "source string, tokens long")
    assert abs(90 ** (1 - mixture_exponent(shares, max_repeats=3.0)) - 3.0) < 1e-3
    even = mixture_exponent(shares, min_entropy=0.9)
    assert 0 < even < 1


def test_shards_differ_by_one_row_and_keep_copies_together(docs):
    rows = shard_documents(docs, shards=5).toPandas()
    sizes = rows.groupby("shard").size()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1
    assert all(sorted(x) == list(range(len(x))) for _, x in rows.groupby("shard").slot)
    copies = rows[rows.text_crc32.notna()].groupby("text_crc32").shard.agg(["size", "nunique"])
    assert (copies["nunique"] > 1).sum() <= 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["the", "ing", "wh", "ou", "and"], "bb": ["ción", "ñe", "ll", "os", "qué"]}  # made-up languages
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(draw.randint(3, 30)))
    rows = [(i, text(lang), lang) for i in range(120) for lang in parts]
    model = learn_languages(spark.createDataFrame(rows + [(1, None, "aa"), (2, "12", "bb"), (3, "the", None)], "doc_id long, text string, lang string"))
    fresh = [(i, text(lang), lang) for i in range(30) for lang in parts] + [(90, None, "und"), (91, "", "und"), (92, "12 !", "und")]
    out = guess_language(model, spark.createDataFrame(fresh, "doc_id long, text string, score string")).collect()
    assert [r.lang_pred for r in out] == [x[2] for x in fresh]
    assert all(0 <= r.score <= 1 for r in out)


def test_secrets_are_found_and_digests_are_not(spark):
    # made up for the test: random strings that open nothing
    key = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"
    rows = [(1, f'see token = "{key}" there'), (2, f"fixed in commit {key} of the project"), (3, None), (4, ""),
            (5, "an ordinary sentence about nothingness and considerations")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.length) for r in found] == [(1, 13, 40)]


def test_secrets_start_after_their_name_or_have_none(spark):
    # made up for the test: random strings that open nothing
    mixed, padded, short = "q7RzT2mXw9LkB4vNc8YpH3sJd6Gf", "Zk3vQ9xTm1Lr8WcYb5NhPd2Sg7Jf4Ka6Ue0RiXo9Bt==", "x9Kq2LmZ7w"
    texts = [(f"DEBUG=1\nSERVICE_ACCESS_TOKEN={mixed}\nMODE=fast", mixed), (f"API_SECRET={padded}\n", padded),
             (f"see https://shop.example/list?page=2&access_token={mixed}&sort=up now", mixed),
             (f"url: https://shop.example/list?password={short}&sort=up now", short), (f"DB_PASSWORD='{short}'", short),
             (f"it was {mixed} all along", mixed), (f"it was {padded} all along", padded)]
    found = find_secrets(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.length) for r in found) == [(i, t.index(x), len(x)) for i, (t, x) in enumerate(texts)]
