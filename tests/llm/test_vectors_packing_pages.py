"""Vector, packing and page operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm.packing import Bins, pack_documents
from ordermill.llm.page_text import Blocks, extract_text
from ordermill.llm.vector_dedup import near_vectors
from ordermill.llm.vector_search import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with copies, near copies and unusable ones: (id, vector, label)."""
    draw = np.random.default_rng(3)
    x = draw.standard_normal((300, 16))
    x[40:60] = x[40] + 0.01 * draw.standard_normal((20, 16))
    x[60:64] = x[60]
    rows = [(i, [float(a) for a in v], int(i % 3 if i < 40 or i >= 64 else 1)) for i, v in enumerate(x)]
    return rows + [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[40][1], None), (304, [None] * 16, 1)]


def test_near_vectors_match_all_pairs(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    good = [(i, np.array(v), g) for i, v, g in vectors[:300]]
    unit = np.stack([v / np.linalg.norm(v) for _, v, _ in good])
    near = (unit @ unit.T >= 0.98) & (np.array([g for *_, g in good])[:, None] == [g for *_, g in good])
    np.fill_diagonal(near, False)
    for block_rows in (8, 2048):
        got = {r.vec_id: r for r in near_vectors(df, block_rows=block_rows).collect()}
        assert [got[i].n_links for i in range(300)] == near.sum(1).tolist()
        assert {got[i].component_id for i in range(40, 60)} == {40} and got[63].component_id == 60
        assert all(got[i].n_links == 0 and got[i].kept for i in range(300, 305))
    assert near_vectors(df.limit(0)).count() == 0


def test_nearest_vectors_are_those_of_brute_force(spark, vectors):
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    got = nearest_vectors(df, F.col("vec_id") % 20 == 0, neighbours=5, count=4).toPandas()
    x = {i: np.array(v) for i, v, _ in vectors[:300]} | {303: np.array(vectors[303][1])}
    hit = 0
    for q in range(0, 300, 20):
        best = sorted((-float(x[q] @ x[i]), i) for i in x if i != q)[:5]
        own = got[got.query_id == q].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, [x[q] @ x[i] for i in own.vec_id])
        hit += len(set(own.vec_id) & {i for _, i in best})
    assert hit >= 0.9 * 75
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["some words here", None, "", "It's odd: don't!\n\n x1 99", "long text " * 300] + [f"number {i} and more" for i in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pack_documents(df, path, capacity=64).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert bin_.length.sum() <= 64 and (bin_.length.cumsum() - bin_.length).tolist() == bin_.offset.tolist()
    assert pack_documents(df.limit(0), path).count() == 0


def test_local_search_saves_bins():
    bins = Bins(np.array([5, 4, 4, 3, 3, 2, 2, 1]), 12)
    bins.bin, bins.free = np.arange(8), 12 - bins.sizes.copy()
    bins.improve()
    assert len(set(bins.bin)) == 2 and np.bincount(bins.bin, bins.sizes).max() <= 12


def test_main_text_leaves_the_rest_of_the_page_out(spark):
    # made up for the test
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
            "<article><h1>A  title</h1><p>First &amp; <b>best</b><br>words.<p>Then more\n of it.</article>"
            "<div class='comments'><p>I do not agree with this text.</p></div><form><label>Name</label></form>"
            "<footer>&copy; someone</footer></body></html>")
    rows = [(1, "u", page, 5), (2, None, None, 6), (3, "v", "", 7), (4, "w", "<p", 8)]
    out = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).orderBy("page_id").collect()
    assert [r.text for r in out] == ["A title First & best words. Then more of it.", "", "", ""]
    assert out[0].n_chars == len(out[0].text) and out[1].n_chars == 0


@pytest.mark.parametrize("start", ["<body>", "", "<body><main>"])
def test_a_head_may_lack_its_closing_tag(start):
    # made up for the test
    head = "<!doctype html><html><head><meta charset=utf-8><title>T</title><noscript><img src=x>Switch it on</noscript><style>p{}</style>"
    for closing in ("", "</head>"):
        found = Blocks(f"{head}{closing}{start}<article><p>First words.<p>More of them.</article>").found
        assert [text for _, text, _ in found] == ["First words.", "More of them."]
        assert all("head" not in marks for marks, *_ in found)
    assert [text for _, text, _ in Blocks(f"{head}Plain words").found] == ["Plain words"]
