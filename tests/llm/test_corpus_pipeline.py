"""Stages of the corpus pipeline on small documents made up for the tests."""

from __future__ import annotations

import pytest

from corpus_pipeline import drop_repeated_lines, keep_known_languages, keep_one_of_each_group

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_leave_no_fragments(spark):
    text = "The first line of this text has enough words.\nShort one.\n* * *"
    rows = [(1, text), (2, text), (3, f"{text}\nOnly here."), (4, "* * *"), (5, None)]
    left = drop_repeated_lines(spark, spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA), "").collect()
    assert {r.doc_id: r.text for r in left} == {1: text, 3: "* * *\nOnly here.", 4: "* * *", 5: None}


def test_documents_that_share_an_id_are_judged_by_their_texts(spark):
    a, b, c = ("the river runs past the old mill in spring", "nobody had read the letters in the drawer", "a train leaves for the coast at noon")
    rows = [(5, a), (5, b), (5, b), (3, a), (None, a), (None, c), (None, c)]
    left = keep_one_of_each_group(spark, spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, c), (3, a), (5, b)]


def test_a_corpus_without_languages_is_not_dropped_silently(spark):
    docs = spark.createDataFrame([(i, "some words", None, "s", 10) for i in range(9)], SCHEMA)
    with pytest.raises(ValueError, match="no language"):
        keep_known_languages(spark, docs, "")
    assert keep_known_languages(spark, docs.limit(0), "").count() == 0
