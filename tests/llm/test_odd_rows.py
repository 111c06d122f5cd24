"""Repeated rows, rows without an id, empty tables and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wardledger.llm import byte_dedup, decontamination, infilling, language_model, ranked_search, substring_dedup

SCHEMA = "doc_id long, text string, units string, form int, score string, `rank` int"


@pytest.fixture(scope="module")
def long_text() -> str:
    return " ".join(random.Random(2).choices(["ape", "bée", "cat", "dog", "eel", "fox"], k=90))


@pytest.fixture(scope="module")
def odd(spark, long_text):
    rows = [(1, long_text), (1, long_text), (2, "x" + long_text), (3, "short"), (3, None), (None, long_text), (None, None)]
    return spark.createDataFrame([(*r, "u", 1, "s", 2) for r in rows], SCHEMA)


def test_repeated_bytes(odd, long_text):
    got = sorted((r.doc_id or 9, r.n_bytes, r.n_removed) for r in byte_dedup.remove_repeated_bytes(odd).collect())
    size = len(long_text.encode())
    # Both copies of the first row stay whole.
    assert got == [(1, size, 0), (1, size, 0), (2, size + 1, size), (3, 0, 0), (3, 5, 0), (9, 0, 0), (9, size, size)]
    assert byte_dedup.remove_repeated_bytes(odd.limit(0)).count() == 0


def test_repeated_words(odd, long_text):
    got = sorted((r.doc_id or 9, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(odd).collect())
    # The second document begins with a word of its own, and each copy of the first row stays whole.
    assert got == [(1, 90, 0), (1, 90, 0), (2, 90, 89), (3, 0, 0), (3, 1, 0), (9, 0, 0), (9, 90, 90)]
    assert substring_dedup.remove_repeats(odd.limit(0)).count() == 0


def test_benchmark_passages_go_with_or_without_an_id(spark, odd, long_text):
    benchmark = spark.createDataFrame([("a", " ".join(long_text.split()[5:20]))], "item_id string, text string")
    named = odd.withColumnsRenamed({"units": "n_hit", "form": "_id", "score": "toxicity", "rank": "key"})
    kept = decontamination.decontaminate(named, benchmark)
    assert kept.columns == named.columns
    assert sorted(((r.doc_id or 9), r.text or "") for r in kept.collect()) == [(3, ""), (3, "short"), (9, "")]


def test_cut_middles(odd, long_text):
    cut = infilling.cut_middles(odd, keep=["doc_id", "units", "form"]).withColumn("text", infilling.restored(F.col("output"), F.col("form")))
    rows = cut.collect()
    assert sorted(r["text"] for r in rows) == sorted(["", "", "short", long_text, long_text, long_text, "x" + long_text])
    assert all(r.document.units == "u" and r.document.form == 1 for r in rows)
    assert infilling.cut_middles(odd.limit(0), keep=[]).count() == 0


def test_search(spark, odd):
    queries = spark.createDataFrame([("q", "Ape"), ("q", "short"), (None, "fox"), ("none", None)], "name string, text string")
    got = ranked_search.search(odd, queries, "name").orderBy("query", "rank").collect()
    assert [(r.query, r.doc_id) for r in got if r.query] == [("q", 3), ("q", 1), ("q", 1), ("q", 2), ("q", None)]
    assert ranked_search.search(odd.limit(0), queries, "name").count() == 0
    assert ranked_search.search(odd, queries.limit(0), "name").count() == 0


def test_skip_list_finds_every_rank():
    import numpy as np

    points = np.arange(5000) % 7 + 1
    units = infilling.SkipList(points)
    assert [units.points_before(k) for k in range(5001)] == [0, *np.cumsum(points)]


def test_language_model_keeps_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "one two", True), (1, "one two", True), (1, "one two", True), (2, None, None), (3, "", False)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    got = sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in scored), key=str)
    assert got == [(1, 3, 3, 9), (1, 3, 3, 9), (2, 1, 1, 9), (3, 1, 1, 9), (None, 3, 3, 9)]
