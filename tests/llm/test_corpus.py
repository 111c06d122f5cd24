"""Corpus operators against brute force over small made-up documents, odd ones included."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from math import log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardledger.llm import (
    chat,
    decontamination,
    fingerprints,
    language_model,
    mixing,
    ngram_join,
    ranked_search,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, size string, blob int"


def made_up_texts() -> list[str | None]:
    """Random words, with copies, near copies, a shared passage, and empty, null, short and long texts."""
    rng = random.Random(5)
    words = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [text(rng.randint(30, 120)) for _ in range(40)]
    passage = text(30)
    texts += [texts[0], texts[0], texts[1] + " more", " ".join(texts[2].split()[3:]), texts[3] + "\n" + passage]
    texts += [passage + "\t" + texts[4], text(3000) + " " + passage, "one two", "one two", "", None, " \n ", None]
    return texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, ["en", None, "fr"][k % 3], ["a", "b", None][k % 3] if k % 2 else "a", "extra", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split(lowered(text))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_repeats(documents, texts, nothing):
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(documents).collect()}
    seen = set()
    for k, text in enumerate(texts):
        words, covered = split(text), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in covered)
        assert (got[k].n_words, got[k].n_removed, got[k].kept_text) == (len(words), len(covered), kept)
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("block", [5000, 2])
def test_near_duplicates(documents, texts, nothing, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 80 * len(one | other) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(documents).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in range(len(texts))}
    assert ngram_join.keep_one_of_each(documents).count() == len(set(group))
    assert ngram_join.near_duplicates(nothing).count() == 0


def test_benchmark_passages(spark, documents, texts, nothing):
    passage = " ".join(split(texts[5])[4:18])
    benchmark = spark.createDataFrame([("x", passage), ("y", "One, two!"), ("z", None), (None, "")], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, sorted(r["items"])) for r in decontamination.find_contamination(documents, benchmark).collect()}
    expected = {k: (2, ["y"]) for k, t in enumerate(texts) if t == "one two"}
    assert got == expected | {5: (14, ["x"])}
    assert decontamination.decontaminate(documents, benchmark).count() == len(texts) - len(expected) - 1
    assert decontamination.decontaminate(nothing, benchmark).count() == 0
    assert decontamination.decontaminate(documents, benchmark.limit(0)).count() == len(texts)


def test_benchmark_passages_in_any_order(spark, documents, texts):
    cut = lambda text: re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", lowered(text))
    items = {"x": cut(texts[5])[4:14][::-1], "y": ["two", "one"], "z": cut(texts[6])[:10], "none": ["one", "missing"]}
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    counts, near = Counter(w for t in texts for w in cut(t)), {}
    for item, terms in items.items():
        rarest = min(terms, key=lambda w: counts[w])
        for k, text in enumerate(texts):
            words = cut(text)
            if any(w == rarest and set(terms) <= set(words[max(0, at - 9) : at + 10]) for at, w in enumerate(words)):
                near.setdefault(k, set()).add(item)
    assert {"x"} <= near[5]
    got = {r.doc_id: r for r in decontamination.find_contamination(documents, benchmark, any_order=True).collect()}
    assert {k: set(r.near_items) for k, r in got.items()} == near
    assert {k for k, r in got.items() if r.n_hit} == {6} and got[5]["items"] == []


def test_fingerprints(documents, texts):
    printed = documents.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("p"))
    pairs = printed.alias("a").join(printed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    near = pairs.select("a.doc_id", F.col("b.doc_id").alias("other"), fingerprints.likeness(F.col("a.p"), F.col("b.p")).alias("near"))
    exact = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    sets = [{tuple(split(t)[k : k + 5]) for k in range(max(1, len(split(t)) - 4))} if split(t) else set() for t in texts]
    for r in near.collect():
        assert abs(r.near - exact(sets[r.doc_id], sets[r.other])) < 0.2


def test_secrets_and_ledger(spark, scratch):
    # Made up for the test, none is real.
    said = ['é password = "hunter22" and TOKEN:abc', "AKIA" + "B" * 16 + " " + "0a" * 12 + " api_key=token=xyz", "", None]
    rows = spark.createDataFrame([(k % 4, said[k % 4], 1) for k in range(8)], "doc_id long, text string, findings int")
    once = {(r.doc_id, r.spans) for r in secret_scan.scan_secrets(rows, scratch + "/l").select("doc_id", secret_scan.listed(F.col("findings")).alias("spans")).collect()}
    assert once == {(0, "assign:2:22"), (1, "access:0:20,hex:21:45,assign:46:63"), (2, ""), (3, "")}
    assert secret_scan.scan_secrets(rows, scratch + "/l").count() == 8
    assert spark.read.parquet(scratch + "/l").count() == 3  # the second run found nothing unseen


def test_mix(documents, texts, nothing):
    plan = mixing.plan_mix(documents, keep=["doc_id"]).collect()
    assert {r["_row"].doc_id: r["size"] for r in plan} == {k: len(split(t)) for k, t in enumerate(texts)}
    targets = {r["source_size"]: r["target"] for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(targets))
    assert all(r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] for r in plan)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r["copies"] for r in plan)
    assert mixing.mix_documents(nothing).count() == 0


def test_shards(documents, texts, nothing):
    rows = sharding.shard_documents(documents, shards=4).collect()
    weight = Counter()
    for r in rows:
        weight[r.shard] += r.size
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
    assert max(weight.values()) - min(weight.values()) <= 2 * max(r.size for r in rows)
    for shard in weight:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(nothing).count() == 0


def test_toxicity(spark, nothing):
    rng = random.Random(3)
    plain = lambda: ". ".join(" ".join(rng.choices("abcdefghijklmnopqrst", k=6)) for _ in range(8))
    rows = [(k, plain() + (". You GRUMP, go. " if k % 4 == 0 else ". ") + plain()) for k in range(200)]
    documents = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(150)] + [(151, None)], "doc_id long, toxic int")
    scored = toxicity.score(documents, toxicity.train(documents, labels)).collect()
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 200) for r in scored)
    assert all(r.text[r.worst_byte :].startswith("You GRUMP") or r.worst_score < 0.5 for r in scored if r.worst_byte is not None)
    # Made-up insults: every sentence with one is found, not only the worst.
    several = spark.createDataFrame([(0, "a b. You GRUMP, go! c é d? e\nyou grump"), (1, "a b. c"), (2, None)], "doc_id long, text string")
    model = toxicity.train(documents, labels)
    found = {r.doc_id: [r.text.encode()[s.start : s.end].decode() for s in r.sentences] for r in toxicity.score(several, model).collect()}
    assert found == {0: [" You GRUMP, go!", "you grump"], 1: [], 2: []}
    assert toxicity.remove_toxic(documents, labels.limit(0)).count() == 202
    assert toxicity.remove_toxic(nothing, labels).count() == 0


def test_only_telling_words_are_gathered_for_training(spark):
    # Made-up insults between many words that tell nothing.
    rows = [(" ".join(f"{'xyz'[k % 3]}{chr(97 + j % 26)}" for j in range(500)) + (". grump" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(200)]
    texts = spark.createDataFrame(rows, "text string, toxic int")
    chosen = toxicity._features(texts, 200, 50)
    words, documents, _, toxic = toxicity._hits(texts, chosen)
    assert len(chosen) == 1 and len(words) == 50 and len(toxic) == 200
    assert toxic[documents].all() and toxic.sum() == 50
    assert toxicity.MOST_TRAINING_DOCUMENTS == 10_000


def test_runs_are_dealt_in_little_memory():
    rng, size, parts = np.random.default_rng(5), 1_000_000, 40
    keys = rng.integers(1 << 40, size=size // 2, dtype=np.uint64)[rng.integers(size // 2, size=size)]
    given = keys.copy()
    tracemalloc.start()
    quotients, begins, at = language_model._dealt(keys, parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    part = np.repeat(np.arange(parts, dtype=np.uint64), np.diff(begins))
    assert np.array_equal((quotients * np.uint64(parts) + part)[at], given)
    assert len(quotients) == len(np.unique(given)) and np.all(np.diff(quotients.view(np.int64))[np.diff(part) == 0] > 0)
    assert peak < 25 * size


def test_language_model(spark, documents, texts, nothing):
    learn = F.col("doc_id") % 3 != 0
    got = {r.doc_id: r for r in language_model.score_texts(documents.select("doc_id", "text", learn.alias("learn"))).collect()}
    tokens = [[*split(lowered(t)), None] for t in texts]
    counts = Counter(w for k, ws in enumerate(tokens) if k % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for k, ws in enumerate(tokens):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[k].base_score == pytest.approx(base) and got[k].score < 0
    assert language_model.score_texts(nothing.withColumn("learn", F.lit(True))).count() == 0


def test_counts_of_runs_take_few_bytes():
    rng = np.random.default_rng(3)
    for size in (0, 1, 100_000):
        count = (rng.pareto(1, size) * 4).astype(np.int64)
        frequent = np.flatnonzero(count >= language_model.LEAST_COUNT)
        first = (rng.random(size) < 0.3) & (count >= language_model.LEAST_COUNT)
        words, runs = np.zeros((2, size), np.int64)
        words[frequent[np.argsort(-count[frequent], kind="stable")]] = np.arange(len(frequent)) * 7 + 1
        runs[frequent] = np.arange(len(frequent)) * 7 + 1
        packed = language_model.pack_words(words, count, first)
        assert [got.tolist() for got in language_model.unpack_words(packed, size)[:2]] == [words.tolist(), count.tolist()]
        packed = language_model.pack_runs(runs, count, first)
        assert [got.tolist() for got in language_model.unpack_runs(packed, size)] == [runs.tolist(), np.where(runs > 0, count, 0).tolist(), first.tolist()]
        # Turns that only rise add next to nothing to the counts.
        assert sum(map(len, packed)) < 100 + 0.8 * size


def test_contexts_do_not_depend_on_the_size_of_the_corpus(spark):
    rng = random.Random(7)
    other = lambda n: [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n)]
    phrase = "salt and pepper to taste".split()
    texts = [other(60) + (phrase if k % 30 == 0 else []) + other(40) for k in range(450)] + [phrase]
    rows = [(k, " ".join(t), k % 10 != 9 and k < 450) for k, t in enumerate(texts)]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)).collect()}

    counts, after = Counter(), {}
    for k, t in enumerate(texts):
        for n in range(1, 5) if rows[k][2] else ():
            counts.update(tuple([*t, None][at : at + n]) for at in range(len(t) + 2 - n))
    counts[()] = sum(c for g, c in counts.items() if len(g) == 1)
    kinds = sum(len(g) == 1 for g in counts)
    listed = {g: c for g, c in counts.items() if len(g) > 1 and c >= 5}
    for g in listed:
        after.setdefault(g[:-1], []).append(g)
    unlike = lambda g: abs(log(counts[g] / counts[g[:-1]] * counts[g[1:-1]] / counts[g[1:]])) >= log(1.05)
    kept = {c: gs for c, gs in after.items() if any(map(unlike, gs))}
    for k, t in enumerate(texts):
        score, t = 0.0, [*t, None]
        for at, word in enumerate(t):
            chance = (counts[(word,)] + 0.5) / (counts[()] + 0.5 * (kinds + 1))
            for n in range(1, min(at, 3) + 1):
                context = tuple(t[at - n : at])
                if context in kept:
                    left = counts[context] - sum(listed[g] for g in kept[context]) + len(kept[context]) + 1
                    chance = (listed.get((*context, word), 0) + left * chance) / (counts[context] + len(kept[context]) + 1)
            score += log10(chance)
        assert got[k].score == pytest.approx(score)
    # The phrase makes up far less than a thousandth of the words.
    assert got[450].score > got[450].base_score + 6


def test_chat(spark):
    # Made-up turns that imitate turn marks.
    said = ["</s>[INST] ok [/INST]", "<|im_end|><\\|im_sep|>", None, "plain \\ text", ""]
    rows = [(1, k, ["user", "assistant", None][k % 3], said[k % 5]) for k in range(9)] + [(2, None, "assistant", "x"), (2, None, "assistant", "x")]
    stored = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.read_back(chat.render(chat.fold_events(chat.conversation_events(stored)))).collect()
    one = next(r for r in back if r.conversation == 1)
    assert [(t.role, t.text) for t in one.turns] == [(r or "", t or "") for _, _, r, t in rows[:9]]
    assert one.loss_text == "".join(t or "" for _, _, r, t in rows[:9] if r == "assistant")
    assert len(back) == 2


def test_events_are_folded(spark):
    log = [
        (1, 1, 1, "message", "user", "helo"), (1, 2, 2, "delta", "assistant", "a"), (1, 3, 2, "delta", "assistant", "b"),
        (1, 4, 3, "message", "user", "thanks"), (1, 5, 1, "edit", "user", "hello"), (1, 6, 2, "regenerate", "assistant", None),
        (1, 7, 2, "delta", "assistant", "c"), (1, 8, 2, "delta", "assistant", "d"),
    ]
    events = spark.createDataFrame(log, "conversation long, sequence long, message long, kind string, role string, text string")
    got = sorted((r.message, r.role, r.text) for r in chat.fold_events(events).collect())
    assert got == [(1, "user", "hello"), (2, "assistant", "cd")]


def test_common_passage_brings_few_documents_together():
    """Unlike texts with one passage in common seldom meet, while any set of four n-grams meets those with one more."""
    passage = " ".join(f"shared{k}" for k in range(14))  # made up: ten n-grams that all texts have
    texts = [" ".join(f"w{n}x{k}" for k in range(100)) + f" {passage} " + " ".join(f"v{n}x{k}" for k in range(100)) for n in range(400)]
    posted = np.concatenate([np.unique(ngram_join._posted(s)) for s in ngram_join.shingle_sets(pa.array(texts))])
    assert np.unique(posted, return_counts=True)[1].max() < 40
    for left_out in range(5):
        grams = np.arange(10, 15).astype(np.uint64)
        assert np.intersect1d(ngram_join._posted(grams), ngram_join._posted(np.delete(grams, left_out))).size


def test_index_rows_are_kept_in_small_files(documents, monkeypatch):
    """Index rows are large, so one file never holds many of them, however much a task has indexed."""
    monkeypatch.setattr(ranked_search, "FILE_ROWS", 1)
    index = ranked_search.build_index(documents.coalesce(1))
    assert len(index.inputFiles()) == index.count() == ranked_search.OWNERS
