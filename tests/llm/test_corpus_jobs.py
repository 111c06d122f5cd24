"""The corpus jobs over small made-up tables, against brute force over all rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import pytest

from wardledger.llm import queries

ODD = ["", None, " \n ", "one two", "one two", "é" * 70, "<P> mark", "a" * 230, "x", "tHe end", "ü 9 Ab-c", "Ünder <M"]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random words with copies, edited copies and a passage that many share, by doc_id."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéñTHE", k=rng.randint(2, 9))) for _ in range(300)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))
    passage = text(25)
    made = [text(rng.randint(5, 150)) for _ in range(50)]
    made += [made[0], made[0], made[1][7:], made[2][:150] + "!" + made[2][151:], text(2000)]
    made += [f"{text(5)} {passage}{text(6)}" for _ in range(40)] + ODD
    rng.shuffle(made)
    return {3 * k - 50: t for k, t in enumerate(made)}


@pytest.fixture(scope="module")
def items(texts) -> list[tuple[int | None, str | None]]:
    some = [t for t in texts.values() if t and len(t) > 300]
    return [(1, some[0][:200]), (2, some[1][50:300].upper() + " the the"), (3, "nowhere"), (4, None), (None, some[2][:90]), (5, "THE")]


@pytest.fixture(scope="module")
def tables(spark, texts, items, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, ["en", None][k % 2], ["a", "b", None][k % 3]) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_infilling(spark, tables, texts):
    expected = set()
    for key, text in texts.items():
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        draws = [int(digest(f"1:{key}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        first, second = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
        form = "spm" if draws[3] % 100 < 20 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            expected.add((key, len(units), "plain", None, None, digest(text), digest(text)))
        else:
            expected.add((key, len(units), form, len(prefix), len(middle), digest(output), digest(text)))
    assert {tuple(r) for r in queries.run_infilling(spark, tables).collect()} == expected


def test_byte_dedup(spark, tables, texts):
    seen, expected = set(), set()
    for key, text in sorted(texts.items()):
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(raw[at : at + 100])
        kept = bytes(b for b, c in zip(raw, covered, strict=True) if not c)
        expected.add((key, len(raw), sum(covered), len(re.findall(rb"\x01+", covered)), digest(kept)))
    assert {tuple(r) for r in queries.run_byte_dedup(spark, tables).collect()} == expected
    assert sum(removed > 0 for _, _, removed, _, _ in expected) > 40


def test_substring_dedup(spark, tables, texts):
    seen, expected = set(), set()
    for key, text in sorted(texts.items()):
        words = split(text)
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for at, w in enumerate(words) if at not in covered)
        expected.add((key, len(words), len(covered), digest(kept)))
    assert {tuple(r) for r in queries.run_substring_dedup(spark, tables).collect()} == expected


def test_contamination(spark, tables, texts, items):
    cut = lambda text: re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = cut(text)
        for at in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = set()
    for key, text in texts.items():
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= owners - {None}
        expected.add((key, len(words), len(hit), len(found), digest(",".join(sorted(map(str, found)))), bool(hit)))
    assert {tuple(r) for r in queries.run_contamination(spark, tables).collect()} == expected


def test_ranked_search(spark, tables, texts, items):
    cut = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]
    documents = {key: Counter(cut(text)) for key, text in texts.items()}
    sizes = {key: c.total() for key, c in documents.items()}
    filled, tokens = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    having = Counter(w for c in documents.values() for w in c)
    expected = set()
    for item, text in items:
        scores = Counter()
        for word in cut(text):
            for key in (k for k, c in documents.items() if word in c):
                length, times = 25 + 75 * sizes[key] * filled // tokens, documents[key][word]
                weight = floor(1000 * log((2 * filled + 2) / (2 * having[word] + 1)))
                scores[key] += weight * (10**9 * times // (1000 * times + 8 * length))
        best = sorted((-score, key) for key, score in scores.items() if score > 0)[:10]
        expected |= {(item, nth + 1, key, -score) for nth, (score, key) in enumerate(best)}
    assert {tuple(r) for r in queries.run_ranked_search(spark, tables).collect()} == expected
    assert len({item for item, *_ in expected}) == 4
