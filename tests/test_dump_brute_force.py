"""Dump ingest against a brute-force parser over the stored dump statements.

The parser here walks each statement character by character, which is slow
but obviously right, and converts values with Python's own rules. The Spark
ingest must produce the same typed rows and the same failure counts.
"""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

ESCAPES = {"0": "\x00", "'": "'", '"': '"', "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a", "\\": "\\"}


def strip_comments(statement: str) -> str:
    lines = statement.split("\n")
    while lines and (lines[0].strip() == "" or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip()


def split_values(text: str):
    """Yield tuples of (is_quoted, value) from a VALUES list."""
    i, n = 0, len(text)
    while i < n:
        if text[i] != "(":
            i += 1
            continue
        i += 1
        row, current, quoted = [], [], False
        while True:
            ch = text[i]
            if ch == "'":
                quoted = True
                i += 1
                while True:
                    ch = text[i]
                    if ch == "\\":
                        nxt = text[i + 1]
                        current.append(ESCAPES.get(nxt, ("\\" + nxt) if nxt in "%_" else nxt))
                        i += 2
                    elif ch == "'" and i + 1 < n and text[i + 1] == "'":
                        current.append("'")
                        i += 2
                    elif ch == "'":
                        i += 1
                        break
                    else:
                        current.append(ch)
                        i += 1
            elif ch in ",)":
                row.append((quoted, "".join(current) if quoted else "".join(current).strip()))
                current, quoted = [], False
                i += 1
                if ch == ")":
                    break
            else:
                current.append(ch)
                i += 1
        yield row


def convert(quoted: bool, raw: str, declared: str):
    """(value, failed) for one dumped value under its declared type."""
    if not quoted and raw.upper() == "NULL":
        return None, False
    base = re.match(r"[a-z]+", declared).group(0)
    if base in ("tinyint", "smallint", "mediumint", "int", "integer", "bigint"):
        return (int(raw), False) if re.fullmatch(r"[+-]?\d+", raw.strip()) else (None, True)
    if base in ("datetime", "timestamp"):
        try:
            return datetime.strptime(raw, "%Y-%m-%d %H:%M:%S"), False
        except ValueError:
            return None, True
    if base == "decimal":
        try:
            return Decimal(raw).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), False
        except InvalidOperation:
            return None, True
    return raw, False


def brute_force(statements):
    layouts, rows, failures = {}, Counter(), Counter()
    parsed = []
    for st in sorted(statements, key=lambda r: r.statement_no):
        body = strip_comments(st.statement)
        create = re.match(r"CREATE TABLE `([^`]+)`", body)
        if create:
            cols = re.findall(r"\n\s*`([^`]+)`\s+([A-Za-z]+(?:\([^)]*\))?)", body)
            layouts[(st.dump_file, create.group(1))] = [(c, t.lower()) for c, t in cols]
        insert = re.match(r"INSERT INTO `([^`]+)` VALUES ", body)
        if insert:
            parsed.append((st.dump_file, insert.group(1), body[insert.end():]))
    for dump_file, table, values in parsed:
        layout = layouts[(dump_file, table)]
        for row in split_values(values):
            typed = {}
            for (name, declared), (quoted, raw) in zip(layout, row, strict=False):
                value, failed = convert(quoted, raw, declared)
                typed[name] = value
                if failed:
                    failures[(dump_file, table, name)] += 1
            rows[(dump_file, table, tuple(sorted(typed.items(), key=lambda kv: kv[0])))] += 1
    return rows, failures


def patient_tuples(statements):
    """Patient tuples per dump in file order, from the character-level parser."""
    layouts, out = {}, []
    for st in sorted(statements, key=lambda r: r.statement_no):
        body = strip_comments(st.statement)
        create = re.match(r"CREATE TABLE `patient`", body)
        if create:
            cols = re.findall(r"\n\s*`([^`]+)`\s+([A-Za-z]+(?:\([^)]*\))?)", body)
            layouts[st.dump_file] = [(c, t.lower()) for c, t in cols]
        insert = re.match(r"INSERT INTO `patient` VALUES ", body)
        if insert:
            for row in split_values(body[insert.end():]):
                typed = {n: convert(q, raw, t)[0] for (n, t), (q, raw) in zip(layouts[st.dump_file], row, strict=False)}
                out.append((st.dump_file, st.dumped_at, typed))
    return out


@pytest.mark.parametrize("dataset", ["odd", "sf0.1"])
def test_patient_history_matches_brute_force(spark, data_root, dataset):
    from wardledger.plans import dump_history

    statements_df = spark.read.parquet(f"{data_root}/{dataset}/dump_statements.parquet")
    tuples = patient_tuples(statements_df.collect())
    times = {}
    for dump_file, at, _ in tuples:
        times[dump_file] = max(times.get(dump_file, at), at)
    per_dump = {}
    for dump_file, _, row in tuples:
        if row["patient_id"] is not None:
            per_dump.setdefault(dump_file, {})[row["patient_id"]] = (row["date_created"], row["voided"])
    order = sorted(per_dump, key=lambda f: (times[f], f))
    merged = {}
    for dump_file in order:
        for pid, values in per_dump[dump_file].items():
            merged[pid] = (*values, dump_file)
    got = {r.patient_id: (r.date_created, r.voided, r.source_dump)
           for r in dump_history.merge_patient_dumps(statements_df).collect()}
    assert got == merged
    expected_changes = set()
    for before, after in zip(order, order[1:], strict=False):
        old, new = per_dump[before], per_dump[after]
        for pid in new.keys() - old.keys():
            expected_changes.add((after, before, pid, "added"))
        for pid in old.keys() - new.keys():
            expected_changes.add((after, before, pid, "removed"))
        for pid in new.keys() & old.keys():
            if new[pid] != old[pid]:
                expected_changes.add((after, before, pid, "changed"))
    changes = dump_history.patient_changes(statements_df).collect()
    assert len(changes) == len(expected_changes)
    assert {tuple(r) for r in changes} == expected_changes
