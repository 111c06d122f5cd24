"""Row history and revised revenue from successive dumps, applied one by one."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from test_dump_brute_force import split_values, strip_comments

from wardledger.plans import dump_feed
from wardledger.sources.tables import read_table
from wardledger.sources.versions import series_of

SCHEMA = "statement_no long, dump_file string, dumped_at timestamp_ntz, statement string"
CREATE = "CREATE TABLE `{}` (\n  `{}` int,\n  `b` varchar(9)\n);"


def dump(number: int, *inserts: str, day: int | None = None) -> list[tuple]:
    """A made-up dump with a table of services and one of prices."""
    said = [CREATE.format("services", "service_id"), CREATE.format("service_prices", "price_id"), *inserts]
    return [(k, f"d{number}", datetime(2024, 1, day or number), s) for k, s in enumerate(said)]


ONE = dump(1, "INSERT INTO `services` VALUES (1,'a'),(2,NULL),(3,'c');", "INSERT INTO `service_prices` VALUES (1,'10');")
TWO = dump(2, "INSERT INTO `services` (`b`,`service_id`) VALUES ('x',1),('a',1),(NULL,2);", "INSERT INTO `service_prices` VALUES (1,'11');")
THREE = dump(3, "INSERT INTO `services` VALUES (1,'A'),(2,NULL),(3,'c');")


def periods(df) -> list[tuple]:
    day = lambda at: at and at.day
    return sorted(((r.table_name, r.row_id, day(r.valid_from), day(r.valid_to), r.row_values[1]) for r in df.collect()), key=str)


def test_history_grows_dump_by_dump(spark, scratch):
    statements = lambda *dumps: spark.createDataFrame([r for d in dumps for r in d], SCHEMA)
    first = periods(dump_feed.database_history(spark, statements(ONE), scratch))
    assert first == [("service_prices", 1, 1, None, "10"), ("services", 1, 1, None, "a"), ("services", 2, 1, None, None), ("services", 3, 1, None, "c")]
    expected = sorted(
        [
            ("service_prices", 1, 1, 2, "10"), ("service_prices", 1, 2, 3, "11"), ("services", 1, 1, 3, "a"), ("services", 1, 3, None, "A"),
            ("services", 2, 1, None, None), ("services", 3, 1, 2, "c"), ("services", 3, 3, None, "c"),
        ],
        key=str,
    )
    assert periods(dump_feed.database_history(spark, statements(ONE, TWO, THREE), scratch)) == expected
    before = series_of(spark, scratch)
    assert periods(dump_feed.database_history(spark, statements(THREE, ONE, TWO), scratch)) == expected
    assert series_of(spark, scratch) == before and len(before) == 3
    # A dump that turns up late builds the history anew.
    assert periods(dump_feed.database_history(spark, statements(TWO, THREE, dump(0, day=1)), scratch))[-1] == ("services", 3, 3, None, "c")


def test_a_stopped_run_goes_on_after_the_last_finished_dump(spark, scratch, monkeypatch):
    statements = spark.createDataFrame([*ONE, *TWO, *THREE], SCHEMA)
    step, seen = dump_feed._history_step, []

    def stops(one, taken, before, folder):
        seen.append(folder)
        step(one, taken, before, folder)
        if len(seen) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(dump_feed, "_history_step", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        dump_feed.database_history(spark, statements, scratch)
    assert len(series_of(spark, scratch)) == 1
    resumed = periods(dump_feed.database_history(spark, statements, scratch))
    assert len(seen) == 4 and resumed == periods(dump_feed.database_history(spark, statements, f"{scratch}/anew"))


def test_no_dump_gives_no_history(spark, scratch):
    nothing = spark.createDataFrame([], SCHEMA)
    assert dump_feed.database_history(spark, nothing, scratch).count() == 0
    assert dump_feed.revenue_revisions(spark, nothing, f"{scratch}/r").count() == 0


def parse_dump(statements: list[str]):
    """Table, columns and values of every tuple; the dumps list values in the order of their columns."""
    columns = {}
    for statement in map(strip_comments, statements):
        if created := re.match(r"CREATE TABLE `(\w+)`", statement):
            columns[created[1]] = re.findall(r"\n\s*`(\w+)`", statement)
        elif inserted := re.match(r"INSERT INTO `(\w+)`[^(]*", statement):
            for row in split_values(statement[inserted.end() :]):
                yield inserted[1], columns[inserted[1]], [v if quoted or v != "NULL" else None for quoted, v in row]


@pytest.mark.parametrize("dataset", ("sf0.001", "odd"))
def test_stored_dumps(spark, data_root, scratch, dataset):
    statements = read_table(spark, f"{data_root}/{dataset}", "full_dump_statements")
    dumps = defaultdict(list)
    for r in statements.orderBy("statement_no").collect():
        dumps[r.dumped_at, r.dump_file].append(r.statement)
    held, figures, revised, previous = {}, {}, [], Counter()
    for (at, name), texts in sorted(dumps.items()):
        rows = [(table, columns, values) for table, columns, values in parse_dump(texts)]
        held[at] = {(table, int(values[0])): values for table, _, values in rows}
        figures = defaultdict(lambda: [0, Decimal(0)])
        for columns, values in {(tuple(c), tuple(v)) for t, c, v in rows if t == "order_entries"}:
            line = dict(zip(columns, values, strict=True))
            if line["voided"] == "0":
                month = (line["order_date"] or "")[:7].replace("0000-00", "") or None
                group = figures[int(line["service_id"]), month]
                group[0] += 1
                group[1] += Decimal(line["amount_paid"] or 0)
        for key in {*figures, *previous}:
            (lines, paid), (old_lines, old_paid) = figures.get(key, (0, 0)), previous.get(key, (0, 0))
            if (lines, paid) != (old_lines, old_paid):
                revised.append((name, *key, lines, paid, lines - old_lines, paid - old_paid))
        previous = dict(figures)
    expected = set()
    times = sorted(held)
    for key in {k for rows in held.values() for k in rows}:
        since = None
        for at, after in zip(times, [*times[1:], None]):
            values = held[at].get(key)
            since = since or (at if values else None)
            if values and (after is None or held[after].get(key) != values):
                expected.add((*key, since, after, tuple(values)))
                since = None
    got = dump_feed.database_history(spark, statements, f"{scratch}/h").collect()
    assert {(*r[:4], tuple(r.row_values)) for r in got} == expected and len(got) == len(expected)
    changes = dump_feed.revenue_revisions(spark, statements, f"{scratch}/r").collect()
    assert {(r[0], r[1], r.month and f"{r.month:%Y-%m}", *r[3:]) for r in changes} == set(revised) and len(changes) == len(revised)
