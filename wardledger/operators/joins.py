"""Join helpers that keep the planner honest at scale.

* ``checked_broadcast`` marks a lookup side for broadcast only after a bounded
  probe (``limit(n + 1).count()``) shows it has at most ``n`` rows. Beyond the
  bound the side is returned unchanged and Spark plans a shuffle join, with
  adaptive execution free to split skewed partitions.
* Large tables that grow with the data (``patient``, ``person``, the fact
  tables) are never forced into a broadcast; aggregates derived from them are
  left to adaptive execution, which converts a join to a broadcast only after
  measuring the materialised side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalogue side of up to this many rows is broadcast (a few MB at most).
DEFAULT_BROADCAST_ROWS = 200_000

# Rows that one task of a large join or aggregate is meant to sort.
ROWS_PER_TASK = 1_000_000


def checked_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bounded_by: DataFrame | None = None
) -> DataFrame:
    """``broadcast(df)`` if it provably has at most ``max_rows`` rows, else ``df``.

    ``bounded_by`` is a cheaper frame with at least as many rows as ``df`` (for
    example the catalogue an aggregate of ``df`` is computed from); the probe
    then scans it instead of computing ``df``.
    """
    probe = df if bounded_by is None else bounded_by
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


# Buckets a hot key is spread over by ``salted_join``.
DEFAULT_SALT_BUCKETS = 32


def salted_join(
    facts: DataFrame, keys: DataFrame, key: str, row_id: str, buckets: int = DEFAULT_SALT_BUCKETS, how: str = "inner"
) -> DataFrame:
    """Inner or left join of raw ``facts`` with a set of distinct ``keys`` that may be hot.

    Each fact row gets a salt from its own ``row_id`` (a hash, so a recomputed
    task assigns the same salt); the key set, which is small, is repeated once
    per salt. Rows of one key therefore spread over ``buckets`` join partitions
    however many there are, and each fact row still matches at most once.
    """
    salt = F.pmod(F.xxhash64(F.col(row_id)), F.lit(buckets)).cast("int")
    salted_facts = facts.withColumn("_salt", salt)
    salted_keys = keys.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_facts.join(salted_keys, [key, "_salt"], how).drop("_salt")


def looked_up(
    facts: DataFrame, keys: DataFrame, key: str, row_id: str, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """All ``facts`` with the columns of ``keys``, a set of distinct keys that is usually small.

    Up to ``max_rows`` keys are broadcast, so the facts aren't shuffled; more go through ``salted_join``.
    """
    if keys.limit(max_rows + 1).count() <= max_rows:
        return facts.join(F.broadcast(keys), key, "left")
    return salted_join(facts, keys, key, row_id, how="left")


def spread(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Deal ``df`` by ``key`` over enough tasks for a step of ``rows`` rows.

    A task's sorts and hash tables then stay of one size as the tables grow. Where
    the session's own number of shuffle partitions is enough, nothing is changed.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
