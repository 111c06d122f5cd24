"""Secret scans over versioned documents, with a ledger of what was scanned.

Every version of a document is addressed by the hash of its content. The ledger
holds, for each content hash and rule version, the findings. A run scans only
content that the ledger doesn't have under the present rule version, adds it,
and joins the findings back to every document that has that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.tables import let, new_folder

LEDGER = "blob string, rule_version string, findings array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and how long the given group must be to count."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run of 24 or more such characters starts where any such run starts.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULE_VERSION = "1"


def _with_findings(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``findings``: the spans of all rules, by start and then in rule order.

    Splitting by a pattern gives the text between its matches; with the matches
    themselves, this adds up to their places (code points, end exclusive).
    """
    for rank, rule in enumerate(rules):
        pattern = F.lit(rule.pattern)
        matches, gaps, spans = f"_matches{rank}", f"_gaps{rank}", f"_spans{rank}"
        blobs = blobs.withColumn(matches, F.regexp_extract_all("text", pattern, F.lit(0)))
        found = F.size(matches) > 0
        values = F.regexp_extract_all("text", pattern, F.lit(rule.group)) if rule.group else F.col(matches)
        blobs = blobs.withColumn(gaps, F.when(found, F.split("text", rule.pattern, -1))).withColumn(
            spans, F.when(found, F.arrays_zip(F.col(matches).alias("match"), values.alias("value")))
        )
        blobs = blobs.withColumn(spans, F.when(found, _placed(F.col(spans), F.col(gaps), rule, rank)))
    every = [F.coalesce(f"_spans{rank}", F.expr("array()")) for rank in range(len(rules))]
    return blobs.withColumn("findings", F.sort_array(F.concat(*every)))


def _running_sums(numbers: Column, piece: int = 200) -> Column:
    """The sum of each number and all before it.

    Adding to an array copies it, so the sums are built in short pieces, each
    moved on by the sum of the pieces before it.
    """
    sums = lambda values: F.aggregate(
        values,
        F.expr("CAST(array() AS array<int>)"),
        lambda done, n: F.concat(done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + n)),
    )
    turns = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / piece).cast("int"))
    pieces = F.transform(turns, lambda k: sums(F.slice(numbers, k * piece + 1, piece)))

    def moved(pieces: Column) -> Column:
        totals = sums(F.transform(pieces, lambda p: F.element_at(p, -1)))
        before = F.arrays_zip(pieces.alias("piece"), F.concat(F.array(F.lit(0)), F.slice(totals, 1, F.greatest(F.size(totals) - 1, F.lit(0)))).alias("before"))
        return F.flatten(F.transform(before, lambda x: F.transform(x["piece"], lambda n: n + x["before"])))

    return let(pieces, moved)


def _placed(matches: Column, gaps: Column, rule: Rule, rank: int) -> Column:
    """Spans of the matches whose counted group is long enough."""
    lengths = F.transform(matches, lambda m, i: F.length(F.get(gaps, i)) + F.length(m["match"]))
    ends = let(lengths, lambda values: _running_sums(values))
    spans = F.transform(
        F.arrays_zip(matches.alias("m"), ends.alias("end")),
        lambda x: F.struct(
            (x["end"] - F.length(x["m"]["match"])).alias("start"),
            F.when(F.length(x["m"]["value"]) >= rule.least, F.lit(rank)).alias("rank"),
            x["end"].alias("end"),
            F.lit(rule.kind).alias("kind"),
        ),
    )
    return F.filter(spans, lambda s: s["rank"].isNotNull())


def content_address(text: Column) -> Column:
    """The hash that names a text's content; a null text is an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger at this path, or None before the first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(LEDGER).parquet(ledger).dropDuplicates(["blob", "rule_version"])


def scan_secrets(
    documents: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, rule_version: str = RULE_VERSION
) -> DataFrame:
    """Each document with its ``findings``, all columns but ``text`` kept.

    ``ledger`` is the path of a lasting ledger; without one, the run starts a new
    one in the shared folder. Null texts are empty; repeated rows each get their
    findings; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ledger = ledger or new_folder(spark, "ledger")
    address = content_address(F.col("text"))
    blobs = documents.select(address.alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    known = read_ledger(spark, ledger)
    if known is not None:
        blobs = blobs.join(known.where(F.col("rule_version") == rule_version).select("blob"), "blob", "left_anti")
    unseen = _with_findings(blobs.dropDuplicates(["blob"]), rules)
    unseen.select("blob", F.lit(rule_version).alias("rule_version"), "findings").write.mode("append").parquet(ledger)

    scanned = read_ledger(spark, ledger).where(F.col("rule_version") == rule_version)
    rest = [c for c in documents.columns if c not in ("text", "findings")]
    paths = documents.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("_row"), address.alias("blob"))
    return paths.join(scanned, "blob").select("_row.*", "findings")


def listed(findings: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
