"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import (
    byte_dedup,
    decontamination,
    infilling,
    language_model,
    mixing,
    ngram_join,
    ranked_search,
    secret_scan,
    sharding,
    substring_dedup,
    toxicity,
)

SHARDS = 40


def documents_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest and the list of their spans."""
    found = secret_scan.scan_secrets(documents_in(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = secret_scan.listed(F.col("findings"))
    kinds = [count(rule.kind) for rule in secret_scan.RULES]
    return found.select("doc_id", *kinds, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    plan = mixing.plan_mix(documents_in(spark, tables_dir), keep=["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("_row.doc_id", "size", "source_size", "target", taken)


def run_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and which items they come from."""
    documents = documents_in(spark, tables_dir).select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_contamination(documents, benchmark)
    counted = documents.select("doc_id", F.size(decontamination.words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce(F.transform("items", lambda i: i.cast("string")), F.expr("CAST(array() AS array<string>)"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(items), ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, in 40 shards of near-equal bytes."""
    checked = documents_in(spark, tables_dir).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    placed = sharding.shard_documents(checked, shards=SHARDS, keep=["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(documents_in(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of four folds out of five."""
    documents = documents_in(spark, tables_dir).select("doc_id", "text")
    held_out = toxicity.fold(F.col("doc_id")) == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out)
    scored = toxicity.score(documents, toxicity.train(documents, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of every document, learned from four folds out of five."""
    learn = toxicity.fold(F.col("doc_id")) != 1
    scored = language_model.score_texts(documents_in(spark, tables_dir).select("doc_id", "text", learn.alias("learn")))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set, and the group of near duplicates it belongs to."""
    return ngram_join.near_duplicates(documents_in(spark, tables_dir))


def run_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, and digests of the example and of the text rebuilt from it."""
    cut = infilling.cut_middles(documents_in(spark, tables_dir), keep=["doc_id"])
    restored = infilling.restored(F.col("output"), F.col("form"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    return cut.select("document.doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)


def run_byte_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document repeat earlier strings of 100 bytes, and a digest of the rest."""
    cut = byte_dedup.remove_repeated_bytes(documents_in(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = ranked_search.search(documents_in(spark, tables_dir), items, key="item_id")
    return found.select(F.col("query").alias("item_id"), "rank", "doc_id", "score")
