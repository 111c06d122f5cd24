"""Ranked lexical search for many queries at once, pipelined over partitions of the terms.

The index is cut two ways: into blocks of documents, and within a block by the owner
of each term. Bundles of queries visit the owners one after another. At each they are
cogrouped with the postings of the owner's terms and add what these are worth to their
accumulators, one for each document that has matched so far. After the last owner every
query of a bundle keeps its best documents of the block, and the best of all blocks win.

A block and a bundle are of bounded size, so no task ever holds more than the
accumulators of one bundle over one block, however common a term is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from wardledger.llm.tables import written
from wardledger.llm.words import blocks, text_bytes, text_of, word_hashes
from wardledger.operators.joins import checked_broadcast

#: Bytes inside terms: ASCII letters and digits, and all characters beyond ASCII.
TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
OWNERS = 4
BLOCK_DOCUMENTS = 4096
BUNDLE_QUERIES = 512
#: Index rows in a file; each holds a block's postings of one owner, some megabytes.
FILE_ROWS = 8
INDEX = "block long, owner int, ids array<long>, sizes array<int>, terms array<long>, counts array<int>, docs array<int>, times array<int>"


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of texts: the first text, hashes of all terms, and where each text's terms begin."""
    for start, end in blocks(texts):
        hashes, _, first = word_hashes(*text_bytes(texts.slice(start, end - start)), lower=True, inside=TERM)
        yield start, hashes.view(np.int64), first


def build_index(documents: DataFrame, owners: int = OWNERS) -> DataFrame:
    """The inverted index of documents (doc_id, text), written to the shared folder.

    One row per block and owner: the block's ``ids`` and ``sizes`` in terms, the owner's
    ``terms`` with the ``counts`` of their postings, and all postings: the number of a
    document in the block (``docs``) and how many ``times`` it has the term.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_DOCUMENTS):
                batch = whole.slice(at, BLOCK_DOCUMENTS)
                sizes, found = np.zeros(batch.num_rows, np.int32), []
                for start, hashes, first in _terms(batch.column("text")):
                    sizes[start : start + len(first) - 1] = np.diff(first)
                    pairs = np.stack([hashes, text_of(first) + start])
                    pairs = pairs[:, np.lexsort(pairs[::-1])]
                    new = np.flatnonzero(np.append(True, (np.diff(pairs) != 0).any(axis=0))[: pairs.shape[1]])
                    found.append(np.vstack([pairs[:, new], np.diff(np.append(new, pairs.shape[1]))]))
                postings = np.concatenate(found, axis=1)
                postings = postings[:, np.lexsort((postings[1], postings[0]))]
                for owner in range(owners):
                    terms, docs, times = postings[:, postings[0] % owners == owner]
                    terms, counts = np.unique(terms, return_counts=True)
                    lists = [batch.column("doc_id").cast(pa.int64()), *(pa.array(x) for x in (sizes, terms, counts.astype(np.int32), docs.astype(np.int32), times.astype(np.int32)))]
                    columns = [pa.array([number]), pa.array([owner], pa.int32())]
                    columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "owner", "ids", "sizes", "terms", "counts", "docs", "times"])
                number += 1

    return written(documents.select("doc_id", "text").mapInArrow(indexed, INDEX), "search-index", FILE_ROWS)


def query_terms(queries: DataFrame, key: str) -> DataFrame:
    """``query`` and ``term``, once for each time the term stands in the query's text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, hashes, first in _terms(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array(text_of(first) + start)), pa.array(hashes)], ["query", "term"])

    kind = queries.schema[key].dataType.simpleString()
    return queries.select(F.col(key).alias("query"), "text").mapInArrow(cut, f"query {kind}, term long")


def term_weight(documents: Column, having: Column) -> Column:
    """A term's weight in thousandths: larger the fewer of all documents have it."""
    return F.floor(1000 * F.log((2 * documents + 2) / (2 * having + 1))).cast("long")


def bundle_queries(terms: DataFrame, index: DataFrame, documents: int, bundles: int) -> DataFrame:
    """Queries with the weights of their terms, dealt into bundles."""
    repeats = terms.groupBy("query", "term").agg(F.count("*").alias("repeats"))
    having = (
        index.select(F.explode(F.arrays_zip("terms", "counts")).alias("posted"))
        .groupBy(F.col("posted.terms").alias("term"))
        .agg(F.sum("posted.counts").alias("having"))
    )
    return (
        repeats.join(having, "term")
        .withColumn("worth", F.col("repeats") * term_weight(F.lit(documents), F.col("having")))
        .groupBy("query")
        .agg(F.collect_list(F.struct("term", "worth")).alias("terms"))
        .withColumn("bundle", F.pmod(F.xxhash64("query"), F.lit(bundles)))
    )


def _arrays(row: dict) -> dict[str, np.ndarray]:
    return {name: value.values.to_numpy(zero_copy_only=False) for name, value in row.items() if isinstance(value, pa.ListScalar)}


def add_owner(accumulated: np.ndarray, terms: pa.ListArray, postings: dict[str, np.ndarray], documents: int, tokens: int) -> None:
    """Add what the terms of one owner are worth to the accumulators of (query, document)."""
    owned, times = postings["terms"], postings["times"].astype(np.int64)
    if not len(owned):
        return
    length = 25 + 75 * postings["sizes"].astype(np.int64) * documents // tokens
    shares = 1_000_000_000 * times // (1000 * times + 8 * length[postings["docs"]])
    ends = np.cumsum(postings["counts"].astype(np.int64))
    for query, listed in enumerate(terms):
        wanted, worths = (listed.values.field(k).to_numpy() for k in range(2))
        at = np.minimum(np.searchsorted(owned, wanted), len(owned) - 1)
        for k in np.flatnonzero(owned[at] == wanted):
            own = slice(ends[at[k]] - postings["counts"][at[k]], ends[at[k]])
            accumulated[query, postings["docs"][own]] += worths[k] * shares[own]


def search(documents: DataFrame, queries: DataFrame, key: str, most: int = 10, owners: int = OWNERS) -> DataFrame:
    """The ``most`` best documents of each query: query, ``rank`` from 1, doc_id and ``score``.

    ``queries`` has the column ``key`` and text; the texts of rows with the same key make up one
    query. Only documents with a score above 0 are returned; equal scores are ranked by doc_id, rows
    without an id last, and each of several rows with one id has a rank of its own. Null and empty
    texts match nothing, and either table may be empty. All scores are exact integers.
    """
    index = build_index(documents, owners)
    totals = index.where("owner = 0").agg(
        F.coalesce(F.sum(F.size(F.filter("sizes", lambda n: n > 0))), F.lit(0)).alias("documents"),
        F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0)).alias("tokens"),
    )
    filled, tokens = totals.first()
    bundles = 1 + queries.count() // BUNDLE_QUERIES
    bundled = bundle_queries(query_terms(queries, key), index, filled, bundles)
    # Every query meets every block of documents; these are few, and what they carry is bounded.
    blocks_of = index.where("owner = 0").select("block")
    nothing = F.expr("CAST(array() AS array<int>)").alias("docs"), F.expr("CAST(array() AS array<long>)").alias("scores")
    visitors = blocks_of.crossJoin(checked_broadcast(bundled, 2 * BUNDLE_QUERIES)).select("block", "bundle", "query", "terms", *nothing)
    carried = visitors.schema[:4].add("docs", ArrayType(IntegerType())).add("scores", ArrayType(LongType()))
    ranked = visitors.schema[2:3].add("doc_id", "long").add("score", "long")

    def visit(last: bool):
        def visited(bundle: pa.Table, owner: pa.Table) -> pa.Table:
            bundle = bundle.combine_chunks()
            column = lambda name: bundle.column(name).combine_chunks() if bundle.num_rows else bundle.column(name)
            postings = _arrays({name: owner.column(name)[0] for name in owner.column_names}) if owner.num_rows else {}
            ids = owner.column("ids")[0].values
            accumulated = np.zeros((bundle.num_rows, len(ids)), np.int64)
            for row, (docs, scores) in enumerate(zip(bundle.column("docs"), bundle.column("scores"), strict=True)):
                accumulated[row, docs.values.to_numpy()] = scores.values.to_numpy()
            add_owner(accumulated, column("terms"), postings, filled, tokens)
            rows, docs = np.nonzero(accumulated)
            scores = accumulated[rows, docs]
            if not last:
                ends = pa.array(np.searchsorted(rows, np.arange(bundle.num_rows + 1)).astype(np.int32))
                kept = {name: bundle.column(name) for name in ("block", "bundle", "query", "terms")}
                return pa.table(kept | {"docs": pa.ListArray.from_arrays(ends, docs.astype(np.int32)), "scores": pa.ListArray.from_arrays(ends, scores)})
            known = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
            order = np.lexsort((known[docs], -scores, rows))
            nth = np.arange(len(order)) - np.searchsorted(rows, rows)
            best = order[nth < most]
            return pa.table({"query": column("query").take(pa.array(rows[best])), "doc_id": ids.take(pa.array(docs[best])), "score": scores[best]})

        return visited

    for owner in range(owners):
        postings = index.where(F.col("owner") == owner).withColumn("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bundles - 1))))
        postings = postings.toDF(*postings.columns)  # columns of its own, as each owner's part comes from one table
        last = owner == owners - 1
        visitors = (
            visitors.groupBy("block", "bundle")
            .cogroup(postings.groupBy("block", "bundle"))
            .applyInArrow(visit(last), ranked if last else carried)
        )
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return visitors.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most).select("query", "rank", "doc_id", "score")
