"""Ranked search: the documents that fit each query best, by weighted terms.

The documents are indexed in segments.  Each term's posting list is cut into
blocks of documents that are alike, and a block keeps the highest impact of every
term in it.  No document of a block can score more than these maxima add up to,
so a block is skipped only when that sum is below the score that a query's
k-th best document has already.  The ranking is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.storage import written

#: Queries that one pass over the documents answers.
QUERIES_PER_PASS = 2_000
#: Cells of a segment's table of documents by terms, and documents to a block.
CELLS, BLOCK = 8_000_000, 16
#: One in this many documents is searched first, for scores that the rest has to reach.
FIRST = 64

#: Bytes outside a term become spaces, A-Z small letters; all bytes of other characters belong to terms.
_TERM_BYTES = bytes(x if chr(x).isalnum() and x < 128 or x > 127 else 32 for x in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text, in order: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """From (id, text), count terms: (id, n_terms, term array<int>, times array<int>).

    ``vocabulary`` numbers the terms that queries ask for; n_terms counts all.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                terms = terms_of(text.as_py())
                sizes.append(len(terms))
                numbers, times = np.unique(np.fromiter(map(known.get, terms, repeat(-1)), np.int32, len(terms)), return_counts=True)
                asked = numbers >= 0
                found.append((numbers[asked], times[asked]))
            ends = pa.array(np.cumsum([0, *(len(x) for x, _ in found)]), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate([x[k] for x in found] or [np.zeros(0)]), pa.int32())) for k in (0, 1))
            yield pa.record_batch([batch["id"], pa.array(sizes, pa.int64()), *lists], names=["id", "n_terms", "term", "times"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_terms long, term array<int>, times array<int>")


class Segment:
    """An inverted index of some documents; ``impacts`` is a table of documents by terms."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, shape: tuple[int, int]) -> None:
        self.impacts = np.zeros(shape, np.float32)  # exact, since no impact is above a million
        self.impacts[doc, term] = impact
        order = np.argsort(term, kind="stable")
        self.postings = np.split(doc[order], np.cumsum(np.bincount(term, minlength=shape[1]))[:-1])
        self.highest = self.impacts.max(axis=0, initial=0).astype(np.float64)
        # documents with like terms have like sketches
        self.sketch = self.impacts @ np.random.default_rng(3).standard_normal((shape[1], 16), np.float32)
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks_of(self, term: int, asked_with: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(documents of the term by block, where blocks begin, highest impact in each block of the terms ``asked_with`` it)."""
        if term not in self.blocks:
            docs = self.postings[term]
            leaders = self.sketch[docs[::BLOCK]]
            nearest = (self.sketch[docs] @ leaders.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            docs = docs[order]
            self.blocks[term] = docs, starts, np.maximum.reduceat(self.impacts[docs[:, None], asked_with], starts, axis=0)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, asked_with: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) with a score of at least ``least``, for one query."""
        most = weights * self.highest[terms]
        order = np.argsort(-most, kind="stable")
        # documents without any of the terms before this one can't score more than the rest adds up to
        rest = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.impacts), bool)
        for at in order[(rest >= least) & (most[order] > 0)]:
            docs, starts, maxima = self.blocks_of(terms[at], asked_with[at])
            bounds = maxima[:, np.searchsorted(asked_with[at], terms)] @ weights
            ends = np.append(starts[1:], len(docs))
            seen[docs[np.repeat(bounds >= least, ends - starts)]] = True
        docs = np.flatnonzero(seen)
        scores = self.impacts[docs[:, None], terms] @ weights
        good = scores >= least
        return docs[good], scores[good]


def query_terms(texts: list[set[bytes]], vocabulary: dict[bytes, int]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(the terms of each query in ascending order, the terms that any query asks for together with each term)."""
    asked = [np.array(sorted(vocabulary[t] for t in x), np.int64) for x in texts]
    together: list[list[np.ndarray]] = [[] for _ in vocabulary]
    for terms in asked:
        for term in terms:
            together[term].append(terms)
    return asked, [np.unique(np.concatenate(x)) for x in together]


def best_of(bags: DataFrame, queries: Broadcast, weights: Broadcast, norm: tuple[int, int], k: int, least: np.ndarray) -> DataFrame:
    """The ``k`` best documents of each task for each query: (query int, id, score long).

    ``queries`` comes from ``query_terms``, ``norm`` has the number of documents
    and of their terms, ``least`` the lowest score of interest for each query.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (asked, asked_with), weight = queries.value, weights.value
        size = len(weight)
        lowest = least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in asked]
        rows = max(BLOCK, CELLS // max(1, size))
        for batch in batches:
            for low in range(0, len(batch), rows):
                part = batch.slice(low, rows)
                sizes = part["term"].value_lengths().to_numpy()
                n_docs, n_terms = norm
                length = 10 + 90 * part["n_terms"].to_numpy() * n_docs // n_terms
                doc = np.repeat(np.arange(len(part)), sizes)
                times = part["times"].flatten().to_numpy().astype(np.int64)
                impact = 1_000_000_000 * times // (1000 * times + 8 * length[doc])
                segment = Segment(doc, part["term"].flatten().to_numpy(), impact, (len(part), size))
                ids = part["id"].to_numpy()
                for q, terms in enumerate(asked):
                    docs, scores = segment.search(terms, weight[terms], [asked_with[t] for t in terms], lowest[q])
                    if len(docs):
                        docs, scores = np.append(best[q][0], ids[docs]), np.append(best[q][1], scores)
                        first = np.lexsort([docs, -scores])[:k]
                        best[q] = docs[first], scores[first]
                        if len(first) == k:
                            lowest[q] = max(lowest[q], scores[first[-1]])
        for query, (docs, scores) in enumerate(best):
            yield pa.record_batch([pa.array(np.full(len(docs), query), pa.int32()), pa.array(docs, pa.int64()), pa.array(scores.astype(np.int64))], names=["query", "id", "score"])

    return bags.select("id", "n_terms", "term", "times").mapInArrow(run, "query int, id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query, with their rank; equal scores by ascending id."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: (query_id_col, rank, id_col, score).

    A document's score adds up, over the query's distinct terms, the term's
    weight times its impact in the document.  Documents without a common term are
    never listed, equal scores go by ascending id.  Null or empty queries and documents
    match nothing.  Rows of the same query id are one query with the terms of all;
    each row of ``docs`` is a document of its own.  Ids of documents are integers.
    """
    spark = docs.sparkSession
    passes = -(-queries.count() // QUERIES_PER_PASS)
    passes = max(1, 2 * passes if passes > 1 else 1)  # twice as many keep each below the bound
    results = []
    for number in range(passes):
        rows = queries.where(F.pmod(F.xxhash64(query_id_col), F.lit(passes)) == number).select(query_id_col, query_text_col).collect()
        texts: dict = {}
        for query, text in rows:
            texts.setdefault(query, set()).update(terms_of(text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
        asked = spark.sparkContext.broadcast(query_terms(list(texts.values()), vocabulary))
        names = spark.createDataFrame(list(enumerate(texts)), f"query int, name {queries.schema[query_id_col].dataType.simpleString()}")
        bags = written(count_terms(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), spark.sparkContext.broadcast(vocabulary)), "term-counts")
        n_docs, n_terms = bags.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary))
        for term, count in bags.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = spark.sparkContext.broadcast(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))))
        bags = bags.where(F.size("term") > 0)
        run = lambda part, least: best_of(part, asked, weights, (n_docs, n_terms), k, least)
        least = np.ones(len(texts))
        for query, score in ranked(run(bags.where(F.pmod(F.xxhash64("id"), F.lit(FIRST)) == 0), least), k).where(F.col("rank") == k).select("query", "score").collect():
            least[query] = max(1, score)
        results.append(ranked(run(bags, least), k).join(names, "query").select(F.col("name").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best: item_id, rank, doc_id, score."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return search(read("documents"), read("benchmark"))
