"""Ranked word search of a query set over all documents.

Accumulator-limited term-at-a-time evaluation.  A first pass keeps, for each
document, the query terms it holds; their frequencies give the weights.  A
second pass reads these lists part by part and answers every query from its
rarest term to its most common one.  A document gets an accumulator when a term
finds it, until the terms that are left could not lift a new one to the k-th
partial score; from then on only the documents found so far are updated.  The
parts' best documents are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored
from wardlake.llm.tokens import slices

RESULTS = 20
# Queries are answered in blocks of about this much text, which bounds what each worker holds of them.
BLOCK_CHARACTERS = 4_000_000
# Parts of a query's results that are ranked on their own before the last ranking.
RANKING_PARTS = 64

# Digits, letters and all bytes of other scripts make up terms, A-Z as lower case; any other byte ends one.
_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_TERM_BYTES[ord("A"):ord("Z") + 1] += 32


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and the text that each belongs to."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    plain = _TERM_BYTES[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.empty(0, np.uint8)
    texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain))
    words = pc.split_pattern(texts, " ")
    found = words.flatten()
    owner = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    there = pc.greater(pc.binary_length(found), 0)
    return found.filter(there), owner[there.to_numpy(zero_copy_only=False)]


def held_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """For each document with a term: ``doc_id``, ``n_terms`` with repeats,
    and the places in ``vocabulary`` of the terms it ``holds``, with ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(pa.array(vocabulary, pa.large_string()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, owner = terms(batch["text"])
            place = pc.fill_null(pc.index_in(words, value_set=shared.value), -1).to_numpy().astype(np.int64)
            wanted = place >= 0
            keys, times = np.unique(owner[wanted] * len(vocabulary) + place[wanted], return_counts=True)
            starts = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            holds = pa.array((keys % max(len(vocabulary), 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.bincount(owner, minlength=batch.num_rows).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(starts), holds),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(times.astype(np.int32)))],
                names=["doc_id", "n_terms", "holds", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, holds array<int>, times array<int>").where("n_terms > 0")


@dataclass
class Query:
    """The terms of a query that some document holds, rarest first."""
    number: int
    terms: list[int]
    weights: list[int]
    remaining: list[int]  # the most that the terms from each place on can add


def weigh(queries: list[Counter], found: dict[int, tuple[int, int]], n_docs: int) -> list[Query]:
    """``found`` has, for each term, its documents and its most occurrences in one of them."""
    weighed = []
    for number, query in enumerate(queries):
        own = sorted((t for t in query if t in found), key=lambda t: (found[t][0], t))
        weights = [query[t] * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t][0] + 1))) for t in own]
        remaining = [0]
        for t, weight in zip(reversed(own), reversed(weights)):
            most = found[t][1]
            # The shortest document has a length part of 75.
            remaining.append(remaining[-1] + weight * (1_000_000_000 * most // (1000 * most + 12 * 75)))
        weighed.append(Query(number, own, weights, remaining[::-1]))
    return weighed


def kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[-k]) if len(scores) >= k else 0


def scores_of(query: Query, postings, n_docs: int, k: int, least: int) -> np.ndarray:
    """A score per document; exact for all whose score can be among the ``k``
    highest and reaches ``least``."""
    scores, found = np.zeros(n_docs, np.int64), None
    for place, (term, weight) in enumerate(zip(query.terms, query.weights)):
        docs, parts = postings(term)
        if found is None:
            scores[docs] += weight * parts
            left = query.remaining[place + 1]
            # A document without an accumulator could still draw level while the rest reaches the k-th score.
            if left < least or (left < scores.max(initial=0) and left < kth_largest(scores, k)):
                found = np.flatnonzero(scores)
        elif len(docs):
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            held = docs[at] == found
            scores[found[held]] += weight * parts[at[held]]
    return scores


def best_of_part(held: DataFrame, queries: list[Query], n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each query's ``k`` best documents in every partition."""
    shared = held.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {q.number: (none, none, none) for q in shared.value}  # negative score, without an id, id
        for batch in batches:
            ids = pc.fill_null(batch["doc_id"], 0).to_numpy()
            unnamed = batch["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
            length = 100 - 25 + 25 * batch["n_terms"].to_numpy() * n_docs // n_terms
            term = batch["holds"].flatten().to_numpy()
            times = batch["times"].flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(batch["holds"].offsets.to_numpy()))
            parts = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
            order = np.argsort(term, kind="stable")
            term, owner, parts = term[order], owner[order], parts[order]
            starts = np.searchsorted(term, np.arange(term[-1] + 2)) if len(term) else np.zeros(1, np.int64)

            def postings(t: int) -> tuple[np.ndarray, np.ndarray]:
                here = slice(starts[t], starts[t + 1]) if t + 1 < len(starts) else slice(0, 0)
                return owner[here], parts[here]

            for query in shared.value:
                known = best[query.number]
                least = int(-known[0][k - 1]) if len(known[0]) == k else 1
                scores = scores_of(query, postings, len(ids), k, least)
                high = np.flatnonzero(scores >= max(least, kth_largest(scores, k)))
                if len(high):
                    merged = [np.concatenate(x) for x in zip(known, (-scores[high], unnamed[high], ids[high]))]
                    first = np.lexsort(merged[::-1])[:k]
                    best[query.number] = tuple(x[first] for x in merged)
        for number, (score, unnamed, ids) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number, np.int32)), pa.array(ids, mask=unnamed == 1), pa.array(-score)],
                    names=["query", "doc_id", "score"])

    return held.mapInArrow(search, "query int, doc_id long, score long")


def blocks(items: Iterable, size: int) -> Iterator[list]:
    """Rows with a ``text``, in lists of about ``size`` characters."""
    block, length = [], 0
    for item in items:
        block.append(item)
        length += len(item["text"] or "")
        if length >= size:
            yield block
            block, length = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``items``
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Only scores above 0 count, and equal ones rank by ascending ``doc_id``,
    null last.  Null and empty texts hold no terms; an item without any gets no
    rows.  Repeated rows are documents or items of their own; other columns are
    ignored.  Texts of any length count as a whole.
    """
    spark = docs.sparkSession
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in blocks(items.select(F.col("item_id").cast("long"), "text").toLocalIterator(), BLOCK_CHARACTERS):
        words, owner = terms(pa.array([r["text"] for r in block], pa.string()))
        coded = pc.dictionary_encode(words)
        queries = [Counter() for _ in block]
        for number, term in zip(owner.tolist(), coded.indices.to_pylist()):
            queries[number][term] += 1
        held = stored(held_terms(docs, coded.dictionary.to_pylist()), "held-terms")
        n_docs, n_terms = held.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            break
        frequencies = held.select(F.inline(F.arrays_zip("holds", "times"))).groupBy("holds").agg(F.count("*"), F.max("times"))
        found = {term: (n, most) for term, n, most in frequencies.collect()}
        best = best_of_part(held, weigh(queries, found, n_docs), n_docs, n_terms, k)
        highest = [F.desc("score"), F.asc_nulls_last("doc_id")]
        part = F.pmod(F.hash("doc_id", F.spark_partition_id()), F.lit(RANKING_PARTS))
        best = best.withColumn("part", part)
        for group in (["query", "part"], ["query"]):
            best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*highest))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(block)], "query int, item_id long")
        results = results.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
