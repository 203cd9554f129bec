"""Ranks documents for queries by weighted terms, without scoring every document in full.

Every task holds the postings of its own documents, one list per query term with the highest scores
first. The lists of a query are read side by side from the top. What has been read gives each
document a lower bound of its score; what the unread rests could still add gives an upper one. Reading
ends when no other document can reach the best ones and their scores are complete. The best of all
tasks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import PUNCTUATION, hashed_words, slices

BLOCK_BYTES = 4 << 20  # text of the queries that are answered in one go, at most
SHARD_ROWS = 1 << 15  # documents whose postings a task holds at once, at most
SHARD_POSTINGS = 1 << 23  # the same for postings; one document more may follow
FIRST_READ = 256  # postings of each list that are read before the bounds are first compared


class Queries:
    """A block of queries as arrays of positions in the sorted hashes of all their terms."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        parts = [hashed_words(part, PUNCTUATION) for text in texts for part in slices(pa.array([text]))]
        self.terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(part.hashes for part in parts)]))
        self.queries = [np.searchsorted(self.terms, np.unique(part.hashes)) for part in parts]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.terms >> np.uint64(42)] = True

    def postings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(row, term, times) for the query terms in a part given by ``slices``, and each row's length."""
        words = hashed_words(texts, PUNCTUATION)
        at = np.flatnonzero(self.present[words.hashes >> np.uint64(42)])
        terms = np.searchsorted(self.terms, words.hashes[at])
        known = np.append(self.terms, 0)[terms] == words.hashes[at]
        keys, times = np.unique(words.rows[at][known] * len(self.terms) + terms[known], return_counts=True)
        return *np.divmod(keys, max(1, len(self.terms))), times, np.bincount(words.rows, minlength=len(texts))


class Statistics(NamedTuple):
    """Counts over all documents: those with a term, their terms, and the weight of each query term."""

    documents: int
    terms: int
    weights: np.ndarray


def statistics(documents: DataFrame, queries: Queries) -> Statistics:
    """Each task sums over its documents; one row per query term reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, terms, _, lengths = queries.postings(part)
                sums[:-2] += np.bincount(terms, minlength=len(sums) - 2)
                sums[-2:] += np.count_nonzero(lengths), lengths.sum()
        found = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(found), pa.array(sums[found])], ["term", "n"])

    sums = np.zeros(len(queries.terms) + 2, np.int64)
    for row in documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").sum("n").collect():
        sums[row[0]] = row[1]
    n = int(sums[-2])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in sums[:-2]]
    return Statistics(n, int(sums[-1]), np.array(weights, np.int64))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``n`` documents with their scores, and all that tie with the last of them.

    Each list holds documents and what its term adds to their scores, the highest first. Only
    scores above 0 count. No order is promised.
    """
    lists = [(documents, scores) for documents, scores in lists if len(scores) and scores[0] > 0]
    lower = np.zeros(n, np.int64)
    seen = np.zeros((len(lists), n), bool)
    unread = np.array([scores[0] for _, scores in lists], np.int64)  # the most that each rest can add
    read, size, active = [0] * len(lists), FIRST_READ, range(len(lists))
    while True:
        for i in active:
            documents, scores = (column[read[i] : read[i] + size] for column in lists[i])
            lower[documents] += scores
            seen[i, documents] = True
            read[i] += size
            unread[i] = lists[i][1][read[i]] if read[i] < len(lists[i][1]) else 0
        size *= 4
        least = max(1, int(np.partition(lower, -k)[-k]) if n >= k else 0)
        able = np.flatnonzero(lower + unread.sum() >= least)
        missing = np.where(seen[:, able], 0, unread[:, None])
        able_missing = missing.sum(axis=0)
        reaching = lower[able] + able_missing >= least
        active = np.flatnonzero(missing[:, reaching].any(axis=1))
        if not len(active):
            best = able[reaching]
            return best, lower[best]


class Shard:
    """Postings of some documents, gathered until they are ranked together."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.rows = self.postings = 0

    def add(self, ids: pa.Array, rows: np.ndarray, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> None:
        self.parts.append((rows + self.rows, terms, times, lengths))
        self.ids.append(ids)
        self.rows += len(ids)
        self.postings += len(rows)

    def ranked(self, queries: Queries, counts: Statistics, k: int) -> pa.RecordBatch:
        """(query, doc_id, score) of the ``k`` best documents for each query."""
        ids = pa.concat_arrays(self.ids)
        rows, terms, times, lengths = map(np.concatenate, zip(*self.parts))
        damping = 10 + 90 * lengths * counts.documents // max(1, counts.terms)
        scores = counts.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * damping[rows]))
        order = np.lexsort((-scores, terms))
        rows, scores = rows[order], scores[order]
        bounds = np.searchsorted(terms[order], np.arange(len(queries.terms) + 1))
        by_id = np.empty(len(ids), np.int64)
        by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
        found = []
        for query, wanted in enumerate(queries.queries):
            best, total = best_documents(
                [(rows[bounds[t] : bounds[t + 1]], scores[bounds[t] : bounds[t + 1]]) for t in wanted], len(ids), k
            )
            first = np.lexsort((by_id[best], -total))[:k]
            found.append((np.full(len(first), query), best[first], total[first]))
        query, best, total = (np.concatenate(column) for column in zip(*found))
        return pa.record_batch([pa.array(query), ids.take(pa.array(best)), pa.array(total)], ["query", "doc_id", "score"])


def _ranked(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    counts = statistics(documents, queries)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in batches:
            first = 0
            for part in slices(batch.column(1)):
                shard.add(batch.column(0).slice(first, len(part)), *queries.postings(part))
                first += len(part)
                if shard.rows >= SHARD_ROWS or shard.postings >= SHARD_POSTINGS:
                    yield shard.ranked(queries, counts, k)
                    shard = Shard()
        if shard.rows:
            yield shard.ranked(queries, counts, k)

    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    best = documents.select("doc_id", "text").mapInArrow(rank, f"query bigint, doc_id {kind}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries.ids)), "query bigint, item_id bigint")
    return best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best ``documents`` for each of ``queries``.

    ``documents`` has doc_id and text, ``queries`` item_id and text. A term is a run of letters,
    digits and characters beyond ASCII; case counts only beyond ASCII. Rare terms weigh more, and
    a term counts less in longer documents. Equal scores rank by ``doc_id``, NULL last; repeated
    documents rank one by one. Repeated queries count once, and queries that differ only in text
    are ranked on their own. Queries that are NULL or match nothing have no rows.

    The queries go to the executors in blocks of bounded size, and the documents are read twice for each.
    """
    spark = documents.sparkSession
    queries = queries.select("item_id", "text").dropna(subset=["text"]).distinct()
    blocks = -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).sort("item_id", "text").collect()
        ranked = _ranked(documents, Queries([r["item_id"] for r in rows], [r["text"] for r in rows]), k)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        kind = documents.schema["doc_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id bigint, rank int, doc_id {kind}, score bigint")
    return found
