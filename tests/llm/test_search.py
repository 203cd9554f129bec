"""Ranked search against scoring every document in full, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_in_full(documents: list, queries: list, k: int = 10) -> set:
    terms = [Counter(TERM.findall((text or "").translate(LOWER))) for _, text in documents]
    lengths = [sum(t.values()) for t in terms]
    n, total = sum(length > 0 for length in lengths), sum(lengths)
    postings = defaultdict(list)
    for i, counts in enumerate(terms):
        for term, times in counts.items():
            postings[term].append((i, times))
    found = set()
    for item, text in set(queries):
        scores = Counter()
        for term in set(TERM.findall((text or "").translate(LOWER))):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(postings[term]) + 1)))
            for i, times in postings[term]:
                damping = 10 + 90 * lengths[i] * n // total
                scores[i] += weight * (1_000_000_000 * times // (1000 * times + 8 * damping))
        order = sorted((-s, documents[i][0] is None, documents[i][0] or 0) for i, s in scores.items() if s > 0)
        found |= {(item, rank, None if unnamed else i, -s) for rank, (s, unnamed, i) in enumerate(order[:k], 1)}
    return found


def made_up(seed: int, rows: int) -> list:
    pick = random.Random(seed)
    words = ["The", "été", "x1", "ab-cd", "of", *("".join(pick.choices("abcde", k=3)) for _ in range(60))]
    return [(i, " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randint(1, 40)))) for i in range(rows)]


@pytest.mark.parametrize("shard_rows", [7, 1 << 15])
def test_best_documents_are_those_of_a_full_scan(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(search, "FIRST_READ", 1)
    documents = made_up(1, 300)
    documents += [(900 + i, documents[5][1]) for i in range(15)] + [(None, documents[5][1]), (7, None), (8, ""), (5, documents[5][1])]
    queries = [*made_up(2, 12), (0, documents[5][1]), (0, documents[5][1]), (50, None), (51, "?!"), (52, "unheard")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("text", "doc_id", "1 as score")
    found = search.ranked_documents(frame, spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == ranked_in_full(documents, queries)


def test_blocks_of_queries_give_the_same_ranking(spark, monkeypatch):
    documents = spark.createDataFrame(made_up(3, 100), "doc_id long, text string")
    queries = spark.createDataFrame(made_up(4, 20), "item_id long, text string")
    whole = {tuple(r) for r in search.ranked_documents(documents, queries).collect()}
    monkeypatch.setattr(search, "BLOCK_BYTES", 700)
    assert {tuple(r) for r in search.ranked_documents(documents, queries).collect()} == whole


def test_empty_tables_give_no_rows(spark):
    some, none = spark.createDataFrame(made_up(5, 5), "id long, text string"), spark.createDataFrame([], "id long, text string")
    assert not search.ranked_documents(some.toDF("doc_id", "text"), none.toDF("item_id", "text")).collect()
    assert not search.ranked_documents(none.toDF("doc_id", "text"), some.toDF("item_id", "text")).collect()


def test_reading_stops_early():
    class Counted(np.ndarray):
        """Scores that note how far they are read."""
        furthest = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Counted.furthest = max(Counted.furthest, key.stop)
            return np.asarray(self)[key]

    n = 100_000
    scores = np.concatenate([np.full(10, 10_000), np.arange(n - 10, 0, -1) // 100])
    best, total = search.best_documents([(np.arange(n), scores.view(Counted))], n, 10)
    assert set(best) == set(range(10)) and set(total) == {10_000} and Counted.furthest == search.FIRST_READ
