"""Scores texts for toxicity with subword embeddings.

The vector of a word is the mean of the vectors of its character n-grams, so misspellings that no
one has seen share most of their vector with the word they vary. A linear softmax over that vector
gives the chance that the word makes its text toxic, and a text is toxic if any of its distinct
words does. Vectors and softmax are learned together. Averaging over all words of a text instead
would let a long text hide an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import PUNCTUATION, hashed_words, mixed, slices, text_bytes

GRAMS = range(3, 7)  # bytes in an n-gram; a word has a space on each side
BUCKETS = 1 << 17  # n-grams share this many vectors
DIMENSIONS = 8
EPOCHS = 40
DECAY = 1e-5
SAMPLE_ROWS = (4000, 1000)  # labelled clean and toxic texts to learn from, at most
PART_BYTES = 1 << 20  # text that is learned from at a time, which bounds the memory
LONGEST = 100_000  # characters of a text to learn from; longer ones are scored all the same


class Bags(NamedTuple):
    """Distinct words of texts: (row, word) for each, and (word, bucket) for each n-gram."""

    rows: np.ndarray
    words: np.ndarray
    gram_words: np.ndarray
    buckets: np.ndarray
    n_grams: np.ndarray


class ToxicityModel(NamedTuple):
    """What each n-gram adds to the log odds of a word, before the mean; and the bias."""

    log_odds: np.ndarray
    bias: float


def subword_bags(texts: pa.Array) -> Bags:
    """The bags of a part given by ``slices``."""
    found = hashed_words(texts, PUNCTUATION)
    data, _ = text_bytes(texts)
    _, first, word = np.unique(found.hashes, return_index=True, return_inverse=True)
    pairs = np.unique(found.rows * np.int64(len(first) + 1) + word)
    # All distinct words on end, with a space before and after each.
    lengths = found.ends[first] - found.starts[first]
    places = np.insert(np.cumsum(lengths + 1), 0, 0) + 1
    letters = np.full(places[-1], 32, np.uint8)
    owners = np.repeat(np.arange(len(first)), lengths)
    within = np.arange(len(owners)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters[places[owners] + within] = data[found.starts[first][owners] + within]
    letters[(letters >= 65) & (letters <= 90)] += 32

    hashes, inner = letters.astype(np.uint64), np.ones(len(letters), bool)
    gram_words, buckets = [], []
    for size in range(2, GRAMS.stop):
        n = max(0, len(letters) - size + 1)
        hashes = hashes[:n] * np.uint64(0x100000001B3) + letters[size - 1 :]
        if size > 2:
            inner = inner[:n] & (letters[size - 2 : size - 2 + n] != 32)
        if size in GRAMS:
            at = np.flatnonzero(inner[:n])
            gram_words.append((np.searchsorted(places, at + 1, side="right") - 1).astype(np.int32))
            buckets.append((mixed(hashes[at] + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int32))
    gram_words, buckets = np.concatenate(gram_words), np.concatenate(buckets)
    return Bags(
        pairs // (len(first) + 1), pairs % (len(first) + 1), gram_words, buckets,
        np.bincount(gram_words, minlength=len(first)),
    )


def _word_log_odds(bags: Bags, model: ToxicityModel) -> np.ndarray:
    sums = np.bincount(bags.gram_words, model.log_odds[bags.buckets], len(bags.n_grams))
    return sums / np.maximum(bags.n_grams, 1) + model.bias


def toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The chance that each text of a part given by ``slices`` is toxic."""
    bags = subword_bags(texts)
    clean = np.logaddexp(0, _word_log_odds(bags, model))
    return -np.expm1(-np.bincount(bags.rows, clean[bags.words], len(texts)))


def train(texts: pa.Array, toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Learns the vectors and the softmax by Adam steps over all ``texts`` at once.

    With two classes the softmax depends only on the difference of their weights, ``direction``.
    """
    if not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS), -np.inf)
    parts, first = [], 0
    for part in slices(texts, PART_BYTES):
        rows = slice(first, first + len(part))
        parts.append((subword_bags(part), toxic[rows], weights[rows] / weights.sum()))
        first = rows.stop
    words = sum(len(bags.rows) for bags, *_ in parts)
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    direction = random.normal(0, 1, DIMENSIONS)
    bias = np.array([np.log(weights[toxic].sum() / weights.sum() * len(toxic) / max(1, words))])
    learned = (vectors, direction, bias)
    means, squares = [np.zeros_like(p) for p in learned], [np.zeros_like(p) for p in learned]
    for step in range(1, EPOCHS + 1):
        model = ToxicityModel(vectors @ direction, bias[0])
        by_gram, by_bias = (sum(slopes) for slopes in zip(*(_slopes(*part, model) for part in parts)))
        slopes = np.outer(by_gram, direction) + DECAY * vectors, by_gram @ vectors, np.array([by_bias])
        for values, g, mean, square in zip(learned, slopes, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(vectors @ direction, float(bias[0]))


def _slopes(bags: Bags, toxic: np.ndarray, weights: np.ndarray, model: ToxicityModel) -> tuple[np.ndarray, float]:
    """Slope of the log loss over some texts, by what each n-gram adds and by the bias."""
    odds = _word_log_odds(bags, model)
    clean = np.exp(-np.bincount(bags.rows, np.logaddexp(0, odds)[bags.words], len(toxic)))
    by_text = weights * np.where(toxic, -clean / np.maximum(1 - clean, 1e-6), 1)
    by_word = np.bincount(bags.words, by_text[bags.rows], len(odds)) / (1 + np.exp(-odds))
    by_gram = (by_word / np.maximum(bags.n_grams, 1))[bags.gram_words]
    return np.bincount(bags.buckets, by_gram, BUCKETS), by_word.sum()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic) marks with 0 or 1.

    Learns from ``SAMPLE_ROWS`` texts of each class at most, those whose ids have the least hashes,
    and weights them so that the classes count as often as in all of ``labels``. NULL labels and
    texts teach nothing. Without a toxic text every score is 0.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [
        labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        for label, rows in enumerate(SAMPLE_ROWS)
    ]
    sample = documents.select("doc_id", "text").where(F.length("text") <= LONGEST).join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id"
    ).select("text", "toxic").toArrow()
    toxic = sample["toxic"].to_numpy() == 1
    weights = np.where(toxic, totals.get(1, 0) / max(1, toxic.sum()), totals.get(0, 0) / max(1, (~toxic).sum()))
    return train(pc.cast(sample["text"], pa.large_string()).combine_chunks(), toxic, weights)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The chance from 0 to 1 that ``text`` is toxic; 0 for NULL and texts without a word."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.empty(0), *(toxicity(part, model) for part in slices(texts))]))

    return F.arrow_udf(run, "double")(text)
