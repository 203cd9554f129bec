"""Predicts the language of a text with unigram piece models that sum over all segmentations.

Every language has a probability for each piece of one fixed public vocabulary. The probability of
a word is the sum over all ways to cut it into pieces, by the forward algorithm, so no single
tokenisation has to be right. Words are scored in ASCII lower case and in arrays, once per batch.

A background model stands for all languages that are not learned. It knows only how common pieces
are in the vocabulary's own corpus, by their order: the nth piece has a share of about 1 / n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import slices

UNKNOWN = "und"
LONGEST_PIECE = 16
LONGEST_WORD = 48  # longer words are scored in runs of this many bytes
BACKGROUND = 0.05  # share of the background in each language's model, for pieces not seen in it
PREDICTION = T.StructType([
    T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words, each with a space before it; word ids in order; their rows."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    solid = pc.greater(pc.binary_length(words), 0)
    words = words.filter(solid).dictionary_encode()
    empty = pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(empty, words.dictionary, pa.scalar(" ", pa.large_string()))
    return spaced, words.indices.to_numpy(), rows.filter(solid).to_numpy()


class PieceModel:
    """Piece probabilities of several languages: ``counts`` has a row per piece, a column per language.

    ``pieces`` are in order of their ids. The last column of all scores is that of the background.
    """

    def __init__(self, pieces: list[bytes], languages: list[str], counts: np.ndarray):
        self.languages = languages
        keep = [i for i, piece in enumerate(pieces) if len(piece) <= LONGEST_PIECE]
        background = 1 / (np.array(keep, float)[:, None] + 2)
        background /= background.sum()
        learned = counts[keep] / np.maximum(counts[keep].sum(0), 1)
        chances = np.hstack([(1 - BACKGROUND) * learned + BACKGROUND * background, background])
        keys = np.array([self._key(pieces[i]) for i in keep], np.uint64)
        order = np.argsort(keys)
        self.keys, self.chances = keys[order], chances[order]
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True

    @staticmethod
    def _key(piece: bytes) -> int:
        key = 0
        for byte in piece:
            key = (key * int(_BASE) + byte + 1) % 2**64
        return key

    def words(self, words: pa.Array) -> np.ndarray:
        """Log probability of each word in each language and the background."""
        words = words.cast(pa.large_binary())
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        sizes = np.diff(offsets)
        # Runs: each word is one, longer ones have several.
        parts = np.maximum(1, -(-sizes // LONGEST_WORD))
        word = np.repeat(np.arange(len(words)), parts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = offsets[word] + nth * LONGEST_WORD
        lengths = np.minimum(LONGEST_WORD, offsets[word + 1] - starts)
        scores = np.zeros((len(word), self.chances.shape[1]))
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for block in np.array_split(same, -(-len(same) // 20_000)):
                scores[block] = self._runs(data[starts[block][:, None] + np.arange(length)])
        return np.add.reduceat(scores, np.cumsum(parts) - parts) if len(word) else scores

    def _runs(self, data: np.ndarray) -> np.ndarray:
        n, length = data.shape
        data = data.astype(np.uint64) + np.uint64(1)
        forward = np.zeros((length + 1, n, self.chances.shape[1]))
        forward[0] = 1
        for start in range(length):
            keys = np.zeros(n, np.uint64)
            for end in range(start, min(length, start + LONGEST_PIECE)):
                keys = keys * _BASE + data[:, end]
                maybe = np.flatnonzero(self.present[keys >> np.uint64(42)])
                if len(maybe):
                    wanted = keys[maybe]
                    at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
                    known = self.keys[at] == wanted
                    maybe, at = maybe[known], at[known]
                    forward[end + 1, maybe] += forward[start, maybe] * self.chances[at]
        return np.log(np.maximum(forward[length], 1e-300))

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Log probability of each text in each language and the background."""
        words, ids, rows = distinct_words(texts)
        scores = self.words(words)
        # Words with digits, such as codes and keys, belong to no language.
        scores[pc.match_substring_regex(words, "[0-9]").to_numpy(zero_copy_only=False)] = 0
        return np.stack([
            np.bincount(rows, scores[ids, k], len(texts)) for k in range(self.chances.shape[1])
        ], 1)


def piece_counts(text: Column, ranks: dict[bytes, int]) -> Column:
    """The vocabulary ids of the tokens of ``text`` in lower case."""
    from quarry.llm.packing import ChunkTokens

    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = ChunkTokens(ranks)
        for texts in batches:
            yield pa.array(
                [np.frombuffer(tokens.text(" " + " ".join((t.as_py() or "").lower().split())), np.uint32).astype(np.int32)
                 for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(ids, T.ArrayType(T.IntegerType()))(text)


def fit_languages(
    labelled: DataFrame, ranks: dict[bytes, int], sample_rows: int = 2000
) -> PieceModel:
    """Piece models from rows (text, lang), about ``sample_rows`` of each language.

    The sample is drawn by a hash of the text, so it does not depend on the order of the rows.
    Rows without text or language teach nothing. Only counts per piece and language are collected.
    """
    rows = labelled.select("text", "lang").dropna()
    shares = rows.groupBy("lang").count().select(
        F.col("lang").alias("_lang"), F.least(F.lit(1.0), sample_rows / F.col("count")).alias("_share")
    )
    sample = rows.join(F.broadcast(shares), F.col("lang") == F.col("_lang")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.col("_share") * 1_000_003
    )
    counts = sample.select(
        "lang", F.explode(piece_counts(F.col("text"), ranks)).alias("piece")
    ).groupBy("lang", "piece").count().toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((max(ranks.values()) + 1, len(languages)))
    table[counts["piece"], np.searchsorted(languages, counts["lang"])] = counts["count"]
    pieces: list[bytes] = [b"\0" * (LONGEST_PIECE + 1)] * len(table)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return PieceModel(pieces, languages, table)


def predicted_language(text: Column, model: PieceModel) -> Column:
    """Struct (language, score): the likeliest language and its posterior under equal priors.

    The background takes part, so the score is low for a text in a language that was not learned.
    NULL, and a text without a letter, is ``und`` with score 0. So is every text if the model
    has learned no language. On a tie the first language in alphabetical order wins.
    """
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            languages, scores = [], []
            for texts in slices(batch, 1 << 23):
                lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
                if not model.languages:
                    lettered[:] = False
                    chances = np.zeros((len(texts), 2))
                else:
                    chances = model.texts(texts)
                best = chances[:, :-1].argmax(1)
                highest = chances.max(1)
                posterior = np.exp(chances[np.arange(len(texts)), best] - highest) / np.exp(chances - highest[:, None]).sum(1)
                names = np.array([*model.languages, UNKNOWN], object)
                languages.append(names[np.where(lettered, best, len(names) - 1)])
                scores.append(np.where(lettered, posterior, 0.0))
            empty = np.empty(0)
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(languages or [empty]), pa.string()),
                 pa.array(np.concatenate(scores or [empty]), pa.float64())],
                ["language", "score"])

    return F.arrow_udf(predict, PREDICTION)(text)
