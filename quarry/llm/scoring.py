"""Scores texts with a word-pair language model held in a log-frequency Bloom filter.

The filter stores how often each word and pair of words occurs, rounded down to a power of two, as
that many memberships: a count of 5 is three entries. A count is read back by probing one level
after the other until one is missing. The filter is a table of blocks. Executors get as many of them
at a time as fit into a fixed size, and texts are read once for each such part, so no count is left
out however large the corpus. Exact word counts stay a distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import hashed_words, mixed, run_hashes, slices
from quarry.session import checkpointed, discard, output_dir

END = np.uint64(0x5EED)  # the token after the last word of a text
PROBES = 3
BITS_PER_ENTRY = 8
FILTER_BYTES = 256 << 20  # of the filter that executors hold at a time
BLOCK_BYTES = 8 << 20  # of one block, about, at most
FREQUENT = 1_000_000  # words whose exact counts are sent to the executors, at most

SCORES = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("words", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rare", T.ArrayType(T.LongType())),
])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, ``END`` after each text, and the row of each."""
    words = hashed_words(texts)
    ends = np.searchsorted(words.rows, np.arange(len(texts)), side="right")
    return np.insert(words.hashes, ends, END), np.insert(words.rows, ends, np.arange(len(texts)))


def pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; the first follows ``END``."""
    return run_hashes(np.insert(hashes, 0, END), 2)


def token_counts(texts: DataFrame, with_pairs: bool) -> DataFrame:
    """(key, n) for the tokens, or also the pairs, of parts of ``texts`` (text); keys repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), 1 << 22):
                hashes, _ = tokens(part)
                for keys in (hashes, pairs(hashes)) if with_pairs else (hashes,):
                    keys, n = np.unique(keys, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(run, "key long, n long")


def rounded(levels: np.ndarray) -> np.ndarray:
    """The middle of the range of counts that each level stands for; 0 if unseen."""
    return np.where(levels > 1, 1.5 * 2.0 ** (levels.astype(int) - 1), levels)


class CountFilter:
    """Rounded counts of 64-bit keys, or those in some of ``total`` blocks.

    ``blocks`` has the packed bits of each block from number ``first`` on. Keys that belong to other
    blocks read as unseen.
    """

    def __init__(self, blocks: list[bytes], first: int = 0, total: int | None = None):
        sizes = np.array([8 * len(block) for block in blocks], np.uint64)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(blocks), np.uint8)
        self.first, self.total = first, total or len(blocks)

    @staticmethod
    def places(keys: np.ndarray, level: int, sizes) -> Iterator[np.ndarray]:
        for probe in range(PROBES):
            yield mixed(keys + np.uint64((level * PROBES + probe) * 0x9E3779B97F4A7C15 % 2**64)) % sizes

    @classmethod
    def block(cls, keys: np.ndarray, n: np.ndarray) -> bytes:
        """Bits for the counts ``n`` of ``keys``."""
        levels = np.floor(np.log2(n)).astype(int) + 1
        size = max(64, -(-int(levels.sum()) * BITS_PER_ENTRY // 8) * 8)
        bits = np.zeros(size, bool)
        for level in range(1, levels.max(initial=0) + 1):
            for places in cls.places(keys[levels >= level], level, np.uint64(size)):
                bits[places] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many memberships each key has."""
        keys, of = np.unique(keys, return_inverse=True)
        levels = np.zeros(len(keys), np.uint8)
        blocks = (keys >> np.uint64(1)) % np.uint64(self.total) - np.uint64(self.first)
        left, level = np.flatnonzero(blocks < len(self.sizes)), 0
        while len(left):
            level += 1
            block = blocks[left]
            present = np.ones(len(left), bool)
            for places in self.places(keys[left], level, self.sizes[block]):
                places += self.starts[block]
                present &= (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[present]
            levels[left] = level
        return levels[of]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return rounded(self.levels(keys))


def token_levels(hashes: np.ndarray, held: pa.Array, part: CountFilter) -> np.ndarray:
    """Two levels for each token: of the pair that it ends, and its own.

    ``held`` has for each text what earlier parts of the filter gave, or NULL.
    """
    found = np.stack([part.levels(pairs(hashes)), part.levels(hashes)], axis=1)
    if held.null_count == 0:
        found += np.frombuffer(b"".join(held.to_pylist()), np.uint8).reshape(-1, 2)
    return found


def _with_held(texts: pa.Array, held: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
    at = 0
    for part in slices(texts):
        yield part, held.slice(at, len(part))
        at += len(part)


def _levels(text: Column, held: Column, part: Broadcast) -> Column:
    """``token_levels`` of each text as bytes."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for texts, before in _with_held(*batch):
                hashes, rows = tokens(texts)
                ends = 2 * np.searchsorted(rows, np.arange(len(texts) + 1))
                data = token_levels(hashes, before, part.value).tobytes()
                found += [data[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.array(found, pa.binary())

    return F.arrow_udf(run, T.BinaryType())(text, held)


class FilterTable:
    """A count filter as a ``table`` (block, bits) of ``total`` blocks; blocks without keys are missing."""

    def __init__(self, table: DataFrame, total: int):
        self.table, self.total, self.whole = table, total, None
        sizes = dict(table.select("block", F.octet_length("bits")).collect())
        self.firsts, held = [0], 0
        for number in range(total):
            size = sizes.get(number, 8)
            if held and held + size > FILTER_BYTES:
                self.firsts.append(number)
                held = 0
            held += size

    def part(self, i: int) -> Broadcast:
        """Part ``i`` of the filter, sent to the executors; a filter of one part is sent once."""
        if self.whole:
            return self.whole
        first, end = self.firsts[i], [*self.firsts, self.total][i + 1]
        rows = self.table.where(F.col("block").between(first, end - 1)).coalesce(8).toLocalIterator()
        built = {r["block"]: bytes(r["bits"]) for r in rows}
        blocks = [built.pop(number, bytes(8)) for number in range(first, end)]
        sent = self.table.sparkSession.sparkContext.broadcast(CountFilter(blocks, first, self.total))
        if len(self.firsts) == 1:
            self.whole = sent
        return sent

    def looked_up(self, rows: DataFrame, text: str) -> tuple[DataFrame, Broadcast, str | None]:
        """``rows`` with ``_levels`` by all parts but the last, that part, and the folder to discard.

        With one part, ``_levels`` is NULL and nothing is written.
        """
        spark, path = rows.sparkSession, None
        rows = rows.withColumn("_levels", F.lit(None).cast("binary"))
        for i in range(len(self.firsts) - 1):
            part, before, path = self.part(i), path, output_dir(spark, "levels")
            rows.withColumn("_levels", _levels(F.col(text), F.col("_levels"), part)).write.parquet(path)
            part.destroy()
            if before:
                discard(spark, before)
            rows = spark.read.parquet(path)
        return rows, self.part(len(self.firsts) - 1), path


def count_filter(texts: DataFrame, total: int) -> FilterTable:
    """Filter with the counts of all tokens and pairs in ``texts`` (text), which have ``total`` tokens."""
    most_bytes = 2 * total * BITS_PER_ENTRY // 8  # if no token or pair came twice
    blocks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-most_bytes // BLOCK_BYTES))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("block", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]))
        numbers, keys, n = (held.column(name).to_numpy() for name in ("block", "key", "n"))
        for number in np.unique(numbers):
            own = numbers == number
            bits = CountFilter.block(keys[own].view(np.uint64), n[own])
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([bits], pa.binary())], ["block", "bits"])

    counted = token_counts(texts, with_pairs=True).withColumn("block", (F.shiftrightunsigned("key", 1) % blocks).cast("int"))
    summed = counted.repartitionById(blocks, "block").groupBy("block", "key").agg(F.sum("n").alias("n"))
    return FilterTable(checkpointed(summed.mapInArrow(build, "block int, bits binary")), blocks)


class LanguageModel:
    """Word probabilities after each word: a mixture of pair and single-word frequencies.

    ``frequent`` and ``frequent_n`` are the sorted hashes and exact counts of frequent words.
    """

    def __init__(self, filter: FilterTable, total: int, distinct: int, frequent: np.ndarray, frequent_n: np.ndarray):
        self.filter, self.total, self.distinct = filter, total, distinct
        self.frequent, self.frequent_n = frequent, frequent_n
        self.weights = np.zeros(64)

    def __getstate__(self) -> dict:
        """Executors get the filter apart from the model, in parts."""
        return {**self.__dict__, "filter": None}

    def single(self, n):
        """Smoothed probability of a token that occurs ``n`` times."""
        return (n + 0.5) / (self.total + 0.5 * (self.distinct + 1))

    def fit_weights(self, levels: np.ndarray, n: np.ndarray) -> None:
        """Weight of pairs by the count of the first word, from texts the model has learned.

        ``levels`` has the different levels (pair, word before, word) of their tokens, and ``n`` how
        often each occurs. Each pair is judged by the counts without itself, so that having seen it
        does not count.
        """
        pair, before, word = rounded(levels).T
        by_pair = np.maximum(pair - 1, 0) / np.maximum(before - 1, 1)
        by_word, level = self.single(word - (word > 0)), np.log2(before + 1).astype(int)
        seen = np.bincount(level, n, 64)
        weights = np.full(64, 0.3)
        for _ in range(20):
            mixed_in = weights[level] * np.minimum(by_pair, 1)
            share = mixed_in / (mixed_in + (1 - weights[level]) * by_word)
            weights = np.minimum(np.bincount(level, n * share, 64) / np.maximum(seen, 1), 0.99)
        self.weights = weights

    def log_chances(self, levels: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it, by ``token_levels``."""
        pair, word = rounded(levels).T
        before = np.roll(word, 1)  # the last token is an end, like that before the first
        weight = self.weights[np.log2(before + 1).astype(int)]
        by_pair = np.minimum(pair / np.maximum(before, 1), 1)
        return np.log10(weight * by_pair + (1 - weight) * self.single(word))

    def scores(self, texts: pa.Array, held: pa.Array, part: CountFilter) -> pa.Array:
        hashes, rows = tokens(texts)
        distinct, of = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.frequent, distinct), max(0, len(self.frequent) - 1))
        known = self.frequent[at] == distinct if len(self.frequent) else np.zeros(len(distinct), bool)
        single = np.zeros(len(distinct))
        single[known] = np.log10(self.single(self.frequent_n[at[known]]))
        per_text = lambda values: np.bincount(rows, values, len(texts))
        rare = ~known[of]
        ends = np.insert(np.cumsum(per_text(rare)).astype(np.int32), 0, 0)
        return pa.StructArray.from_arrays([
            pa.array(np.bincount(rows, minlength=len(texts))), pa.array(per_text(known[of]).astype(np.int64)),
            pa.array(per_text(single[of])), pa.array(per_text(self.log_chances(token_levels(hashes, held, part)))),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[rare].view(np.int64))),
        ], ["n_tokens", "n_known", "words", "score", "rare"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of each column as one value per batch, to collect them without a row for each."""
    for batch in batches:
        values = [pa.array([column.to_numpy().tobytes()], pa.binary()) for column in batch.columns]
        yield pa.RecordBatch.from_arrays(values, ["key", "n"])


def level_counts(texts: DataFrame, filter: FilterTable) -> tuple[np.ndarray, np.ndarray]:
    """The different levels (pair, word before, word) of all tokens in ``texts`` (text), and their numbers."""
    rows, last, path = filter.looked_up(texts.select("text"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << 18, np.int64)
        for batch in batches:
            for part, held in _with_held(*batch.columns):
                pair, word = token_levels(tokens(part)[0], held, last.value).astype(int).T
                seen += np.bincount(pair << 12 | np.roll(word, 1) << 6 | word, minlength=len(seen))
        codes = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(seen[codes])], ["code", "n"])

    found = rows.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    if path:
        last.destroy()
        discard(texts.sparkSession, path)
    codes = np.array([r["code"] for r in found], int)
    return np.stack([codes >> 12, codes >> 6 & 63, codes & 63], axis=1), np.array([r["n"] for r in found], float)


def fit_language_model(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of ``texts`` (text), and the exact counts (key, n) of all its tokens.

    NULL counts as empty: its only token is the end. Without any texts every token is unseen.
    """
    counts = checkpointed(token_counts(texts, with_pairs=False).groupBy("key").agg(F.sum("n").alias("n")))
    size = F.floor(4 * F.log2("n"))
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, held = 10**6, 0
    for r in sorted(sizes, key=lambda r: -r["size"]):
        held += r["words"]
        if held > FREQUENT:
            break
        least = r["size"]
    packed = counts.where(size >= least).mapInArrow(_packed, "key binary, n binary").collect()
    keys = np.frombuffer(b"".join(r["key"] for r in packed), np.uint64)
    n = np.frombuffer(b"".join(r["n"] for r in packed), np.int64)
    order = np.argsort(keys)
    total = sum(r["n"] for r in sizes)
    model = LanguageModel(count_filter(texts, total), total, sum(r["words"] for r in sizes), keys[order], n[order])
    model.fit_weights(*level_counts(texts, model.filter))
    return model, counts


def text_scores(text: Column, held: Column, model: LanguageModel, part: Broadcast) -> Column:
    """Struct with the number of tokens, the model's log10 probability ``score``, and parts of the
    exact single-word score: ``n_known`` and ``words`` for frequent words, hashes of the ``rare``.

    ``part`` is the last part of the filter, and ``held`` has the levels by those before it."""
    shared = model.filter.table.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([
                shared.value.scores(texts, before, part.value) for texts, before in _with_held(*batch)
            ])

    return F.arrow_udf(run, SCORES)(text, held)


def with_scores(documents: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without ``text``, and with ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``base_score`` is the log10 probability by exact counts of single words. Words that are not
    among the frequent ones look their count up in ``counts`` by a join. Repeated rows are scored
    one by one; columns of the same names are replaced.
    """
    own = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in documents.columns if c != text and c not in own]
    rows, last, path = model.filter.looked_up(documents, text)
    scored = rows.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_kept"),
        text_scores(F.col(text), F.col("_levels"), model, last).alias("_found"),
    )
    if path:
        scored = checkpointed(scored)
        last.destroy()
        discard(documents.sparkSession, path)
    # One row stands for the text itself, under a key that no word has, and one for each rare word.
    words = scored.select(
        "_row", "_kept", "_found",
        F.posexplode(F.concat(F.array(F.xxhash64("_row")), "_found.rare")).alias("_at", "key"),
    )
    first = F.col("_at") == 0
    found = words.select(
        "_row", "key", first.alias("_first"), F.when(first, F.col("_kept")).alias("_kept"),
        *[F.when(first, F.col(f"_found.{c}")).alias(c) for c in ("n_tokens", "n_known", "words", "score")],
    ).join(counts.withColumnRenamed("n", "_n"), "key", "left")
    n = F.coalesce("_n", F.lit(0))
    single = F.log10((n + 0.5) / F.lit(model.total + 0.5 * (model.distinct + 1)))
    return found.groupBy("_row").agg(
        F.first("_kept", ignorenulls=True).alias("_kept"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.when(F.col("_first"), F.col("n_known")).otherwise((n > 0).cast("long"))).alias("n_known"),
        F.sum(F.when(F.col("_first"), F.col("words")).otherwise(single)).alias("base_score"),
        F.max("score").alias("score"),
    ).select("_kept.*", *own)
