"""Packs tokenised documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths: best fit decreasing places whole counts of
equal pieces at once, so planning takes the same time for a thousand or a billion documents. The
pieces then take their places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from quarry.session import checkpointed

# The published split pattern of the 50k byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space with the word after it. No token of the vocabulary spans the end of such a chunk.
# Python counts four control characters as white space that the vocabulary's pattern does not.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
END_OF_TEXT = "<|endoftext|>"  # a token of its own, after all others, that no merge makes
PIECES = T.ArrayType(T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
]))


class ChunkTokens(dict):
    """Token ids of text chunks as little-endian 32-bit numbers, remembered for frequent chunks."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000):
        import tiktoken

        super().__init__()
        self.encode = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.limit = limit

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


def read_ranks(path: str) -> dict[bytes, int]:
    """A ``.tiktoken`` vocabulary file: each token's bytes with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def token_pieces(text: Column, ranks: dict[bytes, int], capacity: int, end_id: int = 2) -> Column:
    """An array with the tokens of ``text`` and the id ``end_id``, cut into pieces.

    Every piece but the first has ``capacity`` tokens; the first has the rest. A piece has its
    number, its start in the document's tokens, its length and its ids as little-endian 32-bit
    numbers. NULL and empty texts have the end token alone. ``END_OF_TEXT`` inside a text is one token.
    """
    end, marker = (array("I", [token]).tobytes() for token in (end_id, len(ranks)))

    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = ChunkTokens(ranks)
        for texts in batches:
            rows = []
            for text in texts:
                ids = marker.join(map(tokens.text, (text.as_py() or "").split(END_OF_TEXT))) + end
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                rows.append([
                    {"piece": i, "start": a, "length": b - a, "ids": ids[4 * a : 4 * b]}
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))
                ])
            yield pa.array(rows, pa.list_(pa.struct([
                ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ])))

    return F.arrow_udf(pieces, PIECES)(text)


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces of a length histogram, as runs of equal pieces.

    A run (length, first rank, end rank, sequence, pieces per sequence, offset) fills consecutive
    sequences from ``sequence`` on. Longest pieces come first, each into the fullest sequence that
    still takes it. There are a few runs per length, whatever the counts.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: sequences (first, count)
    runs, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = next((r for r in range(length, capacity) if free.get(r)), capacity)
            fit = room // length
            wanted = max(1, left // fit)
            if room == capacity:
                first, count = opened, wanted
                opened += wanted
            else:
                first, count = free[room].pop()
            used = min(count, wanted)
            placed = min(left, used * fit)
            runs.append((length, rank, rank + placed, first, fit, capacity - room))
            free[room - placed // used * length].append((first, used))
            if count > used:
                free[room].append((first + used, count - used))
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset`` of its place.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; rows may repeat. Sequences have no
    gaps between pieces. Columns that already have these two names are replaced. Ranks are counted in groups of bounded size, so that one very common
    length is spread over many tasks. An empty table gives an empty table.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces.withColumn("_place", F.rand(7)))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(1, sum(histogram.values()) // groups)
    shares = spark.createDataFrame(
        [(length, -(-n // size)) for length, n in histogram.items()], "length long, _groups long"
    )
    grouped = pieces.join(F.broadcast(shares), "length").withColumn(
        "_group", F.floor(F.col("_place") * F.col("_groups"))
    )
    # At most one row per length and one per ``size`` pieces.
    before, firsts = defaultdict(int), []
    for r in grouped.groupBy("length", "_group").count().sort("length", "_group").collect():
        firsts.append((r["length"], r["_group"], before[r["length"]]))
        before[r["length"]] += r["count"]
    firsts = spark.createDataFrame(firsts, "length long, _group long, _first long")
    runs = spark.createDataFrame(
        best_fit_plan(histogram, capacity),
        "length long, _from long, _to long, _sequence long, _fit long, _offset long",
    )
    in_group = Window.partitionBy("length", "_group").orderBy("_place")
    ranked = grouped.withColumn("_rank", F.row_number().over(in_group) - 1).join(
        F.broadcast(firsts), ["length", "_group"]
    ).withColumn("_rank", F.col("_rank") + F.col("_first"))
    placed = ranked.join(
        F.broadcast(runs.withColumnRenamed("length", "_length")),
        (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")),
    )
    nth = F.col("_rank") - F.col("_from")
    return placed.select(
        *[c for c in pieces.columns if c.lower() not in ("_place", "sequence_id", "offset")],
        (F.col("_sequence") + F.floor(nth / F.col("_fit"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_fit") * F.col("length")).alias("offset"),
    )
