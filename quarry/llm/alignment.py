"""Aligns the tokens that two tokenizers make of the same texts.

Token ends are counted in bytes. Merging the ends of both sides in order passes over every pair of
overlapping tokens once. Binary searches along the diagonals of the merge cut it into pieces of
equal work that need nothing of each other, so a batch of short texts and a single long one take
the same time per token. Groups that a cut divides are put together by numbering them through.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.packing import ChunkTokens, read_ranks
from quarry.llm.words import slices
from quarry.session import discard, output_dir

PIECE = 64  # token ends merged in one piece
BROADCAST_PAIRS = 1_000_000  # counts of token pairs that are sent to the executors, at most

ALIGNMENT = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, "
    "pairs: array<bigint>, counts: array<int>>"
)


class Merge(NamedTuple):
    """Steps of a merge: the tokens each is at, whether they overlap, and the group they are in."""

    a: np.ndarray
    b: np.ndarray
    overlap: np.ndarray
    group: np.ndarray


def diagonal_cuts(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many ends of ``a`` are among the first ``diagonals`` ends of both; equal ends of ``a`` first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        searching = low < high
        i, j = np.where(searching, middle, 0), np.where(searching, diagonals - 1 - middle, 0)
        before = searching & (a[i] <= b[j])
        low = np.where(before, middle + 1, low)
        high = np.where(searching & ~before, middle, high)
    return low


def merged_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> Merge:
    """Merges the ascending token ends of two sides that cover the same bytes.

    Every step passes one end. All pieces take their nth step together.
    """
    total = len(a) + len(b)
    if not total:
        return Merge(*(np.empty(0, int) for _ in range(2)), np.empty(0, bool), np.empty(0, int))
    firsts = np.arange(0, total, piece)
    at_a = diagonal_cuts(a, b, firsts)
    at_b = firsts - at_a
    tokens_a, tokens_b, closes = (np.zeros((piece, len(firsts)), kind) for kind in (int, int, bool))
    a, b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)  # so that no side ends before the other
    for step in range(piece):
        end_a, end_b = a[at_a], b[at_b]
        tokens_a[step], tokens_b[step] = at_a, at_b
        # Both tokens end here, and the step before has passed the end of the other side.
        closes[step] = (end_a > end_b) & (a[at_a - 1] == end_b) & (at_a > 0)
        from_a = end_a <= end_b
        at_a = np.minimum(at_a + from_a, len(a) - 1)
        at_b = np.minimum(at_b + ~from_a, len(b) - 1)
    # Groups are counted within each piece; the first goes on with the last of the piece before.
    before = np.insert(np.cumsum(closes.sum(axis=0)), 0, 0)[:-1]
    groups = np.cumsum(closes, axis=0) - closes + before
    steps = [x.T.ravel()[:total] for x in (tokens_a, tokens_b, ~closes, groups)]
    return Merge(*steps)


class TokenSide(NamedTuple):
    """The vocabulary of one side: the bytes of each token and their number."""

    pieces: pa.Array
    lengths: np.ndarray


def _side(pieces: list[bytes]) -> TokenSide:
    return TokenSide(pa.array(pieces, pa.large_binary()), np.array([len(p) for p in pieces]))


def _joined(table: pa.Array, ids: np.ndarray) -> memoryview:
    """The entries ``ids`` of a table of byte strings on end."""
    return memoryview(table.take(pa.array(ids)).buffers()[2] or b"").cast("B")


class Aligner:
    """Aligns a byte-level vocabulary (``.tiktoken`` ranks) with a sentence-piece model."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        import sentencepiece

        self.tokens_a = ChunkTokens(ranks)
        self.tokens_b = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            names[rank] = token
        self.a, self.b = _side(names), _side([self._piece(i) for i in range(len(self.tokens_b))])
        # How ids are written in a list of groups: followed by a comma, or by the end of their side.
        self.written = pa.array(
            [b"%d%c" % (i, end) for i in range(len(names)) for end in b",|"]
            + [b"%d%c" % (i, end) for i in range(len(self.tokens_b)) for end in b",;"], pa.large_binary(),
        )

    def _piece(self, token: int) -> bytes:
        if self.tokens_b.is_control(token) or self.tokens_b.is_unknown(token):
            return b""
        name = self.tokens_b.id_to_piece(token)
        return bytes([int(name[3:5], 16)]) if self.tokens_b.is_byte(token) else name.replace("▁", " ").encode()

    def encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both sides on end, and their numbers per text; none where the bytes differ from the text."""
        ids_a = [np.frombuffer(self.tokens_a.text(" " + text) if text else b"", np.uint32) for text in texts]
        ids_b = [np.array(ids, np.uint32) for ids in self.tokens_b.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            wanted = b" " + text.encode() if text else b""
            if _joined(self.a.pieces, ids_a[i]) != wanted or _joined(self.b.pieces, ids_b[i]) != wanted:
                ids_a[i] = ids_b[i] = np.empty(0, np.uint32)
        return (
            np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64),
            np.array([len(ids) for ids in ids_a]), np.array([len(ids) for ids in ids_b]),
        )

    def align(self, texts: list[str]) -> pa.StructArray:
        """One row per text with its numbers, the hash of its groups, and its linked pairs of ids."""
        ids_a, ids_b, n_a, n_b = self.encoded(texts)
        merge = merged_ends(np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b]))
        a, b = merge.a[merge.overlap], merge.b[merge.overlap]
        rows_a, rows_b = np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
        group_a, group_b = np.zeros(len(ids_a), int), np.zeros(len(ids_b), int)
        group_a[a], group_b[b] = merge.group[merge.overlap], merge.group[merge.overlap]

        # In the list, the tokens of a group follow on all tokens of earlier groups, side a first.
        listed = np.empty(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        listed[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = 2 * ids_a + last_a
        listed[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = (
            2 * (len(self.a.pieces) + ids_b) + last_b
        )
        written = self.written.take(pa.array(listed))
        places = np.frombuffer(written.buffers()[1], np.int64) if len(listed) else np.zeros(1, int)
        text = memoryview(written.buffers()[2] or b"")
        bounds = places[np.insert(np.cumsum(n_a + n_b), 0, 0)]
        digests = [
            hashlib.sha256(text[start : end - 1]).hexdigest() if end > start else ""
            for start, end in itertools.pairwise(bounds)
        ]
        rows = rows_a[a]
        # Ids of both sides fit into 32 bits, and so do the texts of a batch.
        pairs, counts = np.unique(rows << 32 | ids_a[a] * len(self.b.pieces) + ids_b[b], return_counts=True)
        ends = pa.array(np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays([
            pa.array(n_a), pa.array(n_b), pa.array(np.bincount(rows_a[last_a], minlength=len(texts))),
            pa.array(np.bincount(rows, minlength=len(texts))), pa.array(digests, pa.string()),
            pa.ListArray.from_arrays(ends, pa.array(pairs & 0xFFFFFFFF)),
            pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
        ], ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"])


def aligned(text: Column, ranks_path: str, model_path: str) -> Column:
    """The alignment of each text as a struct; see ``Aligner.align``.

    Side a reads a space and the text; side b adds the space itself. NULL and empty texts, and texts
    that one side cannot give back byte for byte, have no tokens.
    """
    ranks = read_ranks(ranks_path)
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(ranks, model)
        for texts in batches:
            parts = [aligner.align(pc.cast(part, pa.large_string()).to_pylist()) for part in slices(texts)]
            yield pa.concat_arrays(parts or [aligner.align([""])[:0]])

    return F.arrow_udf(run, ALIGNMENT)(text)


def with_pair_support(documents: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """``documents`` (doc_id, text) aligned, with how common their linked pairs of ids are.

    A pair counts as often as its tokens overlap in all documents. ``n_best`` counts the links whose
    pair is the most common one of its id of side b, ties included, and ``count_sum`` adds up the
    pair counts of all links. Repeated rows are rows of their own. An empty table gives an empty table.
    """
    import sentencepiece

    spark = documents.sparkSession
    side_b = len(sentencepiece.SentencePieceProcessor(model_file=model_path))
    work, result = output_dir(spark, "aligned"), output_dir(spark, "token-alignment")
    documents.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), aligned(F.col("text"), ranks_path, model_path).alias("found")
    ).select("doc_id", "row", "found.*").write.parquet(work)
    rows = spark.read.parquet(work)
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "counts")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.counts").alias("n")
    )
    counts = links.groupBy("pair").agg(F.sum("n").alias("support"))
    best = counts.groupBy((F.col("pair") % side_b).alias("b")).agg(F.max("support").alias("most"))
    pairs_path = output_dir(spark, "token-pairs")
    # At most one row for each id of side b.
    counts.join(F.broadcast(best), F.col("pair") % side_b == F.col("b")).select(
        "pair", "support", (F.col("support") == F.col("most")).alias("is_best")
    ).write.parquet(pairs_path)
    pairs = spark.read.parquet(pairs_path)
    if pairs.count() <= BROADCAST_PAIRS:
        supported = links.join(F.broadcast(pairs), "pair")
    else:
        # The most common pairs are in most texts; the others are spread over many keys.
        common = F.broadcast(pairs.orderBy(F.desc("support"), "pair").limit(BROADCAST_PAIRS))
        supported = links.join(common, "pair").unionByName(
            links.join(common.select("pair"), "pair", "left_anti").join(pairs, "pair")
        )
    sums = supported.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("support")).alias("count_sum"),
    )
    rows.drop("pairs", "counts").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    ).write.parquet(result)
    discard(spark, work)
    discard(spark, pairs_path)
    return spark.read.parquet(result)
