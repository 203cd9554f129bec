"""Finds benchmark passages in training texts, also when their parts are reordered.

Texts are compared by greedy string tiling: the longest common run of words is marked in both the
item and the text, then the next longest run of unmarked words, and so on. An item whose words are
mostly covered by such tiles is leaked. Only items that share a run of five words with a text, found
through rolling hashes, are tiled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import hashed_words, run_hashes, slices

SHORTEST_TILE = 5
COVERAGE = 0.8
BLOCK_BYTES = 4 << 20  # of item texts that each executor holds at a time
LEAKS = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("coverage", T.DoubleType()),
    T.StructField("tiles", T.IntegerType()),
    T.StructField("longest", T.IntegerType()),
]))


def _common_run(item, text, free_item, free_text, length: int) -> tuple[int, int] | None:
    """The first run of ``length`` unmarked words of ``item`` that also occurs unmarked in ``text``."""
    open_item, open_text = (
        np.flatnonzero(np.convolve(free, np.ones(length, int), "valid") == length) for free in (free_item, free_text)
    )
    hashes = run_hashes(text, length)[open_text]
    shared = np.flatnonzero(np.isin(run_hashes(item, length)[open_item], hashes))
    if not len(shared):
        return None
    start = open_item[shared[0]]
    return start, open_text[np.flatnonzero(hashes == run_hashes(item, length)[start])[0]]


def tile(item: np.ndarray, text: np.ndarray, free_text: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length) of two sequences of word hashes, longest first.

    Each round finds the longest common run of unmarked words by comparing rolling hashes of one
    length at a time, halving the range of lengths, and marks it. Runs under five words are left.
    Of equally long runs, the one that begins first in the item, then in the text, is marked.
    """
    free_item = np.ones(len(item), bool)
    free_text = np.ones(len(text), bool) if free_text is None else free_text.copy()
    tiles, longest = [], min(len(item), len(text))
    while True:
        low, high, found = SHORTEST_TILE, longest, None
        while low <= high:
            middle = high if found is None and high == longest else (low + high) // 2
            match = _common_run(item, text, free_item, free_text, middle)
            if match:
                found, low = (*match, middle), middle + 1
            else:
                high = middle - 1
        if found is None:
            return tiles
        start, at, longest = found
        free_item[start : start + longest] = False
        free_text[at : at + longest] = False
        tiles.append((int(start), int(at), int(longest)))


class Items:
    """Benchmark items with their runs of five words, for one block of items."""

    def __init__(self, ids: list[int], texts: pa.Array):
        texts = pa.chunked_array([texts]).combine_chunks()
        words = [hashed_words(part) for part in slices(texts, 1 << 40)]
        hashes = words[0].hashes if words else np.empty(0, np.uint64)
        bounds = np.searchsorted(words[0].rows, np.arange(len(ids) + 1)) if words else np.zeros(1, int)
        self.ids = ids
        self.words = [hashes[a:b] for a, b in zip(bounds, bounds[1:])]
        seeds = [run_hashes(item, SHORTEST_TILE) for item in self.words]
        owners = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        pairs = np.unique(np.rec.fromarrays([np.concatenate([np.empty(0, np.uint64), *seeds]), owners]))
        self.seeds, self.owners = pairs["f0"].copy(), pairs["f1"].copy()
        self.present = np.zeros(1 << 22, bool)
        self.present[self.seeds >> np.uint64(42)] = True

    def leaks(self, texts: pa.Array, threshold: float) -> list[list[dict]]:
        words = hashed_words(texts)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        seeds = run_hashes(words.hashes, SHORTEST_TILE)
        at = np.flatnonzero(self.present[seeds >> np.uint64(42)])
        at = at[words.rows[at] == words.rows[at + SHORTEST_TILE - 1]]
        low = np.searchsorted(self.seeds, seeds[at], "left")
        many = np.searchsorted(self.seeds, seeds[at], "right") - low
        at, low = np.repeat(at, many), np.repeat(low, many)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        owners = self.owners[low + nth]
        order = np.lexsort((at, owners, words.rows[at]))
        at, owners = at[order], owners[order]
        rows = words.rows[at]
        edges = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(owners, prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(at)]):
            item = self.words[owners[a]]
            # Tiles of five words or more that cover the threshold hold at least so many seeds.
            if b - a < threshold * len(item) * (1 - (SHORTEST_TILE - 1) / SHORTEST_TILE):
                continue
            # Only words in a seed can be in a tile; one marked word stands for each gap.
            inside = np.unique(at[a:b, None] + np.arange(SHORTEST_TILE))
            breaks = np.flatnonzero(np.diff(inside) > 1) + 1
            text = np.insert(words.hashes[inside], breaks, 0)
            free = np.insert(np.ones(len(inside), bool), breaks, False)
            lengths = [length for _, _, length in tile(item, text, free)]
            if sum(lengths) >= threshold * len(item):
                found[rows[a]].append({
                    "item_id": self.ids[owners[a]], "coverage": sum(lengths) / len(item),
                    "tiles": len(lengths), "longest": lengths[0],
                })
        return found


def leaked_items(text: Column, benchmark: DataFrame, threshold: float = COVERAGE) -> Column:
    """The items of ``benchmark`` (item_id, text) of which ``text`` covers the share ``threshold``.

    An array of structs (item_id, coverage, tiles, longest); empty for NULL and clean texts. Items
    under five words cannot be told from chance and match nothing. Repeated items count once. The
    items go to the executors in blocks of bounded size.
    """
    items = benchmark.select("item_id", "text").dropna(subset=["text"]).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).sort("item_id", "text").collect()
        held = Items([r["item_id"] for r in rows], pa.array([r["text"] for r in rows], pa.large_string()))
        found.append(_leaks(held, threshold)(text))
    return found[0] if blocks == 1 else F.concat(*found)


def _leaks(items: Items, threshold: float):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            leaks = [row for part in slices(texts) for row in items.leaks(part, threshold)]
            yield pa.array(leaks, pa.list_(pa.struct([
                ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("longest", pa.int32()),
            ])))

    return F.arrow_udf(run, LEAKS)
