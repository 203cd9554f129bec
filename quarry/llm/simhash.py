"""Near-duplicate texts by 64-bit similarity fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs. Each fingerprint is
mapped to a point, the number of set bits in each of 16 segments. The Manhattan distance of two
points is never more than the number of differing bits, so close fingerprints lie in the same or
in neighbouring cells of a grid over the points; only those are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.components import connected_components
from quarry.session import checkpointed

SEGMENT_BITS = 4
SEGMENTS = 64 // SEGMENT_BITS
#: Cells with more fingerprints than this are linked through shared one-bit neighbours.
CROWDED = 100


def fingerprint(text: bytes, size: int = 3) -> int:
    """The fingerprint of a UTF-8 text: bit i is set if it is in over half the shingle hashes.

    Shingles are ``size`` consecutive words in ASCII lower case joined by a space; a text with
    fewer words is one shingle, one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= size:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    runs = zip(*(words[i:] for i in range(size)))
    hashes = np.fromiter((digest(join(run), 42) for run in runs), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, -(-len(hashes) // 65_536)):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(text: Column, size: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit number; NULL counts as empty."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint((t.as_py() or "").encode(), size) for t in texts]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return F.arrow_udf(run, T.LongType())(text)


def _cell(bits: Column) -> Column:
    """The grid point: three bits for each segment's number of set bits, plus one to allow -1."""
    counts = [
        (F.bit_count(F.shiftrightunsigned(bits, SEGMENT_BITS * i).bitwiseAND(2**SEGMENT_BITS - 1)) + 1).cast("long")
        * F.lit(8**i)
        for i in range(SEGMENTS)
    ]
    return sum(counts[1:], counts[0])


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints ``bits`` at most 2 bits apart.

    Two points at distance 2 or less share a cell at distance 1 or less from both, so every
    fingerprint is entered in its own cell and the 32 next to it. In a crowded cell, not each pair
    is linked: all fingerprints one bit from the same number are within 2 bits of each other, so
    linking them to the least of them keeps the same components.

    The joins are merge joins: Spark takes exploded rows to be as small as those they come from, and
    would send them all through the driver.
    """
    steps = F.array(F.lit(0).cast("long"), *[F.lit(s * 8**i).cast("long") for i in range(SEGMENTS) for s in (1, -1)])
    entries = distinct.select("bits", _cell(F.col("bits")).alias("own"), F.explode(steps).alias("step")).select(
        "bits", (F.col("own") + F.col("step")).alias("cell")
    )
    sizes = entries.groupBy("cell").count().where("count > 1")
    shared = entries.join(sizes.hint("merge"), "cell")
    few = shared.where(F.col("count") <= CROWDED)
    pairs = few.select("cell", F.col("bits").alias("a")).join(few.select("cell", F.col("bits").alias("b")).hint("merge"), "cell").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2)
    ).select("a", "b")
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    crowded = shared.where(F.col("count") > CROWDED).select("bits").distinct()
    around = crowded.select("bits", F.explode(flips).alias("flip")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("middle")
    )
    hubs = around.groupBy("middle").agg(F.min("bits").alias("b"), F.max("bits").alias("most")).where("b < most")
    stars = around.join(hubs.hint("merge"), "middle").select(F.col("bits").alias("a"), "b").where("a <> b")
    return pairs.union(stars).distinct()


def near_duplicates(documents: DataFrame, size: int = 3, key: str = "doc_id") -> DataFrame:
    """``key``, ``bits`` and ``component_id`` of every document (``key``, text).

    Documents whose fingerprints are linked, over any number of steps, have the same component,
    named by its least key. Texts without words (NULL too) all have fingerprint 0 and are linked
    like any others. Repeated rows stay repeated; a NULL key names no component unless all its
    members lack one.
    """
    marked = checkpointed(documents.select(key, fingerprints(F.col("text"), size).alias("bits")))
    least = marked.groupBy("bits").agg(F.min(key).alias("least"))
    linked = connected_components(near_fingerprints(least.select("bits")))
    named = least.join(linked, F.col("bits") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    members = checkpointed(named.join(names, "component").select("bits", "component_id"))
    return marked.join(members, "bits").select(key, "bits", "component_id")
