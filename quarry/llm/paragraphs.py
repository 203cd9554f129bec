"""Finds long passages that recur across documents, word for word or slightly changed.

A candidate is a long line, or a paragraph that starts at any line or sentence and runs on over the
following ones until it is long enough. Paragraphs whose sets of five-word shingles are similar
collide in at least one of several bands of MinHash values with high probability; colliding
paragraphs are compared exactly, unless short sketches of both show that they differ too much. Equal paragraphs are compared once, whatever their number. Repeated
paragraphs that overlap are reported as one passage.

Passages that recur word for word may also begin and end anywhere, in the middle of sentences too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.components import connected_components
from quarry.llm.words import Words, hashed_words, mixed, range_hashes, run_hashes, slices, text_bytes
from quarry.session import output_dir, scratch_tables

SHINGLE = 5
SIMILARITY = 0.8
LEAST_WORDS = 50
BAND_ROWS = 3
SKETCH_BITS = 256
SEED = 16  # words of a run by which equal windows of text are brought together
CROWDED = 100  # band values with more paragraphs, and seeds with more groups of windows, are not compared in one row
BROADCAST_ROWS = 1_000_000  # paragraphs whose hashes are sent to the executors, at most

Keep = Callable[[DataFrame], DataFrame]  # writes a step of the job and returns what it wrote

PARAGRAPHS = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("word", T.LongType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("hash", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())),
    T.StructField("shingles", T.ArrayType(T.IntegerType())),
]))

WINDOWS = T.ArrayType(T.StructType([
    T.StructField("word", T.LongType()),
    T.StructField("seed", T.LongType()),
    T.StructField("windows", T.ArrayType(T.IntegerType())),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
]))

TRACED = T.ArrayType(T.StructType([
    T.StructField(name, T.IntegerType()) for name in ("member", "from", "to", "origin", "nth")
]))


def bands_for(similarity: float, recall: float = 0.999, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` values in which paragraphs of this similarity collide with chance ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _overlap(first: np.ndarray, last: np.ndarray, other_first: np.ndarray, other_last: np.ndarray) -> np.ndarray:
    """Share of the words of two ranges that lie in both."""
    both = np.maximum(np.minimum(last, other_last) - np.maximum(first, other_first), 0)
    return both / (last - first + other_last - other_first - both)


def paragraph_ranges(words: Words, data: np.ndarray, least: int, most_overlap: float) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each paragraph of ``least`` words or more, in order.

    Neighbours that overlap by more than ``most_overlap`` would pass for copies of each other. Of
    these a long line stays, or else the one whose first words have the least hash, so that
    copies of a text keep the same ones.
    """
    if len(words.rows) < least:
        return np.empty(0, int), np.empty(0, int)
    lines = np.searchsorted(np.flatnonzero(data == 10), words.starts)
    changes = (np.diff(lines) != 0) | (np.diff(words.rows) != 0)
    first = np.concatenate([[0], np.flatnonzero(changes) + 1])
    last = np.append(first[1:], len(lines))
    long = last - first >= least
    first, last = first[long], last[long]

    stops, closing = np.isin(data, list(b".!?")), np.isin(data, list(b"\"')]"))
    ended = stops[words.ends - 1] | closing[words.ends - 1] & stops[words.ends - 2]
    bounds = np.concatenate([[0], np.flatnonzero(changes | ended[:-1]) + 1, [len(lines)]])
    starts = bounds[:-1]
    starts = starts[starts + least <= np.searchsorted(words.rows, words.rows[starts], side="right")]
    ends = bounds[np.searchsorted(bounds, starts + least)]
    ends = np.where(ends - starts > 2 * least, starts + least, ends)
    if len(first):
        after = np.searchsorted(first, starts, side="right")
        apart = np.ones(len(starts), bool)
        for near in (np.maximum(after - 1, 0), np.minimum(after, len(first) - 1)):
            apart &= _overlap(starts, ends, first[near], last[near]) <= most_overlap
        starts, ends = starts[apart], ends[apart]
    order, kept = run_hashes(words.hashes, SHINGLE)[starts], np.ones(len(starts), bool)
    for step in range(1, len(starts)):
        close = np.flatnonzero(_overlap(starts[:-step], ends[:-step], starts[step:], ends[step:]) > most_overlap)
        if not len(close):
            break
        kept[np.where(order[close + step] < order[close], close, close + step)] = False
    first, last = np.append(first, starts[kept]), np.append(last, ends[kept])
    in_order = np.lexsort((last, first))
    return first[in_order], last[in_order]


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bit sets of ``SKETCH_BITS`` bits, in which each shingle of a paragraph sets one.

    Two of them never differ in more bits than the sets of shingles differ in elements.
    """
    place = shingles >> np.uint64(24) & np.uint64(SKETCH_BITS - 1)
    bit, word = np.uint64(1) << (place & np.uint64(63)), place >> np.uint64(6)
    found = np.zeros((len(bounds) - 1, SKETCH_BITS // 64), np.uint64)
    for i in range(found.shape[1] if len(found) else 0):
        found[:, i] = np.bitwise_or.reduceat(np.where(word == i, bit, np.uint64(0)), bounds[:-1])
    return found


def long_paragraphs(texts: pa.Array, least_words: int, bands: int, similarity: float = SIMILARITY) -> pa.Array:
    """Paragraphs of ``least_words`` words or more of a part given by ``slices``, per text.

    ``start`` and ``end`` count code points, from the first word to the end of the last; ``word`` is
    the number of the first. ``hash`` tells apart paragraphs that differ in more than white space and
    ASCII case.
    """
    words = hashed_words(texts)
    data, offsets = text_bytes(texts)
    first, last = paragraph_ranges(words, data, max(least_words, SHINGLE), 0.9 * similarity)
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    rows = words.rows[first]
    before = points[offsets[rows]]

    counts = last - first - SHINGLE + 1
    bounds = np.insert(np.cumsum(counts), 0, 0)
    within = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], counts)
    runs = run_hashes(words.hashes, SHINGLE)
    shingles = runs[within]
    factors = np.random.default_rng(3).integers(1, 2**62, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.zeros((len(first), bands), np.uint64)
    if len(first):
        ranges = np.column_stack([first, first + counts]).ravel()
        for i, factor in enumerate(factors):
            # Paragraphs overlap, so each run of words is hashed once for all of them.
            least = np.minimum.reduceat(np.append(mixed(runs * factor), np.uint64(0)), ranges)[::2]
            keys[:, i // BAND_ROWS] = mixed(keys[:, i // BAND_ROWS] * factor + least + np.uint64(i))
    sketch = sketches(shingles, bounds)
    found = pa.StructArray.from_arrays([
        pa.array(points[words.starts[first]] - before), pa.array(points[words.ends[last - 1]] - before),
        pa.array(first - np.searchsorted(words.rows, rows)), pa.array(last - first), pa.array(range_hashes(words.hashes, first, last).view(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64).ravel())),
        pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * sketch.shape[1]), pa.array(sketch.view(np.int64).ravel())),
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.astype(np.uint32).view(np.int32))),
    ], ["start", "end", "word", "n_words", "hash", "bands", "sketch", "shingles"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)), found)


def _paragraphs(text: Column, least_words: int, bands: int, similarity: float) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([long_paragraphs(part, least_words, bands, similarity) for part in slices(texts)])

    return F.arrow_udf(run, PARAGRAPHS)(text)


def window_groups(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and seed of every window of ``size`` words, and which windows begin a group."""
    least = run_hashes(words.hashes, min(SEED, size))
    wanted, width = size - min(SEED, size) + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    first = np.arange(max(0, len(words.rows) - size + 1))
    first = first[words.rows[first] == words.rows[first + size - 1]]
    rows, seeds = words.rows[first], least[first]
    begins = np.ones(len(first), bool)
    begins[1:] = (np.diff(rows) != 0) | (seeds[1:] != seeds[:-1])
    return first, seeds, np.flatnonzero(begins)


def text_seeds(texts: pa.Array, size: int) -> pa.Array:
    """The seeds of the groups that ``text_windows`` gives, per text."""
    words = hashed_words(texts)
    first, seeds, begins = window_groups(words, size)
    bounds = np.searchsorted(words.rows[first[begins]], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(seeds[begins].view(np.int64)))


def text_windows(texts: pa.Array, size: int) -> pa.Array:
    """Every window of ``size`` words of a part given by ``slices``, per text, in groups of neighbours.

    The windows of a group have the same ``seed``, the least hash of a run of words in them, so equal
    windows always have equal seeds. ``word`` is the number of the group's first word; ``starts`` and
    ``ends`` count code points.
    """
    words = hashed_words(texts)
    data, offsets = text_bytes(texts)
    first, seeds, begins = window_groups(words, size)
    rows = words.rows[first]
    points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    before = points[offsets[rows]]
    bounds = pa.array(np.append(begins, len(first)).astype(np.int32))
    columns = [
        range_hashes(words.hashes, first, first + size).astype(np.uint32).view(np.int32),
        (points[words.starts[first]] - before).astype(np.int32),
        (points[words.ends[first + size - 1]] - before).astype(np.int32),
    ]
    found = pa.StructArray.from_arrays([
        pa.array(first[begins] - np.searchsorted(words.rows, rows[begins])), pa.array(seeds[begins].view(np.int64)),
        *(pa.ListArray.from_arrays(bounds, pa.array(column)) for column in columns),
    ], ["word", "seed", "windows", "starts", "ends"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[begins], np.arange(len(texts) + 1)).astype(np.int32)), found)


def _per_text(of: Callable[[pa.Array, int], pa.Array], kind: T.DataType, text: Column, size: int) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([of(part, size) for part in slices(texts)])

    return F.arrow_udf(run, kind)(text)


def traced_windows(members: pa.Array) -> pa.Array:
    """Runs of neighbouring windows, each with the first place of the same windows, per row.

    A row of ``members`` lists groups of windows. Windows ``from`` to ``to`` of group ``member`` are
    those of group ``origin`` from ``nth`` on.
    """
    groups = members.flatten()
    sizes = pc.list_value_length(groups).to_numpy(zero_copy_only=False).astype(np.int64)
    counts = pc.list_value_length(members).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(members)), counts)
    group = np.repeat(np.arange(len(groups)), sizes)
    keys = rows[group].astype(np.uint64) << np.uint64(32) | groups.flatten().to_numpy().view(np.uint32)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    origin = first[which]
    shift = origin - np.arange(len(keys))
    order = np.lexsort((shift, group[origin], group))
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = np.any([np.diff(of[order]) != 0 for of in (shift, group[origin], group)], axis=0)
    bounds = np.flatnonzero(changes)
    begins, last = order[bounds[:-1]], order[bounds[1:] - 1]
    before, starts = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
    row, own, source = rows[group[begins]], group[begins], group[origin[begins]]
    found = pa.StructArray.from_arrays([pa.array(column.astype(np.int32)) for column in (
        own - starts[row], begins - before[own], last - before[own], source - starts[row], origin[begins] - before[source],
    )], ["member", "from", "to", "origin", "nth"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(members) + 1)).astype(np.int32)), found)


def _different(groups: DataFrame) -> DataFrame:
    """The first of each set of equal groups of windows."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "word")
    return groups.groupBy("seed", "same").agg(F.min(F.struct(order.alias("at"), "windows", "starts", "ends")).alias("first"))


def _runs_of_few(distinct: DataFrame) -> DataFrame:
    """Runs of windows with their first place; the groups with a seed are compared in one row."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for members in batches:
            yield traced_windows(members)

    members = distinct.groupBy("seed").agg(F.sort_array(F.collect_list(F.struct("first", "same"))).alias("members"))
    traced = members.select("seed", "members", F.explode(F.arrow_udf(run, TRACED)("members.first.windows")).alias("run"))
    source = F.col("members")[F.col("run.origin")]["first"]
    return traced.select(
        "seed", F.col("members")[F.col("run.member")]["same"].alias("same"), "run.from", "run.to", F.struct(
            source["at"]["unnamed"].alias("unnamed"), source["at"]["doc_id"].alias("doc_id"), source["at"]["_row"].alias("_row"),
            (source["at"]["word"] + F.col("run.nth")).alias("word"), source["starts"][F.col("run.nth")].alias("start"),
        ).alias("origin"), source["ends"][F.col("run.nth") + F.col("run.to") - F.col("run.from")].alias("end"),
    )


def _runs_of_many(distinct: DataFrame, keep: Keep) -> DataFrame:
    """The same as ``_runs_of_few``, for seeds with any number of groups; windows are compared in rows of their own."""
    windows = keep(distinct.select("seed", "same", "first.at", F.posexplode(
        F.arrays_zip("first.windows", "first.starts", "first.ends")
    ).alias("nth", "of")).select("seed", "same", "nth", F.col("of.windows").alias("window"), F.struct(
        "at.unnamed", "at.doc_id", "at._row", (F.col("at.word") + F.col("nth")).alias("word"),
        F.col("of.starts").alias("start"), F.col("of.ends").alias("end"),
    ).alias("at")))
    origins = windows.groupBy("seed", "window").agg(F.min("at").alias("origin"))
    # Neighbouring windows with neighbouring origins are one run.
    return windows.join(origins, ["seed", "window"]).groupBy(
        "seed", "same", "origin._row", (F.col("origin.word") - F.col("nth")).alias("shift")
    ).agg(
        F.min("nth").alias("from"), F.max("nth").alias("to"), F.min("origin").alias("origin"), F.max("origin.end").alias("end")
    ).select("seed", "same", "from", "to", F.col("origin").dropFields("end").alias("origin"), "end")


def equal_runs(documents: DataFrame, size: int, keep: Keep) -> DataFrame:
    """Places of all runs of ``size`` words or more that occur in several rows, each with its ``passage``.

    ``documents`` has (doc_id, _row, text). A run is traced to the first row with the same words; both places
    have the same ``passage``. Windows are compared by their hashes, and groups of equal windows only once.
    """
    seeds = documents.select(F.explode(_per_text(text_seeds, T.ArrayType(T.LongType()), F.col("text"), size)).alias("seed"))
    groups = documents.select("doc_id", "_row", F.inline(_per_text(text_windows, WINDOWS, F.col("text"), size)))
    several = keep(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"))
    if several.count() <= BROADCAST_ROWS:
        several = F.broadcast(several)
    groups = keep(groups.join(several, "seed").withColumn("same", F.xxhash64("windows")))
    sizes = groups.select("seed", "same").distinct().groupBy("seed").agg(F.count("*").alias("size"))
    crowded = keep(sizes.where(F.col("size") > CROWDED).select("seed"))
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    runs = keep(_runs_of_few(_different(groups.join(crowded, "seed", "left_anti"))).union(
        _runs_of_many(_different(groups.join(crowded, "seed", "left_semi")), keep)
    ))
    copies = keep(groups.join(runs, ["seed", "same"]).where(F.col("_row") != F.col("origin._row")).select(
        "doc_id", "_row", F.col("starts")[F.col("from")].cast("long").alias("start"),
        F.col("ends")[F.col("to")].cast("long").alias("end"), (F.col("word") + F.col("from")).alias("word"),
        (F.col("to") - F.col("from") + size).cast("long").alias("n_words"), "origin", F.col("end").alias("_end"),
        F.xxhash64("origin._row", "origin.word", "to", "from").alias("passage"),
    ))
    return copies.drop("origin", "_end").union(copies.select(
        "origin.doc_id", "origin._row", F.col("origin.start").cast("long"), F.col("_end").cast("long"), "origin.word",
        "n_words", "passage",
    ).distinct())


def _similar(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets have the Jaccard similarity ``similarity`` or more."""
    def side(name: str) -> DataFrame:
        return shingles.select(F.col("hash").alias(name), F.col("shingles").alias(f"_{name}"))

    shared = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(
        shared >= similarity * (F.size("_a") + F.size("_b") - shared)
    ).select("a", "b")


def colliding_paragraphs(bands: DataFrame, keep: Keep) -> DataFrame:
    """(hash, band, size) for each band value that different paragraphs of ``bands`` (hash, bands) share.

    Most band values occur in one paragraph only. They are told from the others by two bytes of the
    hashes, other ones for each band, so that little is shuffled; what is left is compared in full.
    """
    entries = bands.select("hash", F.posexplode("bands").alias("nth", "band"))
    tag = F.shiftright(F.xxhash64("hash", "nth"), 48)
    several = keep(
        entries.groupBy("band").agg(F.min(tag).alias("least"), F.max(tag).alias("most")).where("least < most").select("band")
    )
    if several.count() <= BROADCAST_ROWS:
        several = F.broadcast(several)
    shared = keep(entries.join(several, "band").select("hash", "band").distinct())
    return keep(shared.join(shared.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"))


def _may_be_similar(a: Column, b: Column, elements: Column, similarity: float) -> Column:
    """Whether the sketches ``a`` and ``b`` of two sets of ``elements`` elements in total allow the ``similarity``.

    Sets of m and n elements with similarity s differ in (1 - s) / (1 + s) * (m + n) elements at most, so no
    similar pair is lost.
    """
    differing = sum(F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64))
    return differing <= (1 - similarity) / (1 + similarity) * elements + 1e-9


def close_pairs(shared: DataFrame, sketched: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) that share a band value, without those whose sketches rule out the ``similarity``.

    ``sketched`` has (hash, n_words, sketch).
    """
    groups = shared.select("hash", "band").join(sketched, "hash").groupBy("band").agg(
        F.collect_list(F.struct("hash", (F.col("n_words") - SHINGLE + 1).alias("size"), "sketch")).alias("members")
    )
    pairs = groups.select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    a, b = F.col("a"), F.col("b")
    close = _may_be_similar(a["sketch"], b["sketch"], a["size"] + b["size"], similarity)
    return pairs.where((a["hash"] < b["hash"]) & close).select(
        a["hash"].alias("a"), b["hash"].alias("b")
    ).distinct()


def similar_paragraphs(
    shared: DataFrame, shingles: DataFrame, sketched: DataFrame, keep: Keep, similarity: float = SIMILARITY
) -> DataFrame:
    """(node, component) for paragraphs that are linked by similarity.

    ``shared`` has the (hash, band, size) of those that collide, ``shingles`` their (hash, shingles) and
    ``sketched`` their (hash, sketch).

    Of the paragraphs that share a band value, one is first compared with all others: that which
    collides with most. A paragraph that does not come into its component may still be linked to
    any other, unless too few of its shingles occur in another paragraph to reach the similarity.
    Those that can be are compared with a second one, and then with all that are still in other
    components, unless their sketches show that they differ too much. So no link is missed, and in a
    large group of near copies few pairs are compared.
    """
    weights = keep(shared.groupBy("hash").agg(F.sum("size").alias("weight")))
    leaders = shared.join(weights, "hash").groupBy("band").agg(F.max(F.struct("weight", "hash"))["hash"].alias("leader"))
    members = keep(shared.select("band", "hash").join(leaders, "band"))
    stars = members.where("hash <> leader").select(F.col("leader").alias("a"), F.col("hash").alias("b")).distinct()
    links = keep(_similar(stars, shingles, similarity))
    joined = connected_components(links)

    def component(of: str) -> DataFrame:
        return joined.select(F.col("node").alias(of), F.col("component").alias(f"{of}_component"))

    located = keep(
        members.where("hash <> leader").join(component("hash"), "hash", "left")
        .join(component("leader"), "leader", "left").select(
            "band", "hash", F.coalesce("hash_component", "hash").alias("own"),
            F.coalesce("leader_component", "leader").alias("main"),
        )
    )
    unsettled = located.join(located.where("own <> main").select("band").distinct(), "band", "left_semi")
    terms = shingles.join(unsettled.select("hash").distinct(), "hash", "left_semi").select(
        "hash", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    common = terms.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    counts = terms.join(common, "shingle").groupBy("hash").agg(F.first("size").alias("size"), F.count("*").alias("common"))
    # Sets of sizes m and n with similarity s have s / (1 + s) * (m + n) elements in common.
    share = similarity / (1 + similarity) - 1e-9
    able = keep(unsettled.join(counts.where(F.col("common") >= share * (1 + similarity) * F.col("size")), "hash"))
    # The paragraph with the least wording of its own is the likeliest source of the others.
    sources = able.groupBy("band").agg(
        F.max(F.struct(F.col("common") / F.col("size"), "hash", "own")).alias("source")
    )
    stars = able.join(sources, "band").where("own <> source.own").select(
        F.col("source.hash").alias("a"), F.col("hash").alias("b")
    ).distinct()
    links = keep(links.union(_similar(stars, shingles, similarity)))
    joined = connected_components(links)
    able = keep(able.drop("own", "main").join(component("hash"), "hash", "left").withColumn(
        "own", F.coalesce("hash_component", "hash")
    ).drop("hash_component").join(sketched.select("hash", "sketch"), "hash"))
    sizes = able.groupBy("band", "own").count().groupBy("band").agg(F.max(F.struct("count", "own"))["own"].alias("main"))
    others = able.select(
        "band", F.col("hash").alias("b"), "own", *(F.col(name).alias(f"_{name}") for name in ("size", "common", "sketch"))
    )
    rest = able.join(sizes, "band").where("own <> main").select(
        "band", F.col("hash").alias("a"), F.col("own").alias("_own"), "size", "common", "sketch"
    ).join(others, "band").where(
        (F.col("own") != F.col("_own")) & (F.least("common", "_common") >= share * (F.col("size") + F.col("_size")))
        & _may_be_similar(F.col("sketch"), F.col("_sketch"), F.col("size") + F.col("_size"), similarity)
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return connected_components(links.union(_similar(rest, shingles, similarity)))


def _merged(places: DataFrame, *keys: str) -> DataFrame:
    """``places`` with ``_run``, the least place (word, passage) of those it overlaps with, per ``keys``."""
    own = Window.partitionBy(*keys).orderBy("word", "passage")
    before = F.max(F.col("word") + F.col("n_words")).over(own.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("word") >= before), F.struct("word", "passage"))
    return places.withColumn("_begins", begins).withColumn(
        "_run", F.last("_begins", ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_begins")


def repeated_paragraphs(
    documents: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY, anywhere: bool = False
) -> DataFrame:
    """A row for each passage that occurs again: its place, its ``passage_id`` and ``removed``.

    ``documents`` has ``doc_id`` and ``text``. Of each group of similar paragraphs, the one with the
    least ``doc_id`` and start is kept and the others are marked as removed. Kept paragraphs that
    overlap are one passage, and so are their copies where these overlap. NULL texts and shorter
    passages never appear. Of repeated rows, all but one count as repeats. With ``anywhere``, runs of
    ``least_words`` words that recur word for word in another row are passages too, wherever they begin and end.
    """
    def paragraphs(bands: int) -> Column:
        return F.inline(_paragraphs(F.col("text"), least_words, bands, similarity))

    spark, result = documents.sparkSession, output_dir(documents.sparkSession, "repeated-passages")
    # Repeated rows are told apart by a number.
    numbered = documents.select("doc_id", F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("_row"), "text")
    with scratch_tables(spark) as keep:
        runs = None
        if anywhere:
            with scratch_tables(spark) as briefly:
                runs = keep(equal_runs(numbered, max(least_words, SHINGLE), briefly))
        with scratch_tables(spark) as briefly:
            found = briefly(numbered.select("doc_id", "_row", paragraphs(bands_for(similarity))).drop("shingles"))
            shared = colliding_paragraphs(found.select("hash", "bands"), keep)
            sketched = keep(found.select("hash", "n_words", "sketch").join(
                shared.select("hash").distinct(), "hash", "left_semi"
            ).dropDuplicates(["hash"]))
            places = keep(found.drop("bands", "sketch"))
        pairs = keep(close_pairs(shared.where(F.col("size") <= CROWDED), sketched, similarity))
        crowded = shared.where(F.col("size") > CROWDED)
        compared = pairs.select(F.explode(F.array("a", "b")).alias("hash")).union(crowded.select("hash")).distinct()
        # Of equal paragraphs, one is read again for its shingles, or all those in rows of the same id.
        colliding = places.join(compared, "hash", "left_semi")
        chosen = keep(colliding.groupBy("hash").agg(F.min(F.struct(F.xxhash64("doc_id").alias("_id"), "word")).alias("_at")).select("hash", "_at.*"))
        named = documents.select(F.xxhash64("doc_id").alias("_id"), "text")
        if chosen.count() <= BROADCAST_ROWS:
            named = named.join(F.broadcast(chosen.select("_id").distinct()), "_id", "left_semi")
            chosen = F.broadcast(chosen)
        shingles = keep(named.select("_id", paragraphs(0)).join(
            chosen, ["hash", "_id", "word"]
        ).select("hash", F.array_distinct("shingles").alias("shingles")).dropDuplicates(["hash"]))
        links = similar_paragraphs(crowded, shingles, sketched, keep, similarity).select("node", "component")
        linked = connected_components(_similar(pairs, shingles, similarity).union(links))
        _passages(places, linked, runs, keep).write.parquet(result)
    return spark.read.parquet(result)


def _passages(places: DataFrame, linked: DataFrame, runs: DataFrame | None, keep: Keep) -> DataFrame:
    """The rows of ``repeated_paragraphs`` for paragraphs at ``places`` with the links between them, and for ``runs``."""
    places = keep(places.join(linked, F.col("hash") == F.col("node"), "left").select(
        "doc_id", "_row", "start", "end", "word", "n_words", F.coalesce("component", "hash").alias("passage")
    ))
    repeated = places.groupBy("passage").count().where("count > 1").select("passage")
    places = keep(places.join(repeated, "passage"))
    if runs is not None:
        places = places.unionByName(runs)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "word", "n_words", "start", "end")
    groups = places.groupBy("passage").agg(F.min(order).alias("_first"))
    # What overlaps with the kept paragraph is no copy of it.
    copies = keep(places.join(groups, "passage").where(
        (F.col("_row") != F.col("_first._row")) | (F.col("word") >= F.col("_first.word") + F.col("_first.n_words"))
    ))
    kept = keep(_merged(
        copies.dropDuplicates(["passage"]).select("passage", "_first.*"), "_row"
    ).withColumn("passage_id", F.col("_run.passage")))
    removed = _merged(copies.drop("_first").join(kept.select("passage", "passage_id"), "passage"), "_row", "passage_id")

    def passages(rows: DataFrame, are_removed: bool) -> DataFrame:
        return rows.groupBy("_row", "passage_id", "_run").agg(
            F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("n_words")) - F.min("word")).alias("n_words"),
        ).select("doc_id", "start", "end", "n_words", "passage_id", F.lit(are_removed).alias("removed"))

    return passages(kept, False).unionByName(passages(removed, True))
