"""Finds credentials in texts with native column functions.

Strong candidates are reported wherever they stand: assignments to names such as ``password``,
access identifiers, and long hexadecimal numbers. Weak candidates (user names, service addresses
and values that only look random) mean little alone. They are joined by distance within each text
and reported when a secret and something that says what it opens stand close together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
SCOPE = 200  # characters between the parts of one credential, at most

# Kind, pattern, group that must have the least number of characters. Strong kinds come first.
STRONG = [
    ("assign", ASSIGNED, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
]
WEAK = [
    ("login", r"""\b(?i:user(?:name|_?id)?|login|client_?id|account(?:_?id)?)["']?\x20*[:=]\x20*["']?(?![a-z0-9]+://)([A-Za-z0-9@+_.-]+)""", 1, 3),
    ("endpoint", r"""\b(?:https?|ftp|ssh|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
    # Mixed letters and digits. With a slash it may be a path, unless it has a usual length of keys or their padding.
    ("value", r"""(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/]*+[0-9])(?=[a-z0-9+/]*+[A-Z])(?:[A-Za-z0-9+]{20,}+={0,2}|[A-Za-z0-9+/]{40}|[A-Za-z0-9+/]{20,}+={1,2})(?![A-Za-z0-9+/=_-])""", 0, 20),
]
SECRETS = ("assign", "hex", "value")
BLOCK = 128  # matches that are handled together, so that time grows in proportion to their number
KINDS = [kind for kind, *_ in STRONG + WEAK]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once and not again for every item it is used on."""
    return F.get(F.transform(F.array(value), use), 0)


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items; one empty array for none."""
    def cut(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / BLOCK).cast("int"))
        return F.transform(numbers, lambda n: F.slice(items, n * BLOCK + 1, BLOCK))

    return _once(items, cut)


def _near(spans: Column, others: Column, scope: int, test: Callable[[Column, Column], Column], wanted: bool = True) -> Column:
    """Those of ``spans``, sorted and apart, for which ``test`` holds with one of ``others``, or with none.

    Only spans at most ``scope`` characters apart are compared.
    """
    def close(block: Column, others: Column) -> Column:
        first, last = F.get(block, 0)["start"] - scope, F.get(block, F.size(block) - 1)["end"] + scope
        return F.struct(block.alias("own"), F.filter(others, lambda b: (b["start"] <= last) & (b["end"] >= first)).alias("others"))

    return _once(others, lambda others: F.flatten(F.transform(
        F.transform(_blocks(spans), lambda block: close(block, others)),
        lambda both: F.filter(both["own"], lambda a: F.exists(both["others"], lambda b: test(a, b)) == wanted),
    )))


def _spans(text: str, order: int, pattern: str, group: int, least: int) -> Column:
    """All matches of ``pattern`` as structs (start, kind, end) in code points, end exclusive.

    The pieces between the matches, as ``split`` gives them, say where each match begins.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    nothing = F.array().cast("array<struct<start:int,kind:int,end:int,size:int>>")

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        size = F.length(F.regexp_extract(piece["match"], pattern, group))
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), size.alias("size"))
        return F.struct(F.coalesce(end, start).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def length(total: Column, piece: Column) -> Column:
        return total + F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    blocks = F.transform(_blocks(pieces), lambda block: F.struct(
        block.alias("pieces"), F.aggregate(block, F.lit(0), length).alias("length")
    ))
    def placed_in(blocks: Column) -> Column:
        begins = F.aggregate(
            blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(F.element_at(done, -1) + block["length"]))
        )
        return F.flatten(F.zip_with(blocks, F.slice(begins, 1, F.size(blocks)), lambda block, begin: F.aggregate(
            block["pieces"], F.struct(begin.alias("at"), nothing.alias("spans")), place
        )["spans"]))

    placed = _once(blocks, placed_in)
    kept = F.transform(F.filter(placed, lambda s: s["size"] >= least), lambda s: s.dropFields("size"))
    return F.when(F.col(text).rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def with_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns ``strong`` and ``secrets``, arrays of (start, kind, end).

    ``strong`` has the strong candidates; ``secrets`` also has the weak ones that belong to a
    credential: a secret and a login, access identifier or endpoint at most ``SCOPE`` characters
    apart. ``kind`` is a position in ``KINDS``. Both are sorted by start, then kind, and empty for
    NULL. Matches of one kind never overlap; those of different kinds may. Columns of the same
    names are replaced.
    """
    parts = documents.drop("strong", "secrets").withColumns({
        f"_{kind}": _spans(text, i, *rule) for i, (kind, *rule) in enumerate(STRONG + WEAK)
    })
    secret = F.concat(*[f"_{kind}" for kind in KINDS if kind in SECRETS])
    opened = F.concat(*[f"_{kind}" for kind in KINDS if kind not in SECRETS])

    def apart(a: Column, b: Column) -> Column:
        return (a["start"] <= b["end"] + SCOPE) & (b["start"] <= a["end"] + SCOPE) & (
            (a["end"] <= b["start"]) | (b["end"] <= a["start"])
        )

    def near(kind: str) -> Column:
        return _near(F.col(f"_{kind}"), F.col("_opened" if kind in SECRETS else "_secret"), SCOPE, apart)

    # What looks random inside an address is a part of it.
    parts = parts.withColumn("_value", _near(
        F.col("_value"), F.col("_endpoint"), 0, lambda a, b: (b["start"] <= a["start"]) & (a["end"] <= b["end"]), False
    ))
    strong = F.array_sort(F.concat(*[f"_{kind}" for kind, *_ in STRONG]))
    linked = parts.withColumns({"_secret": secret, "_opened": opened, "strong": strong}).withColumn(
        "secrets", F.array_sort(F.concat("strong", *[near(kind) for kind, *_ in WEAK]))
    )
    return linked.drop("_secret", "_opened", *[f"_{kind}" for kind in KINDS])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    ), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span, or group of overlapping spans, replaced by ``mark``."""
    def cut(done: Column, span: Column, part: Column) -> Column:
        kept = F.substring(part["text"], done["at"] - part["begin"] + 1, span["start"] - done["at"])
        clear = F.when(span["start"] >= done["at"], F.concat(done["text"], kept, F.lit(mark))).otherwise(done["text"])
        return F.struct(clear.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    def clean(part: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), part["begin"].alias("at"))
        return F.aggregate(part["spans"], start, lambda done, span: cut(done, span, part))["text"]

    # The text is cut at the ends of blocks of spans first: to take a part of a long text is slow.
    blocks = _blocks(spans)
    begins = F.aggregate(blocks, F.array(F.lit(0)), lambda done, block: F.concat(done, F.array(
        F.greatest(F.element_at(done, -1), F.array_max(F.transform(block, lambda span: span["end"])))
    )))
    parts = F.transform(F.arrays_zip(blocks.alias("spans"), begins.alias("begin"), F.slice(begins, 2, F.size(blocks)).alias("end")), lambda part: F.struct(
        part["spans"].alias("spans"), part["begin"].alias("begin"),
        F.substring(text, part["begin"] + 1, F.coalesce(part["end"] - part["begin"], F.length(text))).alias("text"),
    ))
    joined = F.array_join(F.transform(parts, lambda part: F.when(part["spans"].isNull(), part["text"]).otherwise(clean(part))), "")
    return F.when(F.size(spans) > 0, joined).otherwise(text)
