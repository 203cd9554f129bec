"""Text quality rules as a cascade of native conditions.

A text is rejected by the first rule that applies, and later rules are not evaluated for it. Rules
therefore run in the order that rejects most per second, estimated on a sample. The order changes
how long a run takes, never which texts are kept.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import split_words

REPEAT_WORDS = 8


class Rule(NamedTuple):
    """A name and the condition under which a text is rejected; NULL does not reject."""

    name: str
    rejects: Column


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, size: int = REPEAT_WORDS) -> Column:
    """Number of words in runs of ``size`` words that occur twice or more in the array ``words``."""
    def covered(runs: Column) -> Column:
        def same(run: Column, i: Column) -> Column:
            before, after = F.get(runs, i - 1), F.get(runs, i + 1)
            return F.coalesce(run["hash"] == before["hash"], F.lit(False)) | F.coalesce(
                run["hash"] == after["hash"], F.lit(False)
            )

        def add(done: Column, at: Column) -> Column:
            return F.struct(
                (at + size).alias("end"), (done["n"] + at + size - F.greatest(done["end"], at)).alias("n")
            )

        starts = F.sort_array(F.transform(F.filter(runs, same), lambda run: run["at"]))
        return F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), add)["n"]

    def of_runs(hashes: Column) -> Column:
        numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _let(F.sort_array(numbered), covered)
        )

    def of_words(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - size + 1)
        return _let(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, size))), of_runs)

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) > size, _let(hashes, of_words)).otherwise(0)


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts over the whole text, all zero for NULL and empty texts.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and ``n_repeat_words``
    (see ``repeated_words``). Columns of the same names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = documents.withColumns({
        "_words": split_words(F.col(text)),
        "_lines": F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]")),
    })
    return split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


def standard_rules(text: str = "text") -> list[Rule]:
    """Rules for prose in any alphabetic language, over ``text`` and the columns of ``with_measures``."""
    words, whole = F.col("n_words"), F.col(text)

    def share(pattern: str, of: Column, most: float) -> Column:
        return F.regexp_count(whole, F.lit(pattern)) > most * of

    return [
        Rule("odd word length", ~F.try_divide("word_chars", words).between(2, 15)),
        Rule("symbols", F.col("n_symbols") > 0.1 * words),
        Rule("repeated lines", F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        Rule("capitals", share(r"\p{Lu}{2,}", words, 0.3)),
        Rule("exclamations", share(r"[!?]{2,}", words, 0.1)),
        Rule("words without letters", share(r"(?<![^ \t-\r])[^\p{L} \t-\r]+(?![^ \t-\r])", words, 0.3)),
        Rule("stuttering", share(r"(?<![^ \t-\r])([^ \t-\r]+)(?= \1(?![^ \t-\r]))", words, 0.2)),
        Rule("bullets", share(r"(?m)^[ \t]*[-*•]", F.col("n_lines"), 0.9)),
        Rule("cut off lines", share(r"(?m)(?:\.\.\.|…)[ \t]*$", F.col("n_lines"), 0.3)),
    ]


def ordered(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by texts rejected per second on the rows of ``sample``, which is run once per rule."""
    sample = sample.persist()
    try:
        def seconds(condition: Column) -> tuple[float, int]:
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            return time.perf_counter() - began, rejected

        seconds(F.lit(True))  # fills the cache
        idle = seconds(F.lit(True))[0]
        worth = {}
        for rule in rules:
            took, rejected = seconds(rule.rejects)
            worth[rule.name] = rejected / max(took - idle, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects a row, else NULL."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, rule.name).otherwise(verdict)
    return verdict
