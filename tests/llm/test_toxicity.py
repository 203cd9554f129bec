"""Toxicity scores on texts made up for the test; the insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from quarry.llm import toxicity
from quarry.llm.words import mixed

INSULTS = ["grumblefot", "snarvelik", "wuzzlepog"]


def texts(seed: int, rows: int) -> list[tuple[int, str, int]]:
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeioustrnl", k=pick.randint(2, 8))) for _ in range(400)]
    found = []
    for i in range(rows):
        text, toxic = pick.choices(words, k=pick.randint(5, 200)), i % 5 == 0
        if toxic:
            text[pick.randrange(len(text))] = pick.choice(INSULTS)
        found.append((i, " ".join(text), int(toxic)))
    return found


def test_held_out_texts_and_misspellings_are_told_apart(spark):
    rows = texts(1, 600)
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(1, None), (None, 1), (3, None), (5, 0), (5, 0)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(known.select("text", "doc_id"), known.select("doc_id", "toxic").union(odd))
    new = [(r[0], r[1], r[2]) for r in rows[400:]]
    new += [(900, "some rest in a Grumbelfot.", 1), (901, None, 0), (902, "", 0), (903, " ?! ", 0), (904, f"{rows[1][1]} " * 300, 0)]
    frame = spark.createDataFrame(new, "doc_id long, text string, toxic int")
    found = frame.select("doc_id", "toxic", toxicity.toxicity_score("text", model).alias("score")).collect()
    assert len(found) == len(new) and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in found) >= 0.97 * len(found)
    scores = {r.doc_id: r.score for r in found}
    assert scores[900] >= 0.7 and scores[901] == scores[902] == scores[903] == 0 and scores[904] < 0.7


def test_nothing_is_toxic_without_an_example(spark):
    clean = spark.createDataFrame([(1, "good words", 0)], "doc_id long, text string, toxic int")
    for rows in (clean, clean.limit(0)):
        model = toxicity.fit_toxicity(rows, rows)
        assert clean.select(toxicity.toxicity_score("text", model)).first()[0] == 0


def test_words_have_the_ngrams_of_their_letters():
    bags = toxicity.subword_bags(pa.array(["Ab, ab été", "é"], pa.large_string()))

    def bucket(gram: bytes) -> int:
        value = 0
        for byte in gram:
            value = (value * 0x100000001B3 + byte) % 2**64
        return int(mixed(np.array([value + len(gram)], np.uint64))[0]) % toxicity.BUCKETS

    expected = []
    for word in ("ab", "été", "é"):
        padded = f" {word} ".encode()
        expected.append(sorted(bucket(padded[i : i + n]) for n in toxicity.GRAMS for i in range(len(padded) - n + 1)))
    found = [sorted(bags.buckets[bags.gram_words == word].tolist()) for word in range(3)]
    assert sorted(found) == sorted(expected)
    assert len(bags.rows) == 3
