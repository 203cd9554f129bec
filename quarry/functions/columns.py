"""Column-level building blocks shared by the jobs."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "WHITE_SPACE", "ascii_lower", "band_of_total", "degree_class", "epoch_utc_date", "fingerprint_key",
    "flag_above", "flag_keywords", "fold_accents", "hash_uniform", "hex_byte", "log_bucket",
    "log_value", "parse_long", "percent", "plain_number", "seeded_uniform", "strip_space", "tokens", "utc_date",
    "year_start",
]

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


# White-space characters, as matched by the regular expression class \s.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of every kind (tabs included)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_long(c: Column) -> Column:
    """A decimal integer (optional sign, ASCII digits only) as BIGINT; NULL if the text is not
    one (decimals, exponents, hex, other digits) or does not fit 64 bits.

    The pattern is needed since ``try_cast`` overlooks control characters around a number.
    """
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def hash_uniform(text: Column) -> Column:
    """A uniform value in [0, 1): the first 8 hex digits of MD5(text) as an integer over 2^32.

    It depends on the text alone, so it is the same however the data is partitioned.
    """
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return head / F.lit(4294967296.0)


def seeded_uniform(seed: int | str, key: Column) -> Column:
    """``hash_uniform`` of the text ``'<seed>:<key>'``."""
    return hash_uniform(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def epoch_utc_date(seconds: Column) -> Column:
    """Calendar date in UTC of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int"))


def year_start(year: Column) -> Column:
    """The first day of a year, for reports that place whole years on a time axis."""
    return F.make_date(year, F.lit(1), F.lit(1))


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


# Separators of the full-text tokenizer: every ASCII character that is not a letter or digit.
_TOKEN_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokens(c: Column) -> Column:
    """Tokens of a text: maximal runs of ASCII letters, ASCII digits and non-ASCII characters.

    ASCII letters are lower-cased; a NULL text gives NULL.
    """
    parts = F.split(ascii_lower(c), _TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: t != F.lit(""))


def hex_byte(c: Column, pos: int) -> Column:
    """Integer value of the two hex digits at 1-based ``pos``; NULL if they are not hex."""
    pair = F.substring(F.upper(c), pos, 2)
    return F.when(pair.rlike("^[0-9A-F]{2}$"), F.conv(pair, 16, 10).cast("int"))


def log_value(total: Column) -> Column:
    """0 for a total of 0, else its natural logarithm."""
    return F.when(total == 0, F.lit(0.0)).otherwise(F.ln(total.cast("double")))


def log_bucket(total: Column, classes: int = 8) -> Column:
    """Logarithmic colour class: min(floor(log value) + 1, classes)."""
    return F.least(F.floor(log_value(total)).cast("int") + 1, F.lit(classes))


def band_of_total(total: Column) -> Column:
    """Size band of a count: below 10, below 100, below 500, or 500 and more."""
    return (
        F.when(total < 10, "0 to 9")
        .when(total < 100, "10 to 99")
        .when(total < 500, "100 to 499")
        .otherwise("500 or more")
    )


def degree_class(degree: Column) -> Column:
    """'low' up to degree 3, 'middle' for 4 and 5, 'high' from 6."""
    return F.when(degree <= 3, "low").when(degree <= 5, "middle").otherwise("high")


def plain_number(text: Column) -> Column:
    """The value of a text that is, trimmed, a plain decimal number; NULL for any other text, such
    as '$45', '1,299.00', 'n/a' or ''."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), t.try_cast("double"))


def flag_above(text: Column, threshold: float = 100.0) -> Column:
    """1 if the text is a plain number above ``threshold``, 0 if it is one not above, else NULL."""
    return (plain_number(text) > F.lit(threshold)).cast("int")


def flag_keywords(text: Column, words: tuple[str, ...] = ("discount", "offer", "sale")) -> Column:
    """1 if the lower-cased text contains any of ``words`` as a substring, else 0; NULL stays NULL."""
    low = F.lower(text)
    hit = F.lit(False)
    for w in words:
        hit = hit | low.contains(w)
    return F.when(text.isNotNull(), hit.cast("int"))


def _accent_table() -> tuple[str, str]:
    """Letters with diacritics and the letter each decomposes to (Unicode NFD), in lower case."""
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and ch.isalpha() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


_ACCENTED, _UNACCENTED = _accent_table()


def fold_accents(c: Column) -> Column:
    """Replace accented letters by their base letter, lower-cased."""
    return F.translate(c, _ACCENTED, _UNACCENTED)


def fingerprint_key(c: Column) -> Column:
    """Bigram fingerprint of a value: its sorted distinct 2-character substrings, joined.

    The value is lower-cased, accent-folded and stripped of everything but letters and digits;
    a cleaned value shorter than 2 characters is its own key.
    """
    cleaned = F.regexp_replace(fold_accents(F.lower(c)), r"[^\p{L}\p{N}]", "")
    n = F.length(cleaned)
    grams = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(cleaned, i, 2))
    return F.when(n < 2, cleaned).otherwise(F.array_join(F.array_sort(F.array_distinct(grams)), ""))


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """part * 100 / total, rounded half away from zero; NULL when total is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), total), digits)
