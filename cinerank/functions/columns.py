"""Column expressions shared by the operators.

All are built from Spark SQL built-ins, so they stay inside whole-stage
code generation (higher-order functions excepted) and never call Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instants above this are epoch milliseconds rather than seconds.
MILLIS_THRESHOLD = 10 ** 11

# Genre names used by the statistics job and the genre index, matched as
# case-insensitive substrings of a movie's genres text.
GENRES = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary",
          "Drama", "Family", "Fantasy", "Foreign", "History", "Horror", "Music",
          "Mystery", "Romance", "Science", "Tv", "Thriller", "War", "Western"]

# Matches a token: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Normalise an instant to epoch seconds; millisecond values are floored."""
    c = col_(ts)
    millis = ((c - F.pmod(c, F.lit(1000))) / F.lit(1000)).cast("long")
    return F.when(c > F.lit(MILLIS_THRESHOLD), millis).otherwise(c)


def utc_date(seconds: str | Column) -> Column:
    """Calendar date of an epoch-seconds instant in UTC, independent of the
    session time zone."""
    days = F.floor(col_(seconds) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def year_month(seconds: str | Column) -> Column:
    """``yyyyMM`` as an int for an epoch-seconds instant, in UTC."""
    d = utc_date(seconds)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def round6(c: str | Column) -> Column:
    """Scores are compared at six decimals."""
    return F.round(col_(c), 6)


def java_string_hash(s: str | Column) -> Column:
    """The 32-bit Java ``String.hashCode`` of a string.

    ``h = 31 * h + unit`` over UTF-16 code units, wrapping to a signed
    32-bit integer.  Computed on the JVM: the string is encoded as UTF-16BE,
    each 4-hex-digit group is one code unit, and the fold keeps ``h``
    modulo 2^32 before mapping it to the signed range.
    """
    hexed = F.hex(F.encode(col_(s), "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    idx = F.sequence(F.lit(0), n_units - 1)
    idx = F.when(n_units > 0, idx).otherwise(F.array().cast("array<int>"))
    unsigned = F.aggregate(
        idx, F.lit(0).cast("long"),
        lambda acc, i: F.pmod(
            acc * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("long"),
            F.lit(4294967296)))
    return F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)) \
        .otherwise(unsigned).cast("long")


def tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of letters and digits; an empty array for
    null or token-free text."""
    t = F.regexp_extract_all(F.lower(col_(text)), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(t, F.array().cast("array<string>"))


def first_word(s: str | Column) -> Column:
    """Text up to the first space (the whole text if it has none)."""
    return F.substring_index(col_(s), " ", 1)


def half_star_bin(score: str | Column) -> Column:
    """Histogram index ``floor(score / 0.5 + 0.5)``; 1..10 are the bins
    0.5 .. 5.0."""
    return F.floor(col_(score) / F.lit(0.5) + F.lit(0.5)).cast("int")
