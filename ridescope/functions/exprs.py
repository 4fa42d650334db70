"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# The six service cities in their clean spelling.
CITY_NAMES = ("Amberport", "Norvale", "Quíntara", "Kestrel Bay", "Sunmere", "Tallowick")

# Accepted start-time text: date, ' ' or 'T', time, optional fraction, optional 'Z' or +/-hh:mm.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_days(start, end) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, floored (also when negative)."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def shift_days(ts, days: int) -> Column:
    """A timestamp moved back by ``days`` exact 24-hour days."""
    return F.timestamp_micros(F.unix_micros(col(ts)) - F.lit(int(days) * MICROS_PER_DAY))


def hours_between(start, end) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(MICROS_PER_HOUR))


def parse_utc_text(text) -> Column:
    """Parse start-time text to a UTC timestamp; anything malformed or impossible becomes null.

    A value without a zone is UTC; an offset or trailing Z is converted to UTC.
    """
    s = col(text)
    with_zone = F.when(s.rlike(ZONE_SUFFIX_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TIME_TEXT_PATTERN), with_zone.try_cast("timestamp"))


def parse_date_text(text) -> Column:
    """Parse 'yyyy-MM-dd' text to midnight UTC; malformed or impossible dates become null."""
    s = col(text)
    return F.when(s.rlike(DATE_TEXT_PATTERN), F.concat(s, F.lit(" 00:00:00Z")).try_cast("timestamp"))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def present(c, is_double: bool = True) -> Column:
    """True where a value is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) if is_double else c.isNotNull()


def city_match_key(c) -> Column:
    """Spelling-insensitive key for a city name: trimmed, lower case, accents and combining marks removed."""
    s = F.lower(F.trim(col(c)))
    s = F.regexp_replace(s, r"\p{M}", "")
    return F.translate(s, "áàâäãéèêëíìîïóòôöõúùûüñç", "aaaaaeeeeiiiiooooouuuunc")


def clean_city(c, names=CITY_NAMES) -> Column:
    """Map a raw city spelling to its clean name (trim, Unicode form, case); unknown names pass trimmed."""
    key = city_match_key(c)
    expr = None
    for name in names:
        target = _plain_key(name)
        expr = (F.when(key == F.lit(target), F.lit(name)) if expr is None
                else expr.when(key == F.lit(target), F.lit(name)))
    return expr.otherwise(F.trim(col(c)))


def _plain_key(name: str) -> str:
    import unicodedata
    decomposed = unicodedata.normalize("NFD", name.strip().lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def column_slug(value: str) -> str:
    """Column name for a category value: lower case, spaces to underscores, accents removed."""
    return _plain_key(value).replace(" ", "_")


EULER_GAMMA = 0.5772156649015329


def digamma_int(n) -> Column:
    """Digamma of a positive integer column: -gamma + H(n-1) up to 20, asymptotic series above."""
    n = col(n).cast("double")
    harmonic = [0.0]
    for i in range(1, 20):
        harmonic.append(harmonic[-1] + 1.0 / i)
    exact = F.element_at(F.array(*[F.lit(-EULER_GAMMA + h) for h in harmonic]), n.cast("int"))
    asym = F.log(n) - 1 / (2 * n) - 1 / (12 * n * n) + 1 / (120 * n * n * n * n) - 1 / (252 * F.pow(n, 6))
    return F.when(n <= 20, exact).otherwise(asym)


def digamma_value(n: int) -> float:
    """Digamma of a positive integer, in Python, for constants and tests."""
    if n <= 20:
        return -EULER_GAMMA + sum(1.0 / i for i in range(1, n))
    return math.log(n) - 1 / (2 * n) - 1 / (12 * n * n) + 1 / (120 * n ** 4) - 1 / (252 * n ** 6)
