"""Column expressions shared by every cleaning, loading and reporting step.

All of them are built from JVM-side Spark functions, so they stay inside
whole-stage code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters removed by ``strip``: tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break
# space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder texts that mean "no value" in the raw logs, compared after stripping
# and lower-casing.
SENTINELS = ("", "n/a", "none")

# Largest value of an unsigned 32-bit integer: ages, ranks and counts are kept
# only up to it.
UINT32_MAX = 4294967295

ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` keeps tabs)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def nullify_sentinel(c: Column | str) -> Column:
    """Strip text; empty text, ``n/a`` and ``none`` in any case become NULL."""
    s = strip(c)
    return F.when(~F.lower(s).isin(*SENTINELS), s)


def blank_to_null(c: Column | str, strip_first: bool = True) -> Column:
    """Strip text and turn empty text into NULL, keeping ``N/A`` and ``None``.

    With ``strip_first=False`` the emptiness test runs on the unstripped text, so
    white-space-only text ends up as an empty string.
    """
    s = strip(c)
    if strip_first:
        return F.nullif(s, F.lit(""))
    return F.when(col_(c) != F.lit(""), s)


def title(c: Column | str) -> Column:
    """Title-case text: a letter after a non-letter, non-digit (or at the start)
    becomes upper case, every other letter lower case. ``saint-denis`` gives
    ``Saint-Denis``; ``2nd`` stays ``2nd``."""
    text = col_(c)
    pieces = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]*[^\p{L}\p{N}]?)"), 1)
    cased = F.transform(
        pieces, lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))
    )
    # Text of letters, digits and single spaces is what ``initcap`` handles the
    # same way, without splitting into an array.
    simple = text.rlike(r"^[\p{L}\p{N}]+( [\p{L}\p{N}]+)*$")
    return F.when(simple, F.initcap(text)).when(text.isNotNull(), F.array_join(cased, ""))


def digits_to_long(c: Column | str, upper: int | None = None) -> Column:
    """The integer value of text made only of ASCII digits, else NULL.

    Values above ``upper`` (when given) or beyond the 64-bit range are NULL too.
    """
    text = col_(c)
    value = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
    if upper is not None:
        value = F.when(value <= F.lit(upper), value)
    return value


def uint(c: Column | str, strict: bool = False, assume_stripped: bool = False) -> Column:
    """Unsigned 32-bit integer from stripped text; anything else is NULL.

    ``strict=True`` raises on a bad value instead, as a strict cast would.
    """
    text = col_(c) if assume_stripped else strip(c)
    value = digits_to_long(text, UINT32_MAX)
    if strict:
        return F.when(text.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("not an unsigned integer: "), text)).cast("long")
        )
    return value


def yes_no(c: Column | str, assume_stripped: bool = False) -> Column:
    """1 for ``yes``, 0 for ``no`` (any case, any padding), else NULL."""
    v = F.lower(col_(c) if assume_stripped else strip(c))
    return F.when(v == "yes", F.lit(1)).when(v == "no", F.lit(0)).cast("int")


def parse_event_time(c: Column | str) -> Column:
    """Timestamp from text that is exactly ``yyyy-MM-ddTHH:mm:ssZ`` naming a real UTC
    time; any other text gives NULL. The session time zone must be UTC."""
    text = col_(c)
    return F.when(text.rlike(ISO_UTC_PATTERN), F.try_to_timestamp(text, F.lit(ISO_UTC_FORMAT)))


def date_key(ts: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a timestamp's date; NULL stays NULL."""
    return F.date_format(col_(ts), "yyyyMMdd").cast("int")


def release_id_from_url(url: Column | str) -> Column:
    """Release number after the last ``/`` of a URL when that text is only digits
    and fits a 64-bit integer, else NULL (``/12-Foo``, ``/``, ``?ref=`` give NULL)."""
    return digits_to_long(F.substring_index(col_(url), "/", -1))


def round_ratio(num: Column, den: Column, scale: int = 100) -> Column:
    """``num / den`` rounded half up to two decimals from the exact ratio.

    ``num`` and ``den`` are non-negative integers; ``scale`` multiplies the ratio
    first (100 gives a percentage). Integer arithmetic avoids binary rounding
    surprises: 201/200 gives exactly 1.01. NULL when ``den`` is 0 or NULL.
    """
    n = num.cast("long")
    d = F.when(den > 0, den.cast("long"))
    hundredths = F.call_function("div", F.lit(200 * scale) * n + d, F.lit(2) * d)
    return hundredths / F.lit(100.0)


def round_mean(total: Column, count: Column, divisor: int = 1) -> Column:
    """Mean ``total / (count * divisor)`` of non-negative integers, rounded half up
    to two decimals from the exact value."""
    return round_ratio(total, count.cast("long") * F.lit(divisor), scale=1)


def flag_count(c: Column | str, value: int = 1) -> Column:
    """Number of rows whose flag equals ``value``; NULL and other values count 0."""
    return F.sum(F.when(col_(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))).cast("long")


def hashed_unit(seed: int, *parts: Column | str) -> Column:
    """A repeatable draw in [0, 1) from a hash of the seed and row values.

    ``rand(seed)`` changes with the partition count, this does not.
    """
    h = F.xxhash64(F.lit(seed), *[col_(p) for p in parts])
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / F.lit(float(1 << 30))


def hashed_int(seed: int, n: int, *parts: Column | str) -> Column:
    """A repeatable integer draw in ``[0, n)`` from a hash of seed and row values."""
    h = F.xxhash64(F.lit(seed), *[col_(p) for p in parts])
    return F.pmod(h, F.lit(n)).cast("int")
