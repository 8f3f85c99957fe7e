"""Column converters for raw feed text.

Every converter is a plain ``Column -> Column`` expression built from Spark
built-ins, so it runs inside whole-stage code generation on the executors.
Converters that can fail return a :class:`Converted` pair: the value and an
``ok`` flag that is NULL for NULL input, true when the text converts and false
when it does not.  Callers decide whether a failure rejects the row.

The accepted grammars follow Python's ``int()``, ``float()`` and
``str.strip()``, which is what the loader's original per-value helpers used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, in code-point order:
# tab, line feed, vertical tab, form feed, carriage return, U+001C to U+001F,
# space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Zero-width space U+200B and U+FEFF are not in the set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Decimal digits with single underscores between them.
_DIGITS = "[0-9]+(?:_[0-9]+)*"
# Integer text: optional sign and digits, white space around them.
INTEGER_PATTERN = rf"^[{WHITESPACE}]*[+-]?{_DIGITS}[{WHITESPACE}]*$"
# Float text: decimal or exponent notation, or nan, inf or infinity in any case; sign and white space as above.
FLOAT_PATTERN = (
    rf"^[{WHITESPACE}]*[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    rf"|(?i:nan|inf|infinity))[{WHITESPACE}]*$"
)
# Zone-less timestamp text as YYYY-MM-DDTHH:MM:SS, one or two digits after the year.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

NAN = float("nan")
INF = float("inf")


@dataclass(frozen=True)
class Converted:
    """A converted value and whether the raw text converted (NULL for NULL)."""

    value: Column
    ok: Column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space; NULL stays NULL.

    Inner white space and case are kept and all-blank text becomes ''.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))



def _converted(c: Column, value: Column) -> Converted:
    return Converted(value, F.when(c.isNotNull(), value.isNotNull()))


def _number(c: Column, type_name: str) -> Column:
    """Cast number text that may have white space around it and underscores in it.

    Most texts have neither and can be cast as they are; only where that fails
    is the text rewritten, which takes several times as long.
    """
    return F.coalesce(c.try_cast(type_name), F.regexp_replace(c, f"[_{WHITESPACE}]+", "").try_cast(type_name))


def clean_integer(c: Column | str, type_name: str = "bigint") -> Converted:
    """Read integer text into ``type_name``; values that overflow it fail."""
    c = _col(c)
    return _converted(c, F.when(c.rlike(INTEGER_PATTERN), _number(c, type_name)))


def integer_truth(c: Column | str) -> Converted:
    """Truth of integer text of any size: true when non-zero, false for zero."""
    c = _col(c)
    return _converted(c, F.when(c.rlike(INTEGER_PATTERN), c.rlike("[1-9]")))


def text_truth(c: Column | str) -> Column:
    """Python truthiness of text: non-empty is true, so '0' and 'false' are true."""
    return F.length(_col(c)) > 0


def _tiny_cutoff(places: int) -> float:
    """Smallest double whose exact value exceeds half a unit in the last place."""
    half = Fraction(5, 10 ** (places + 1))
    d = float(half)
    if Fraction(d) > half:
        return d
    return math.nextafter(d, INF)


def round_places(x: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals of its exact binary value.

    Ties go to even, as Python's ``float(f"{x:.{places}f}")`` does: 2.675 at
    two places is 2.67 because its binary value lies below 2.675.  Doubles
    that lie further apart than one unit in the last place stay as they are,
    as do NaN and infinities.  Others are scaled to units and rounded, unless
    the product's own error could hide on which side of a half it lies; only
    those few go through Spark's much slower ``format_number``, or, below one
    unit, are decided by an exact cutoff.
    """
    if places < 1:
        raise ValueError("places must be at least 1")
    v = _col(x)
    unit = 10.0 ** -places
    exact = places <= 22  # larger powers of ten are no doubles
    coarse = 2.0 ** (math.floor(math.log2(unit)) + 53) if exact else INF
    scaled = v * F.lit(10.0**places)
    nearest = F.rint(scaled)
    settled = F.abs(scaled - nearest) + F.abs(scaled) * F.lit(2.0**-53) < (0.5 if exact else 0.0)

    def from_text(x: Column) -> Column:
        tiny = F.signum(x) * F.when(F.abs(x) >= F.lit(_tiny_cutoff(places)), F.lit(unit)).otherwise(F.lit(0.0))
        return F.when(F.abs(x) < F.lit(unit), tiny).otherwise(F.replace(F.format_number(x, places), F.lit(","), F.lit("")).cast("double"))

    # As a lambda, the rare case stays out of the code that Spark generates for
    # a row; the JVM never compiles that code if it is longer than 8,000 bytes.
    return (
        F.when(F.isnan(v) | (F.abs(v) >= F.lit(coarse)), v)
        .when(settled, nearest / F.lit(10.0**places))
        .otherwise(F.get(F.transform(F.array(v), from_text), F.lit(0)))
    )


def parse_double(c: Column | str) -> Converted:
    """Read float text as Python's ``float()`` does, without rounding.

    Of the accepted texts, Spark's cast refuses only nan with a sign.
    """
    c = _col(c)
    return _converted(c, F.when(c.rlike(FLOAT_PATTERN), F.coalesce(_number(c, "double"), F.lit(NAN))))


def clean_decimal(c: Column | str, places: int = 8) -> Converted:
    """Read float text and round it to ``places`` decimals (see :func:`round_places`)."""
    parsed = parse_double(c)
    return Converted(round_places(parsed.value, places), parsed.ok)


def clean_timestamp(c: Column | str) -> Converted:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` text into a zone-less timestamp.

    Padding, date-only text and impossible times (month 13, 30 February,
    second 60) fail.  The value is NULL when the text fails or is NULL.
    """
    raw = _col(c)
    parts = [F.regexp_extract(raw, TIMESTAMP_PATTERN, i).try_cast("int") for i in range(1, 7)]
    year, month, day, hour, minute, second = parts
    shaped = raw.rlike(TIMESTAMP_PATTERN)
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    ts = F.when(shaped & in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    return Converted(ts, F.when(raw.isNotNull(), ts.isNotNull()))


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS`` with zero padding."""
    return F.date_format(_col(ts), TIMESTAMP_FORMAT)
