"""Text helpers: Unicode-aware trimming, blank tests and lenient numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: (?U) makes \s match every Unicode white space character
# (tab, no-break space, ideographic space ...), not only ASCII ones.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"
# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent. NaN, Infinity, hex and
# comma decimals are not numbers here.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_unicode(s: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner space stays."""
    return F.regexp_replace(s, _OUTER_SPACE, "")


def is_blank(s: Column) -> Column:
    """True for empty or white-space-only text, null for null."""
    return s.rlike(_BLANK)


def lenient_double(s: Column) -> Column:
    """Parse text as a double after trimming white space, else null.

    Only plain decimal numbers parse; anything else (``n/a``, ``NaN``,
    ``12,50``, blank) gives null rather than an error.
    """
    t = strip_unicode(s)
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def unparseable(s: Column) -> Column:
    """True when text is present but is not a number for :func:`lenient_double`."""
    return s.isNotNull() & lenient_double(s).isNull()


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; nulls count as empty; outer space removed."""
    return strip_unicode(F.concat_ws(" ", F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))))


# Label of products without a brand.
DEFAULT_BRAND = "Sem marca"


def default_brand(brand: Column) -> Column:
    """The brand, or the default label when it is null; an empty brand stays empty."""
    return F.coalesce(brand, F.lit(DEFAULT_BRAND))
