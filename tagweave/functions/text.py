"""Text normalisation: identity keys, whitespace stripping and bio cleaning."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.strip() removes: the Unicode whitespace
# set, derived by rule rather than listed.
PY_WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

BIO_MAX_CHARS = 2000
BIO_LINK_MARKER = "<a href"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_key(c) -> Column:
    """Full Unicode upper case (so 'ß' folds to 'SS'); not trimmed."""
    return F.upper(_col(c))


def lower_key(c) -> Column:
    """Full Unicode lower case (final sigma and dotted capital I included); not trimmed."""
    return F.lower(_col(c))


def is_blank(c) -> Column:
    """NULL, or empty after trimming spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def strip_ws(c) -> Column:
    """Remove surrounding Unicode whitespace, as Python's ``str.strip()``."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def clean_bio(c, max_chars: int = BIO_MAX_CHARS) -> Column:
    """Strip, cut before the first '<a href' link (case-sensitive), strip, cap length."""
    stripped = strip_ws(F.coalesce(_col(c), F.lit("")))
    before_link = F.substring_index(stripped, BIO_LINK_MARKER, 1)
    return F.substring(strip_ws(before_link), 1, max_chars)
