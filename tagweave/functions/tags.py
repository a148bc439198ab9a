"""Tag arrays: JSON parsing, payload normalisation and comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagweave.functions.text import strip_ws

# Strict JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_json(c) -> Column:
    """Whether text is exactly one strict JSON value.

    Spark's parser stops after the first value, so the text is read as the first of two
    elements, followed by its own hash. Text left over after the value, also text that closes
    the array itself, leaves something else than the hash in second place.
    """
    c = _col(c)
    mark = F.xxhash64(c).cast("string")
    framed = F.from_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(framed) == 2) & (F.get(framed, 1) == mark), F.lit(False))


def parse_json_array(c) -> Column:
    """Parse JSON-array text into ``array<string>``.

    Elements keep their order and repeats; numbers become their text and JSON
    null a NULL element. Malformed text, '', NULL, a non-array or trailing
    text after the closing bracket give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^\s*\[") & is_whole_json(c), F.from_json(c, "array<string>", STRICT_JSON))


def parse_json_array_or_empty(c) -> Column:
    """Like :func:`parse_json_array`, with unparseable input as an empty array."""
    return F.coalesce(parse_json_array(c), F.array().cast("array<string>"))


def normalize_tag_names(tag_structs) -> Column:
    """Tag names from an API tag list.

    Entries whose name is missing or '' are dropped first; the rest are
    stripped and lower-cased, so a whitespace-only name becomes ''. Order
    and repeats are kept. A NULL list gives an empty array.
    """
    arr = F.coalesce(_col(tag_structs), F.array().cast("array<struct<name:string>>"))
    kept = F.filter(arr, lambda t: t["name"].isNotNull() & (t["name"] != ""))
    return F.transform(kept, lambda t: F.lower(strip_ws(t["name"])))


def json_array_text(c) -> Column:
    """Serialise an ``array<string>`` as JSON-array text."""
    return F.to_json(_col(c))
