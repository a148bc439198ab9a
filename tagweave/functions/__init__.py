"""Column functions shared by the operators; all JVM-side built-ins."""

from tagweave.functions.text import (PY_WHITESPACE, clean_bio, is_blank, lower_key,
                                     strip_ws, upper_key)
from tagweave.functions.tags import (STRICT_JSON, is_whole_json, json_array_text,
                                     normalize_tag_names, parse_json_array,
                                     parse_json_array_or_empty)
from tagweave.functions.numbers import drifted, long_or_zero, popularity_tier

__all__ = ["PY_WHITESPACE", "STRICT_JSON", "clean_bio", "is_blank", "is_whole_json",
           "lower_key", "strip_ws", "upper_key", "json_array_text", "normalize_tag_names",
           "parse_json_array", "parse_json_array_or_empty", "drifted", "long_or_zero",
           "popularity_tier"]
