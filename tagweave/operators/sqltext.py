"""DuckDB expressions that the operators' SQL statements are built from.

They state the Spark semantics in DuckDB terms: DuckDB's own case mapping
differs from full Unicode case mapping on 'ß', 'İ' and final sigma, and its
JSON reader needs an explicit array check.
"""


def sql_upper(expr: str) -> str:
    """Full Unicode upper case: DuckDB maps 'ß' to 'ẞ' instead of 'SS'."""
    return f"replace(upper({expr}), 'ẞ', 'SS')"


def sql_lower(expr: str) -> str:
    """Full Unicode lower case: 'İ' to 'i' + combining dot, word-final 'Σ' to 'ς'."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final_sigma = f"regexp_replace({dotted}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower({final_sigma})"


def sql_is_blank(expr: str) -> str:
    return f"({expr} IS NULL OR trim({expr}, ' ') = '')"


def sql_json_array(expr: str) -> str:
    """JSON-array text as a VARCHAR list; NULL for anything else."""
    as_json = f"TRY_CAST({expr} AS JSON)"
    return (f"CASE WHEN json_type({as_json}) = 'ARRAY' "
            f"THEN from_json({as_json}, '[\"VARCHAR\"]') END")


def sql_tier(expr: str) -> str:
    return (f"CASE WHEN {expr} >= 1000000 THEN 'mega' WHEN {expr} >= 100000 THEN 'major' "
            f"WHEN {expr} >= 10000 THEN 'mid' ELSE 'niche' END")
