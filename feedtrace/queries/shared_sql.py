"""SQL fragments shared by the DuckDB reference queries."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalize_type_sql(expr: str) -> str:
    return f"nullif(upper({strip_whitespace_sql(expr)}), '')"
