"""DuckDB expression builders for parsing text values in the queries' SQL equivalents."""


def trimmed_sql(text_expr: str) -> str:
    """Build SQL that trims whitespace and converts blank strings to null."""
    return f"nullif(trim({text_expr}, ' ' || chr(9) || chr(13) || chr(10)), '')"


def _when_matches_sql(text_expr: str, pattern: str, value_expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({trimmed_sql(text_expr)}, '{pattern}') THEN {value_expr} END)"


def parse_double_sql(text_expr: str) -> str:
    """Build SQL that parses a finite double, returning null for invalid input."""
    value_expr = f"try_cast({trimmed_sql(text_expr)} AS DOUBLE)"
    pattern = r"[-+]?(\d+(\.\d*)?|\.\d+)([eE][-+]?\d+)?"
    return _when_matches_sql(
        text_expr, pattern, f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END"
    )


def parse_integer_sql(text_expr: str) -> str:
    """Build SQL that parses an integer, returning null for invalid or fractional input."""
    value_expr = parse_double_sql(text_expr)
    return f"(CASE WHEN {value_expr} = floor({value_expr}) THEN try_cast({value_expr} AS BIGINT) END)"


def parse_reading_time_sql(text_expr: str) -> str:
    """Build SQL that parses a station reading timestamp, returning null for invalid input."""
    value_expr = (
        f"try_strptime({trimmed_sql(text_expr)}, '%Y-%m-%d %H:%M')::TIMESTAMPTZ"
    )
    return _when_matches_sql(text_expr, r"\d{4}-\d\d-\d\d \d\d:\d\d", value_expr)


def parse_vendor_date_sql(text_expr: str) -> str:
    """Build SQL that parses a vendor date (M/D/YYYY or YYYY-MM-DD), returning null for invalid input."""
    value_expr = (
        f"try_strptime({trimmed_sql(text_expr)}, ['%m/%d/%Y', '%Y-%m-%d'])::DATE"
    )
    return _when_matches_sql(
        text_expr, r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d", value_expr
    )


def date_range_sql(start_date: object, end_date: object) -> str:
    """Build a SELECT expression that generates every date from ``start_date`` to ``end_date``, inclusive."""
    return f"unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE"
