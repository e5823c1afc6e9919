"""DuckDB SQL equivalents of the parsers and measures, shared by the ``*_sql`` modules."""


def number(text: str) -> str:
    """Build SQL that parses a finite number, returning null for invalid input."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def day(text: str) -> str:
    """Build SQL that parses a YYYY-MM-DD date, returning null for invalid input."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *')
        AND trim({text}) >= '0001' THEN TRY_CAST(trim({text}) AS DATE) END"""


def quarter_of(date: str) -> str:
    """Build SQL that formats a date as a quarter label."""
    return f"printf('%04dQ%d', year({date}), quarter({date}))"


def growth(value: str, base: str) -> str:
    """Build SQL for the percentage change, which is null if the base is zero."""
    return f"100 * ({value} / nullif({base}, 0) - 1)"


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs, which is null if either column is constant."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1
        THEN corr({x}, {y}) END"""
