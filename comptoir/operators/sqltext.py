"""SQL fragments, written for DuckDB, that restate the cleaning rules.

The expected-result queries kept beside each operator are built from these; the
tests run them over the same tables and compare the results with Spark's.
"""

from __future__ import annotations

from comptoir.functions.dates import DATE_PATTERN, DATE_TIME_PATTERN
from comptoir.functions.numbers import DECIMAL_PATTERN, INTEGRAL_PATTERN, ZERO_FRACTION_PATTERN
from comptoir.functions.text import MISSING_TOKENS

TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({TOKEN_LIST}) THEN NULL ELSE {c} END)"


def integral_id(c: str) -> str:
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_matches({t}, '{INTEGRAL_PATTERN}') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+', 0) AS BIGINT) "
            f"WHEN regexp_matches({t}, '{ZERO_FRACTION_PATTERN}') THEN CAST(0 AS BIGINT) END)")


def amount(c: str) -> str:
    t = f"trim({c})"
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_PATTERN}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def lenient_date(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '{DATE_TIME_PATTERN}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d %H:%M:%S') AS DATE) "
            f"WHEN regexp_matches({c}, '{DATE_PATTERN}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)")


def label(d: str, grain: str) -> str:
    if grain == "year":
        return f"strftime({d}, '%Y')"
    if grain == "month":
        return f"strftime({d}, '%Y-%m')"
    if grain == "day":
        return f"strftime({d}, '%Y-%m-%d')"
    if grain == "week":
        start = f"CAST(date_trunc('week', {d}) AS DATE)"
        return f"(strftime({start}, '%Y-%m-%d') || '/' || strftime({start} + 6, '%Y-%m-%d'))"
    raise ValueError(grain)
