"""Text clean-up expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Field values read as missing, the default missing-value markers of the
# pandas CSV reader the source files were written for.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def null_if_missing(c: Column) -> Column:
    """``c`` with every missing-value token turned into null (exact match)."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def null_missing_tokens(df, columns):
    """Apply :func:`null_if_missing` to each of ``columns`` of ``df``."""
    return df.withColumns({name: null_if_missing(F.col(name)) for name in columns})


def all_null(columns) -> Column:
    """True when every one of ``columns`` is null."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNull()
    return cond


@F.pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


def product_key(c: Column) -> Column:
    """Product grouping key: trimmed, Unicode NFC-normalised, lower-cased.

    Spark has no Unicode normalisation function, so NFC runs in an
    Arrow-batched pandas UDF.  Plain ASCII text is already in NFC, so only
    other text is handed to Python (the rest goes over as nulls); trimming
    and lower-casing stay on the JVM.
    """
    t = F.trim(c)
    ascii_only = t.rlike("^[\\x00-\\x7F]*$")
    return F.lower(F.coalesce(_nfc(F.when(~ascii_only, t)), t))
