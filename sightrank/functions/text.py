"""Text normalization that Spark's built-in functions do not offer.

Spark has no Unicode NFKC normalization, so the one helper here runs as a
vectorized pandas UDF (Arrow batches).  Callers apply it to distinct values
only, after a JVM-side aggregation, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_name(text: str | None) -> str | None:
    """NFKC form, Unicode lower case, outer white space removed, inner runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).lower().split())


@F.pandas_udf(StringType())
def normalized_name(names: pd.Series) -> pd.Series:
    return names.map(normalize_name)
