"""A loose comparison key for node IDs, to find look-alike spellings.

IDs themselves are exact strings. The key folds the differences that usually
come from hand-typed or re-exported IDs: surrounding white space, letter case
and Unicode composition (a precomposed accent versus letter plus combining
mark). Composition is normalized only for IDs that contain non-ASCII
characters, with a vectorized pandas UDF; everything else stays JVM-side.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# White space trimmed from both ends of an ID: space, tab, line feed, vertical tab, form feed, carriage return.
_EDGE_SPACE = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"


# The UDF is shipped to executors by value, so they need not have canopy installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.StringType())
def _nfc(ids: pd.Series) -> pd.Series:
    return ids.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def _fold(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def with_loose_key(df: DataFrame, id_col: str, key_col: str = "loose_key") -> DataFrame:
    """Add ``key_col``: the trimmed, lower-cased, NFC-normalized form of ``id_col``."""
    non_ascii = F.col(id_col).rlike("[^\\x00-\\x7F]")
    plain = df.where(~non_ascii).withColumn(key_col, _fold(F.col(id_col)))
    other = df.where(non_ascii).withColumn(key_col, _fold(_nfc(F.col(id_col))))
    return plain.unionByName(other)
