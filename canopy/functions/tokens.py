"""Tokenizing typed update lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator characters: space, tab, line feed, vertical tab, form feed, carriage return.
# Everything else, non-breaking space included, belongs to a token.
SEPARATORS = "[ \\t\\n\\x0B\\f\\r]+"


def tokens(line: Column) -> Column:
    """Maximal runs of non-separator characters, in order, case kept."""
    return F.filter(F.split(line, SEPARATORS), lambda t: t != F.lit(""))
