"""Parsing typed update lines: 'child parent [child parent ...]'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.tokens import tokens

# seq of pair k on line n is n * PAIR_STRIDE + k.
PAIR_STRIDE = 1_000_000


def parse_update_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines -> (edges, rejected lines).

    A line with no tokens, or an odd number of them, is rejected whole with reason
    'no_tokens' or 'odd_tokens'. Otherwise pair k gives child = token 2k and
    parent = token 2k+1. No word is a command: 'dump all' is an ordinary pair.
    """
    tok = lines.select("line_no", tokens(F.col("line")).alias("tokens"))
    tok = tok.withColumn("n", F.size("tokens"))
    good = tok.where((F.col("n") > 0) & (F.col("n") % 2 == 0))
    edges = (
        good.select(
            "line_no",
            "tokens",
            F.explode(F.sequence(F.lit(0), F.expr("n div 2").cast("int") - 1)).alias("pair_no"),
        )
        .select(
            (F.col("line_no") * PAIR_STRIDE + F.col("pair_no")).alias("seq"),
            "line_no",
            "pair_no",
            F.get("tokens", F.col("pair_no") * 2).alias("child_id"),
            F.get("tokens", F.col("pair_no") * 2 + 1).alias("parent_id"),
        )
    )
    rejected = tok.where((F.col("n") == 0) | (F.col("n") % 2 == 1)).select(
        "line_no",
        F.when(F.col("n") == 0, F.lit("no_tokens")).otherwise(F.lit("odd_tokens")).alias("reason"),
    )
    return edges, rejected
