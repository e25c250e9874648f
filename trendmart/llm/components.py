"""Connected components of a graph held as a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Per node that has a link: node and root, the smallest node it can reach.

    ``links`` has the columns a and b, in any order and with repeats.  Each
    round first hangs all larger neighbours of a node on its smallest one, then
    all smaller ones, which halves the distance to the root; the number of
    rounds grows with the logarithm of the longest path.  The links of a round
    are stored, so no round repeats an earlier one's work.
    """
    hung = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    state = _summary(hung)
    while True:
        both = hung.union(hung.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        hung = stored(smaller.union(least).distinct(), "links")
        previous, state = state, _summary(hung)
        if state == previous:
            return hung


def _summary(hung: DataFrame) -> tuple:
    """Two equal summaries in a row mean that a round changed nothing."""
    return tuple(hung.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
