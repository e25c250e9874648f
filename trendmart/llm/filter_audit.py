"""How filters applied one after another interact, in every order at once.

Which documents a filter removes depends on the filters before it.  Seen as a
game, a set of filters removes the documents that fail any of them.  The 32
sets of five filters have 32 such counts per part of the corpus, and these
give all 120 orders: a filter's step in an order removes the difference
between two sets.  A filter's Shapley value, its mean share over all orders,
comes from the Hart-Mas-Colell potential: the potential of all filters minus
that of all others.
"""

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.quality_rules import WORD_GAP
from trendmart.llm.stored import stored

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10

SETS = 1 << len(FILTERS)
ORDERS = list(itertools.permutations(range(len(FILTERS))))
# What is counted of the documents that a set of filters removes.
GAMES = ("removed", "good", "toxic")
STEP_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
    " good_lost long, toxic_lost long, shapley long"
)


def failed_alone(text: Column) -> Column:
    """The filters A to D that a text fails, one bit each: too short, too repetitive, too many capitals, symbols."""
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    sizes = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("all"), F.size(F.array_distinct(w)).cast("long").alias("distinct")))[0]

    def failed(n: Column) -> Column:
        capitals = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
        tests = (
            n["all"] < MIN_WORDS,
            100 * n["distinct"] < MIN_DISTINCT_PERCENT * n["all"],
            100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
            text.rlike("[#$%&*|]"),
        )
        bits = [F.when(test, 1 << at).otherwise(0) for at, test in enumerate(tests)]
        return bits[0] + bits[1] + bits[2] + bits[3]

    return F.transform(F.array(sizes), failed)[0]


def failed_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per row of ``documents``: part, the bits of the filters that it fails, and whether labels call it good or toxic.

    A text fails the last filter if a row with a smaller doc_id has the same
    text.  The first holder of a text is found by its digest and then looked
    up by digest and id together, so that no task gets all copies of a text.
    Null texts count as empty.  Rows without an id have no labels; they
    neither are copies nor make others copies.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), failed_alone(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ), "filter-audit")
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return (
        rows.join(first.withColumn("is_first", F.lit(True)), ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
        .select("part", (F.col("failed") + F.when(copy, 1 << COPY).otherwise(0)).alias("failed"),
                F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    )


def removal_games(failed: DataFrame) -> DataFrame:
    """Per part: its documents, and per game an array with what each of the 32 sets of filters removes."""
    counts = failed.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    counted = {"removed": F.col("n"), "good": F.when(F.col("good"), F.col("n")), "toxic": F.when(F.col("toxic"), F.col("n"))}

    def removed_by(members: int, n: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(members) != 0, n)), F.lit(0))

    return counts.groupBy("part").agg(
        F.sum("n").alias("documents"),
        *[F.array(*[removed_by(members, counted[game]) for members in range(SETS)]).alias(game) for game in GAMES],
    )


def potentials(values: list[int], scale: int = 1) -> list[int]:
    """The Hart-Mas-Colell potential of every set of players, times ``scale``.

    The marginal potentials of a set's members add up to the set's value, so a
    potential follows from those of the sets with one member less.  With the
    number of orders as ``scale`` all divisions are exact.
    """
    found = [0] * len(values)
    for members in range(1, len(values)):
        smaller = [members ^ (1 << at) for at in range(members.bit_length()) if members >> at & 1]
        found[members] = (scale * values[members] + sum(found[s] for s in smaller)) // len(smaller)
    return found


def steps_of_part(part: str, documents: int, removed: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """All orders of the filters over one part of the corpus, one row per step."""
    everything = len(removed) - 1
    potential = potentials(removed, len(ORDERS))
    for order in ORDERS:
        name = "".join(FILTERS[at] for at in order)
        before = 0
        for step, at in enumerate(order, 1):
            own = 1 << at
            after = before | own
            others = everything ^ own
            gone = removed[after] - removed[before]
            yield (
                part, name, step, documents - removed[after], gone, removed[own] - gone,
                removed[everything] - removed[others], good[after] - good[before], toxic[after] - toxic[before],
                potential[everything] - potential[others],
            )
            before = after


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part, order of the five filters and step: what the step's filter removes there, and its Shapley value.

    ``redundant`` counts documents that fail the filter but were removed
    before, ``unique_fails`` those that fail no other.  ``shapley`` is the sum
    over all 120 orders.  A null part becomes the empty string.  An empty
    table gives no rows.
    """
    columns = [field.split()[0] for field in STEP_SCHEMA.split(", ")]

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                games = [[int(n) for n in getattr(row, game)] for game in GAMES]
                yield pd.DataFrame(steps_of_part(row.part, int(row.documents), *games), columns=columns)

    return removal_games(failed_filters(documents, labels, part)).mapInPandas(steps, STEP_SCHEMA)
