"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots, each of one block of words.  A source has as
many slots as its words need to reach its target.  Slot i of n takes the place
i * m mod n, where m is near n times the golden ratio and has no divisor in
common with n, and the source whose stretch of places holds it.  So each place
is taken once, and any stretch of the sequence is close to the targets.  The
r-th slot of a source takes the r-th block of the source's documents in a
keyed random order, and starts again at the first block after the last one.

Everything is built from Spark SQL functions.
"""

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.positions import running_total
from trendmart.llm.stored import stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_PASSES = 2
GOLDEN = (math.sqrt(5) - 1) / 2

# The same at every corpus size, so that a source's last block is a small part of it.
BLOCK_WORDS = 16

# Documents or slots that one task puts in order.
ROWS_PER_PART = 10_000
# The places are cut into so many pieces to look up a place's source.
CELLS = 4096
# Slot numbers are multiplied in two parts, so that no product leaves 64 bits below 2^41 slots.
LOW = 1 << 21


def n_words(text):
    """Runs without ASCII white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """Per source: its index, size and target in words.

    ``sizes`` holds source and size.  Sources in code-point order, null last,
    take the weights in turn and divide ``share`` of all words by them.  A
    target stops at ``passes`` times the source's size, and the excess goes to
    the others by weight.  With sources ordered by limit over weight, the
    first whose limit is above its part of the rest sets the level for all
    that follow.  The windows hold one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("_room", "source_index")
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    numbered = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_index", F.row_number().over(order) - 1
    )
    weighted = (
        numbered.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_index") % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.lit(float(passes)) * F.col("source_size"))
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
        .withColumn("_all", F.lit(share) * F.sum("source_size").over(Window.partitionBy()))
    )
    levels = weighted.withColumn(
        "_level", (F.col("_all") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    )
    above = F.col("_room") > F.col("_level")
    return (
        levels.withColumn("_open", F.min_by(F.when(above, F.col("_level")), F.when(above, F.col("_room"))).over(Window.partitionBy()))
        .withColumn("target", F.when(above, F.col("_weight") * F.col("_open")).otherwise(F.col("_limit")))
        .select("source", "source_index", "source_size", "target")
    )


def _golden_step(n: int) -> int:
    """The number from n times the golden ratio on that has no divisor in common with n."""
    return next(m for m in itertools.count(round(n * GOLDEN)) if math.gcd(m, n) == 1)


def slot_schedule(targets: DataFrame) -> DataFrame:
    """The mix in order: slot, source_index, and the source's block that fills it.

    ``targets`` is a stored result of ``source_targets``.  A source's words
    reach its target and pass it by less than a block; a short last block
    counts by its own length.
    """
    spark = targets.sparkSession
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target") - passes * F.col("source_size"), 3)
    upto = Window.orderBy("source_index").rowsBetween(Window.unboundedPreceding, 0)
    shares = stored(
        targets.where("target > 0")
        .withColumn("_blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("_slots", passes * F.col("_blocks") + F.ceil(rest / BLOCK_WORDS))
        .withColumn("_end", F.sum("_slots").over(upto))
        .select("source_index", "_blocks", (F.col("_end") - F.col("_slots")).alias("_start"), "_end"),
        "mix-shares",
    )
    n = shares.agg(F.max("_end")).first()[0]
    if not n:
        return spark.createDataFrame([], "slot long, source_index int, block long")

    def cell(place):
        return F.floor(place * CELLS / n)

    cells = shares.where("_start < _end").withColumn("_cell", F.explode(F.sequence(cell(F.col("_start")), cell(F.col("_end") - 1))))
    step = _golden_step(n)
    high, low = F.floor(F.col("id") / LOW), F.col("id") % LOW
    places = spark.range(n).select(F.col("id").alias("slot"), ((high * step % n * LOW + low * step) % n).alias("_place"))
    slots = stored(
        places.withColumn("_cell", cell(F.col("_place"))).join(cells, "_cell")
        .where("_place >= _start and _place < _end").select("slot", "source_index", "_blocks"),
        "mix-slots",
    )
    part = F.floor(F.col("slot") / ROWS_PER_PART)
    ranked = running_total(slots, "source_index", part, ["slot"], F.lit(1), "_rank")
    return ranked.select("slot", "source_index", (F.col("_rank") % F.col("_blocks")).alias("block"))


def mix_sources(documents: DataFrame, seed: int = 17) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken, in words.

    ``taken`` counts the words that the mix takes from the document, repeats
    included; it is at most twice the size.  Documents without words take no
    part.  Repeated and null ids are handled row by row, and null sources form
    a source.  The result depends only on the rows and the seed.
    """
    sizes = stored(documents.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes), "mix-targets")
    parts = math.ceil(max(sizes.count(), 1) / ROWS_PER_PART)

    named = targets.withColumnRenamed("source", "_source")
    rows = sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).drop("_source").withColumn(
        "_order", F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    )
    part = F.pmod(F.col("_order"), F.lit(parts))
    placed = running_total(rows, "source_index", part, ["_order", "doc_id"], F.col("size"), "_start")
    placed = stored(placed.drop("_order"), "mix-places")

    reach = F.sequence(F.floor(F.col("_start") / BLOCK_WORDS), F.floor((F.col("_start") + F.col("size") - 1) / BLOCK_WORDS))
    pieces = placed.where("size > 0").select("source_index", "_start", "size", F.explode(reach).alias("block"))
    inside = F.least(F.col("_start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - F.greatest(
        F.col("_start"), F.col("block") * BLOCK_WORDS
    )
    times = slot_schedule(targets).groupBy("source_index", "block").agg(F.count("*").alias("_times"))
    # The schedule compresses well, so its size on disk would pass for small enough to broadcast.
    taken = pieces.join(times.hint("merge"), ["source_index", "block"]).groupBy("source_index", "_start").agg(
        F.sum(inside * F.col("_times")).cast("long").alias("taken")
    )
    result = placed.where("size > 0").join(taken, ["source_index", "_start"], "left").unionByName(
        placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    )
    return result.select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mix as whole documents, each as often as the schedule takes it, with the columns of ``documents``.

    A document at the edge of a source's last block is taken in part; it stays
    if that is half of it or more.  Rows that share an id stay or go together,
    at the mean of what the schedule takes from them.
    """
    plan = mix_sources(documents, seed).where("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_copies")
    ).where("_copies > 0")
    joined = documents.where(n_words(F.col("text")) > 0).join(plan, documents["doc_id"].eqNullSafe(plan["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*documents.columns)
