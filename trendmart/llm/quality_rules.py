"""Quality rules whose cutoffs are chosen under a bound on false rejections.

Each document gets counts over its whole text.  Fixed base rules reject texts
that are too short or mostly repetition.  Further rules compare a ratio with a
cutoff.  The cutoff comes from labelled documents: for every candidate on a
fixed grid, the good documents that it would reject are counted, and an exact
binomial test decides whether the true share of such rejections is below the
limit.  The test level is divided by the number of tests, so all chosen
cutoffs keep the limit at once with the stated confidence.  Strata with too
few labels get no cutoff, and reject nothing beyond the base rules.

Everything is built from Spark SQL functions.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.stored import stored

WORD_GAP = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The ratios that can reject a document, each with its candidate cutoffs.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.35, 0.5, 0.8),
    "repeated_share": (0.1, 0.2, 0.3, 0.4),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.5),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are compared by hashes of 64 bits.  Sorting puts equal windows
    side by side.
    """

    def from_hashes(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        windows = F.transform(
            starts, lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("at"))
        )
        return _let(F.sort_array(windows), from_sorted)

    def from_sorted(ordered: Column) -> Column:
        def same(window: Column, other: Column) -> Column:
            return F.coalesce(window["hash"] == other["hash"], F.lit(False))

        twice = F.filter(ordered, lambda w, j: same(w, F.get(ordered, j - 1)) | same(w, F.get(ordered, j + 1)))
        return _let(F.sort_array(F.transform(twice, lambda w: w["at"])), covered)

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return _let(F.transform(words, lambda word: F.xxhash64(word)), from_hashes)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    Words are runs without ASCII white space.  ``n_dup_lines`` counts lines
    with a word that equal an earlier line.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(
        F.filter(F.split(text, WORD_GAP), lambda word: word != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("all"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeated"),
            )).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )


def base_failed(stats: Column) -> Column:
    """The fixed rules: fewer than 50 words, or over half of them in repeated windows."""
    too_short = stats["n_words"] < MIN_WORDS
    return too_short | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def _ratio(rule: str, stats: Column) -> Column:
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "repeated_share": stats["n_repeat_words"] / words,
        "duplicate_line_share": stats["lines"]["repeated"] / F.greatest(stats["lines"]["all"], F.lit(1)),
    }[rule]


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1, by Stirling's series at x + 8."""
    z = x + 8
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * F.pow(z, 3.0)) + 1 / (1260 * F.pow(z, 5.0))
    steps = x
    for i in range(1, 8):
        steps = steps * (x + i)
    return series - F.log(steps)


def binomial_tail(hits: Column, n: Column, rate: float) -> Column:
    """P(X <= hits) for X binomial(n, rate); 1 where hits is at or above the mean.

    Terms are summed downwards from ``hits``, over ten standard deviations and
    50 terms more; what lies below is under one part in 10^20 of the sum.
    """
    hits, n = hits.cast("double"), n.cast("double")
    top = (
        _log_gamma(n + 1) - _log_gamma(hits + 1) - _log_gamma(n - hits + 1)
        + hits * math.log(rate) + (n - hits) * math.log1p(-rate)
    )
    last = F.greatest(F.lit(1), (hits - 10 * F.sqrt(n * rate) - 50).cast("long"))
    below = F.when(hits >= 1, F.sequence(hits.cast("long"), last)).otherwise(F.array().cast("array<bigint>"))
    odds = (1 - rate) / rate
    total = F.aggregate(
        below,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda acc, i: _let(
            acc["term"] * i * odds / (n - i + 1), lambda t: F.struct(t.alias("term"), (acc["sum"] + t).alias("sum"))
        ),
        lambda acc: acc["sum"],
    )
    return F.when(hits >= n * rate, F.lit(1.0)).otherwise(F.exp(top) * total)


def risk_controlled_cutoffs(
    statistics: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.03, doubt: float = 0.05
) -> DataFrame:
    """One row per stratum: its cutoff for every rule, null where none is safe.

    ``statistics`` holds doc_id, the stratum, ``stats`` and ``text_hash``.  With
    confidence 1 - ``doubt``, in every stratum at most ``max_false_rejection``
    of the good documents are rejected by the rules together.  A document is
    good if all its labels say so; null labels are ignored.  Copies of a text
    count once, since the test needs independent draws.
    """
    good = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("_quality")).where("_quality = 1").select("doc_id")
    )
    tests = [(rule, cutoff) for rule, grid in RULES.items() for cutoff in grid]
    rejected = [F.count_if(_ratio(rule, F.col("stats")) > cutoff).alias(f"_{i}") for i, (rule, cutoff) in enumerate(tests)]
    counts = (
        statistics.where(~base_failed(F.col("stats"))).join(good, "doc_id").dropDuplicates([stratum, "text_hash"]).groupBy(stratum)
        .agg(F.count("*").alias("_good"), *rejected).withColumn("_strata", F.count("*").over(Window.partitionBy()))
    )
    each = counts.select(stratum, "_good", "_strata", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"_{i}").alias("rejected"))
        for i, (rule, cutoff) in enumerate(tests)
    ])).alias("_test"))
    chance = binomial_tail(F.col("_test.rejected"), F.col("_good"), max_false_rejection / len(RULES))
    safe = each.where(chance <= doubt / (len(tests) * F.col("_strata")))
    # The strictest safe cutoff of each rule.
    return safe.groupBy(stratum).agg(*[
        F.min(F.when(F.col("_test.rule") == rule, F.col("_test.cutoff"))).alias(rule) for rule in RULES
    ])


def passes(stats: Column) -> Column:
    """Whether a document passes the base rules and its stratum's ``cutoffs``."""
    over = [F.coalesce(_ratio(rule, stats) > F.col("cutoffs")[rule], F.lit(False)) for rule in RULES]
    verdict = base_failed(stats)
    for failed in over:
        verdict = verdict | failed
    return ~verdict


def _with_cutoffs(rows: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Each row as a struct ``row``, so that no name can clash, and the cutoffs of its stratum as ``cutoffs``."""
    limits = cutoffs.select(F.col(stratum).alias("stratum"), F.struct(*RULES).alias("cutoffs"))
    return rows.select(F.struct("*").alias("row")).join(limits, F.col(f"row.{stratum}").eqNullSafe(limits["stratum"]), "left")


def _statistics(documents: DataFrame, stratum: str) -> DataFrame:
    return documents.select("doc_id", stratum, text_statistics(F.col("text")).alias("stats"), F.xxhash64("text").alias("text_hash"))


def judge_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Per document: doc_id, stratum, ``stats``, ``base_failed`` and ``kept``.

    Repeated and null ids are judged row by row.  Without labels only the base
    rules reject.  The counts are stored once, so each text is read once.
    """
    statistics = stored(_statistics(documents, stratum), "quality")
    cutoffs = stored(risk_controlled_cutoffs(statistics, labels, stratum), "quality-cutoffs")
    judged, stats = _with_cutoffs(statistics, cutoffs, stratum), F.col("row.stats")
    return judged.select(
        "row.doc_id", f"row.{stratum}", "row.stats", base_failed(stats).alias("base_failed"), passes(stats).alias("kept")
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``documents`` that pass, with their columns as given.

    A null text counts as empty and fails.  Repeated rows are kept or dropped
    alike.  An empty table gives no rows.
    The texts never leave their tasks: counts are stored for the cutoffs, and
    taken again from each text when the rows are filtered.
    """
    labelled = _statistics(documents, stratum).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
    cutoffs = stored(risk_controlled_cutoffs(stored(labelled, "quality"), labels, stratum), "quality-cutoffs")
    return _with_cutoffs(documents, cutoffs, stratum).where(_let(text_statistics(F.col("row.text")), passes)).select("row.*")
