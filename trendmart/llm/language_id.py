"""Language of a text by its nearest centroid.

A text becomes a vector of hashed character n-grams, weighted by TF-IDF and
scaled to length one.  Each language has several centroids, found by k-means on
a bounded sample of labelled texts, because one language holds texts of
several kinds.  The prediction is the language of the centroid with the
largest cosine.  A text whose cosine is lower than that of nearly all sampled
texts of the language is marked as rejected.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmart.llm.columns import free_name
from trendmart.llm.stored import stored

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BUCKETS = 1 << 12
CENTROIDS = 4
ROUNDS = 10
SAMPLE_PER_LANGUAGE = 400
# The share of a language's own sampled texts that may be rejected.
REJECTED_SHARE = 0.01
CHARS_PER_STEP = 1 << 20

LETTER = regex.compile(r"\p{L}")
CENTROID = "lang string, centroid array<float>, reach float"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed n-grams over the whole text; ASCII characters other than letters count as blanks."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint64(32), codes)
    total = np.zeros(BUCKETS)
    for at in range(0, len(codes), CHARS_PER_STEP):
        part = codes[at : at + CHARS_PER_STEP + max(SIZES) - 1]
        for size in SIZES:
            n = min(CHARS_PER_STEP, len(part) - size + 1)
            if n > 0:
                mixed = np.full(n, size, np.uint64)
                for i in range(size):
                    mixed = (mixed * np.uint64(0x100000001B3)) ^ part[i : i + n]
                mixed *= np.uint64(0x9E3779B97F4A7C15)
                total += np.bincount((mixed >> np.uint64(52)).astype(np.int64), minlength=BUCKETS)
    return total


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(ngram_counts(text)) * idf).astype(np.float32)


def cluster(vectors: np.ndarray, k: int = CENTROIDS) -> np.ndarray:
    """Centroids of k-means by cosine, from k starts that lie far from each other."""
    starts = [0]
    nearest = vectors @ vectors[0]
    for _ in range(min(k, len(vectors)) - 1):
        starts.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[starts[-1]])
    centroids = vectors[starts]
    for _ in range(ROUNDS):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = _unit(np.array([vectors[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centroids)]))
    return centroids


def labelled_sample(documents: DataFrame, size: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """At most ``size`` different texts with a letter per language: those with the lowest hashes.

    A bound on the hash leaves about twice as many to sort, however many rows
    a language has and however many tasks read them.  Copies count once.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("text").alias("_hash"))
    known = stored(usable.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("_texts")), "language-sizes")
    low = F.col("_hash") / 2.0**64 + 0.5 < 2.0 * size / F.col("_texts")
    few = usable.join(known, "lang").where(low | (F.col("_texts") < 2 * size)).select("lang", "text", "_hash").distinct()
    order = Window.partitionBy("lang").orderBy("_hash", "text")
    return stored(few.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size)
                  .select("lang", "text"), "language-sample")


class LanguageModel:
    """Centroids per language, with the lowest cosine that each accepts."""

    def __init__(self, idf: np.ndarray, rows: list):
        self.idf = idf
        self.languages = [row["lang"] for row in rows]
        self.centroids = np.array([row["centroid"] for row in rows], np.float32).reshape(-1, BUCKETS)
        self.reach = [row["reach"] for row in rows]

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether it is rejected; ``und`` without a letter or a learned language."""
        if not text or not self.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ _vector(text, self.idf)
        best = int(np.argmax(cosines))
        score = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[best], score, score < self.reach[best]


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``.  The sample is bounded per language, so a language is clustered in one task."""
    sample = labelled_sample(documents)

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BUCKETS), 0
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text) > 0
                n += 1
        yield pd.DataFrame({"n": [n], "seen": [seen]})

    parts = sample.select("text").mapInPandas(present, "n long, seen array<double>").collect()
    texts, seen = sum(p["n"] for p in parts), sum((np.array(p["seen"]) for p in parts), np.zeros(BUCKETS))
    idf = np.log((texts + 1) / (seen + 1)) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([_vector(text, idf) for text in rows["text"].sort_values()])
        found = cluster(vectors)
        reach = np.quantile((vectors @ found.T).max(1), REJECTED_SHARE)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": list(found), "reach": np.float32(reach)})

    return LanguageModel(idf, sample.groupBy("lang").applyInPandas(centroids, CENTROID).orderBy("lang").collect())


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``; only the text is read for them.

    A result whose name is taken by a column of ``documents`` gets an underscore at its end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score", "rejected"])

    results = [F.col(f"found.{name}").alias(free_name(name, documents.columns)) for name in ("lang_pred", "score", "rejected")]
    return documents.select(F.struct("*").alias("row"), predicted("text").alias("found")).select("row.*", *results)
