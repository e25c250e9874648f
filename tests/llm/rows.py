"""Small made-up document tables."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, words: str = "river stone cloud paper engine garden window market silver winter") -> str:
    """Random words, made up for the test."""
    chosen = random.Random(seed)
    return " ".join(chosen.choice(words.split()) + str(chosen.randrange(50)) for _ in range(n))


def documents(spark, texts, sources=None, langs=None):
    """Documents numbered from 0; a text may be null."""
    n = len(texts)
    rows = [
        (i, text, (langs or ["en"] * n)[i], (sources or ["s"] * n)[i], len(text) if text is not None else None)
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


# Null, empty, blank, no-break space, one word, control characters, emoji and joined marks, and a very long word.
ODD_TEXTS = [None, "", " \t\n", " ", "word", "a\x0bb\x1cc\x00d", "é 😀 ÄÖ\n\n", "x" * 100_000]


def odd_documents(spark):
    """Odd texts, a repeated row, a null row, and a column whose name an operator might use itself."""
    from pyspark.sql import functions as F

    rows = [(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(1, "", None, None, None), (None, None, None, None, None), (None, prose(1, 60), "en", "s", 5)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit("own")).withColumn("score", F.lit("own"))
