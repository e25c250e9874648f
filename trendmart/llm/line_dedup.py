"""Dropping lines that many documents share, such as menus, footers and disclaimers.

Most lines occur once, so few of them should travel.  Every task enters the
lines it reads into two Bloom filters, one for lines seen once and one for
lines seen again.  Put together, a line is seen again if one task says so, or
if two tasks saw it once.  Only lines that this filter suspects are shuffled,
by a digest of the whole line, to count their documents exactly and to choose
the one that keeps the line.  A filter never misses a repeat.

The filters have one size for every corpus, so they can be broadcast.  They
tell repeats apart up to some 60 million different lines.  In larger corpora more
and more single lines are suspected too: then the result is the same, but the
digests of most lines are shuffled.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendmart.llm.stored import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
WHITE_SPACE = " \t\n\v\f\r"

# Each filter has so many words of 64 bits; a line sets up to three bits of one word.
WORDS = 1 << 22
# Lines that are entered at once.
LINES_PER_STEP = 1 << 16


def line_keys(text: str | None) -> list[str]:
    """The key of each line: A-Z lower-cased, and no ASCII white space at its ends."""
    return [line.strip(WHITE_SPACE) for line in (text or "").encode().lower().decode().split("\n")]


def _long_keys(text: str | None, min_chars: int) -> set[str]:
    return {key for key in line_keys(text) if len(key) >= min_chars}


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word of each hash, and its bits there."""
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (46, 52, 58):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return (hashes % np.uint64(WORDS)).astype(np.int64), bits


class SeenLines:
    """The two filters of one task."""

    def __init__(self):
        self.once, self.again = np.zeros(WORDS, np.uint64), np.zeros(WORDS, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Enter lines, given by their hashes; each occurrence in a document of its own."""
        different, counts = np.unique(hashes, return_counts=True)
        words, bits = _places(different)
        repeated = (counts > 1) | (self.once[words] & bits == bits)
        np.bitwise_or.at(self.again, words[repeated], bits[repeated])
        np.bitwise_or.at(self.once, words, bits)


def _hashes(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key) for key in keys), np.uint64, len(keys))


def suspected_lines(texts: DataFrame, min_chars: int = MIN_CHARS) -> np.ndarray:
    """The filter of lines that may occur in two rows of ``texts`` or more."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, waiting = SeenLines(), []
        for batch in batches:
            for text in batch.column("text"):
                waiting += _long_keys(text.as_py(), min_chars)
                if len(waiting) >= LINES_PER_STEP:
                    lines.add(_hashes(waiting))
                    waiting = []
        lines.add(_hashes(waiting))
        used = np.flatnonzero(lines.once)
        for at in range(0, len(used), LINES_PER_STEP):
            part = used[at : at + LINES_PER_STEP]
            yield pa.RecordBatch.from_pydict({
                "word": part, "once": lines.once[part].view(np.int64), "again": lines.again[part].view(np.int64)})

    def together(one: Column, other: Column) -> Column:
        again = one["again"].bitwiseOR(other["again"]).bitwiseOR(one["once"].bitwiseAND(other["once"]))
        return F.struct(one["once"].bitwiseOR(other["once"]).alias("once"), again.alias("again"))

    nothing = F.struct(F.lit(0).cast("long").alias("once"), F.lit(0).cast("long").alias("again"))
    merged = (
        texts.select("text").mapInArrow(seen, "word long, once long, again long").groupBy("word")
        .agg(F.aggregate(F.collect_list(F.struct("once", "again")), nothing, together)["again"].alias("again"))
        .where("again <> 0").toArrow()
    )
    again = np.zeros(WORDS, np.uint64)
    again[merged["word"].to_numpy()] = merged["again"].to_numpy().view(np.uint64)
    return again


def _digest(key: str) -> bytes:
    return hashlib.blake2b(key.encode(), digest_size=16).digest()


def repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, keep: str = "last"
) -> DataFrame:
    """Per doc_id that loses lines: the digests of their keys, as ``lines``."""
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    suspected = spark.sparkContext.broadcast(suspected_lines(texts, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column("text")):
                own = _long_keys(text.as_py(), min_chars)
                keys += own
                rows += [row] * len(own)
            words, bits = _places(_hashes(keys))
            found = np.flatnonzero(suspected.value[words] & bits == bits)
            digests = pa.array([_digest(keys[at]) for at in found], pa.binary())
            ids = batch.column("doc_id").take(pa.array([rows[at] for at in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, digests], ["doc_id", "line"])

    found = stored(texts.mapInArrow(suspects, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, line binary"), "suspects")
    holder = {"first": F.min, "last": F.max}[keep]
    repeats = found.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), holder("doc_id").alias("holder"))
    repeats = stored(repeats.where(F.col("n") >= min_documents).drop("n"), "repeated-lines")
    return found.join(repeats, "line").where("doc_id <> holder").groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


@F.pandas_udf(StructType().add("text", "string").add("n_dropped", "long"))
def _without(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
    """Each text without the lines of the given digests; null where there are none."""
    found = []
    for text, dropped in zip(texts, lines):
        if dropped is None:
            found.append((None, None))
            continue
        dropped = set(dropped)
        kept = [line for line, key in zip(text.split("\n"), line_keys(text)) if _digest(key) not in dropped]
        found.append(("\n".join(kept), text.count("\n") + 1 - len(kept)))
    return pd.DataFrame(found, columns=["text", "n_dropped"]).astype({"n_dropped": "Int64"})


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, keep: str = "last"
) -> DataFrame:
    """Per row: doc_id, text without the lines that many documents share, n_lines (before) and n_dropped.

    Lines with the same key of at least ``min_chars`` characters, found in at
    least ``min_documents`` documents, stay in the one with the largest doc_id
    only; with ``keep="first"``, the smallest.  A null or empty text is one
    empty line.  Rows that share an id count as one document.  Rows without an
    id keep all their lines and count for none.  The order of rows is free.
    """
    lost = repeated_lines(documents, min_chars, min_documents, keep)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(lost, "doc_id", "left")
    shorter = _without(F.when(F.col("lines").isNotNull(), F.col("text")), F.col("lines"))
    return rows.withColumn("shorter", shorter).select(
        "doc_id", F.coalesce("shorter.text", "text").alias("text"),
        (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce("shorter.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
