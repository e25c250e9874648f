"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into three segments, seen as a ring.  If two fingerprints
differ in at most two bits, then some segment is equal in both, and together
with the segment after it differs in at most one bit: differences that add up
to two cannot exceed their proportional budget on every chain.  So a pair only
becomes a candidate if it shares one segment and the next, one flipped bit
allowed.  That is a lookup by 43 bits, which few unrelated texts share at any
corpus size.  The full distance is then checked.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trendmart.llm.components import connected_components
from trendmart.llm.stored import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

# Offset and width of the three segments of 64 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Hashes whose bits are counted at once.
HASHES_PER_STEP = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes.

    A-Z is lower-cased, and words are runs without ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, HASH_SEED) for s in map(b" ".join, shingles)), np.uint64, len(words) - shingle_words + 1
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_PER_STEP):
        part = hashes[at : at + HASHES_PER_STEP]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([fingerprint(text) for text in batch], dtype="int64")


def _segment(at: int):
    offset, width = SEGMENTS[at % 3]
    return F.shiftrightunsigned("fingerprint", offset).bitwiseAND((1 << width) - 1)


def _chain_keys(flips: bool) -> F.Column:
    """Per segment: its number, its value and the next one's value, in one long; with ``flips`` also for each flipped bit."""
    keys = []
    for at in range(3):
        key = F.shiftleft(_segment(at), 22).bitwiseOR(_segment(at + 1)).bitwiseOR(at << 44)
        keys.append(key)
        if flips:
            keys += [key.bitwiseXOR(1 << bit) for bit in range(SEGMENTS[(at + 1) % 3][1])]
    return F.array(*keys)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of the distinct fingerprints that differ in one or two bits."""
    probes = distinct.select(F.col("fingerprint").alias("a"), F.explode(_chain_keys(True)).alias("_key"))
    index = distinct.select(F.col("fingerprint").alias("b"), F.explode(_chain_keys(False)).alias("_key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return probes.join(index, "_key").where((F.col("a") != F.col("b")) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def fingerprint_groups(fingerprinted: DataFrame) -> DataFrame:
    """Fingerprint and group, for those linked to another one.  Copies count once, however many there are."""
    links = fingerprint_links(stored(fingerprinted.select("fingerprint").distinct(), "fingerprints"))
    return connected_components(links).select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))


def _grouped(fingerprinted: DataFrame) -> DataFrame:
    groups = fingerprint_groups(fingerprinted)
    return fingerprinted.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, fingerprint (long), and component_id, the smallest doc_id of its group.

    A null text counts as empty.  Null ids are never the smallest, unless a
    group has no other.
    """
    rows = stored(documents.select("doc_id", _fingerprints("text").alias("fingerprint")), "simhash")
    ids = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    grouped = _grouped(stored(ids, "simhash-ids"))
    first = grouped.groupBy("group").agg(F.min("_first").alias("component_id"))
    classes = grouped.join(first, "group").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each near-duplicate group, with the columns of ``documents``.

    Null ids come last.  Each task first drops all but its own best row of a
    group, so thousands of copies cost no more than a few.
    """
    rows = stored(documents.select(F.struct("*").alias("row"), _fingerprints("text").alias("fingerprint")), "simhash-texts")
    best = Window.partitionBy("group").orderBy(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"))
    return _grouped(rows).withColumn("_place", F.row_number().over(best)).where("_place = 1").select("row.*")
