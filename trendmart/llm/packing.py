"""Pack documents into token sequences of one length.

Documents are tokenised where they lie.  Only the number of pieces of each
length leaves the executors: one count per possible length.  On these counts
the packing is planned by patterns, combinations of two or three lengths that
fill a sequence exactly.  Non-negative least squares fits the number of
repeats of each pattern to the counts; the repeats are rounded to what is
there, and the residual pieces are packed best fit, longest first.  The plan
then gives the k-th piece of each length its sequence and place.
"""

import math
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.llm.positions import running_total
from trendmart.llm.stored import stored
from trendmart.llm.word_tokens import WordTokens

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
FIT_STEPS = 25
# Patterns whose pieces are looked up at once.
PATTERNS_PER_STEP = 2048
# Pieces that one task numbers within a length.
ROWS_PER_PART = 10_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(documents: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document, the end mark included, cut every ``limit`` tokens: place, length and CRC-32.

    A null text counts as empty, and gives one piece with the end mark.
    """
    mark = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = WordTokens.shared(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], tokens.encoded(batch["text"])):
                ids = memoryview(ids + mark)
                for at in range(0, len(ids), 4 * limit):
                    part = ids[at : at + 4 * limit]
                    rows.append((doc_id, at // (4 * limit), at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths, longest first, that fill a sequence exactly; 0 stands for no third piece.

    ``counts[n]`` is the number of pieces of length n.  Only lengths that occur
    are combined.
    """
    full = len(counts) - 1
    there = np.flatnonzero(counts)
    found = []
    for longest in there[there < full]:
        second = there[(there <= longest) & (there <= full - longest)]
        third = full - longest - second
        fits = (third <= second) & ((third == 0) | (counts[third] > 0))
        found.append(np.column_stack([np.full(fits.sum(), longest), second[fits], third[fits]]))
    return np.concatenate(found) if found else np.empty((0, 3), int)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative x that brings the pieces used by ``x`` repeats of the patterns near ``counts`` in least squares.

    Multiplicative steps keep x non-negative.
    """
    size = len(counts)
    wanted = counts.astype(float)
    wanted[0] = 0

    places = [np.ascontiguousarray(column) for column in patterns.T]

    def summed(by_length: np.ndarray) -> np.ndarray:
        return sum(by_length[column] for column in places)

    pull = summed(wanted)
    x = np.full(len(patterns), wanted.sum() / max(3 * len(patterns), 1))
    for _ in range(steps):
        used = sum(np.bincount(column, x, size) for column in places)
        used[0] = 0
        x *= pull / np.maximum(summed(used), 1e-12)
    return x


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats; together they use every piece once.

    Full pieces stand alone.  Fitted patterns are taken in the order of their
    repeats, rounded up as far as pieces are left.
    """
    full = len(counts) - 1
    left = counts.astype(np.int64)
    plan = [((full,), int(left[full]))] if left[full] else []
    left[0] = left[full] = 0
    patterns = exact_patterns(left)
    repeats = fitted_repeats(patterns, left)
    order = np.argsort(-repeats, kind="stable")
    for step in range(0, len(order), PATTERNS_PER_STEP):
        these = order[step : step + PATTERNS_PER_STEP]
        there = ((left[patterns[these]] > 0) | (patterns[these] == 0)).all(1)
        for at in these[there]:
            lengths = tuple(int(n) for n in patterns[at] if n)
            times = min(math.ceil(repeats[at]), *(int(left[n]) // lengths.count(n) for n in lengths))
            if times > 0:
                plan.append((lengths, times))
                for n in lengths:
                    left[n] -= times
    return plan + best_fit_plan(left.tolist(), full)


def best_fit_plan(left: list[int], full: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, for all pieces of a length at once: equal sequences are kept as one with a count."""
    rooms: list[int] = []
    open_: defaultdict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = full - sum(lengths)
        if not open_[room]:
            insort(rooms, room)
        open_[room].append((lengths, times))

    for length in range(full, 0, -1):
        n = left[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):  # no room: open new sequences and fill them with this length
                each = min(full // length, n)
                put((length,) * each, n // each)
                n -= n // each * each
                continue
            room = rooms[at]
            lengths, times = open_[room].pop()
            if not open_[room]:
                rooms.pop(at)
            each = min(room // length, n)
            taken = min(times, n // each)
            if taken < times:
                put(lengths, times - taken)
            put(lengths + (length,) * each, taken)
            n -= taken * each
    return [x for group in open_.values() for x in group]


def plan_table(plan: list[tuple[tuple[int, ...], int]], size: int) -> tuple[np.ndarray, ...]:
    """The plan as arrays sorted by length and first rank: where each run of ranks goes.

    Per run: key (length and first rank), first sequence, and place in the sequence.
    """
    ranks = [0] * size
    runs, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            runs.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    starts = np.searchsorted(table[:, 0], np.arange(size + 1))
    return starts, table[:, 1].copy(), table[:, 2].copy(), table[:, 3].copy()


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece of a document: its tokens' place, length and CRC-32, and its sequence and offset there.

    Repeated and null ids are packed row by row.  The plan sent to the tasks
    has one entry per distinct sequence content, which the sequence length
    bounds, not the corpus.
    """
    spark = documents.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(document_pieces(documents, tokenizer_file, limit), "pieces")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    starts, first_rank, sequence, offset = plan_table(packing_plan(counts), limit + 1)
    plan = spark.sparkContext.broadcast((starts, first_rank, sequence, offset))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, first_rank, sequence, offset = plan.value
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            these = length == n
            run = first_rank[starts[n] : starts[n + 1]]
            at[these] = starts[n] + np.searchsorted(run, rank[these], "right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank - first_rank[at], "offset": offset[at]})

    parts = int(counts.sum()) // ROWS_PER_PART + 1
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))
    ranked = running_total(pieces, "length", part, ["doc_id", "piece", "ids_crc32"], F.lit(1), "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )
