"""Reading a folder of historical CSV files of any size, many tasks to a file.

A quoted cell may span lines, so what a byte range of a file means depends on
whether it starts inside such a cell, which only the ranges before it can tell.
Each task reads its range on both assumptions until they agree, mostly within
a few lines.  A window over one short row per range then finds which assumption
holds, and numbers the records.  Only records that cross from one range to the
next are put together by a shuffle.
"""

import csv
import itertools
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from trendmart import schemas
from trendmart.session import new_run_dir
from trendmart.sources.seed_csv import END, RETURN, ROWS_PER_BATCH
from trendmart.sources.staging import relative_to

CHARS_PER_BATCH = 4 << 20
# One row per record, per line of a record that crosses ranges, and per range (only there ``ends_open`` is set).
# ``if_closed`` and ``if_open`` number the record within its range, or count the range's records, on each assumption.
RANGE_ROWS = ("source_file string, start long, line long, if_closed long, if_open long, cells array<string>, "
              "width int, part string, ends_open array<boolean>")


def record_cells(text: str) -> list[str] | None:
    """The cells of one record, none for a blank line, or None if a quoted cell is still open at its end."""
    if '"' not in text:
        text = text.removesuffix("\r")
        return text.split(",") if text else []
    csv.field_size_limit(sys.maxsize)
    # The line end belongs to the record; other returns are text.
    records = list(csv.reader([re.sub(r"\r(?!\n)", RETURN, text.removesuffix("\r")) + "\n", END]))
    if records[-1] != [END]:
        return None
    return [cell.replace(RETURN, "\r") for cell in records[0]]


class _Reading:
    """The records of a range, on one assumption about its start."""

    def __init__(self, is_open: bool):
        self.is_open = self.carried = is_open
        self.record = 1
        self.lines: list[tuple[int, str]] = []

    def read(self, at: int, line: str) -> Iterator[tuple]:
        """Record number, line number, cells and text of what this line completes or continues."""
        if '"' in line:
            self.is_open = record_cells('"' * self.is_open + line) is None
        if self.carried:
            yield self.record, at, None, line
            if not self.is_open:
                self.carried = False
                self.record += 1
            return
        self.lines.append((at, line))
        if not self.is_open:
            cells = record_cells("\n".join(text for _, text in self.lines))
            self.lines = []
            if cells:
                yield self.record, at, cells, None
                self.record += 1

    def rest(self) -> Iterator[tuple]:
        """The lines of a record that the next range continues."""
        return ((self.record, at, None, line) for at, line in self.lines)


def read_range(lines: Iterator[bytes]) -> Iterator[tuple]:
    """The rows of one range, without its file and start."""
    closed, opened = _Reading(False), _Reading(True)
    shift = None  # once both assumptions agree: how many more records the second one has counted

    def rows(found: Iterator[tuple], first: bool) -> Iterator[tuple]:
        for record, at, cells, part in found:
            numbers = (record, None if shift is None else record + shift) if first else (None, record)
            yield (at, *numbers, cells, cells and len(cells), part, None)

    for at, content in enumerate(lines):
        line = content.decode("utf-8", "replace")
        yield from rows(closed.read(at, line), True)
        if shift is None:
            yield from rows(opened.read(at, line), False)
            if not closed.is_open and not opened.is_open:
                shift = opened.record - closed.record
    yield from rows(closed.rest(), True)
    if shift is None:
        yield from rows(opened.rest(), False)
        counts, ends = (closed.record - 1, opened.record - 1), [closed.is_open, opened.is_open]
    else:
        counts, ends = (closed.record - 1, closed.record - 1 + shift), [closed.is_open, closed.is_open]
    yield (None, *counts, None, None, None, ends)


def _range_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    lines = itertools.chain.from_iterable(zip(b["source_file"], b["start"], b["value"]) for b in batches)
    rows = ((*key, *row) for key, group in itertools.groupby(lines, lambda line: line[:2])
            for row in read_range(line[2] for line in group))
    names = [column.split()[0] for column in RANGE_ROWS.split(", ")]
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-2] or "") + sum(map(len, row[-4] or ()))
        if len(part) == ROWS_PER_BATCH or size > CHARS_PER_BATCH:
            yield pd.DataFrame(part, columns=names, dtype=object)
            part, size = [], 0
    if part:
        yield pd.DataFrame(part, columns=names, dtype=object)


def range_starts(ranges: DataFrame) -> DataFrame:
    """Per range: whether it starts and ends inside a quoted cell, and the number of records before it.

    A range either fixes the state at its end, keeps the one at its start or
    flips it.  So the state is that of the last range that fixed it, flipped as
    often as ranges since then say.
    """
    before = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, 0)
    if_closed, if_open = F.col("ends_open")[0], F.col("ends_open")[1]
    flips = F.sum((if_closed & ~if_open).cast("long"))
    fixed = F.when(if_closed == if_open, if_closed.cast("long") + F.col("_flips"))
    state = F.coalesce(F.last("_fixed", ignorenulls=True).over(before), F.lit(0)) + F.coalesce(flips.over(before), F.lit(0))
    counted = F.when(F.col("starts_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    return (
        ranges.withColumn("_flips", flips.over(upto)).withColumn("_fixed", fixed).withColumn("starts_open", state % 2 == 1)
        .select("source_file", "start", "starts_open", F.when(F.col("starts_open"), if_open).otherwise(if_closed).alias("is_open"),
                F.coalesce(F.sum(counted).over(before), F.lit(0)).alias("before"))
    )


@F.pandas_udf(ArrayType(StringType()))
def _joined_cells(texts: pd.Series) -> pd.Series:
    return texts.map(record_cells)


def _records(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """File, number within the file, cells and width of every record, on the assumption that holds."""
    number = F.col("before") + F.when(F.col("starts_open"), F.col("if_open")).otherwise(F.col("if_closed"))
    found = (rows.where("ends_open is null").join(starts, ["source_file", "start"]).withColumn("number", number)
             .where("number is not null"))
    lines = F.sort_array(F.collect_list(F.struct("start", "line", "part")))
    crossing = (
        found.where("part is not null").groupBy("source_file", "number").agg(F.array_join(lines["part"], "\n").alias("text"))
        .select("source_file", "number", _joined_cells("text").alias("cells"))
    )
    return found.where("part is null").select("source_file", "number", "cells", "width").union(
        crossing.select("*", F.size("cells").alias("width")))


def parse_seed_folder(spark: SparkSession, path: str, root: str, scratch: str) -> DataFrame:
    """Seed cells of every ``.csv`` file under ``path``, with ``problem`` for the files that can't be loaded.

    The result is that of ``parse_seed_files``, for files of any size; only a
    single line has to fit in memory.  A return at the very end of a file counts
    as part of its last line end.  ``source_file`` is relative to ``root``.
    Intermediate tables go to the folder ``scratch``, which the result reads;
    the caller removes it.
    """
    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{scratch}/{name}")

    def files(kind: str, **options: str):
        return spark.read.format(kind).options(recursiveFileLookup="true", pathGlobFilter="*.csv", **options).load(path)

    name = relative_to(F.col("_metadata.file_path"), root).alias("source_file")
    lines = files("text", lineSep="\n").select(
        name, F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))
    rows = kept(lines.mapInPandas(_range_rows, RANGE_ROWS), "ranges")
    starts = kept(range_starts(rows.where("ends_open is not null")), "starts")

    # The header is the first record of its range on either assumption, so other row groups are skipped.
    headers = _records(rows.where("if_closed = 1 or if_open = 1"), starts).where("number = 1")
    widths = _records(rows, starts).groupBy("source_file").agg(F.max("width").alias("widest"))
    ends = starts.groupBy("source_file").agg(F.max_by("is_open", "start").alias("is_open"))
    problem = (
        F.when(F.col("is_open"), "the file ends inside a quoted cell")
        .when(F.col("cells").isNull(), "empty file")
        .when(F.col("widest") > F.size("cells"), "a line has more cells than the header")
    )
    listed = files("binaryFile").select(name)
    known = kept(
        listed.join(ends, "source_file", "left").join(headers, "source_file", "left").join(widths, "source_file", "left")
        .select("source_file", F.col("cells").alias("header"), problem.alias("problem")), "files")

    def cell(column: str):
        place = F.array_position("header", F.lit(column)).cast("int")
        return F.when(place > 0, F.get("cells", place - 1)).alias(column)

    good = _records(rows, starts).where("number > 1").join(known.where("problem is null"), "source_file").select(
        "source_file", (F.col("number") - 1).alias("row_no"), *map(cell, schemas.SEED_CELLS), "problem")
    return good.unionByName(known.where("problem is not null").select("source_file", "problem"), allowMissingColumns=True)


def scan_seed_csv(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Seed cells of every ``.csv`` file under ``path``: ``source_file``, ``row_no`` and the named cells.

    ``source_file`` is the file's path relative to ``root`` (default: the
    parent of ``path``), percent-encoded as listed.  Bad files give no rows.
    """
    root = root or path.rstrip("/").rsplit("/", 1)[0]
    return parse_seed_folder(spark, path, root, new_run_dir(spark, "seed-csv")).where("problem is null").drop("problem")
