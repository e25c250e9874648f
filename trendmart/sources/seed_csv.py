"""Reading the historical CSV seed files into seed cells, bound by column name.

Files may order their columns differently, lack some, carry any number of
extras or hold stray bytes, so each file is parsed by its own header.  Files
held as values of a table are read here, one at a time by a task; those of a
folder, which may be larger, in ``seed_csv_folder``.  The rows leave the task in
batches of bounded size.
"""

import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart import schemas
from trendmart.functions import decode_path, route_of_path

ROWS_PER_BATCH = 10_000
# Private-use characters that stand for a carriage return within a line, and for the end of a file.
RETURN = "\ue000\ue001\ue000"
END = "\ue001 end of file \ue001"


def _records(content: bytes) -> Iterator[list[str]]:
    """The records of one file without empty lines; an unclosed quote at its end raises ``ValueError``."""
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", errors="replace", newline="\n")

    def lines() -> Iterator[str]:
        for line in text:
            yield re.sub(r"\r(?!\n)", RETURN, line)
        yield END  # a record of its own, unless a quoted cell is still open

    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(lines()):
        if record and record != [END]:
            if END in record[-1]:
                raise ValueError("the file ends inside a quoted cell")
            yield [cell.replace(RETURN, "\r") for cell in record]


def file_problem(content: bytes | None) -> str | None:
    """Why a CSV file can't be loaded, or None."""
    width = None
    try:
        for record in _records(content or b""):
            width = width or len(record)
            if len(record) > width:
                return "a line has more cells than the header"
    except (ValueError, csv.Error) as error:
        return str(error)
    return None if width else "empty file"


def _named_rows(path: str, content: bytes) -> Iterator[tuple]:
    """One row per data line: path, line number, and the cells of the known names."""
    records = _records(content)
    header = next(records)
    places = [header.index(name) if name in header else sys.maxsize for name in schemas.SEED_CELLS]
    for row_no, record in enumerate(records, 1):
        yield (path, row_no, *[record[at] if at < len(record) else None for at in places])


def parse_seed_files(files: DataFrame) -> DataFrame:
    """Seed cells of CSV files given as ``path`` and ``content``, with ``problem`` for the files that can't be loaded.

    A bad file gives one row without cells, and no others.  The first of equal
    column names counts; blank and unknown names are ignored.  Cells that a
    file or a short line lacks are null, blank cells are ``''``.
    """
    names = ["source_file", "row_no", *schemas.SEED_CELLS, "problem"]
    no_cells = [None] * (len(names) - 2)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                problem = file_problem(content)
                rows = iter([(path, *no_cells, problem)]) if problem else ((*row, None) for row in _named_rows(path, content))
                while part := list(itertools.islice(rows, ROWS_PER_BATCH)):
                    yield pd.DataFrame(part, columns=names, dtype=object)

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SEED_ROWS.fields), "problem string"])
    return files.select("path", "content").mapInPandas(parse, schema)


def staged_csv_files(files: DataFrame) -> DataFrame:
    """Those of the listed files that are historical statistics in CSV."""
    return files.where(route_of_path(decode_path(F.col("path"))) == "statistics_csv")
