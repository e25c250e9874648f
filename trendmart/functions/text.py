"""Text expressions: regions, staging paths and CSV null tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that the CSV reader of the historical seed treats as missing values
# (the default NA tokens of pandas' read_csv, plus the empty cell).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

STATISTICS_PREFIX = "youtube/raw_statistics/"
CATEGORIES_PREFIX = "youtube/raw_statistics_reference_data/"

# Runs of %XX escapes, plain text without '%', or a stray '%'.
_PATH_TOKEN = r"((?:%[0-9A-Fa-f]{2})+|[^%]+|%)"
_REPLACEMENT_CHAR = "�"


def lower_stripped(c: Column) -> Column:
    """Text in lower case without Unicode white space (tabs too) at both ends."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def normalize_region(c: Column) -> Column:
    """A region as it is compared: in lower case and stripped."""
    return lower_stripped(c)


def null_tokens_to_null(c: Column) -> Column:
    """Null for a missing cell or one of the CSV null tokens; other text as written."""
    return F.when(c.isNull() | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def decode_path(c: Column) -> Column:
    """Percent-decode a staged path.

    Only ``%XX`` escapes are decoded, ``+`` stays ``+``, and a run of escapes
    that is not valid UTF-8 stays as written, as does a stray ``%``.
    """
    tokens = F.regexp_extract_all(c, F.lit(_PATH_TOKEN), 1)

    def decode_token(t):
        decoded = F.try_url_decode(t)
        escaped = t.startswith("%") & (F.length(t) >= 3)
        usable = decoded.isNotNull() & (F.instr(decoded, _REPLACEMENT_CHAR) == 0)
        return F.when(escaped & usable, decoded).otherwise(t)

    decoded = F.array_join(F.transform(tokens, decode_token), "")
    return F.when(c.contains("%"), decoded).otherwise(c)


def region_from_path(c: Column) -> Column:
    """Text after ``region=`` in the first path segment starting so, else ``unknown``."""
    rooted = F.concat(F.lit("/"), c)
    return F.when(rooted.rlike("/region="), F.regexp_extract(rooted, "/region=([^/]*)", 1)).otherwise(
        F.lit("unknown")
    )


def route_of_path(c: Column) -> Column:
    """Route of a decoded staged path: which raw load, if any, reads the file."""
    stats = c.startswith(STATISTICS_PREFIX)
    return (
        F.when(stats & c.endswith(".json"), F.lit("statistics_json"))
        .when(stats & c.endswith(".csv"), F.lit("statistics_csv"))
        .when(c.startswith(CATEGORIES_PREFIX) & c.endswith(".json"), F.lit("categories_json"))
        .otherwise(F.lit("ignored"))
    )
