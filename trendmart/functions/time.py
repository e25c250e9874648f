"""Time expressions: ISO instants, trending dates and ingest time keys.

Instants are parsed from text and compared as instants, never as text, so
values with different offsets order correctly.  Dates and formatted keys
are computed in UTC regardless of the session time zone.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

# ISO-8601 date-time that carries an offset or Z.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# Seed trending dates: two-digit year, then one- or two-digit day and month.
SEED_DATE = r"^(\d{2})\.(\d{1,2})\.(\d{1,2})$"

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(c: Column) -> Column:
    """ISO-8601 text with an offset or Z as a timestamp; anything else null."""
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_seed_trending_date(c: Column) -> Column:
    """``yy.d.M`` seed dates; years 69-99 are 19xx, others 20xx; impossible dates null."""
    yy = F.regexp_extract(c, SEED_DATE, 1).cast("int")
    day = F.regexp_extract(c, SEED_DATE, 2)
    month = F.regexp_extract(c, SEED_DATE, 3)
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    text = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(c.rlike(SEED_DATE), F.try_to_date(text, "yyyy-M-d"))


def parse_trending_date(raw: Column, source: Column) -> Column:
    """Trending day of a raw row: UTC date of the instant for API rows, seed date for CSV rows."""
    return (
        F.when(source == "youtube_api_v3", utc_date(parse_instant(raw)))
        .when(source == "kaggle_historical", parse_seed_trending_date(raw))
    )


def utc_format(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC with a datetime pattern."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def iso_micros_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSSSS+00:00`` text."""
    return F.concat(utc_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
