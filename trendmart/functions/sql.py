"""DuckDB SQL text for the column functions, used to state queries as reference SQL.

Each helper returns the SQL expression that computes the same value as the
Spark column function of the same name, over views named like the input
tables.  The reference SQL of each query is composed from these.
"""

ISO_INSTANT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)"
SEED_DATE = r"(\d{2})\.(\d{1,2})\.(\d{1,2})"
# Unicode white space, as Java's \s under UNICODE_CHARACTER_CLASS matches it.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def instant(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{ISO_INSTANT}') THEN try_cast({c} AS TIMESTAMPTZ) END)"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def normalize_region(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"


def seed_date(c: str) -> str:
    yy = f"CAST(regexp_extract({c}, '{SEED_DATE}', 1) AS INTEGER)"
    day = f"CAST(regexp_extract({c}, '{SEED_DATE}', 2) AS INTEGER)"
    month = f"CAST(regexp_extract({c}, '{SEED_DATE}', 3) AS INTEGER)"
    year = f"(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END)"
    return (f"(CASE WHEN regexp_full_match({c}, '{SEED_DATE}') THEN "
            f"try_cast(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE) END)")


def trending_date(raw: str, source: str) -> str:
    return (f"(CASE WHEN {source} = 'youtube_api_v3' THEN {utc_date(instant(raw))} "
            f"WHEN {source} = 'kaggle_historical' THEN {seed_date(raw)} END)")


def coerce_count(c: str) -> str:
    wide = f"try_cast({c} AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN try_cast({c} AS BIGINT) "
            f"WHEN {wide} = floor({wide}) THEN try_cast({wide} AS BIGINT) END)")


def ratio(num: str, views: str) -> str:
    return f"(CASE WHEN {views} > 0 THEN CAST({num} AS DOUBLE) / CAST({views} AS DOUBLE) ELSE 0.0 END)"
