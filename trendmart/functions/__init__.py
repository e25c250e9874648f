"""Column expressions used across the pipeline.

Each function takes and returns a ``Column`` built from Spark's own
functions, so every expression stays inside whole-stage code generation.
"""

from trendmart.functions.numeric import (
    coerce_count,
    engagement_rate,
    like_ratio,
    zero_fill,
)
from trendmart.functions.text import (
    NULL_TOKENS,
    decode_path,
    lower_stripped,
    normalize_region,
    null_tokens_to_null,
    region_from_path,
    route_of_path,
)
from trendmart.functions.time import (
    EPOCH,
    iso_micros_text,
    parse_instant,
    parse_seed_trending_date,
    parse_trending_date,
    utc_date,
    utc_format,
)

__all__ = [
    "EPOCH", "NULL_TOKENS", "coerce_count", "decode_path", "engagement_rate", "iso_micros_text",
    "like_ratio", "lower_stripped", "normalize_region", "null_tokens_to_null", "parse_instant",
    "parse_seed_trending_date", "parse_trending_date", "region_from_path", "route_of_path",
    "utc_date", "utc_format", "zero_fill",
]
