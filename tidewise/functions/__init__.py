"""Column-level functions: pure Spark expressions, no Python in the hot path."""

from tidewise.functions.columns import (
    datenum_to_timestamp,
    decode_code_points,
    logit,
    nan_to_null,
    sigmoid,
    strip_key,
)
