"""Column-level functions: decoding, encoding, parsing and predicates.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation.
"""

from cellwatch.functions.codec import (
    bytes_to_string,
    id_text,
    json_encode,
    json_parse,
    null_if_nan,
    timestamp_text,
)
from cellwatch.functions.predicates import rule_failed
from cellwatch.functions.time import month_key, parse_timestamp

__all__ = [
    "bytes_to_string",
    "id_text",
    "json_encode",
    "json_parse",
    "month_key",
    "null_if_nan",
    "parse_timestamp",
    "rule_failed",
    "timestamp_text",
]
