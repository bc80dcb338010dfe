"""Column expressions shared by the operators. All of them stay inside the JVM."""

from tessel.functions.records import json_number_sql, json_text_sql, kv_last, kv_pairs
from tessel.functions.text import (
    DECIMAL_PATTERN,
    WHOLE_PATTERN,
    is_decimal_text,
    is_lower_word,
    is_whole_text,
    strip_ws,
)

__all__ = [
    "DECIMAL_PATTERN",
    "WHOLE_PATTERN",
    "is_decimal_text",
    "is_lower_word",
    "is_whole_text",
    "json_number_sql",
    "json_text_sql",
    "kv_last",
    "kv_pairs",
    "strip_ws",
]
