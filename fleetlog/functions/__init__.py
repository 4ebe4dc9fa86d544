"""Column-level helpers used across the operators.

All of them build native Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from fleetlog.functions.json import parse_failed, parse_json_doc
from fleetlog.functions.ordering import consecutive_positions, first_by, latest_by
from fleetlog.functions.text import (
    DEFAULT_LOG_FILTER,
    blank_to_null,
    glob_to_regex,
    last_segment,
    split_lines,
    strip_ws,
    text_bool,
    whole_match,
)

__all__ = [
    "DEFAULT_LOG_FILTER", "blank_to_null", "consecutive_positions", "first_by", "glob_to_regex",
    "last_segment", "latest_by", "parse_failed", "parse_json_doc", "split_lines", "strip_ws",
    "text_bool", "whole_match",
]
