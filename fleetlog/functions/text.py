"""String helpers: whitespace, line splitting, booleans sent as text, regexes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Log regex used when a selection rule or SSH stanza names none.
DEFAULT_LOG_FILTER = "/var/log/.*log"


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (tabs and CR included)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    return F.when(col == "", F.lit(None)).otherwise(col)


def split_lines(col: Column) -> Column:
    """Split text on LF and remove every CR, keeping empty pieces."""
    return F.transform(F.split(col, "\n"), lambda x: F.regexp_replace(x, "\r", ""))


def text_bool(col: Column) -> Column:
    """A boolean sent as text: true only for 'true' in any case."""
    return F.coalesce(F.lower(col) == "true", F.lit(False))


def last_segment(col: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(col, "/", -1)


def whole_match(text: Column, pattern: Column) -> Column:
    """True when a Java regex matches the entire text (anchored both ends)."""
    return F.regexp_like(text, F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z")))


def glob_to_regex(glob: str) -> str:
    """Translate a shell-style glob ('*' any run, '?' one character) to an
    anchored Java regex matching the whole value."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return r"(?s)\A" + "".join(out) + r"\z"
