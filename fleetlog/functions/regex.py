"""Checking user-supplied Java regexes before they reach a job.

One invalid pattern in an ``rlike`` fails the whole job, so callers test the
patterns first, with the Java engine that the job uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Invalid patterns that an error message names, at most.
NAMED_PATTERNS = 20


class InvalidPatternError(ValueError):
    """Raised when a log regex does not compile."""


def compiles(pattern: Column | str) -> Column:
    """Whether a pattern is a valid Java regex; a missing one counts as valid.
    Each row is checked where it is, so patterns never leave the executors."""
    pattern = F.col(pattern) if isinstance(pattern, str) else pattern
    tried = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("matches"), F.coalesce(pattern, F.lit("")), F.lit(""))
    return tried.isNotNull()


def require_valid_patterns(df: DataFrame, column: str, anchored: bool = False) -> None:
    """Fail with a message naming invalid patterns of ``column``, the first
    ``NAMED_PATTERNS`` of them.  Patterns are checked where they are, so there
    may be one per machine."""
    given = df.select(F.col(column).alias("given")).where("given is not null").distinct()
    pattern = F.concat(F.lit(r"\A(?:"), "given", F.lit(r")\z")) if anchored else F.col("given")
    bad = [r.given for r in given.where(~compiles(pattern)).orderBy("given").limit(NAMED_PATTERNS + 1).collect()]
    if bad:
        more = " and others" if len(bad) > NAMED_PATTERNS else ""
        raise InvalidPatternError("invalid log regex: " + ", ".join(map(repr, bad[:NAMED_PATTERNS])) + more)
