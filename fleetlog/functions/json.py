"""Parsing JSON documents held in text columns, keeping track of failures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"


def parse_json_doc(col: Column, schema: T.StructType) -> Column:
    """``from_json`` in permissive mode with a corrupt-record field appended;
    use :func:`parse_failed` on the result to find unparsable text."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return F.from_json(col, with_corrupt, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def parse_failed(parsed: Column) -> Column:
    return parsed.isNull() | parsed.getField(CORRUPT).isNotNull()
