"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and
the folder of tables, and is written as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch, small_side
from fleetlog.llm.exact_duplicates import exact_duplicates
from fleetlog.llm.mixing import mix_sources, tempered_weights
from fleetlog.llm.near_duplicates import near_duplicates
from fleetlog.llm.packing import pack_documents
from fleetlog.llm.quality import judge_quality
from fleetlog.tables import load

#: Documents less likely to be good are rejected; in doubt a document stays.
REJECT_BELOW = 0.3


#: Rows of text that go to Python at once.
BATCH_ROWS = 1000
#: The numbered documents of the last stage, by application.
_numbered_before: dict[str, Scratch] = {}


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells all rows apart, and its name.

    Ids may be missing or repeated, so stages decide by this column.  The table
    is written, as numbers given while reading could change, and deleted when
    the next stage begins, for which this one's result has been written."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)  # bounds the memory beside the heap
    row = "row"
    while row in docs.columns:
        row += "_"
    application = spark.sparkContext.applicationId
    if application in _numbered_before:
        _numbered_before.pop(application).drop()
    _numbered_before[application] = Scratch(spark, "numbered-documents")
    return _numbered_before[application].save(docs.withColumn(row, F.monotonically_increasing_id())), row


def _without(docs: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    return docs.join(small_side(dropped.select(row)), row, "left_anti").drop(row)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not clearly bad.  Rows without an id, which have no
    labels, are judged like all others."""
    docs, row = _numbered(spark, docs)
    labels = load(spark, folder, "labels").select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality"))
    labels = docs.select("doc_id", row).join(labels, F.col("doc_id") == F.col("_labelled")).select(row, F.col("_quality").alias("quality"))
    return _without(docs, row, judge_quality(docs, labels, row).where(F.col("quality") < REJECT_BELOW))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    docs, row = _numbered(spark, docs)
    return _without(docs, row, exact_duplicates(docs, row).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    docs, row = _numbered(spark, docs)
    return _without(docs, row, near_duplicates(docs, row).where("not kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their place in the mix, ``mix_slot`` and
    ``mix_place``: files read back keep columns, but not the order of rows.
    Columns of these names are replaced."""
    docs, row = _numbered(spark, docs.drop("mix_slot", "mix_place"))
    order = Scratch(spark, "mix-order").save(mix_sources(docs, tempered_weights(docs), row).select(
        row, F.col("slot").alias("mix_slot"), F.col("place").alias("mix_place")))
    return docs.join(small_side(order), row).drop(row)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1,024 tokens, numbered in the order of the mix, so
    that any first part of them has sources in proportion to their weights."""
    order = ["mix_slot", "mix_place", "doc_id"]
    return pack_documents(docs.repartitionByRange(*order).sortWithinPartitions(*order))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, tables = load(spark, folder, "documents"), Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, folder))
    return docs
