"""Corpus jobs over a folder of tables, each returning its whole result.

Each job takes a session and the folder holding ``<table>.parquet``.  The
operators behind them take DataFrames and have more parameters and columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.exact_duplicates import exact_duplicates
from fleetlog.llm.mixing import mix_sources, tempered_weights
from fleetlog.llm.near_duplicates import near_duplicates
from fleetlog.llm.nearest_codes import nearest_codes, sign_code
from fleetlog.llm.packing import pack_documents
from fleetlog.llm.phrases import collocations
from fleetlog.llm.quality import judge_quality
from fleetlog.llm.secret_scan import scan_secrets
from fleetlog.llm.sharding import balanced_shards
from fleetlog.llm.toxicity import score_toxicity
from fleetlog.llm.url_filter import Rule, judge_urls
from fleetlog.llm.whitening import fixed_point, whiten
from fleetlog.tables import load

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]
#: A text is called toxic from this probability on.
TOXIC_FROM = 0.7


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings by sign code of every twentieth one."""
    codes = load(spark, folder, "embeddings").select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes.where("vec_id % 20 = 0"), codes, 10, "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from its text and its source's record."""
    return judge_quality(load(spark, folder, "documents"), load(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl: every URL allowed or blocked."""
    return judge_urls(load(spark, folder, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(load(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shards of equally many rows, copies together."""
    return balanced_shards(load(spark, folder, "documents")).withColumns(
        {"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(load(spark, folder, "documents"), shingle_words=2, percent=80)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets."""
    return scan_secrets(load(spark, folder, "documents"))


def _held_out(doc_id: Column) -> Column:
    """A third of the documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from two thirds of the labels."""
    labels = load(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    scores = score_toxicity(load(spark, folder, "documents"), labels)
    return scores.withColumns({"held_out": _held_out(F.col("doc_id")), "predicted": (F.col("score") >= TOXIC_FROM).cast("int")})


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one to keep."""
    return exact_duplicates(load(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which to read documents so that small sources are lifted
    and every source keeps its share throughout."""
    docs = load(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest components of every embedding, scaled to variance 1."""
    vectors = load(spark, folder, "embeddings").select("vec_id", fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whiten(vectors, "vec_id", "vector", components=32)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases of two and three words that belong together."""
    return collocations(load(spark, folder, "documents"), longest=3, least=10, covered_percent=50, top=2000)
