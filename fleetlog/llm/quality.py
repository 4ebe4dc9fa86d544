"""Quality of documents from their text and from the site they come from.

A logistic classifier gives each document evidence from its characters and
words.  Sites have a record of their own: the mean evidence of a host's
documents is drawn towards the corpus mean, and that of each path below it
towards the host, the more so the fewer documents there are and the less
sites differ (empirical Bayes).  A document's odds are its own evidence times
the odds of its path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.common import Scratch
from fleetlog.llm.shingles import chunks, word_hashes

#: Labelled documents the classifier is fitted on, at most; chosen by hash.
TRAINING_DOCS = 50_000
FEATURES = ["symbols", "capitals", "digits", "bars", "repeats", "variety", "word_length"]

_KINDS = np.zeros((256, 4), np.float64)
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?|"], 0] = 1
_KINDS[ord("A"):ord("Z") + 1, 1] = 1
_KINDS[ord("0"):ord("9") + 1, 2] = 1
_KINDS[ord("|"), 3] = 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in chunks(batch.column(1)):
            words, at = word_hashes(data, offsets)
            counts = np.diff(at)
            many = np.maximum(counts, 1)
            shares = []
            for kind in _KINDS.T:
                sums = np.append(0, np.cumsum(kind[data]))
                shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / many)
            same = np.append(False, words[1:] == words[:-1])
            same[at[:-1][counts > 0]] = False
            sums = np.append(0, np.cumsum(same))
            distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:])])
            shares += [(sums[at[1:]] - sums[at[:-1]]) / many, np.log(np.maximum(distinct, 1)) / np.log(many + 1.0),
                       np.diff(offsets) / many]
            values = np.log1p(np.array(shares).T * 10)
            yield pa.record_batch({"row": batch.column(0).slice(row, end - row),
                                   "features": pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES)).cast(
                                       pa.list_(pa.float64()))})


def _fit(features: np.ndarray, good: np.ndarray) -> tuple[float, np.ndarray]:
    """Weights of a ridge logistic regression by Newton's method."""
    mean, spread = features.mean(0), features.std(0) + 1e-6
    x = np.column_stack([np.ones(len(good)), (features - mean) / spread])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - good) + ridge * w)
    return float(w[0] - (w[1:] * mean / spread).sum()), w[1:] / spread


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, mean: Column | float) -> float:
    """How many documents the prior of a site counts for: from how much the
    records of sites vary beyond what their sizes explain."""
    n, total, spread = sites.where("n > 1").agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2))).first()
    usual = sites.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    noise = usual * (1 - usual)
    if not n:
        return 100.0
    between = max(spread / total - noise * n / total, noise / 10_000)
    return max(1.0, noise / between - 1)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                  path_col: str = "lang", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """One row per row of ``docs``: id, ``evidence`` (the text's probability of
    being good), ``host_rate``, ``path_rate`` (shares of good documents, drawn
    towards the level above) and ``quality``, the probability from both.

    ``labels`` has the id and ``quality`` (1 good, 0 bad; null is no label).
    Null texts are empty; null hosts and paths are one site.  Without labels of
    both kinds all evidence is 0.5.  A document does not count towards the
    record it is judged by.  Repeated rows count each time."""
    scratch, result = Scratch(docs.sparkSession, "document-features"), Scratch(docs.sparkSession, "quality")
    rows = scratch.save(docs.select(
        F.struct(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                 F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path")).alias("row"), F.col(text_col).alias("text"),
    ).mapInArrow(_describe, f"row struct<id:{docs.schema[id_col].dataType.simpleString()},host:string,path:string>, "
                            "features array<double>").select("row.*", "features"))

    known = labels.where("quality is not null").select(F.col(id_col).alias("id"), F.col("quality").alias("good"))
    share = min(1.0, training_docs / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("id").agg(F.max("good").alias("good"))
    sample = rows.join(known, "id").select("features", "good").orderBy("good", "features").limit(2 * training_docs).toArrow()
    good = np.array(sample["good"].to_pylist(), float)
    if len(set(good)) == 2:
        start, weights = _fit(np.array(sample["features"].to_pylist()), good)
    else:
        start, weights = 0.0, np.zeros(len(FEATURES))
    score = sum((F.col("features")[i] * float(w) for i, w in enumerate(weights)), F.lit(start))
    rows = rows.select("id", "host", "path", (1 / (1 + F.exp(-score))).alias("evidence"))

    paths = scratch.save(rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good")))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    mean = hosts.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    host_weight = _strength(hosts, mean)
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("good").alias("host_good"))
    sites = paths.join(hosts, "host")
    path_weight = _strength(sites, F.col("host_good") / F.col("host_n"))
    own = F.col("evidence")
    host_rate = (F.col("host_good") - own + host_weight * mean) / (F.col("host_n") - 1 + host_weight)
    path_rate = (F.col("good") - own + path_weight * F.col("host_rate")) / (F.col("n") - 1 + path_weight)
    judged = rows.join(sites, ["host", "path"]).withColumn("host_rate", host_rate).withColumn("path_rate", path_rate)
    odds = _logit(own) - _logit(F.lit(mean)) + _logit(F.col("path_rate"))
    out = result.save(judged.select(F.col("id").alias(id_col), "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("quality")))
    scratch.drop()
    return out
