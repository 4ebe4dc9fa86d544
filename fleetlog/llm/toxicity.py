"""Toxicity of documents from averaged subword embeddings.

A passage is the bag of the character n-grams of its words.  Each n-gram has
an embedding, a passage has their average over a passage of full length, and
a linear softmax on that gives the odds of either label.  Embeddings and
softmax are trained together.  An unseen misspelling shares most n-grams with
the word it hides, so it scores alike.  A text is judged by its passages, the
most toxic ones first, so a long text cannot dilute an insult.

Everything after the embeddings is linear: to score a passage, one number per
n-gram is enough, and that table of fixed size goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm.shingles import LOWER, chunks

#: n-grams have 3 to 6 bytes, word borders included, in 2**BUCKET_BITS buckets.
LENGTHS = range(3, 7)
BUCKET_BITS = 20
DIMENSIONS = 8
#: Bytes in a passage.
PASSAGE = 512
#: Standard errors by which the shares of an n-gram's labels have to differ.
TELLING = 4.0
DECAY = 1e-4
#: Labelled texts to train on, at most (chosen by hash), and their longest size.
TRAINING_DOCS = 6_000
LONGEST_TRAINING_TEXT = 50_000

_BORDER = 0x20
_LETTERS = LOWER.copy()
_LETTERS[[c for c in range(128) if not chr(c).isalnum()]] = _BORDER


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the buckets of the n-grams in a run of texts and the
    places where they start.  Every text is surrounded by borders, so text i
    starts at place offsets[i] + i."""
    texts = len(offsets) - 1
    text = np.full(len(data) + texts + 1, _BORDER, np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(1, texts + 1), np.diff(offsets))] = _LETTERS[data]
    borders = np.append(np.int32(0), np.cumsum(text == _BORDER, dtype=np.int32))
    wide, power, rolling = text.astype(np.uint32), np.uint32(1), np.zeros(len(text), np.uint32)
    for n in range(1, LENGTHS.stop):
        size = len(text) - n + 1
        if size <= 0:
            return
        rolling = rolling[:size] + wide[n - 1:] * power
        power = np.uint32(int(power) * 0x01000193 & 0xFFFFFFFF)
        if n in LENGTHS:
            # An n-gram has no border inside, only at either end.
            places = np.flatnonzero(borders[n - 1:n - 1 + size] == borders[1:1 + size])
            spread = rolling[places]
            yield ((spread ^ (spread >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), places


def _passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where passages start, among the places of ``_ngrams``, and the first
    passage of each text; every text has at least one."""
    starts, lengths = offsets[:-1] + np.arange(len(offsets) - 1), np.diff(offsets) + 1
    counts = -(-lengths // PASSAGE)
    first = np.cumsum(counts) - counts
    return np.repeat(starts, counts) + (np.arange(counts.sum()) - np.repeat(first, counts)) * PASSAGE, first


def _bags(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(passage, bucket) for the telling n-grams of each passage, once each, so
    that a repeated word counts as one."""
    found = [np.empty(0, np.int64)]
    for buckets, places in _ngrams(data, offsets):
        told = np.flatnonzero(telling[buckets])
        found.append((np.searchsorted(starts, places[told], "right") - 1 << BUCKET_BITS) | buckets[told])
    keys = np.unique(np.concatenate(found))
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def _pool(odds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's log odds from those of its passages, weighted by how toxic they
    are, and the weights."""
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(odds))))
    weights = np.exp(odds - np.maximum.reduceat(odds, first)[text])
    weights /= np.add.reduceat(weights, first)[text]
    return np.add.reduceat(weights * odds, first), weights


def _telling(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Which buckets occur in clearly different shares of the two labels' texts."""
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for row, end, data, offsets in chunks(texts):
        starts = offsets + np.arange(end - row + 1)
        found = [(buckets, np.searchsorted(places, starts)) for buckets, places in _ngrams(data, offsets)]
        for i in range(end - row if found else 0):
            seen[int(labels[row + i]), np.unique(np.concatenate([buckets[at[i]:at[i + 1]] for buckets, at in found]))] += 1
    sizes = np.array([(labels == 0).sum(), (labels == 1).sum()])
    usual = seen.sum(0) / sizes.sum()
    noise = np.sqrt(usual * (1 - usual) * (1 / sizes).sum()) + 1e-9
    return np.abs(seen[1] / sizes[1] - seen[0] / sizes[0]) > TELLING * noise


def train(texts: pa.Array, labels: np.ndarray, steps: int = 300, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """(score of each n-gram bucket, bias): the log odds of a passage are the
    bias plus the scores of its n-grams, which include the averaging.

    Full-batch Adam on the logistic loss, on embeddings and softmax together.
    N-grams that are as frequent under either label keep a zero vector."""
    telling = _telling(texts, labels)
    rows, ids, first, passages = [], [], [], 0
    for _, _, data, offsets in chunks(texts):
        starts, own = _passages(offsets)
        row, buckets = _bags(data, offsets, starts, telling)
        rows.append(row + passages)
        ids.append(buckets)
        first.append(own + passages)
        passages += len(starts)
    row, first = np.concatenate(rows), np.concatenate(first)
    used, bucket = np.unique(np.concatenate(ids), return_inverse=True)
    text = np.repeat(np.arange(len(labels)), np.diff(np.append(first, passages)))
    toxic = labels.mean()
    weight = np.where(labels == 1, 0.5 / toxic, 0.5 / (1 - toxic)) / len(labels)
    rng = np.random.default_rng(7)
    state = [rng.normal(0, 0.1, (len(used), DIMENSIONS)), rng.normal(0, 0.3, DIMENSIONS), np.zeros(1)]
    slow, square = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    for step in range(1, steps + 1):
        vectors, softmax, bias = state
        odds, shares = _pool(np.bincount(row, (vectors @ softmax)[bucket], passages) + bias, first)
        error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) * weight)[text] * shares
        pull = np.bincount(bucket, error[row], len(used))
        slopes = [np.outer(pull, softmax) + DECAY * vectors, pull @ vectors + DECAY * softmax, np.array([error.sum()])]
        for x, slope, m, v in zip(state, slopes, slow, square):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            x -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    scores = np.zeros(1 << BUCKET_BITS, np.float32)
    scores[used] = state[0] @ state[1]
    return scores, float(state[2][0])


def score_texts(texts: pa.Array, scores: np.ndarray, bias: float) -> np.ndarray:
    """The probability that each text is toxic."""
    out, telling = [np.empty(0)], scores != 0
    for _, _, data, offsets in chunks(texts):
        starts, first = _passages(offsets)
        row, buckets = _bags(data, offsets, starts, telling)
        odds, _ = _pool(np.bincount(row, scores[buckets], len(starts)) + bias, first)
        out.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return np.concatenate(out)


def _scorer(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc": batch.column(0), "score": pa.array(score_texts(batch.column(1), *model.value))})
    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   training_docs: int = TRAINING_DOCS) -> DataFrame:
    """One row per row of ``docs``: id and ``score``, the probability that the
    text is toxic.

    ``labels`` has the id and ``toxic`` (1 or 0; null is no label) of the rows
    to learn from.  Null texts are empty; a text with no n-gram gets the bias
    alone.  Without labels of both kinds every score is 0.5.  Repeated rows
    are scored alike."""
    known = labels.where("toxic in (0, 1)").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_docs / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select(id_col, text_col).where(F.length(text_col) <= LONGEST_TRAINING_TEXT).join(known, id_col).select(
        id_col, F.col(text_col).alias("text"), "toxic").dropDuplicates([id_col]).toArrow().sort_by(id_col)
    toxic = np.array(sample["toxic"].to_pylist(), float)
    if len(set(toxic)) == 2:
        model = train(sample["text"].combine_chunks(), toxic)
    else:
        model = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scorer(shared), f"doc {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("doc", id_col)
