"""Packing tokenised documents into windows by the sum-of-squares rule.

A task keeps an array with the number of partly filled windows at each fill
level.  Each document goes whole to the level where it leaves the smallest
sum of squares of that array, which keeps windows spread over many levels, so
that most later documents find one they complete.  Documents longer than a
window fill whole windows first.  The windows still open at the end are
completed by cutting the emptiest ones up, and the very last tokens are cut
into runs that are powers of two long, which need no padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Sequence ids of a task start at its number shifted by so many bits.
TASK_BITS = 33
_BATCH_ROWS = 4096
#: Texts with more characters are encoded by ``tokenizers``: ``tiktoken`` fails
#: on a run of white space of about a million.
LONG_TEXT = 500_000


def byte_encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level vocabulary, from its file of ranks.  The
    string of the end-of-text token stands for that token."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


class TextEncoder:
    """Token ids of texts of any length.  Both libraries give the same ids;
    ``tiktoken`` is faster, ``tokenizers`` takes any text."""

    def __init__(self, ranks: bytes, vocabulary: bytes) -> None:
        self._fast = byte_encoder(ranks)
        self._vocabulary = vocabulary
        self._any: Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_TEXT:
            self._any = self._any or Tokenizer.from_buffer(self._vocabulary)
            return self._any.encode(text, add_special_tokens=False).ids
        return self._fast.encode(text, allowed_special="all") if END_OF_TEXT in text else self._fast.encode_ordinary(text)


class Packer:
    """Windows of one task.  A piece is (document, start, token ids)."""

    def __init__(self, size: int) -> None:
        self._size = size
        self._levels = np.zeros(size + 1, np.int64)
        self._windows: list[list[list[tuple]]] = [[] for _ in range(size + 1)]

    def add(self, doc: object, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; gives the windows that are now full."""
        whole = len(ids) - len(ids) % self._size
        for start in range(0, whole, self._size):
            yield [(doc, start, ids[start:start + self._size])]
        rest = len(ids) - whole
        if not rest:
            return
        # Change of the sum of squares if a window at each level takes the rest.
        counts = self._levels
        change = 1 - 2 * counts[:self._size - rest + 1] + 2 * counts[rest:] + 1
        change[0] -= 1  # a new window leaves no level
        change[-1] -= 1  # a full window enters none
        change[1:][counts[1:self._size - rest + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        window = self._windows[level].pop() if level else []
        counts[level] -= level > 0
        window.append((doc, whole, ids[whole:].copy()))
        if level + rest == self._size:
            yield window
        else:
            self._windows[level + rest].append(window)
            counts[level + rest] += 1

    def close(self) -> Iterator[list[tuple]]:
        """The windows still open, completed from the emptiest of them."""
        left = [(level, window) for level, windows in enumerate(self._windows) for window in windows]
        yield from (window for level, window in left if level.bit_count() == 1)
        left = [x for x in left if x[0].bit_count() > 1]
        spare: list[tuple] = []
        first = 0
        while len(left) > first:
            level, window = left.pop()
            while level < self._size and (spare or len(left) > first):
                if not spare:
                    spare = left[first][1]
                    first += 1
                doc, start, ids = spare.pop()
                need = self._size - level
                if len(ids) > need:
                    spare.append((doc, start + need, ids[need:]))
                window.append((doc, start, ids[:need]))
                level += min(len(ids), need)
            if level == self._size:
                yield window
            else:
                spare = window
        yield from self._powers_of_two(spare)

    @staticmethod
    def _powers_of_two(pieces: list[tuple]) -> Iterator[list[tuple]]:
        pieces = pieces[::-1]
        while total := sum(len(ids) for *_, ids in pieces):
            room, window = 1 << (total.bit_length() - 1), []
            while room:
                doc, start, ids = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:]))
                window.append((doc, start, ids[:room]))
                room -= min(len(ids), room)
            yield window


def _pack(files, size: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(*files.value), Packer(size)
        sequence = TaskContext.get().partitionId() << TASK_BITS
        out: list[tuple] = []

        def emit(windows: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for (doc, tokens), start, ids in window:
                    out.append((doc, start, len(ids), ids.tobytes(), tokens, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [()] * 7
            out.clear()
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                   ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for rows in batches:
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                ids = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4")
                emit(packer.add((doc, len(ids)), ids))
                if len(out) >= _BATCH_ROWS:
                    yield batch()
        emit(packer.close())
        yield batch()
    return pack


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, end_id: int = 0,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per piece: document id, ``start`` and ``length`` of the piece in
    the document's tokens, ``ids`` (unsigned little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.

    Each document's tokens end with ``end_id``; a null text is empty, so it is
    that one token.  Every token lies in exactly one piece.  Sequences are
    ``window`` long, but for the last few of a task, which are powers of two.
    Each task packs its own partition, without a shuffle; repeated rows are
    packed again.  ``vocabulary`` is the file of byte-pair ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; the same
    vocabulary as ``tokenizers`` reads it lies beside it, ending in ``.json``."""
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    files = docs.sparkSession.sparkContext.broadcast((path.read_bytes(), path.with_suffix(".json").read_bytes()))
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        _pack(files, window, end_id),
        "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    ).withColumnRenamed("doc", id_col)
