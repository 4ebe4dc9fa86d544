r"""Chat formatting into prefix trees.

Conversations that begin with the same turns share them: a tree has each of
its turns once, in depth-first order, so training computes shared tokens once.
Every turn carries the position of its first token in the conversation and the
token ranges of the turns before it, which are all that it may attend to.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break; the two marks are single tokens.  In roles and texts ``<|`` gets a
backslash inside, and one more where there are some already, so that no mark
can be forged and every text can be read back.

No tree has to fit a task.  Conversations are sorted by the digests of their
turns, which is the depth-first order; a turn belongs to the first conversation
that has it after the same beginning, and running sums over the sorted parts
tell where it lies.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlog.llm.common import Scratch
from fleetlog.llm.packing import TextEncoder, byte_encoder

START, END = "<|im_start|>", "<|im_end|>"
#: ``monotonically_increasing_id`` has the partition above so many bits.
_PART_BITS = 33
ENCODED = pa.schema([("owner", pa.int64()), ("step", pa.int32()), ("ids", pa.list_(pa.int32())),
                     *[(name, pa.int64()) for name in ("tokens", "loss_start", "loss_tokens")]])
DECODED = pa.schema([("tree", pa.int64()), ("start", pa.int64()), *[(name, pa.string()) for name in ("role", "text", "loss_text")],
                     ("formatted_chars", pa.int64())])
_RANGE = "struct<start: long, end: long>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _files(vocabulary: str | None) -> tuple[bytes, bytes]:
    path = Path(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return path.read_bytes(), path.with_suffix(".json").read_bytes()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in range(0, len(batch), 256):
            yield from zip(*(column.slice(row, 256).to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, long: int) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size, measured by the column ``long``."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += 100 + len(row[long])
        if size > 1 << 20:
            yield pa.record_batch(list(zip(*some)), schema)
            some, size = [], 0
    if some:
        yield pa.record_batch(list(zip(*some)), schema)


def _encode(files, trained: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*files.value)
        start = byte_encoder(files.value[0]).n_vocab

        def turns() -> Iterator[tuple]:
            for owner, step, role, text in _rows(batches):
                head, body = encoder.encode(escape_role(role) + "\n"), encoder.encode(escape(text))
                ids = [start, *head, *body, start + 1, *encoder.encode("\n")]
                yield owner, step, ids, len(ids), 1 + len(head), len(body) if role == trained else 0
        return _batches(turns(), ENCODED, 2)
    return encode


def _decode(files):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(files.value[0])
        marks = {encoder.n_vocab: START.encode(), encoder.n_vocab + 1: END.encode()}

        def text(ids: np.ndarray) -> str:
            out, at = [], 0
            for mark in [*np.flatnonzero(ids >= encoder.n_vocab), len(ids)]:
                out.append(encoder.decode_bytes(ids[at:mark].tolist()))
                out += [marks[int(i)] for i in ids[mark:mark + 1]]
                at = mark + 1
            return b"".join(out).decode()

        def turns() -> Iterator[tuple]:
            for tree, start, ids, first, size in _rows(batches):
                ids = np.array(ids)
                whole = text(ids)
                role, _, body = whole.removeprefix(START).removesuffix(END + "\n").partition("\n")
                yield tree, start, unescape_role(role), unescape(body), unescape(text(ids[first:first + size])), len(whole)
        return _batches(turns(), DECODED, 3)
    return decode


def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def format_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained: str = "assistant", vocabulary: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Two tables: the turns of all trees, and the way of each conversation.

    A turn has its ``tree``, ``start`` (of its tokens in the tree's, gapless
    from 0), ``tokens``, ``ids``, ``position`` (of its first token in the
    conversation), ``attends`` (the ranges of tokens before it that it sees)
    and ``loss_start`` and ``loss_tokens``, its own tokens to train on: the text
    if the role is ``trained``.  The second table has a row for each input row:
    conversation id, ``step`` from 0, and ``tree`` and ``start`` of its turn.

    Turns are in the order of ``turn_col``, then role and text; rows that repeat
    a turn's number are turns of their own.  Null roles and texts are empty, and
    rows with a null id are one conversation.  ``vocabulary`` is a file of
    byte-pair ranks as for ``pack_documents``; the two marks follow its ids.
    One conversation's digests, 32 bytes a turn, have to fit a task."""
    spark = rows.sparkSession
    tables = Scratch(spark, "chat")
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        *[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))])
    turns = turns.withColumn("step", F.row_number().over(order) - 1)
    turns = turns.withColumn("digest", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    # A beginning of a conversation is known by the sums of its turns' digests, each taken with its place.
    placed = F.md5(F.concat_ws(":", "step", "digest"))
    turns = turns.withColumns({name: F.sum(F.conv(F.substring(placed, at, 15), 16, 10).cast("decimal(20,0)")).over(so_far)
                               for name, at in (("high", 1), ("low", 17))})
    turns = tables.save(turns.drop("turn"))

    path = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "digest"))), lambda x: x.digest), "")
    paths = turns.groupBy("conv").agg(path.alias("path"))
    places = tables.save(paths.repartitionByRange("path", "conv").sortWithinPartitions("path", "conv").select(
        F.col("conv").alias("of"), F.monotonically_increasing_id().alias("place")))
    steps = tables.save(turns.select("conv", "step", "high", "low").join(places, _same("conv", "of")).drop("of"))
    owners = tables.save(steps.groupBy("high", "low").agg(F.min("place").alias("owner")))
    steps = tables.save(steps.join(owners, ["high", "low"]).select("conv", "place", "step", "owner"))

    own = steps.where("owner = place").select(F.col("conv").alias("of"), F.col("step").alias("at"), "owner")
    texts = turns.join(own, _same("conv", "of") & (F.col("step") == F.col("at"))).select("owner", "step", "role", "text")
    encoded = tables.save(texts.mapInArrow(
        _encode(spark.sparkContext.broadcast(_files(vocabulary)), trained), from_arrow_schema(ENCODED)))

    # Where each turn starts among all tokens, and its tree: the start of its first turn.
    part = F.shiftright("owner", _PART_BITS)
    in_part = Window.partitionBy("part").orderBy("owner", "step")
    starts = encoded.select("owner", "step", "tokens", part.alias("part"))
    starts = starts.withColumn("start", F.sum("tokens").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
    starts = tables.save(starts.withColumn("tree", F.max(F.when(F.col("step") == 0, F.col("start"))).over(
        in_part.rowsBetween(Window.unboundedPreceding, 0))))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part
    parts = starts.groupBy("part").agg(F.sum("tokens").alias("all"), F.max("tree").alias("open"))
    parts = parts.withColumn("before", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
    parts = parts.withColumn("open", F.max(F.col("before") + F.col("open")).over(earlier))
    starts = tables.save(starts.join(F.broadcast(parts), "part").withColumn(
        "tree", F.coalesce(F.col("before") + F.col("tree"), "open")).select(
        "owner", "step", "tokens", "tree", (F.col("before") + F.col("start") - F.col("tree")).alias("start")))

    way = tables.save(steps.join(starts, ["owner", "step"]))
    # A conversation passes through one run of tokens for each owner of its turns.
    runs = way.groupBy("place", "tree", "owner").agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("tokens")).alias("end"), F.sum("tokens").alias("tokens"))
    runs = runs.groupBy("place").agg(
        F.sort_array(F.collect_list(F.when(F.col("owner") < F.col("place"), F.struct("start", "end")))).alias("shared"),
        F.coalesce(F.sum(F.when(F.col("owner") < F.col("place"), F.col("tokens"))), F.lit(0)).alias("before"),
        F.min(F.when(F.col("owner") == F.col("place"), F.col("start"))).alias("own")).where("own is not null")
    placed_turns = starts.join(runs, F.col("owner") == F.col("place")).select(
        "owner", "step", "tree", "start", (F.col("before") + F.col("start") - F.col("own")).alias("position"),
        F.when(F.col("start") > F.col("own"), F.concat("shared", F.array(F.struct(F.col("own").alias("start"), F.col("start").alias("end")))))
        .otherwise(F.col("shared")).cast(f"array<{_RANGE}>").alias("attends"))
    trees = tables.save(encoded.join(placed_turns, ["owner", "step"]).select(
        "tree", "start", "tokens", "position", "attends", "ids", "loss_start", "loss_tokens"))
    return trees, way.select(F.col("conv").alias(conv_col), "step", "tree", "start")


def read_conversations(trees: DataFrame, ways: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The turns of formatted conversations, from their tokens: the columns of
    ``ways``, ``role``, ``text``, ``loss_text`` (what is trained on, else empty)
    and ``formatted_chars``."""
    spark = trees.sparkSession
    turns = trees.select("tree", "start", "ids", "loss_start", "loss_tokens").mapInArrow(
        _decode(spark.sparkContext.broadcast(_files(vocabulary))), from_arrow_schema(DECODED))
    return ways.join(Scratch(spark, "chat-turns").save(turns), ["tree", "start"])


def conversation_digests(rows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Formats conversations and reads them back, for comparison with what went
    in: per conversation the number of turns, a digest of them and one of the
    text to train on, and the lengths of the latter and of all formatted text."""
    turns = read_conversations(*format_conversations(rows, conv_col))
    said = F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said")
    whole = turns.groupBy(conv_col).agg(
        F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(F.struct("step", said, "loss_text"))).alias("turns"),
        F.sum("formatted_chars").alias("formatted_chars"))
    joined = {name: F.array_join(F.col("turns")[name], "") for name in ("said", "loss_text")}
    return whole.select(
        conv_col, "n_turns", F.sha2(joined["said"], 256).alias("turns_sha256"), F.length(joined["loss_text"]).cast("long").alias("loss_chars"),
        F.sha2(joined["loss_text"], 256).alias("loss_sha256"), "formatted_chars")
