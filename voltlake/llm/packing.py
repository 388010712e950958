"""Packing of tokenised documents into training sequences of a fixed size.

Each task keeps a fixed number of open sequences.  A document's full-size runs
become sequences of their own; what is left goes to the open sequence where it
fits best.  If it fits in none, the fullest one is filled up with its head and
closed.  What stays open at the end of all tasks is laid end to end and cut
anew, so only the very last sequence of the whole table needs padding.

A task holds its open sequences and one block of text, whatever the size of
the table.  The pieces are written once to the shared work folder; a lost
executor repeats single tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import blocks
from voltlake.llm.tokens import encoder

SEQUENCE = 2048
OPEN = 32
END = 1

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenSequences:
    """A fixed number of open sequences; yields those that are full."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.held: list[list[tuple]] = []
        self.free: list[int] = []

    def add(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> Iterator[list[tuple]]:
        while len(ids) >= self.size:
            yield [(doc, start, ids[:self.size], total)]
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fitting = [(free, i) for i, free in enumerate(self.free) if free >= len(ids)]
            if fitting:
                _, at = min(fitting)
            elif len(self.held) < self.most:
                self.held.append([])
                self.free.append(self.size)
                at = len(self.held) - 1
            else:
                at = self.free.index(min(self.free))
            head = ids[:self.free[at]]
            self.held[at].append((doc, start, head.copy(), total))
            self.free[at] -= len(head)
            start, ids = start + len(head), ids[len(head):]
            if not self.free[at]:
                yield self.held.pop(at)
                self.free.pop(at)


def _rows(sequences: list[tuple[int | None, list[tuple]]]) -> pa.RecordBatch:
    """Rows of pieces; those of an unfinished sequence (number null) keep their ids."""
    out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")}
    for number, pieces in sequences:
        offset = 0
        for doc, start, ids, total in pieces:
            raw = ids.astype("<u4").tobytes()
            for k, v in zip(out, (doc, start, len(ids), zlib.crc32(raw), total, number, offset, None if number is not None else raw)):
                out[k].append(v)
            offset += len(ids)
    kinds = [pa.int64()] * 7 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=list(out))


def _pack(batches: Iterator[pa.RecordBatch], path: str, size: int, most: int) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get().partitionId()
    model, state, count = encoder(path), OpenSequences(size, most), 0
    for batch in batches:
        docs = batch.column(0).to_pylist()
        for block in blocks(batch.column(1)):
            ids, bounds = model.encode(block)
            done = []
            for row in range(block.rows):
                own = np.append(ids[bounds[row]:bounds[row + 1]], np.uint32(END))
                for pieces in state.add(docs[block.first + row], 0, own, len(own)):
                    done.append(((task << 32) + count, pieces))
                    count += 1
            yield _rows(done)
    yield _rows([(None, pieces) for pieces in state.held])


def _cut(batches: Iterator[pa.RecordBatch], size: int, first: int) -> Iterator[pa.RecordBatch]:
    """Cut pieces that know their place on the common line at multiples of ``size``."""
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            ids, at, start = np.frombuffer(row["ids"], "<u4"), row["place"], row["start"]
            while len(ids):
                head = ids[:size - at % size]
                done.append((row["doc_id"], start, len(head), zlib.crc32(head.tobytes()), row["doc_tokens"], first + at // size, at % size))
                at, start, ids = at + len(head), start + len(head), ids[len(head):]
        names = [f.split()[0] for f in PIECES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in zip(*done)] or [pa.array([], pa.int64())] * 7, names=names)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, open_sequences: int = OPEN) -> DataFrame:
    """Pack every document into sequences of ``size`` tokens; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text is a document of one token, the end mark.  Repeated rows and
    ids are packed as often as they occur; a null ``doc_id`` stays null.  An
    empty table gives no rows.  A long text is cut into several pieces.
    """
    first = written(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
        .mapInArrow(partial(_pack, path=vocabulary, size=size, most=open_sequences), PIECES + ", ids binary")
        .withColumn("task", F.spark_partition_id()), "packing")
    full = first.where("sequence_id is not null").drop("ids", "task")
    left = first.where("sequence_id is null")
    # Place of each left piece on one common line: a sum over tasks, then within each task.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = left.groupBy("task").agg(F.sum("length").alias("tokens")).select(
        "task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("task").orderBy("doc_id", "start", "ids_crc32", "offset", "length").rowsBetween(Window.unboundedPreceding, -1)
    placed = left.withColumn("inner", F.coalesce(F.sum("length").over(inside), F.lit(0))).join(tasks, "task").select(
        "doc_id", "start", "doc_tokens", "ids", (F.col("base") + F.col("inner")).alias("place"))
    # Numbers of merged sequences start beyond those of any task.
    return full.unionByName(placed.mapInArrow(partial(_cut, size=size, first=1 << 62), PIECES))
