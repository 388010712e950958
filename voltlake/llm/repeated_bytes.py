"""Removal of byte strings that occur anywhere else in the corpus.

The operator asks of every suffix of every text whether its first ``LENGTH``
bytes begin another suffix as well.  Sorting all suffixes at once would take
many times the size of the corpus, so they are named one bucket at a time:

* A cover of positions is chosen by content, so that every string of that length
  contains one, at the same place in each of its copies.  Only suffixes
  whose cover string occurs twice go on.
* Suffixes around a cover position form blocks of neighbours with a long common
  core.  The core is named once; where a block of suffixes occurs as a whole
  elsewhere, that settles it.
* Only what is left is told apart suffix by suffix: by the name of the core and
  the few bytes on either side of it.

Names are counted by Spark, within tasks first, so a passage that a third of all
documents share is no larger a group than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import BYTE_VALUES, Block, Spans, blocks, mix

LENGTH = 400
# Bytes of a cover string; with this half every string of LENGTH bytes has one.
COVER = LENGTH // 2
# Neighbouring suffixes that share a core.
WIDTH = 34
# Stands for what lies outside a text; no UTF-8 text has this byte.
OUTSIDE = 0xFF


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values, from minima to either side of fixed cuts."""
    n = len(values) - size + 1
    full = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    full[:len(values)] = values
    cut = full.reshape(-1, size)
    after = np.minimum.accumulate(cut, axis=1).reshape(-1)
    before = np.minimum.accumulate(cut[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(before[:n], after[size - 1:size - 1 + n])


class Cover:
    """Cover strings of a block: the smallest hash within reach of each suffix."""

    def __init__(self, block: Block):
        self.spans = Spans(BYTE_VALUES[block.data])
        at = np.arange(max(0, len(block.data) - COVER + 1))
        self.hashes = self.spans.hash(at, at + COVER)
        self.block = block

    def runs(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cover names of a text, with the first and last suffix that each serves in one run."""
        low, high = self.block.bounds[row], self.block.bounds[row + 1]
        if high - low < LENGTH:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = _window_minimum(self.hashes[low:high - COVER + 1], LENGTH - COVER + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        return least[first], low + first, low + np.append(first[1:], len(least)) - 1


def _cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of the cover strings of every text; a string that one text holds twice is listed twice."""
    for batch in batches:
        for block in blocks(batch.column(batch.schema.get_field_index("text"))):
            cover, names = Cover(block), []
            for row in range(block.rows):
                found, first, last = cover.runs(row)
                reach = zip(found, first.tolist(), (last + LENGTH - COVER + 1).tolist())
                again = np.array([np.count_nonzero(cover.hashes[a:b] == name) > 1 for name, a, b in reach], bool)
                names.append(np.concatenate([found, found[again]]).view(np.int64))
            part = batch.slice(block.first, block.rows).drop_columns(["text"])
            yield part.append_column("cover", pa.array(names, pa.list_(pa.int64())))


def _blocks_of(cover: Cover, row: int, wanted: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """First suffix of every block of neighbours that a repeated cover string serves."""
    starts = set()
    for name, first, last in zip(*(x.tolist() for x in cover.runs(row))):
        if name in wanted:
            places = first + np.flatnonzero(cover.hashes[first:last + LENGTH - COVER + 1] == np.uint64(name))
            begin = first
            for place in places.tolist():  # each serves the suffixes after the place before it
                end = min(place, last)
                if begin <= end:
                    starts.update(place - k * WIDTH - WIDTH + 1 for k in range((place - end) // WIDTH, (place - begin) // WIDTH + 1))
                begin = place + 1
    return np.array(sorted(starts), np.int64)


def _suffix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = None
    side = np.concatenate([np.arange(WIDTH - 1), LENGTH + np.arange(WIDTH - 1)])
    for batch in batches:
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        wanted = batch.column(3)
        for block in blocks(batch.column(2)):
            cover = Cover(block)
            for row in range(block.rows):
                key = keys[block.first + row]
                if key == seen:
                    continue  # the same text again; its copies are known by their number
                seen = key
                low, high = int(block.bounds[row]), int(block.bounds[row + 1])
                at = _blocks_of(cover, row, {x % 2**64 for x in wanted[block.first + row].as_py()})
                at = at[(at + WIDTH - 1 >= low) & (at + LENGTH <= high)]
                if not len(at):
                    continue
                place = at[:, None] + side
                edge = np.where((place >= low) & (place < high), block.data[np.clip(place, low, high - 1)], OUTSIDE).astype(np.uint8)
                width = edge.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), key[0])), pa.array(np.full(len(at), key[1])), pa.array(at - low),
                     pa.array(cover.spans.hash(at + WIDTH - 1, at + LENGTH).view(np.int64)),
                     pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(np.arange(0, (len(at) + 1) * width, width, dtype=np.int32)), pa.py_buffer(edge.tobytes())])],
                    names=["text_a", "text_b", "first", "core", "edge"])


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A name for each suffix of a block: the core's, with the bytes it has before and after the core."""
    for batch in batches:
        if not len(batch):
            continue
        edge = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1).astype(np.uint64)
        left = [mix(batch.column(0).to_numpy().view(np.uint64))]
        for k in range(WIDTH - 2, -1, -1):
            left.append(mix(left[-1] + edge[:, k] + np.uint64(1)))
        right = np.zeros(len(batch), np.uint64)
        for k in range(WIDTH):
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(left[WIDTH - 1 - k] ^ mix(right + np.uint64(k + 1))).view(np.int64)), batch.column(2), pa.array(np.full(len(batch), 1 << k)), batch.column(3)],
                names=["name", "block", "bit", "n"])
            if k < WIDTH - 1:
                right = mix(right + edge[:, WIDTH - 1 + k] + np.uint64(1))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop all bytes under repeated suffixes and describe what is left."""
    for batch in batches:
        out = []
        for text, found in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            raw = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            first = np.array([x["first"] for x in found], np.int64)
            bits = np.array([x["bits"] for x in found], np.int64)
            starts = np.unique((first[:, None] + np.arange(WIDTH))[(bits[:, None] >> np.arange(WIDTH)) & 1 == 1])
            starts = starts[(starts >= 0) & (starts + LENGTH <= len(raw))]
            change[starts] += 1
            change[starts + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            begins = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
            out.append((int(gone.sum()), begins, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)] + [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
                                         if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())],
                                         names=["text_a", "text_b", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without strings of 400 bytes that also start anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept_sha256`` of the remaining UTF-8 bytes.  Strings are judged on the
    whole input, overlaps within one text included, and never cross texts.  A null text is empty;
    a repeated row is a copy, so both lose their repeated bytes; ids may be null
    or repeated.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint"), text.alias("text")).withColumns(
        {"text_a": F.xxhash64("text"), "text_b": F.xxhash64("text", F.lit(1))})
    one = ["text_a", "text_b"]
    known = written(rows.select("doc_id", *one, F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha"), "text")
                    .mapInArrow(_cover, "doc_id bigint, text_a bigint, text_b bigint, n_bytes bigint, sha string, cover array<bigint>"), "text-covers")
    texts = written(known.where(f"n_bytes >= {LENGTH}").groupBy(*one).agg(F.count("*").alias("copies"), F.first("cover").alias("cover")), "different-texts")
    covers = texts.select(*one, F.explode("cover").alias("name"))
    twice = written(covers.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "repeated-covers")
    wanted = written(covers.join(twice, "name").groupBy(*one).agg(F.collect_set("name").alias("names")), "texts-with-repeats")
    held = written(rows.where(f"octet_length(text) >= {LENGTH}").join(wanted, one).select(*one, "text", "names"), "repeating-texts")
    found = written(held.mapInArrow(_suffix_blocks, "text_a bigint, text_b bigint, first bigint, core bigint, edge binary")
                    .withColumn("block", F.xxhash64("core", "edge")), "suffix-blocks")
    counted = written(found.groupBy("core", "edge", "block").agg(F.count("*").alias("n")), "block-counts")
    several = written(counted.groupBy("core").agg(F.count("*").alias("edges")).where("edges > 1").select("core"), "open-cores")
    names = written(counted.join(several, "core").select("core", "edge", "block", "n").mapInArrow(_names, "name bigint, block bigint, bit bigint, n bigint"), "suffix-names")
    repeated = written(names.groupBy("name").agg(F.sum("n").alias("times")).where("times > 1").select("name"), "repeated-names")
    whole = counted.where("n > 1").select("block", F.lit((1 << WIDTH) - 1).cast("bigint").alias("bits"))
    bits = written(names.join(repeated, "name").select("block", F.col("bit").alias("bits")).unionByName(whole).groupBy("block").agg(F.expr("bit_or(bits)").alias("bits")), "repeated-suffixes")
    places = found.select(*one, "first", "block").join(bits, "block").groupBy(*one).agg(F.collect_set(F.struct("first", "bits")).alias("places"))
    alone = texts.where("copies = 1").select(*one)
    cut = held.select(*one, "text").join(written(places.join(alone, one), "repeated-places"), one).mapInArrow(
        _cut, "text_a bigint, text_b bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    copied = texts.where("copies > 1").select(*one, F.lit(None).cast("bigint").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    results = written(cut.unionByName(copied), "cut-texts")
    touched = F.col("kept_sha256").isNotNull()
    return known.drop("cover").join(results, one, "left").select(
        "doc_id", "n_bytes", F.when(touched, F.coalesce("n_removed", "n_bytes")).otherwise(0).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha").alias("kept_sha256"))
