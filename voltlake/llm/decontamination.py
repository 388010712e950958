"""Benchmark items in training texts, also with other numbers, names and units.

Texts and items are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template words are joined with the benchmark's by hash.  A
match counts only if the placeholders are filled consistently, that is, if each
value of the item stands for one value in the text throughout.  A text can hold an
item several times with other values, so each occurrence is judged by itself.

A run of words copied unchanged counts however long the item is.  Items whose
windows say too little, because they are short or mostly numbers and names, are
looked up by their exact words.

The benchmark's windows are a table.  Texts are read once, and only windows that
may be in that table, by a bitmap of fixed size, leave the task that reads them.
Neither texts nor the benchmark pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import LOWER_VALUES, Block, Spans, blocks, mix

WINDOW = 8
# Words of a window that must be more than a placeholder.
LITERAL = 4
# Share of an item's windows from which a text holds the item.
SHARE = 0.3
# Words that a text and an item share in unbroken order from which the text is a copy, whatever its share of the item.
COPIED = 25
# Items of fewer words are ordinary phrases in other texts: only a text without any other word holds them.
PHRASE = 3
# Bits of the map of benchmark windows (4 MB).  A benchmark of many millions of windows fills it, and more windows are joined.
BITS = 1 << 25
# Bits in one row of Spark's bitmap aggregate.
BUCKET = 1 << 15

UNITS = ("mm cm m km mi ft in yd inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers "
         "mg g kg lb oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l litre litres liter liters gallon gallons "
         "s ms min h hr second seconds minute minutes hour hours day days week weeks month months year years "
         "dollar dollars euro euros cent cents percent usd eur gbp degree degrees").split()
NUMBER, NAME, UNIT = mix(np.array([11, 12, 13], np.uint64))

_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?\n:"])


class Template:
    """Template words of a block: ``kinds`` has a placeholder or the word's own hash."""

    def __init__(self, block: Block):
        data = block.data
        digit, member = _DIGIT[data], _WORD[data]
        inner = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        inner = inner[(inner > 0) & (inner < len(data) - 1)]
        member[inner[digit[inner - 1] & digit[inner + 1]]] = True
        starts, ends = block.runs(member)
        self.row = block.row_of(starts)
        self.words = Spans(LOWER_VALUES[data]).hash(starts, ends)
        self.exact = Spans(self.words)
        # A capital begins a name unless the word begins a sentence.
        ended = np.zeros(len(data) + 1, np.int32)
        np.cumsum(_STOP[data], out=ended[1:])
        first = np.ones(len(starts), bool)
        first[1:] = (ended[starts[1:]] > ended[ends[:-1]]) | (self.row[1:] != self.row[:-1])
        digits = np.zeros(len(data) + 1, np.int32)
        np.cumsum(digit, out=digits[1:])
        number = digits[ends] > digits[starts]
        name = _UPPER[data[starts]] & ~first & ~number
        self.slot = number | name | np.isin(self.words, _unit_hashes())
        self.kinds = np.where(number, NUMBER, np.where(name, NAME, np.where(self.slot, UNIT, self.words)))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window with enough literal words."""
        at = np.flatnonzero(self.row[WINDOW - 1:] == self.row[:len(self.row) - WINDOW + 1]) if len(self.row) >= WINDOW else np.zeros(0, np.int64)
        slots = np.zeros(len(self.row) + 1, np.int32)
        np.cumsum(self.slot, out=slots[1:])
        at = at[WINDOW - (slots[at + WINDOW] - slots[at]) >= LITERAL]
        return at, Spans(self.kinds).hash(at, at + WINDOW)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of so many words in one text, as they are."""
        at = np.flatnonzero(self.row[length - 1:] == self.row[:max(len(self.row) - length + 1, 0)])
        return at, self.exact.hash(at, at + length)

    def slots(self, at: np.ndarray) -> pa.Array:
        """For every window, the words that fill its placeholders."""
        inside = at[:, None] + np.arange(WINDOW)
        slot = self.slot[inside]
        ends = np.concatenate([[0], np.cumsum(slot.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(self.words[inside][slot].view(np.int64)))


_units: list[np.ndarray] = []


def _unit_hashes() -> np.ndarray:
    if not _units:
        block = next(blocks(pa.array([" ".join(UNITS)])))
        starts, ends, _ = block.words()
        _units.append(Spans(LOWER_VALUES[block.data]).hash(starts, ends))
    return _units[0]


def _exact(keys: np.ndarray) -> np.ndarray:
    """Keys of exact runs, apart from those of template windows."""
    return mix(keys + np.uint64(1))


ITEM_WINDOWS = "item bigint, total bigint, key bigint, place int, item_slots array<bigint>, length int"
TEXT_WINDOWS = "doc_id bigint, text_key bigint, key bigint, at int, slots array<bigint>"


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column(0).to_numpy()
        for block in blocks(batch.column(1)):
            template = Template(block)
            at, keys = template.windows()
            row = template.row[at]
            total = np.bincount(row, minlength=block.rows)
            # Exact runs of long items, and the whole of those without windows or with equal ones, whose values can't be told apart.
            size = np.bincount(template.row, minlength=block.rows)
            _, first = np.unique(keys ^ mix(row.astype(np.uint64)), return_index=True)
            size[(size <= COPIED) & (total > 0) & (np.bincount(row[first], minlength=block.rows) == total)] = 0
            size = np.minimum(size, COPIED)
            found = [(row, keys, pa.array(at - np.searchsorted(template.row, row), pa.int32()), template.slots(at), 0)]
            for length in np.unique(size[size > 0]).tolist():
                at, keys = template.runs(length)
                own = size[template.row[at]] == length
                at = at[own]
                found.append((template.row[at], _exact(keys[own]), pa.nulls(len(at), pa.int32()), pa.nulls(len(at), pa.list_(pa.int64())), length))
            for row, keys, place, slots, length in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items[block.first + row]), pa.array(total[row], pa.int64()), pa.array(keys.view(np.int64)), place, slots,
                     pa.array(np.full(len(row), length, np.int32))], names=["item", "total", "key", "place", "item_slots", "length"])


def _text_windows(batches: Iterator[pa.RecordBatch], known: Broadcast, lengths: list[int]) -> Iterator[pa.RecordBatch]:
    bits = known.value
    def maybe(keys: np.ndarray) -> np.ndarray:
        bit = keys & np.uint64(BITS - 1)
        return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    for batch in batches:
        for block in blocks(batch.column(2)):
            template = Template(block)
            at, keys = template.windows()
            held = maybe(keys)
            found = [(at[held], keys[held], template.slots(at[held]))]
            words = np.bincount(template.row, minlength=block.rows)
            for length in lengths:
                at, keys = template.runs(length)
                keys = _exact(keys)
                held = maybe(keys)
                if length < PHRASE:
                    held &= words[template.row[at]] == length
                found.append((at[held], keys[held], pa.nulls(int(held.sum()), pa.list_(pa.int64()))))
            for at, keys, slots in found:
                row = pa.array(block.first + template.row[at])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(keys.view(np.int64)), pa.array(at, pa.int32()), slots],
                    names=["doc_id", "text_key", "key", "at", "slots"])


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per text and item that it holds; ``text_key`` tells texts of one ``doc_id`` apart."""
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    items = items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item"))
    windows = written(items.select("item", "text").mapInArrow(_item_windows, ITEM_WINDOWS), "benchmark-windows")
    bits = np.zeros(BITS // 8, np.uint8)
    bit = F.col("key").bitwiseAND(F.lit(BITS - 1)) + 1
    for r in windows.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        bits[(r["bucket"] - 1) * BUCKET // 8:r["bucket"] * BUCKET // 8] = np.frombuffer(r["bits"], np.uint8)
    lengths = sorted(r[0] for r in windows.where("length > 0").select("length").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64(F.col("text").cast("string")), F.col("text").cast("string"))
    found = texts.mapInArrow(partial(_text_windows, known=spark.sparkContext.broadcast(bits), lengths=lengths), TEXT_WINDOWS)

    # Words put in or left out move the rest of an occurrence a little; another occurrence begins further on.
    pair = ["doc_id", "text_key", "item"]
    by_place = Window.partitionBy(*pair).orderBy("shift", "at")
    shift = F.col("at") - F.col("place")
    met = found.join(windows, "key").withColumn("shift", shift)
    met = met.withColumn("begins", (F.col("shift") - F.lag("shift").over(by_place) >= WINDOW).cast("int"))
    met = met.withColumn("occurrence", F.coalesce(F.sum("begins").over(by_place), F.lit(0)))
    met = met.withColumn("copied", F.max(F.col("length") > 0).over(Window.partitionBy(*pair)))
    # An item can also be spread over the text, with other text in between: all windows together are judged too.
    parts = met.withColumn("occurrence", F.explode(F.array("occurrence", F.lit(-1))))
    judged = parts.groupBy(*pair, "total", "copied", "occurrence").agg(
        F.count_distinct("place").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("values"))
    judged = judged.select(
        *pair, "total", "copied", "windows", F.size(F.filter("values", lambda v: v["item_slots"] != v["slots"])).alias("replaced"),
        (F.size("values") - F.size(F.array_distinct("values.item_slots"))).alias("conflicts"))
    held = judged.where((F.col("copied") | (F.col("windows") >= SHARE * F.col("total")) & (4 * F.col("conflicts") <= F.col("windows"))))
    best = held.groupBy(*pair, "total").agg(F.max(F.struct("windows", (-F.col("replaced")).alias("kept"))).alias("best"))
    return best.join(items.select("item", "item_id"), "item").select(
        "doc_id", "text_key", "item_id", F.col("best.windows").alias("windows_found"), F.col("total").alias("windows_total"),
        (-F.col("best.kept")).cast("bigint").alias("values_replaced"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``values_replaced`` counts the item's numbers, names and units that differ
    in the text.  An item found only by its exact words has no windows.  An item of
    one or two words is reported for texts that consist of it.  Null texts and ids, and
    extra columns, are allowed.  Repeated rows, of documents or items, are reported once.
    An empty table on either side gives no rows.
    """
    return _leaks(docs, benchmark).drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Null texts hold none.  Repeated rows are kept or dropped together.
    """
    leaks = written(_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id"), "text_key").distinct(), "leaking-texts")
    same = docs["doc_id"].cast("bigint").eqNullSafe(leaks["leaking_id"]) & (F.xxhash64(docs["text"].cast("string")) == leaks["text_key"])
    return docs.join(leaks, same, "left_anti")
