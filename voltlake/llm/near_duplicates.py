"""Near-duplicate documents: sketches, banding and an exact check.

A document is its set of three-word shingles.  A sketch has a fixed number of
coordinates, filled in rounds: every shingle is thrown into a hashed bin and the
smallest value stays; after as many rounds as there are bins, each further round
fills one bin for certain.  Large sets need one or two rounds, and equal
coordinates estimate the similarity as closely as independent hashes would.

Documents with an equal band of coordinates meet in a bucket.  There each is
compared with the bucket's most central document first, on full sets.  That joins
most groups.  The rest is found through changes against the central document: if
one of two similar documents is not similar to it, both must have changed it in the
same places.  So documents of different groups are compared only if they share such
a change, and no link between documents that meet is lost.  Equal sets are one class
from the start, so thousands of exact copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import LOWER_VALUES, Block, Spans, blocks, mix

WORDS = 3
SIMILAR = 85
BANDS = 40
BAND = 8
# Documents compared with one copy of a central document by one task.
COMPARED = 500

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND = np.uint64(0x9E3779B97F4A7C15)


def shingles(block: Block, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (text, hash), ordered by both.

    A text of fewer words has one shingle, its whole sequence of words.
    """
    starts, ends, row = block.words()
    spans = Spans(Spans(LOWER_VALUES[block.data]).hash(starts, ends))
    count = np.bincount(row, minlength=block.rows)
    first = np.cumsum(count) - count
    at = np.flatnonzero(row[words - 1:] == row[:max(len(row) - words + 1, 0)])
    short = np.flatnonzero((count > 0) & (count < words))
    rows = np.concatenate([row[at], short])
    keys = np.concatenate([spans.hash(at, at + words), spans.hash(first[short], first[short] + count[short])])
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], keys[new]


def sketch(rows: np.ndarray, keys: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The filled bins of each text, ``size`` coordinates; texts without shingles stay unfilled."""
    bins = np.full((texts, size), _EMPTY)
    flat = bins.reshape(-1)
    for step in range(2 * size):
        if not len(rows):
            break
        x = mix(keys + np.uint64((step + 1) * int(_ROUND) % 2**64))
        place = ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if step < size else step - size
        value = (np.uint64(step) << np.uint64(48)) | (mix(x) >> np.uint64(16))
        np.minimum.at(flat, rows * size + place, value)
        open_ = (bins == _EMPTY).any(axis=1)[rows]
        rows, keys = rows[open_], keys[open_]
    return bins


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            rows, keys = shingles(block)
            size = np.bincount(rows, minlength=block.rows)
            bins = sketch(rows, keys, block.rows, BANDS * BAND).reshape(block.rows, BANDS, BAND)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (block.rows, 1))
            for k in range(BAND):
                band = mix(band ^ bins[:, :, k])
            total, other = np.zeros(block.rows, np.uint64), np.zeros(block.rows, np.uint64)
            np.add.at(total, rows, keys)
            np.add.at(other, rows, mix(keys))
            lists = pa.ListArray.from_arrays(np.arange(0, block.rows * BANDS + 1, BANDS, dtype=np.int32), pa.array(band.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows), pa.array(size.astype(np.int64)), pa.array(total.view(np.int64)),
                 pa.array(other.view(np.int64)), lists], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _shared(own: np.ndarray, central: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value of ``own`` would lie in ``central``, and whether it is there; both are sorted."""
    place = np.minimum(np.searchsorted(central, own), len(central) - 1)
    return place, central[place] == own


def _link(own: np.ndarray, central: np.ndarray, similar: int) -> tuple | None:
    both = int(_shared(own, central)[1].sum())
    return () if 100 * both >= similar * (len(central) + len(own) - both) else None


def _changes(own: np.ndarray, central: np.ndarray, similar: int) -> tuple | None:
    """Set size, the changes to look up, and a bitmap of all changes against the central set.

    Let A and X be the changes (shingles added or gone) of two similar sets, the first
    of which is not similar to the central one.  Then with d = 1 - similarity,
    2 * |A & X| >= |A| - d * |first or central| + |X| - d * |added in X|, where the first
    difference is positive.  That gives each set a least number of common changes, so in
    one fixed order of all changes, that many less one can be left out at the end.
    Added shingles come first, as they are the rarer ones.
    """
    place, there = _shared(own, central)
    added, gone = own[~there], np.ones(len(central), bool)
    gone[place[there]] = False
    changes = np.concatenate([added, central[gone]])
    far = 100 - similar
    excess = 100 * len(changes) - far * (len(central) + len(added))
    least = -(-excess // (100 + far)) if excess > 0 else (100 * len(changes) - far * len(added)) // 200 + 1
    bits = np.zeros(256, bool)
    bits[(mix(changes) >> np.uint64(56)).astype(np.int64)] = True
    return len(own), changes[:max(len(changes) - least + 1, 0)].view(np.int64), np.packbits(bits).view(np.int64)


def _judge(batches: Iterator[pa.RecordBatch], judge: Callable, similar: int, types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows come by central document, which is the first row of its part."""
    central = np.zeros(0, np.uint64)
    types = [pa.int64(), pa.int64(), *types]
    for batch in batches:
        leaders, members = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        found = []
        for block in blocks(batch.column(2)):
            rows, keys = shingles(block)
            bounds = np.searchsorted(rows, np.arange(block.rows + 1))
            for row in range(block.rows):
                own, at = keys[bounds[row]:bounds[row + 1]], block.first + row
                if members[at] is None:
                    central = own
                elif (result := judge(own, central, similar)) is not None:
                    found.append((leaders[at], members[at], *result))
        columns = zip(*found) if found else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[str(k) for k in range(len(types))])


def _beside_central(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts of the pairs (a, b), each central document ``a`` before its others.

    A central document is sent once for every ``COMPARED`` others, so one with
    many partners is shared by many tasks.
    """
    parts = pairs.groupBy("a").agg(F.count("*").alias("n")).select("a", F.explode(F.sequence(F.lit(0), F.floor(F.col("n") / COMPARED))).alias("part"), (F.floor(F.col("n") / COMPARED) + 1).alias("parts"))
    sizes = written(parts.where("part = 0").select("a", "parts"), "central-parts")
    members = pairs.join(sizes, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    wanted = members.select(F.col("b").alias("doc_id"), "a", "b", "part").unionByName(parts.select(F.col("a").alias("doc_id"), "a", F.lit(None).cast("bigint").alias("b"), "part"))
    rows = texts.join(written(wanted, "compared-pairs"), "doc_id").select("a", "b", "text", "part")
    return rows.repartition("a", "part").sortWithinPartitions("a", "part", "b").select("a", "b", "text")


def compare(pairs: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough; ``a`` is the central document."""
    return _beside_central(pairs, texts).mapInArrow(partial(_judge, judge=_link, similar=similar, types=[]), "`0` bigint, `1` bigint").toDF("a", "b")


def changes(pairs: DataFrame, texts: DataFrame, similar: int) -> DataFrame:
    """What each ``b`` changed in its central document ``a``, see ``_changes``."""
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    rows = _beside_central(pairs, texts).mapInArrow(partial(_judge, judge=_changes, similar=similar, types=types), "`0` bigint, `1` bigint, `2` bigint, `3` array<bigint>, `4` array<bigint>")
    return rows.toDF("a", "b", "size", "changes", "bits")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to; nodes without links are left out.

    Each round takes the smallest label among neighbours and then that label's own label, so long chains halve.
    """
    edges = written(links.select(F.col("a").alias("node"), F.col("b").alias("next")).unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("next"))).distinct(), "links")
    labels = written(edges.groupBy("node").agg(F.least(F.col("node"), F.min("next")).alias("component")), "components")
    while True:
        near = edges.join(labels.select(F.col("node").alias("next"), "component"), "next").groupBy("node").agg(F.min("component").alias("near"))
        closer = written(labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via")), "components")
        jump = closer.select(F.col("node").alias("via"), F.col("via").alias("component"))
        new = written(closer.join(jump, "via").select("node", "old", "component"), "components")
        labels = new.select("node", "component")
        if new.where("component < old").isEmpty():
            return labels


def across_groups(pairs: DataFrame, texts: DataFrame, groups: DataFrame, similar: int) -> DataFrame:
    """Pairs (a, b) of different groups that can be similar, among documents with a common central document."""
    near = written(pairs.join(groups.withColumnRenamed("node", "b"), "b", "left").withColumn("component", F.coalesce("component", "b")), "central-groups")
    sizes = near.groupBy("a", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("a").agg(F.count("*").alias("groups"), F.max_by("component", F.struct("n", "component")).alias("main")).where("groups > 1").select("a", "main")
    mixed = written(near.join(main, "a").withColumn("outside", F.col("component") != F.col("main")).drop("main"), "mixed-groups")
    rows = written(changes(mixed.select("a", "b"), texts, similar).join(mixed, ["a", "b"]), "changes").withColumn("change", F.explode("changes")).drop("changes")
    # Of two documents outside the largest group, one looks for the other.
    one, other = rows.where("outside").alias("one"), rows.alias("other")
    once = ~F.col("other.outside") | (F.col("one.b") < F.col("other.b"))
    # Every bit in which the bitmaps differ stands for a shingle that only one of the two sets has.
    apart = sum((F.bit_count(F.col("one.bits")[k].bitwiseXOR(F.col("other.bits")[k])) for k in range(4)), F.lit(0))
    close = apart * (100 + similar) <= (F.col("one.size") + F.col("other.size")) * (100 - similar)
    alike = F.least("one.size", "other.size") * 100 >= F.greatest("one.size", "other.size") * similar
    same = (F.col("one.a") == F.col("other.a")) & (F.col("one.change") == F.col("other.change"))
    found = one.join(other, same & (F.col("one.component") != F.col("other.component")) & once & alike & close)
    return written(found.select(F.col("one.b").alias("a"), F.col("other.b").alias("b")).distinct(), "pairs")


def find_groups(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept`` (true for that document).  Two documents are linked if
    100 * intersection >= ``similar`` * union of their sets; A-Z count as lower
    case.  Null texts and texts without words have no set and no links.  A document
    without an id is judged through its equals; without any it has a null group.
    Repeated ids are one document for links.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    known = written(texts.mapInArrow(_describe, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "sketches")
    one = ["set_a", "set_b", "n_shingles"]
    classes = written(known.where("n_shingles > 0 and doc_id is not null").groupBy(*one).agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "classes")
    banded = classes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = written(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    met = written(banded.join(shared, "key"), "bucket-members")
    # The most central document of a bucket is the one that meets most others in all its buckets.
    central = met.groupBy("node").agg(F.sum("n").alias("meets"))
    met = written(met.drop("n").join(written(central, "central"), "node"), "bucket-members")
    best = F.max_by("node", F.struct("meets", -F.col("node")))
    leaders = written(met.groupBy("key").agg(best.alias("a")), "leaders")
    pairs = written(met.join(leaders, "key").where("a != node").select("a", F.col("node").alias("b")).distinct(), "pairs")
    involved = written(texts.join(met.select(F.col("node").alias("doc_id")).distinct(), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")), "compared-texts")
    links = written(compare(pairs, involved, similar), "links")
    groups = components(links)
    more = written(compare(across_groups(pairs, involved, groups, similar), involved, similar), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))
    groups = written(classes.drop("bands").join(groups, "node", "left").select(*one, F.coalesce("component", "node").alias("component_id")), "groups")
    out = known.drop("bands").join(groups, one, "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns; documents without an id stay."""
    dropped = find_groups(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(written(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)
