"""Passages that documents share, also if some words differ.

Word sequences (seeds) are picked from every text so that a passage yields the
same ones wherever it stands.  Each occurrence of a repeated seed is matched
with the first and the last document that have it.  Matches between two
documents are chained: in the order of both, at a cost for gaps, with a Fenwick
tree that finds the best chain to extend.  The words of the chained passages are
then aligned, and those that agree well enough are reported.

A seed that very many documents share costs two matches per occurrence, never
pairs of all of them.  Its first and last document may only quote a few words,
though.  So around seeds with more than three occurrences every run of 50 words is
looked up as a whole and matched with the first document that has all of it.

Occurrences of frequent seeds that are in no passage by then are matched once more, with
the first and the last of themselves: a large group of similar texts is settled by that.
What is left is compared with all others of its seed.  The join counts which of the
nearest words differ, by bitmaps of hashed words, and only pairs that can still have 50
words in common go on to the alignment.  A phrase repeated over and over also needs words
in common where the repetition ends.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import written
from voltlake.llm.text_blocks import LOWER_VALUES, Block, Spans, blocks, character_positions, mix

SEED = 8
# One seed is picked from every so many neighbouring ones.
REACH = 20
# Cost of a character between two matches of a chain, for each side.
GAP = 0.1
WORDS = 50
SIMILAR = 0.8
# Characters taken on either side of a chain, in which the passage may go on.
MARGIN = 400
# Characters that a chain must add to those already chosen for its document.
NEW = 100

_WORD = re.compile(r"\S+")
_SIZE = 31  # bits for a match's length in characters
_BITS = 28  # bits of a seed that tell whether many documents have it

# Words of 50 that may differ.
CHANGED = round(WORDS * (1 - SIMILAR))
# Words around a seed are looked up in steps of so many.  However 50 words lie around
# it, they hold this many steps in all on its two sides.
STEP = 7
STEPS = (WORDS - SEED) // STEP - 1
# Words next to a seed among which those of the steps are found again.
NEAR = STEPS * STEP + CHANGED
# Occurrences of one seed that a task compares with others at a time.
SHARE = 1000


def _keys(words: Spans, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and key of every seed; then each run of REACH neighbours in one text, and its smallest key."""
    at = np.flatnonzero(row[SEED - 1:] == row[:max(len(row) - SEED + 1, 0)])
    keys, own = words.hash(at, at + SEED), row[at]
    runs = np.arange(max(len(at) - REACH + 1, 0))
    runs = runs[own[runs] == own[runs + REACH - 1]]
    least = np.lib.stride_tricks.sliding_window_view(keys, REACH).argmin(axis=1)[runs] + runs if len(runs) else runs
    return at, keys, runs, least


def _placed(batch: pa.RecordBatch, block: Block, keys: np.ndarray, row: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Keys with their document, and their place and length in code points."""
    place = character_positions(block.data)
    begin, end = place[starts], place[ends]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(block.first + row)), pa.array((begin - place[block.bounds[row]] << _SIZE) | (end - begin))],
        names=["seed", "doc_id", "place"])


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            starts, ends, row = block.words()
            at, keys, _, least = _keys(Spans(Spans(LOWER_VALUES[block.data]).hash(starts, ends)), row)
            if not len(at):
                continue
            own, picked = row[at], np.zeros(len(at), bool)
            picked[least] = True
            short = np.bincount(own, minlength=block.rows) < REACH
            picked[np.flatnonzero(short[own] & np.append(True, own[1:] != own[:-1]))] = True
            at, keys = at[picked], keys[picked]
            yield _placed(batch, block, keys, row[at], starts[at], ends[at + SEED - 1])


def _marks(seeds: DataFrame) -> np.ndarray:
    """One bit for each value of a seed's low bits, set for those of ``seeds``."""
    low = F.col("seed").bitwiseAND(F.lit((1 << _BITS) - 1))
    parts = seeds.select(F.shiftright(low, 15).alias("part"), low.bitwiseAND(F.lit((1 << 15) - 1)).alias("bit"))
    marks = np.zeros((1 << _BITS - 15, 1 << 12), np.uint8)
    for part, bits in parts.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        marks[part] = np.frombuffer(bits, np.uint8)
    return marks.reshape(-1)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    low = (keys.view(np.uint64) & np.uint64((1 << _BITS) - 1)).astype(np.int64)
    return marks[low >> 3] >> (low & 7).astype(np.uint8) & 1


def _runs(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Every run of WORDS words with a marked seed among those picked from it."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            starts, ends, row = block.words()
            words = Spans(Spans(LOWER_VALUES[block.data]).hash(starts, ends))
            at, keys, runs, least = _keys(words, row)
            marked = np.zeros(len(row) + 1, np.int64)
            marked[at[runs] + 1] = _marked(marks.value, keys[least])
            marked = np.cumsum(marked)
            first = np.flatnonzero(row[WORDS - 1:] == row[:max(len(row) - WORDS + 1, 0)])
            first = first[marked[first + WORDS - SEED - REACH + 2] > marked[first]]
            if len(first):
                yield _placed(batch, block, words.hash(first, first + WORDS), row[first], starts[first], ends[first + WORDS - 1])


def _side(words: np.ndarray, row: np.ndarray, at: np.ndarray, nearest: np.ndarray, step: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Bitmaps of 256 bits for the words on one side of each seed: those of no step, of one and so on, and all that are near.

    A word that comes again counts as another word.  Steps that the text does
    not fill have all bits, so nothing agrees with them.
    """
    place = nearest[:, None] + step * np.arange(NEAR)
    inside = (place >= 0) & (place < len(row))
    place = place.clip(0, len(row) - 1)
    inside &= row[place] == row[at][:, None]
    side = words[place]
    order = np.argsort(side, axis=1, kind="stable")
    ranked = np.take_along_axis(side, order, axis=1)
    first = np.zeros(side.shape, np.int64)
    first[:, 1:] = np.where(ranked[:, 1:] != ranked[:, :-1], np.arange(1, NEAR), 0)
    times = np.empty_like(order)
    np.put_along_axis(times, order, np.arange(NEAR) - np.maximum.accumulate(first, axis=1), axis=1)
    bit = mix(side + mix(times)) >> np.uint64(56)
    value = np.where(inside, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0))
    bits = np.where((bit >> np.uint64(6))[:, :, None] == np.arange(4, dtype=np.uint64), value[:, :, None], np.uint64(0))
    steps = [np.bitwise_or.reduce(bits[:, :k * STEP], axis=1) for k in range(STEPS + 1)]
    for k in range(1, STEPS + 1):
        steps[k][~inside[:, k * STEP - 1]] = ~np.uint64(0)
    return steps, np.bitwise_or.reduce(bits, axis=1)


def _keyed(words: np.ndarray, row: np.ndarray, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which seeds are compared, each with the index of its seed.

    A phrase of up to half a seed that is repeated for less than a whole passage makes one
    only with words beyond an end of the repetition.  There the texts agree in two words in a row
    after three changed ones at most, as ``grown`` asks; these pairs of words are its keys.
    """
    begin, end = at.copy(), at.copy()
    for period in range(SEED // 2, 0, -1):
        same = (words[period:] == words[:-period]) & (row[period:] == row[:-period])
        breaks = np.concatenate([[period - 1], np.flatnonzero(~same) + period, [len(words)]])
        after = np.searchsorted(breaks, at + period)
        repeats = breaks[after] >= at + SEED
        begin[repeats], end[repeats] = breaks[after - 1][repeats] - period + 1, breaks[after][repeats]
    plain, some = np.flatnonzero((end == at) | (end - begin >= WORDS)), np.flatnonzero(end > at)
    of, key = [plain], [keys[plain]]
    for side, first in [(0, end[some] - 1 + k) for k in range(5)] + [(1, begin[some] - 1 - k) for k in range(5)]:
        inside = (first >= 0) & (first + 1 < len(words))
        seed, first = some[inside], first[inside]
        inside = (row[first] == row[at[seed]]) & (row[first + 1] == row[at[seed]])
        seed, first = seed[inside], first[inside]
        of.append(seed)
        key.append(mix(keys[seed] + mix(words[first] + mix(words[first + 1] + np.uint64(side)))))
    return np.concatenate(of), np.concatenate(key)


def _surroundings(batches: Iterator[pa.RecordBatch], marks: Broadcast, alone: Broadcast) -> Iterator[pa.RecordBatch]:
    """Occurrences of marked seeds with the words near them; those in no passage yet also have the words to look for.

    Where a seed overlaps itself, as in one word repeated, only the first and the last
    occurrence are taken: 50 words between them are equal in all texts, so they are found as a run.
    """
    for batch in batches:
        for block in blocks(batch.column(1)):
            starts, ends, row = block.words()
            own = Spans(LOWER_VALUES[block.data]).hash(starts, ends)
            at, keys, _, least = _keys(Spans(own), row)
            least = np.unique(least)
            again = (keys[least[1:]] == keys[least[:-1]]) & (at[least[1:]] - at[least[:-1]] <= SEED) & (row[at[least[1:]]] == row[at[least[:-1]]])
            least = least[~(np.append(False, again) & np.append(again, False))] if len(least) else least
            least = least[_marked(marks.value, keys[least]) > 0]
            for k in range(0, len(least), 10_000):
                some = at[least[k:k + 10_000]]
                placed = _placed(batch, block, keys[least[k:k + 10_000]], row[some], starts[some], ends[some + SEED - 1])
                seed, doc, place = (c.to_numpy() for c in placed.columns)
                after, right = _side(own, row, some, some + SEED, 1)
                before, left = _side(own, row, some, some - 1, -1)
                wanted = np.stack([np.hstack([after[STEPS - n], before[n]]) for n in range(STEPS + 1)], axis=1)
                open_ = (_marked(alone.value, seed ^ doc ^ place >> _SIZE) > 0) & (wanted != ~np.uint64(0)).all(axis=2).any(axis=1)
                size = wanted[0].size
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * size, pa.int32()), pa.array(wanted.reshape(-1).view(np.int64)), mask=pa.array(~open_))
                near = [pa.array(c.view(np.int64)) for c in np.hstack([right, left]).T.copy()]
                of, key = _keyed(own, row, some, keys[least[k:k + 10_000]])
                rows = pa.RecordBatch.from_arrays([*placed.columns[1:], *near, lists], names=[*placed.schema.names[1:], *_NEAR, "wanted"]).take(pa.array(of))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *rows.columns], names=["seed", *rows.schema.names])


_NEAR = [f"near{k}" for k in range(8)]


def chains(mine: np.ndarray, other: np.ndarray) -> list[tuple[float, int, int, int, int]]:
    """Best chains of matches between two texts: score, then start and end in each.

    ``mine`` and ``other`` hold the places of matched seeds.  A match extends the
    best chain that ends before it in both texts, less the cost of the gap,
    if that beats beginning anew; each beginning keeps its best chain.
    """
    order = np.lexsort((other, mine))
    a, b = mine[order] >> _SIZE, other[order] >> _SIZE
    size = mine[order] & ((1 << _SIZE) - 1)
    rank = (np.unique(b, return_inverse=True)[1] + 1).tolist()
    a, b, size = a.tolist(), b.tolist(), size.tolist()
    width = max(rank)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (width + 1)
    score, root = [0.0] * len(a), list(range(len(a)))
    waiting = 0
    for k in range(len(a)):
        while a[waiting] < a[k]:  # matches at the same place do not extend each other
            value, i = (score[waiting] + GAP * (a[waiting] + size[waiting] + b[waiting] + size[waiting]), waiting), rank[waiting]
            while i <= width:
                tree[i] = max(tree[i], value)
                i += i & -i
            waiting += 1
        best, i = (float("-inf"), -1), rank[k] - 1
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gained = best[0] - GAP * (a[k] + b[k])
        score[k] = size[k]
        if gained > 0:
            score[k] += min(gained, score[best[1]])
            root[k] = root[best[1]]
    ends: dict[int, int] = {}
    for k, first in enumerate(root):
        if first not in ends or score[k] > score[ends[first]]:
            ends[first] = k
    return [(score[k], a[first], a[k] + size[k], b[first], b[k] + size[k]) for first, k in ends.items()]


def _covering(found: list[tuple]) -> Iterator[tuple]:
    """Of chains (score, start, end, start and end in the other text, other document), best first, those that cover something new."""
    covered: list[tuple[int, int]] = []
    for chain in sorted(found, key=lambda x: (-x[0], x[5], x[1])):
        start, end = chain[1:3]
        left = end - start - sum(max(0, min(end, b) - max(start, a)) for a, b in covered)
        if left >= min(NEW, end - start):
            covered.append((start, end))
            yield chain


def _chosen(doc: int, matches: dict[int, list[tuple[int, int]]], every: bool) -> Iterator[tuple]:
    """Chains of one document with all others: every one, or those that cover something new."""
    found = []
    for other, places in matches.items():
        pair = np.array(places, np.int64)
        found += [(*chain, other) for chain in chains(pair[:, 0], pair[:, 1])]
    for _, start, end, other_start, other_end, other in found if every else _covering(found):
        yield doc, start, end, other, other_start, other_end


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
    """Matches of a batch; neighbours that overlap by the same distance in both texts become one."""
    if not len(batch):
        return iter(())
    doc, place, other, other_place = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
    start, size, other_start = place >> _SIZE, place & ((1 << _SIZE) - 1), other_place >> _SIZE
    same = (doc[1:] == doc[:-1]) & (other[1:] == other[:-1]) & (start[1:] - other_start[1:] == start[:-1] - other_start[:-1])
    same &= (start[1:] >= start[:-1]) & (start[1:] <= start[:-1] + size[:-1])
    first = np.flatnonzero(np.append(True, ~same))
    size = np.maximum.reduceat(start + size, first) - start[first]
    return zip(doc[first].tolist(), ((start[first] << _SIZE) | size).tolist(), other[first].tolist(), other_place[first].tolist())


def _chain(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "end", "source_id", "source_start", "source_end"]
    doc, matches, out = None, defaultdict(list), []
    for batch in batches:
        for own, place, other, other_place in _joined(batch):
            if own != doc:
                out += _chosen(doc, matches, every)
                doc, matches = own, defaultdict(list)
            matches[other].append((place, other_place))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)
            out = []
    out += _chosen(doc, matches, every)
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=names)


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a row of the alignment per step as one integer."""
    places: dict[str, int] = defaultdict(int)
    for k, word in enumerate(a):
        places[word] |= 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


# Words skipped on either side to where the texts agree again, nearest first.
_SKIPS = sorted(((p, q) for p in range(4) for q in range(4) if p or q), key=lambda s: (max(s), abs(s[0] - s[1])))


def grown(a: list[str], b: list[str]) -> tuple[int, int]:
    """How many words of each text the passage goes on for, across changed words.

    Equal words earn a point and skipped ones cost one.  Growth ends where the
    texts don't agree again or the points have fallen too far, and goes back to
    where it had most.
    """
    i = j = points = 0
    most, best = 0, (0, 0)
    while i < len(a) and j < len(b) and points > most - 5:
        if a[i] == b[j]:
            i, j, points = i + 1, j + 1, points + 1
            if points > most:
                most, best = points, (i, j)
            continue
        skip = next(((p, q) for p, q in _SKIPS if i + p + 2 <= len(a) and a[i + p:i + p + 2] == b[j + q:j + q + 2]), None)
        if skip is None:
            break
        i, j, points = i + skip[0], j + skip[1], points - max(skip)
    return best


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let each passage grow outwards while most words agree, then align it as a whole."""
    for batch in batches:
        out = []
        for doc, start, end, source, source_start, source_end, text, other in zip(*(c.to_pylist() for c in batch.columns)):
            sides = []
            for raw, a, b in ((text, start, end), (other, source_start, source_end)):
                lead = min(a, MARGIN)
                sides.append([raw[:lead], raw[lead:lead + b - a], raw[lead + b - a:]])
            (before, inner, after), (before2, inner2, after2) = sides
            lead, tail = [], []
            ahead = [list(_WORD.finditer(part)) for part in (before, before2)]
            for found, taken, part in zip(ahead, grown(*([m[0].lower() for m in reversed(w)] for w in ahead)), (before, before2)):
                lead.append(len(part) - found[-taken].start() if taken else 0)
            behind = [list(_WORD.finditer(part)) for part in (after, after2)]
            for found, taken in zip(behind, grown(*([m[0].lower() for m in w] for w in behind))):
                tail.append(found[taken - 1].end() if taken else 0)
            a = (before[len(before) - lead[0]:] + inner + after[:tail[0]]).lower().split()
            b = (before2[len(before2) - lead[1]:] + inner2 + after2[:tail[1]]).lower().split()
            share = 2 * common_words(a, b) / max(len(a) + len(b), 1)
            if min(len(a), len(b)) >= WORDS and share >= SIMILAR:
                out.append((doc, start - lead[0], end + tail[0], source, source_start - lead[1], source_end + tail[1], len(a), share))
        kinds = [pa.int64()] * 7 + [pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 8, kinds)], names=[f.split()[0] for f in PASSAGES.split(", ")])


PASSAGES = "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint, source_end bigint, n_words bigint, similarity double"


def _repeated(seeds: DataFrame, name: str) -> DataFrame:
    """Seeds of more than one document, with the first and the last of these."""
    return written(seeds.groupBy("seed").agg(
        F.min("doc_id").alias("first"), F.min_by("place", "doc_id").alias("first_place"),
        F.max("doc_id").alias("last"), F.max_by("place", "doc_id").alias("last_place"), F.count("*").alias("n")).where("first < last"), name)


def _matches(repeated: DataFrame, others: Column) -> DataFrame:
    """Each occurrence of a repeated seed with those of ``others`` that are not its own document."""
    met = repeated.where("doc_id > first").select("doc_id", "place", F.explode(others).alias("other"))
    return met.where("other.id != doc_id").select("doc_id", "place", F.col("other.id").alias("other_id"), F.col("other.place").alias("other_place"))


def _aligned(texts: DataFrame, matches: DataFrame, every: bool) -> DataFrame:
    """Chain matches, then align the texts around each chain."""
    ordered = matches.repartition("doc_id").sortWithinPartitions("doc_id", "other_id", F.shiftright("place", _SIZE) - F.shiftright("other_place", _SIZE), "place")
    linked = written(ordered.mapInArrow(
        partial(_chain, every=every), "doc_id bigint, start bigint, end bigint, source_id bigint, source_start bigint, source_end bigint"), "chains")
    # The text around each chain, cut from both documents.
    sides = linked.select(F.col("doc_id").alias("of"), F.col("start").alias("from"), F.col("end").alias("to"), F.lit(0).alias("side"), F.struct(*linked.columns).alias("chain")).unionByName(
        linked.select(F.col("source_id").alias("of"), F.col("source_start").alias("from"), F.col("source_end").alias("to"), F.lit(1).alias("side"), F.struct(*linked.columns).alias("chain")))
    begin = F.greatest(F.col("from") - MARGIN, F.lit(0))
    part = F.substring("text", (begin + 1).cast("int"), (F.col("to") + MARGIN - begin).cast("int"))
    cut = written(texts.join(written(sides, "chain-sides"), F.col("doc_id") == F.col("of")).select("chain", "side", part.alias("part")), "chained-texts")
    pairs = cut.where("side = 0").select("chain", F.col("part").alias("text")).dropDuplicates(["chain"]).join(
        cut.where("side = 1").select("chain", F.col("part").alias("other")).dropDuplicates(["chain"]), "chain")
    return pairs.select("chain.*", "text", "other").mapInArrow(_align, PASSAGES)


def _alone(seeds: DataFrame, places: DataFrame) -> DataFrame:
    """Occurrences of seeds that lie in none of the places."""
    start = F.shiftright("s.place", _SIZE)
    within = (F.col("s.doc_id") == F.col("p.doc_id")) & (start >= F.col("p.start")) & (start + F.col("s.place").bitwiseAND(F.lit((1 << _SIZE) - 1)) <= F.col("p.end"))
    return seeds.alias("s").join(places.select("doc_id", "start", "end").alias("p"), within, "left_anti")


def _alike(near: DataFrame) -> DataFrame:
    """Matches between occurrences in no passage yet and all others of their seed, if the words around can make one.

    Of occurrences with the same words around them, those of the first and the last document
    stand for all; if one is in a passage, the others repeat what is known.
    Occurrences of a very frequent seed are dealt to several tasks.
    """
    shared = near.groupBy("seed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("wanted").alias("open")).where("first < last and open > 0")
    near = near.join(written(shared.select("seed"), "keys-shared"), "seed", "left_semi")
    one = F.struct("doc_id", "place", "wanted")
    kinds = near.groupBy("seed", *_NEAR).agg(F.min(one).alias("first"), F.max(one).alias("last"), F.every(F.col("wanted").isNotNull()).alias("open"))
    ends = F.when(F.col("first.doc_id") == F.col("last.doc_id"), F.array("first")).otherwise(F.array("first", "last"))
    kinds = written(kinds.select("seed", *_NEAR, "open", F.explode(ends).alias("one")).select("seed", *_NEAR, "open", "one.*"), "surroundings-once")
    large = F.broadcast(kinds.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > SHARE).select("seed", (F.col("n") / SHARE).cast("int").alias("more")))
    dealt = kinds.join(large, "seed", "left").withColumn("more", F.coalesce("more", F.lit(0)))
    others = dealt.select("seed", F.pmod(F.hash("doc_id", "place"), F.col("more") + 1).alias("part"), F.col("doc_id").alias("other_id"),
                          F.col("place").alias("other_place"), "open", *_NEAR)
    alone = (dealt.where("open").select("seed", F.explode(F.sequence(F.lit(0), "more")).alias("part"), "doc_id", "place", "wanted")
             .select("seed", "part", "doc_id", "place", "wanted", F.explode(F.sequence(F.lit(0), F.lit(STEPS))).alias("n"))
             .select("seed", "part", "doc_id", "place", *(F.get("wanted", F.col("n") * 8 + k).alias(f"wanted{k}") for k in range(8)))
             .where("wanted0 != -1 and wanted4 != -1"))
    changed = " + ".join(f"bit_count(wanted{k} & ~near{k})" for k in range(8))
    joined = alone.alias("a").join(others.alias("b"), (F.col("a.seed") == F.col("b.seed")) & (F.col("a.part") == F.col("b.part"))
                                   & F.expr("doc_id > other_id or doc_id < other_id and not open") & F.expr(f"{changed} <= {CHANGED}"))
    later = F.col("doc_id") > F.col("other_id")
    pick = lambda a, b: F.when(later, F.col(a)).otherwise(F.col(b))
    return joined.select(pick("doc_id", "other_id").alias("doc_id"), pick("place", "other_place").alias("place"),
                         pick("other_id", "doc_id").alias("other_id"), pick("other_place", "place").alias("other_place")).distinct()


def _best(rows: pa.Table) -> pa.Table:
    """Passages of one document that cover something new, longest first."""
    found = [(r["n_words"] * r["similarity"], r["start"], r["end"], r["source_start"], r["source_end"], r["source_id"], k) for k, r in enumerate(rows.to_pylist())]
    return rows.take(pa.array([chain[-1] for chain in _covering(found)], pa.int64()))


def find_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with another.

    One row per passage: its document and code points (end exclusive), the
    ``source_id`` document that has it too and the place there, its words and the
    share of words that agree.  The first document with a passage is the source of the
    others and has no row for it.  Null texts and ids have no passages; rows
    with one id are one document and never share with each other; an empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("doc_id is not null and text is not null")
    seeds = written(texts.mapInArrow(_seeds, "seed bigint, doc_id bigint, place bigint"), "seeds")
    first = F.struct(F.col("first").alias("id"), F.col("first_place").alias("place"))
    last = F.struct(F.col("last").alias("id"), F.col("last_place").alias("place"))
    known = _repeated(seeds, "repeated-seeds")
    ends = F.array(first, last)
    repeated = written(seeds.join(known, "seed"), "seeds-repeated")
    matches = _matches(repeated, ends)
    common = known.where("n > 3").select("seed")
    if not common.isEmpty():
        marks = docs.sparkSession.sparkContext.broadcast(_marks(common))
        runs = written(texts.mapInArrow(partial(_runs, marks=marks), "seed bigint, doc_id bigint, place bigint"), "runs")
        matches = matches.unionByName(_matches(runs.join(_repeated(runs, "repeated-runs"), "seed"), F.array(first)))
    found = _aligned(texts, matches, every=False)
    if common.isEmpty():
        return found
    found = written(found, "passages")
    sources = found.select(F.col("source_id").alias("doc_id"), F.col("source_start").alias("start"), F.col("source_end").alias("end"))
    alone = written(_alone(repeated.where("n > 2").select(seeds.columns), found.select("doc_id", "start", "end").unionByName(sources)), "seeds-alone")
    more = written(_aligned(texts, _matches(alone.join(_repeated(alone, "repeated-alone"), "seed"), ends), every=False), "passages-alone")
    # Their sources may still have one among the passages found before, so these stay.
    found, alone = found.unionByName(more), written(_alone(alone, more), "seeds-left")
    marks, open_ = (docs.sparkSession.sparkContext.broadcast(_marks(part)) for part in (
        alone.select("seed"), alone.select(F.expr(f"seed ^ doc_id ^ shiftright(place, {_SIZE})").alias("seed"))))
    kinds = ", ".join(f"{name} bigint" for name in ("seed", "doc_id", "place", *_NEAR)) + ", wanted array<bigint>"
    near = written(texts.mapInArrow(partial(_surroundings, marks=marks, alone=open_), kinds), "surroundings")
    alike = written(_alike(near), "alike")
    return found.unionByName(_aligned(texts, alike, every=True).groupBy("doc_id").applyInArrow(_best, PASSAGES))
