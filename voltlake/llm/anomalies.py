"""Document quality: counting rules and an isolation forest over rule statistics.

One pass counts words, symbols, repeated lines and repeated passages of every
text.  Documents that break a fixed rule fail.  The others are judged by an
isolation forest: random splits of the statistics separate unusual documents
in few steps.  It sees how far each statistic lies outside the range of good
labelled documents, so harmless variety isolates nothing.  Labelled documents
also set how short a path is too short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import bounded_sample
from voltlake.llm.text_blocks import BYTE_VALUES, SPACE, Block, Spans, blocks, mix

WINDOW = 8
_has = lambda chars: np.isin(np.arange(256), [ord(c) for c in chars])
_SYMBOL = _has("#*$%&|<>")
_UPPER = _has("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _has("0123456789")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the forest splits on: symbols, capitals and digits among the characters, words that repeat the one before, repeated
# lines among the lines, words of repeated passages among the words, and the length of words, in doublings of five characters.
SHARES = ("symbols", "capitals", "digits", "again", "dup_lines", "repeats", "word_length")


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def profile(block: Block) -> dict[str, np.ndarray]:
    """Counts and shares of each text of a block."""
    data, rows = block.data, block.rows
    spans = Spans(BYTE_VALUES[data])
    starts, ends, row = block.words()
    n_words = np.bincount(row, minlength=rows)
    begins = (data & 0xC0) != 0x80
    chars = block.marked(begins & ~SPACE[data])
    word = spans.hash(starts, ends)
    # Windows of words that stay in one text and occur there again.
    repeat_words = np.zeros(rows, np.int64)
    if len(word) >= WINDOW:
        at = np.flatnonzero(row[WINDOW - 1:] == row[:len(row) - WINDOW + 1])
        keys = Spans(word).hash(at, at + WINDOW) ^ mix(row[at].astype(np.uint64))
        change = np.zeros(len(word) + 1, np.int64)
        again = at[_repeats(keys)]
        change[again] += 1
        np.subtract.at(change, again + WINDOW, 1)
        repeat_words = np.bincount(row[np.cumsum(change[:-1]) > 0], minlength=rows)
    # Lines with a word, and how many of them equal an earlier one.
    line_starts, line_ends = block.runs(data != 0x0A)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_row = block.row_of(line_starts)
    n_lines = np.bincount(line_row, minlength=rows)
    keys = spans.hash(line_starts, line_ends) ^ mix(line_row.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    dup_lines = n_lines - np.bincount(line_row[first], minlength=rows)
    symbols = block.marked(_SYMBOL[data])
    next_same = np.bincount(row[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])], minlength=rows)
    of_chars, of_words = np.maximum(chars, 1), np.maximum(n_words, 1)
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeat_words,
        "symbols": symbols / of_chars, "capitals": block.marked(_UPPER[data]) / of_chars, "digits": block.marked(_DIGIT[data]) / of_chars,
        "again": next_same / of_words, "dup_lines": dup_lines / np.maximum(n_lines, 1), "repeats": repeat_words / of_words,
        "word_length": np.log2(of_chars / of_words / 5)}


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = profile(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows)] + [pa.array(found[k].astype(np.int64)) for k in COUNTS]
                + [pa.array(found[k].astype(np.float64)) for k in SHARES], names=["doc_id", *COUNTS, *SHARES])


def statistics(docs: DataFrame) -> DataFrame:
    """Rule statistics of every whole text; a null text has no words.

    Words are runs without ASCII white space.  ``word_chars`` counts their code
    points, ``n_dup_lines`` lines equal to an earlier one, ``n_repeat_words``
    words inside an eight-word passage that the text holds more than once.
    """
    kinds = ", ".join([f"{k} bigint" for k in COUNTS] + [f"{k} double" for k in SHARES])
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_profiles, f"doc_id bigint, {kinds}")


class IsolationForest:
    """Trees of random splits; ``scores`` is near 1 for rows that few splits isolate.

    ``usual`` has the lowest and the highest ordinary value of each column.
    """

    def __init__(self, rows: np.ndarray, usual: np.ndarray | None = None, trees: int = 100, sample: int = 256, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.usual = np.zeros((2, rows.shape[1])) if usual is None else usual
        rows = self._beyond(rows)
        self.sample = max(2, min(sample, len(rows)))
        self.trees = []
        for _ in range(trees if len(rows) else 0):
            self.trees.append(self._grow(rows[rng.choice(len(rows), self.sample, replace=len(rows) < self.sample)], rng))

    def _beyond(self, rows: np.ndarray) -> np.ndarray:
        """How far each value lies above (positive) or below (negative) the ordinary ones."""
        low, high = self.usual
        return np.maximum(rows - high, 0) + np.minimum(rows - low, 0)

    @staticmethod
    def expected(n: np.ndarray | float) -> np.ndarray:
        """Mean path length of an unsuccessful search among n rows."""
        n = np.maximum(np.asarray(n, float), 1)
        return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes, todo, most = [], [(rows, 0, -1, 0)], int(np.ceil(np.log2(self.sample)))
        while todo:
            own, depth, above, side = todo.pop()
            number = len(nodes)
            if above >= 0:
                nodes[above][2 + side] = number
            low, high = own.min(axis=0), own.max(axis=0)
            free = np.flatnonzero(high > low)
            if depth >= most or len(own) <= 1 or not len(free):
                nodes.append([-1, 0.0, 0, 0, depth + float(self.expected(len(own)))])
                continue
            at = int(rng.choice(free))
            cut = rng.uniform(low[at], high[at])
            nodes.append([at, cut, 0, 0, 0.0])
            left = own[:, at] <= cut
            todo += [(own[left], depth + 1, number, 0), (own[~left], depth + 1, number, 1)]
        return tuple(np.array(c) for c in zip(*nodes))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        rows, depth = self._beyond(rows), np.zeros(len(rows))
        for feature, cut, left, right, path in self.trees:
            node = np.zeros(len(rows), np.int64)
            while True:
                inner = np.flatnonzero(feature[node] >= 0)
                if not len(inner):
                    break
                at = node[inner]
                below = rows[inner, feature[at]] <= cut[at]
                node[inner] = np.where(below, left[at], right[at])
            depth += path[node]
        return 2.0 ** (-depth / max(len(self.trees), 1) / max(float(self.expected(self.sample)), 1e-9)) if self.trees else depth


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in SHARES])


def _score(batches: Iterator[pa.RecordBatch], forest: IsolationForest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("anomaly", pa.array(forest.scores(_matrix(batch)), pa.float64()))


def scored(stats: DataFrame, forest: IsolationForest) -> DataFrame:
    """Adds ``anomaly``, the forest's score, to rows of statistics."""
    kinds = ", ".join(f"{n} {t}" for n, t in stats.dtypes)
    return stats.mapInArrow(partial(_score, forest=forest), f"{kinds}, anomaly double")


def usual_range(good: DataFrame, outside: float = 0.005) -> np.ndarray | None:
    """The range of each statistic of good documents, but for a share ``outside`` at either end; None without rows."""
    ends = [F.percentile_approx(k, [outside, 1 - outside], 10_000).alias(k) for k in SHARES]
    found = good.agg(*ends).first()
    return np.array([found[k] for k in SHARES]).T if found[0] else None


def grow_forest(stats: DataFrame, usual: np.ndarray | None = None, rows: int = 20_000) -> IsolationForest:
    """A forest over at most ``rows`` documents, drawn evenly from the table."""
    sample = bounded_sample(stats, "doc_id", rows).select(*SHARES).toArrow().to_batches()
    return IsolationForest(np.concatenate([_matrix(b) for b in sample] or [np.zeros((0, len(SHARES)))]), usual)


def calibrate(labelled: DataFrame, lost: float = 0.02) -> float:
    """The score from which a document fails, from rows with ``anomaly`` and ``quality`` (1 good, 0 bad).

    The score with the best share of bad documents found less good documents
    lost, of those that lose at most ``lost`` of the good ones.  Without bad
    rows nothing fails.
    """
    steps = 2000
    rows = labelled.where("quality in (0, 1)").groupBy(F.floor(F.col("anomaly") * steps).alias("step"), "quality").count().collect()
    total = {k: sum(r["count"] for r in rows if r["quality"] == k) for k in (0, 1)}
    if not total[0]:
        return 2.0
    best, limit, found = 0.0, 2.0, {0: 0, 1: 0}
    for step in sorted({r["step"] for r in rows}, reverse=True):
        for r in rows:
            if r["step"] == step:
                found[r["quality"]] += r["count"]
        good = found[1] / max(total[1], 1)
        if good > lost:
            break
        if found[0] / total[0] - good > best:
            best, limit = found[0] / total[0] - good, step / steps
    return limit
