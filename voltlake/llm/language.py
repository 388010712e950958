"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions and gives every byte a
probability for each language; a document's probabilities are the mean over
all its bytes.  It is trained in numpy by backpropagation through time, on a
bounded sample of labelled documents, and then applied to whole texts in
parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.tables import bounded_sample
from voltlake.llm.text_blocks import Block, blocks

HIDDEN = 8
WINDOW = 128
# Windows read side by side.
GROUP = 2048
UNKNOWN = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: the network's activation, several times as fast as tanh."""
    below = np.abs(x)
    below += np.float32(1)
    x /= below
    return x


def _gate(x: np.ndarray) -> np.ndarray:
    x = _squash(x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


class ByteNetwork:
    """Gate inputs per byte (``table``), recurrent weights and output weights.

    The first index is the way of reading, forwards or backwards; the second,
    where there is one, the gate: update, reset, new state.  Byte 0 stands for
    padding after a short text and does not change the state.
    """

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.table = draw(2, 3, 256, hidden, scale=0.3)
        self.again = draw(2, 3, hidden, hidden, scale=hidden ** -0.5)
        self.out = draw(2, hidden, len(languages), scale=hidden ** -0.5)
        self.bias = np.zeros(len(languages), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.table, self.again, self.out, self.bias]

    def _step(self, way: int, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        given, again = self.table[way], self.again[way]
        update = state @ again[0]
        update += given[0].take(x, axis=0)
        reset = state @ again[1]
        reset += given[1].take(x, axis=0)
        _gate(update), _gate(reset)
        own = state @ again[2]
        fresh = reset * own
        fresh += given[2].take(x, axis=0)
        _squash(fresh)
        new = state - fresh
        new *= update
        new += fresh
        return new, update, reset, fresh, own

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte of ``x`` (steps, windows): (steps, languages, windows)."""
        steps, width = x.shape
        sums = np.empty((steps, len(self.languages), width), np.float32)
        padded = not x[-1].all()
        for way, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            state, out = np.zeros((width, self.hidden), np.float32), self.out[way].T.copy()
            for t in order:
                state = self._step(way, x[t], state)[0]
                if way and padded:
                    state *= (x[t] != 0)[:, None]
                if way:
                    sums[t] += out @ state.T
                else:
                    np.matmul(out, state.T, out=sums[t])
        sums += self.bias[:, None]
        np.exp(sums, out=sums)
        sums /= sums.sum(axis=1, keepdims=True)
        return sums

    def gradients(self, x: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes that are not padding."""
        steps, width = x.shape
        n, seen = self.hidden, (x != 0).astype(np.float32)[:, :, None]
        kept: list[list] = [[None] * steps, [None] * steps]
        states = np.zeros((2, steps, width, n), np.float32)
        for way, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
            state = np.zeros((width, n), np.float32)
            for t in order:
                new, *parts = self._step(way, x[t], state)
                kept[way][t] = (state, *parts)
                state = states[way, t] = new * seen[t]
        p = np.exp(states[0] @ self.out[0] + states[1] @ self.out[1] + self.bias)
        p /= p.sum(axis=2, keepdims=True)
        p[:, np.arange(width), target] -= 1
        p *= seen / seen.sum()
        slope = lambda gate: 0.5 * (1 - np.abs(2 * gate - 1)) ** 2
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3][:] = p.sum(axis=(0, 1))
        for way, order in ((0, range(steps - 1, -1, -1)), (1, range(steps))):
            grads[2][way] = np.einsum("twn,twc->nc", states[way], p)
            later = np.zeros((width, n), np.float32)
            for t in order:
                state, update, reset, fresh, own = kept[way][t]
                d = (later + p[t] @ self.out[way].T) * seen[t]
                d_fresh = d * (1 - update) * (1 - np.abs(fresh)) ** 2
                given = (d * (state - fresh) * slope(update), d_fresh * own * slope(reset), d_fresh)
                inner = (*given[:2], d_fresh * reset)
                later = d * update
                for gate in range(3):
                    np.add.at(grads[0][way, gate], x[t], given[gate])
                    grads[1][way, gate] += state.T @ inner[gate]
                    later += inner[gate] @ self.again[way, gate].T
        return grads

    def fit(self, texts: list[bytes], labels: list[int], rounds: int, batch: int = 192, window: int = 40, seed: int = 2) -> None:
        """Adam steps on windows drawn at random places of random texts, languages evenly."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(np.array(labels) == k) for k in range(len(self.languages))]
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for k in range(1, rounds + 1):
            target = rng.integers(len(groups), size=batch)
            x = np.zeros((window, batch), np.uint8)
            for j, group in enumerate(target):
                text = texts[rng.choice(groups[group])]
                at = rng.integers(max(1, len(text) - window + 1))
                piece = text[at:at + window]
                x[:len(piece), j] = np.frombuffer(piece, np.uint8)
            rate = 0.02 * min(1, 2 * (1 - k / (rounds + 1)))
            for w, g, a, b in zip(self.weights(), self.gradients(x, target), first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * (a / (1 - 0.9 ** k)) / (np.sqrt(b / (1 - 0.99 ** k)) + 1e-8)

    def documents(self, block: Block, window: int = WINDOW) -> np.ndarray:
        """Mean probabilities over all bytes of each text of a block; 0 for empty texts."""
        sizes = np.diff(block.bounds)
        count = -(-sizes // window)
        row = np.repeat(np.arange(block.rows), count)
        start = block.bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * window
        length = np.minimum(window, block.bounds[row + 1] - start)
        total = np.zeros((block.rows, len(self.languages)))
        data = np.append(block.data, np.zeros(window, np.uint8))
        order = np.argsort(-length, kind="stable")  # short windows together, so few steps are padding
        for part in np.split(order, range(GROUP, len(order), GROUP)):
            if not len(part):
                continue
            steps = np.arange(length[part[0]])[:, None]
            x = np.where(steps < length[part], data[np.minimum(start[part] + steps, len(data) - 1)], 0).astype(np.uint8)
            p = self.scores(x)
            if length[part[-1]] < len(steps):
                p *= (steps < length[part])[:, None, :]
            np.add.at(total, row[part], p.sum(axis=0).T)
        return total / np.maximum(sizes, 1)[:, None]


def train(labelled: DataFrame, documents: int = 3000, rounds: int = 220) -> ByteNetwork:
    """Fit a network on at most ``documents`` rows with text and lang, of each row 2,000 characters from its middle."""
    rows = bounded_sample(labelled.where("text is not null and lang is not null and length(text) > 0"), "doc_id", documents).select(
        "lang", F.expr("substring(text, cast(greatest(1, length(text) / 2 - 1000) as int), 2000)").alias("text")).collect()
    languages = sorted({r.lang for r in rows})
    network = ByteNetwork(languages or [UNKNOWN])
    if len(languages) > 1:
        network.fit([r.text.encode().replace(b"\0", b" ") for r in rows], [languages.index(r.lang) for r in rows], rounds)
    return network


def _judge(block: Block, network: ByteNetwork) -> tuple[list[str], np.ndarray]:
    """Language and probability of each text; ``und`` and 0 without a letter."""
    p = network.documents(block)
    letters = block.marked(((block.data | 32) >= 97) & ((block.data | 32) <= 122)) > 0
    for row in np.flatnonzero(~letters):
        letters[row] = any(map(str.isalpha, block.text(row).decode("utf-8", "replace")))
    langs = [network.languages[k] if known else UNKNOWN for k, known in zip(p.argmax(axis=1), letters)]
    return langs, np.where(letters, np.clip(p.max(axis=1), 0, 1), 0.0)


def _predict(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            langs, score = _judge(block, network)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows), pa.array(langs, pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "lang_pred", "score"])


def _known(batches: Iterator[pa.RecordBatch], network: ByteNetwork, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [score >= least for block in blocks(batch.column(batch.schema.get_field_index("text"))) for score in _judge(block, network)[1]]
        yield batch.filter(pa.array(keep, pa.bool_()))


def in_known_language(docs: DataFrame, network: ByteNetwork, least: float = 0.3) -> DataFrame:
    """The documents with letters whose best language has at least the probability ``least``, with all their columns."""
    return docs.mapInArrow(partial(_known, network=network, least=least), docs.schema)


def identify(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Language and probability of every document: ``doc_id``, ``lang_pred``, ``score``.

    Only ``doc_id`` and ``text`` are read.  A null text, an empty one or one
    without any letter gets ``und`` with score 0.  Repeated rows are judged
    each time; an empty table gives no rows.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        partial(_predict, network=network), "doc_id bigint, lang_pred string, score double")
