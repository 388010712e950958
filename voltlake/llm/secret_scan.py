"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Secrets without such a form are found by two character Markov models,
one of random strings and one of ordinary words and identifiers: a string is
reported if its characters follow each other as in the first rather than the
second.  Both models are counted from labelled strings by Spark.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.text_blocks import Block, blocks, character_positions

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
KINDS = ("assign", "access", "hex", "random")
LEAST = {"assign": 12, "access": 18, "hex": 16, "random": 20}

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
START = len(ALPHABET)
_CODE = np.full(256, START, np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_HEX = np.isin(np.arange(256), [ord(c) for c in "0123456789abcdef"])

# Marks that join the words of an identifier.  They say nothing themselves, and
# what follows one counts as the beginning of a word.
_MARK = np.isin(np.arange(START + 1), [ALPHABET.index(c) for c in "+/_.=-"])

# Weight of single characters against pairs, in pairs.
PRIOR = 50

# Shortest ordinary string that the models learn from.
ORDINARY = 6


def _before(code: np.ndarray) -> np.ndarray:
    """The character that each one follows; START at the beginning of a word."""
    before = np.append(START, code[:-1])
    return np.where(_MARK[before], START, before)


def pattern_spans(block: Block) -> dict[int, list[tuple[int, int, int]]]:
    """(start, kind, end) in bytes of each text that has a match of a fixed pattern."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    starts, ends = block.runs(_HEX[block.data])
    long = ends - starts >= LEAST["hex"]
    for start, end, row in zip(starts[long].tolist(), ends[long].tolist(), block.row_of(starts[long]).tolist()):
        found.setdefault(row, []).append((start - int(block.bounds[row]), 2, end - int(block.bounds[row])))
    marks = block.marked((block.data == ord(":")) | (block.data == ord("=")))
    near = b"AKIA" in block.data.tobytes()
    for row in range(block.rows) if near else np.flatnonzero(marks).tolist():
        text = block.text(row)
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]] if marks[row] else []
        if near:
            spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
        if spans:
            found.setdefault(row, []).extend(spans)
    return found


def strings(block: Block, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of the alphabet with a letter or digit at either end."""
    starts, ends = block.runs(_CODE[block.data] < START)
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    for _ in range(3):  # trailing marks end a sentence, not a string
        ends = ends - (np.isin(block.data[ends - 1], [ord("."), ord("-"), ord("_")]) & (ends - starts > 1))
    return starts, ends


@dataclass
class MarkovModels:
    """Log-likelihood ratio of each pair of characters, and the least mean ratio of a secret."""

    ratio: np.ndarray
    least: float

    def scores(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean log-likelihood ratio per character of each string."""
        code = _CODE[block.data]
        sums = np.zeros(len(code) + 1)
        np.cumsum(self.ratio[_before(code), code], out=sums[1:])
        first = self.ratio[START, code[starts]]
        return (first + sums[ends] - sums[starts + 1]) / np.maximum(ends - starts, 1)


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            known = np.zeros(len(block.data) + 1, bool)
            for row, spans in pattern_spans(block).items():
                for start, _, end in spans:
                    known[block.bounds[row] + start:block.bounds[row] + end] = True
            starts, ends = strings(block, ORDINARY)
            raw, random = block.data.tobytes(), known[ends - 1]
            keep = ~random | (ends - starts >= LEAST["assign"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([raw[a:b].decode() for a, b in zip(starts[keep], ends[keep])], pa.string()), pa.array(random[keep])], names=["string", "random"])


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Strings of a sample of texts, labelled random where a fixed pattern covers them."""
    return docs.select("text").mapInArrow(_labelled, "string string, random boolean")


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = START + 1
    for batch in batches:
        random = np.array(batch.column(1).to_pylist(), bool)
        for block in blocks(batch.column(0)):
            code = _CODE[block.data]
            before = _before(code)
            before[block.bounds[:-1][np.diff(block.bounds) > 0]] = START
            label = np.repeat(random[block.first:block.first + block.rows], np.diff(block.bounds))
            pair, count = np.unique((label * size + before) * size + code, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(count.astype(np.int64))], names=["pair", "n"])


def _scored(batches: Iterator[pa.RecordBatch], models: MarkovModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        random = np.array(batch.column(1).to_pylist(), bool)
        for block in blocks(batch.column(0)):
            full = np.diff(block.bounds) >= LEAST["random"]
            score = models.scores(block, block.bounds[:-1][full], block.bounds[1:][full])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.floor(score * 20).astype(np.int64)), pa.array(random[block.first:block.first + block.rows][full])], names=["step", "random"])


def train(labelled: DataFrame, mistakes: float = 1e-5) -> MarkovModels:
    """Count both models from labelled strings (``string``, ``random``).

    Only pair counts come to the driver, at most two squares of the alphabet.
    The least score is the lowest above 0 that at most ``mistakes`` of the
    ordinary strings reach.
    """
    labelled = labelled.where("string is not null and random is not null")
    size = START + 1
    counts = np.zeros((2, size, size))
    for pair, n in labelled.mapInArrow(_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts.reshape(-1)[pair] += n
    # Rare pairs lean on how often their second character occurs at all.
    pairs = counts[:, :, :START]
    single = pairs.sum(axis=1, keepdims=True) + 1
    likely = np.log((pairs + PRIOR * single / single.sum(axis=2, keepdims=True)) / (pairs.sum(axis=2, keepdims=True) + PRIOR))
    ratio = np.zeros((size, size))
    ratio[:, :START] = likely[1] - likely[0]
    ratio[:, _MARK] = 0
    models = MarkovModels(ratio, 0.0)
    steps = labelled.mapInArrow(partial(_scored, models=models), "step bigint, random boolean").where("not random").groupBy("step").count().collect()
    total, above = sum(r["count"] for r in steps), 0
    least = 0.25
    for row in sorted(steps, key=lambda r: -r["step"]):
        above += row["count"]
        if above > mistakes * total:
            least = max(least, (row["step"] + 1) / 20)
            break
    return MarkovModels(ratio, least)


def _scan(batches: Iterator[pa.RecordBatch], models: MarkovModels | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = pattern_spans(block)
            if models is not None:
                starts, ends = strings(block, LEAST["random"])
                high = models.scores(block, starts, ends) >= models.least
                starts, ends = starts[high], ends[high]
                for start, end, row in zip(starts.tolist(), ends.tolist(), block.row_of(starts).tolist()):
                    start, end, own = start - int(block.bounds[row]), end - int(block.bounds[row]), found.setdefault(row, [])
                    if not any(a < end and start < b for a, k, b in own if k < 3):
                        own.append((start, 3, end))
            out: list[list[dict]] = [[] for _ in range(block.rows)]
            for row, spans in found.items():
                place = character_positions(block.data[block.bounds[row]:block.bounds[row + 1]])
                out[row] = [{"kind": KINDS[kind], "start": int(place[start]), "end": int(place[end])} for start, kind, end in sorted(spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.rows),
                 pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], names=["doc_id", "spans"])


def scan(docs: DataFrame, models: MarkovModels | None) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``spans`` (kind, start, end).

    Positions are code points, the end exclusive; spans are ordered by start,
    then kind.  Spans of kind ``random`` come from the models and never overlap
    the others.  Only ``doc_id`` and ``text`` are read.  A null or empty text has
    an empty list; repeated rows are scanned each time.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        partial(_scan, models=models), "doc_id bigint, spans array<struct<kind string, start bigint, end bigint>>")


def _redact(batches: Iterator[pa.RecordBatch], models: MarkovModels | None, mark: str) -> Iterator[pa.RecordBatch]:
    """The rows of each block as a batch of its own, so that few texts are held twice."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for block in blocks(batch.column(at)):
            rows = batch.slice(block.first, block.rows)
            texts, ids = rows.column(at).to_pylist(), pa.array(range(block.rows), pa.int64())
            for part in _scan(iter([pa.RecordBatch.from_arrays([ids, rows.column(at)], names=["doc_id", "text"])]), models):
                for row, spans in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    text, done, kept = texts[row], 0, []
                    for span in spans:
                        if span["end"] > done:
                            kept += [text[done:span["start"]], mark] if span["start"] >= done else []
                            done = span["end"]
                    texts[row] = "".join([*kept, text[done:]]) if spans else text
            yield rows.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def redact(docs: DataFrame, models: MarkovModels | None, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``.

    A null or empty text stays as it is.
    """
    return docs.mapInArrow(partial(_redact, models=models, mark=mark), docs.schema)
