"""Conversations as token sequences with a loss mask.

A formatted conversation reads

    <|turn|>role<|text|>text<|end|> ...

Each role and text is encoded by itself and the marks are put in as reserved
ids above the vocabulary, so no text can produce a mark's id.  Control strings
that occur inside a text get a backslash after their first character, and
unescaping takes it away again; text stays inert even where a sequence is
turned back into a string and read by another tool.

Turns are encoded before they are grouped, so that a long conversation does not
hold up one task.  The loss mask covers what the model has to write: the texts
of one role, each with its closing mark.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("<|turn|>", "<|text|>", "<|end|>")

# Control strings of other common templates and vocabularies, escaped as well.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

# How byte-level vocabularies of this kind cut text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in slices of so many characters.
SLICE = 20_000

_REST = "|".join(re.escape(mark[1:]) for mark in MARKS + FOREIGN)
_CONTROL = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")


def escape(text: str) -> str:
    """Make control strings harmless: ``</s>`` becomes ``<\\/s>``, and that ``<\\\\/s>``."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Vocabulary:
    """A file of byte-level ranks, with the marks' ids right after its own."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("chat", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.turn, self.text, self.end = range(max(ranks.values()) + 1, max(ranks.values()) + 4)
        self.role = lru_cache(1000)(self.encode)

    def encode(self, text: str) -> list[int]:
        text = escape(text)
        return [i for at in range(0, len(text), SLICE) for i in self.encoding.encode_ordinary(text[at:at + SLICE])]

    def decode(self, ids: np.ndarray) -> str:
        """The text as it stands in the sequence, still escaped."""
        return self.encoding.decode_bytes(ids.tolist()).decode()


vocabulary = lru_cache(4)(Vocabulary)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    bounds = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=bounds[1:])
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _encode_turns(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(path)
    for batch in batches:
        ids, sizes, heads = [], [], []
        for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
            head = [words.turn, *words.role(role), words.text]
            turn = [*head, *words.encode(text), words.end]
            ids.append(np.array(turn, np.int32))
            sizes.append(len(turn))
            heads.append(len(head))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["turn"], batch["role"], _lists(np.concatenate(ids) if ids else np.zeros(0, np.int32), np.array(sizes, np.int32)),
             pa.array(heads, pa.int32())], names=["conv_id", "turn", "role", "ids", "head"])


def _assemble(batches: Iterator[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    """Lay the turns of each conversation end to end and sum up where the loss begins and ends."""
    for batch in batches:
        turns = batch["turns"].flatten()
        ids = turns.field("ids").flatten().to_numpy()
        stops = np.cumsum(turns.field("ids").value_lengths().to_numpy().astype(np.int64))
        starts = np.r_[0, stops[:-1]] if len(stops) else stops
        chosen = np.array([role == learned for role in turns.field("role").to_pylist()], bool)
        change = np.zeros(len(ids) + 1, np.int8)
        np.add.at(change, (starts + turns.field("head").to_numpy())[chosen], 1)
        np.add.at(change, stops[chosen], -1)
        last = np.cumsum(batch["turns"].value_lengths().to_numpy())
        sizes = np.diff(np.r_[0, stops[last - 1]])
        yield pa.RecordBatch.from_arrays([batch["conv_id"], _lists(ids, sizes), _lists(np.cumsum(change[:-1], dtype=np.int8), sizes)],
                                         names=["conv_id", "ids", "loss_mask"])


def format_conversations(turns: DataFrame, path: str, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, its token ``ids`` and the ``loss_mask`` over them.

    ``turns`` has ``conv_id, turn, role, text``; ``path`` is a file of
    byte-level ranks.  Turns are ordered by ``turn``, null first, then by role
    and ids.  A null role or text counts as empty and repeated rows as repeated
    turns; rows without ``conv_id`` are left out and other columns ignored.
    Memory follows the longest conversation.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    encoded = rows.mapInArrow(partial(_encode_turns, path=path), "conv_id bigint, turn bigint, role string, ids array<int>, head int")
    grouped = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "ids", "head"))).alias("turns"))
    return grouped.mapInArrow(partial(_assemble, learned=learned), "conv_id bigint, ids array<int>, loss_mask array<tinyint>")


def _read(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    words = vocabulary(path)
    marks = sum(map(len, MARKS))
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, learned, sizes = [], [], []
        for ids, mask in zip(batch["ids"], batch["loss_mask"]):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy().astype(bool)
            read, masked, size = [], [], 0
            for a, b, c in zip(*(np.flatnonzero(ids == mark) for mark in (words.turn, words.text, words.end))):
                role, text = words.decode(ids[a + 1:b]), words.decode(ids[b + 1:c])
                size += len(role) + len(text) + marks
                read.append({"role": unescape(role), "text": unescape(text)})
                masked.append(unescape(words.decode(ids[a:c][mask[a:c]])))
            turns.append(read)
            learned.append("".join(masked))
            sizes.append(size)
        yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(sizes, pa.int64())],
                                         names=["conv_id", "turns", "loss_text", "formatted_chars"])


def read_conversations(formatted: DataFrame, path: str) -> DataFrame:
    """What the rows of ``format_conversations`` say, from their ids and masks alone.

    Returns ``conv_id``, the ``turns`` with role and text, the ``loss_text``
    under the mask and ``formatted_chars``, the length of the sequence as a
    string with its marks.
    """
    return formatted.mapInArrow(partial(_read, path=path),
                                "conv_id bigint, turns array<struct<role string, text string>>, loss_text string, formatted_chars bigint")
