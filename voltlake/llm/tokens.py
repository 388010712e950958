"""Token ids of whole texts, encoding each different word once.

The tokenizer drops white space, folds case and never joins text across a
space, so the ids of a text are those of its pieces in order.  A piece is a
run without ASCII white space, cut further where an ASCII letter or digit
meets an ASCII mark: the tokenizer always separates these as well.  Reserved
tokens written out in a text, such as an end mark, are pieces of their own.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from voltlake.llm.text_blocks import LOWER_VALUES, SPACE, Block, Spans

# Marks after which, or before which, the tokenizer always begins a new word.
# The apostrophe is left out: it can belong to a contraction such as 's.
_MARK = np.zeros(256, bool)
_MARK[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[[b for b in range(128) if chr(b).isalnum()]] = True

# Different words remembered by one worker process before it starts afresh.
REMEMBERED = 600_000


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes blocks of text with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.reserved = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.forget()

    def forget(self) -> None:
        # Sorted hashes of the words, and the entry of each: a dictionary takes five times the memory.
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = array("I")
        self.ends = array("Q", [0])

    def _encode(self, word: str) -> list[int]:
        if word in self.reserved:
            return [self.reserved[word]]
        if word.isascii() and word.isalpha():
            return [t.id for t in self.model.tokenize(word.lower())]
        lower = word.lower()
        if lower.isalpha() and max(lower) < "ɐ":  # one word of letters: no need to split or normalise
            return [t.id for t in self.model.tokenize("".join(map(self.letters.__getitem__, lower.encode())))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def reserved_spans(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the reserved tokens that the texts write out."""
        raw, names = block.data.tobytes(), [name.encode() for name in self.reserved]
        names = [re.escape(name) for name in sorted(names, key=len, reverse=True) if name in raw]
        found = np.array([m.span() for m in re.finditer(b"|".join(names), raw)] if names else [], np.int64).reshape(-1, 2)
        return tuple(found[block.row_of(found[:, 0]) == block.row_of(found[:, 1] - 1)].T)

    def pieces(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = block.data
        starts, ends = block.runs(~SPACE[data])
        mark, plain = _MARK[data], _PLAIN[data]
        cut = np.flatnonzero((plain[:-1] & mark[1:]) | (mark[:-1] & plain[1:])) + 1
        first, last = self.reserved_spans(block)
        if len(first):
            cut = cut[np.searchsorted(first, cut) == np.searchsorted(last, cut, side="right")]
            edges = np.union1d(first, last)
            cut = np.union1d(cut, edges[~np.isin(edges, starts) & ~np.isin(edges, ends)])
        cut = cut[~np.isin(cut, block.bounds)] if len(cut) else cut
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        return starts, ends, block.row_of(starts)

    def lookup(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """For every piece of the block, its text and its entry in the memory."""
        if len(self.known) > REMEMBERED:
            self.forget()
        starts, ends, rows = self.pieces(block)
        keys, first, which = np.unique(Spans(LOWER_VALUES[block.data]).hash(starts, ends),
                                       return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, keys)
        new = at == np.searchsorted(self.known, keys, side="right")
        if new.any():
            raw = block.data.tobytes()
            for j in first[new].tolist():
                self.ids.extend(self._encode(raw[starts[j]:ends[j]].decode("utf-8", "replace")))
                self.ends.append(len(self.ids))
            self.entry = np.insert(self.entry, at[new], np.arange(len(self.known), len(self.ends) - 1))
            self.known = np.insert(self.known, at[new], keys[new])
            at = np.searchsorted(self.known, keys)
        return rows, self.entry[at][which]

    def counts(self, block: Block) -> np.ndarray:
        """Number of tokens in each text of the block."""
        rows, entry = self.lookup(block)
        ends = np.array(self.ends, dtype=np.int64)
        return np.bincount(rows, np.diff(ends)[entry] if len(entry) else None,
                           minlength=block.rows).astype(np.int64)

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and the bounds of each text's ids."""
        rows, entry = self.lookup(block)
        ends, ids = np.array(self.ends, dtype=np.int64), np.array(self.ids, dtype="<u4")
        size = np.diff(ends)[entry] if len(entry) else np.zeros(0, np.int64)
        before = np.cumsum(size) - size
        source = np.repeat(ends[entry] - before, size) + np.arange(size.sum())
        bounds = np.zeros(block.rows + 1, np.int64)
        np.cumsum(np.bincount(rows, size, minlength=block.rows).astype(np.int64), out=bounds[1:])
        return ids[source], bounds


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary file; its memory outlives a task."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
