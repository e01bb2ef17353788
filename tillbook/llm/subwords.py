"""Subword tokens of whole texts, with each distinct stretch of text tokenised once per worker.

A text is cut where no token can span the cut: in front of words, at white space.  Stretches are looked up by
their 64-bit key, and only those not seen before go to the tokeniser.  Texts with characters for which such a cut
isn't safe go to the tokeniser whole.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillbook.llm.textkeys import EXACT, SPACES, Piece, mix, pieces, shifted, sums

#: Most stretches that a worker remembers; it starts anew beyond that.
REMEMBERED = 1_500_000


class Memory:
    """Values of stretches by key, as rows of growing arrays."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep_ids: bool) -> None:
        self.encode, self.keep_ids = encode, keep_ids
        self.clear()

    def clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.sizes, self.starts = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def look_up(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                front: Callable[[int], str]) -> np.ndarray:
        """The row of each stretch; ``front(i)`` is what stands before stretch i."""
        distinct, first, codes = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.rows) + len(distinct) > REMEMBERED:
            self.clear()
        found = [self.rows.get(k, -1) for k in distinct.tolist()]
        fresh = [i for i, row in enumerate(found) if row < 0]
        if fresh:
            raw, at = data.tobytes(), first[fresh].tolist()
            tokens = self.encode([front(i) + raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in at])
            n = len(self.rows)
            sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
            self.sizes, self.starts = _room(self.sizes, n + len(fresh)), _room(self.starts, n + len(fresh))
            self.sizes[n:n + len(fresh)] = sizes
            if self.keep_ids:
                total = int(sizes.sum())
                self.ids = _room(self.ids, self.used + total)
                self.ids[self.used:self.used + total] = np.fromiter((x for t in tokens for x in t), np.uint32, total)
                self.starts[n:n + len(fresh)] = self.used + np.cumsum(sizes) - sizes
                self.used += total
            for k, i in enumerate(fresh):
                found[i] = self.rows[int(distinct[i])] = n + k
        return np.array(found, np.int64)[codes]

    def tokens(self, rows: np.ndarray) -> np.ndarray:
        """The ids of the stretches, one after the other."""
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.starts[rows] - ends + sizes, sizes) + np.arange(total)]


def _room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    grown = np.zeros(max(size, 2 * len(values)), values.dtype)
    grown[:len(values)] = values
    return grown


def _holds(data: np.ndarray, marks: tuple[bytes, ...]) -> bool:
    raw = data.tobytes()
    return any(m in raw for m in marks)


@lru_cache(1)
def _piece_counter(path: str) -> tuple[Callable[[list[str]], list[list[int]]], Memory]:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(texts: list[str]) -> list[list[int]]:
        return model.encode(texts, num_threads=1)

    # The line break keeps a stretch apart from the blank that the model puts before every text.
    return encode, Memory(lambda texts: [x[2:] for x in encode(["\n" + t for t in texts])], keep_ids=False)


#: U+2581 is what the model writes for a blank.
_BLANK_MARK = ("\u2581".encode(),)


def piece_counts(texts: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text by the sentencepiece model at ``path``, as the library counts them for the whole text.

    Pieces hold blanks only in front and no line breaks, so a text can be cut before blanks and around line breaks.
    """
    encode, memory = _piece_counter(path)
    totals = np.zeros(len(texts), np.int64)
    for p, whole in _checked(texts, _BLANK_MARK):
        if whole is not None:
            totals[p.first] = len(encode([whole])[0])
            continue
        data, blank, line = p.data, p.data == 32, p.data == 10
        if not len(data):
            continue
        fresh = line.copy()
        fresh[1:] |= line[:-1] | (blank[1:] & ~blank[:-1])
        fresh[p.bounds[:-1][p.bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(fresh)
        bounds = np.searchsorted(starts, p.bounds)
        keys, opening = sums(data, starts, EXACT), set()
        if p.opens:
            first = bounds[:-1][np.diff(bounds) > 0]
            keys[first], opening = shifted(32, keys[first]), set(first.tolist())
        rows = memory.look_up(mix(keys), data, starts, np.append(starts[1:], len(data)),
                              lambda i: " " if i in opening else "")
        counts = np.concatenate([[0], np.cumsum(memory.sizes[rows])])[bounds]
        totals[p.first:p.first + len(bounds) - 1] += np.diff(counts)
    return totals


def _checked(texts: pa.Array, marks: tuple[bytes, ...]) -> Iterator[tuple[Piece, str | None]]:
    """Pieces, and the whole text instead of its pieces if it holds one of the marks."""
    skipped = -1
    for p in pieces(texts):
        if p.first == skipped and not p.opens:
            continue
        if not (p.opens and p.closes):
            if p.opens and (whole := texts[p.first].as_py()) and any(m in whole.encode() for m in marks):
                skipped = p.first
                yield p, whole
                continue
        elif _holds(p.data, marks):
            for k in range(len(p.bounds) - 1):
                own = p.data[p.bounds[k]:p.bounds[k + 1]]
                yield (Piece(p.first + k, own, np.array([0, len(own)])),
                       own.tobytes().decode("utf-8", "replace") if _holds(own, marks) else None)
            continue
        yield p, None


#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(1)
def _byte_encoder(path: str) -> tuple[Callable[[list[str]], list[list[int]]], Memory]:
    """Encoders for whole texts and for stretches.

    Where the file numbers its tokens in the order of their merges, the merge ranks say all there is to know, and
    stretches go to the faster library.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tiktoken import Encoding
    from tokenizers import Tokenizer, pre_tokenizers

    model = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> list[list[int]]:
        return [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)["model"]
    merged = [parts["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parts["merges"]]
    if merged != sorted(merged):
        return encode, Memory(encode, keep_ids=True)
    # The file writes each byte as one printable character: itself, or the next free one from U+0100 on.
    shown = [b for b in range(256) if chr(b) in pre_tokenizers.ByteLevel.alphabet()]
    letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(letters[c] for c in token): n for token, n in parts["vocab"].items() if all(c in letters for c in token)}
    ranks = {token: n for token, n in ranks.items() if len(token) == 1 or n >= merged[0] and n <= merged[-1]}
    fast = Encoding("stretches", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encode, Memory(lambda texts: [fast.encode_ordinary(t) for t in texts], keep_ids=True)


#: First bytes of white space beyond ASCII, and what opens a special token.
_ODD_MARKS = tuple(x.encode() for x in "\u0085\u00a0\u1680\u2028\u2029\u202f\u205f\u3000") + (b"\xe2\x80", b"<|")


def byte_tokens(texts: pa.Array, path: str) -> Iterator[tuple[int, np.ndarray]]:
    """(text number, ids) for each text, as the byte-level tokeniser at ``path`` gives them for the whole text.

    The tokeniser starts a token at each run of white space, and again at the run's last character if a word follows.
    """
    encode, memory = _byte_encoder(path)
    parts: list[np.ndarray] = []
    for p, whole in _checked(texts, _ODD_MARKS):
        if whole is not None:
            yield p.first, np.array(encode([whole])[0], np.uint32)
            continue
        data = p.data
        space = SPACES[data]
        last = np.ones(len(data), bool)
        last[:-1] = space[1:]
        last[p.bounds[1:][p.bounds[1:] > 0] - 1] = True
        fresh = space & ~last
        fresh[1:] |= (space[1:] & ~space[:-1]) | (~space[1:] & space[:-1] & (data[:-1] != 32))
        fresh[p.bounds[:-1][p.bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(fresh)
        bounds = np.searchsorted(starts, p.bounds)
        rows = memory.look_up(mix(sums(data, starts, EXACT)), data, starts, np.append(starts[1:], len(data)), lambda i: "")
        ids, at = memory.tokens(rows), np.concatenate([[0], np.cumsum(memory.sizes[rows])])[bounds]
        if p.opens and p.closes:
            for k in range(len(bounds) - 1):
                yield p.first + k, ids[at[k]:at[k + 1]]
            continue
        parts.append(ids)
        if p.closes:
            ids, parts = np.concatenate(parts), []
            yield p.first, ids
