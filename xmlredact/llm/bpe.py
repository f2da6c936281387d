"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The unit of work is a *word*: a stretch of text that starts at a space or line break
followed by something visible.  The tokenizer's split pattern never reaches across such
a start, so a word's ids do not depend on its neighbours; they are worked out once and
remembered.

New words are merged many at a time on two contiguous arrays, the parts of each piece and
the ranks of adjacent parts: find each piece's lowest rank, delete that boundary, refresh
the two neighbouring ranks, and repeat until no rank is left.  Pieces too long for
repeated scans use a heap over linked parts.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import regex

NO_MERGE = np.int32(2**31 - 1)
#: Widths in bytes of the arrays that hold short pieces; longer pieces use the heap.
WIDTHS = (8, 16, 32, 64)
#: Words remembered per Python worker, about 200 bytes each.
REMEMBERED = 450_000
#: Characters split into words at a time.
SLAB = 500_000

BYTE_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
WORD_START = re.compile(r"[ \n](?=\S)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Ranks:
    """Merge ranks of pairs of ids, looked up for whole arrays in a few hash tables."""

    BITS = 18

    def __init__(self, pairs: np.ndarray):
        keys, ranks, self.tables = pairs.astype(np.uint64), np.arange(len(pairs), dtype=np.int32), []
        while len(keys):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * 0x632BE59BD9B4E019 * len(self.tables) & (1 << 64) - 1)
            slots = self._slots(keys, factor)
            _, kept = np.unique(slots, return_index=True)
            held, values = np.full(1 << self.BITS, ~np.uint64(0)), np.full(1 << self.BITS, NO_MERGE)
            held[slots[kept]], values[slots[kept]] = keys[kept], ranks[kept]
            self.tables.append((factor, held, values))
            keys, ranks = np.delete(keys, kept), np.delete(ranks, kept)

    def _slots(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return (keys * factor) >> np.uint64(64 - self.BITS)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        out = np.full(keys.shape, NO_MERGE)
        for factor, held, values in self.tables:
            slots = self._slots(keys, factor)
            np.copyto(out, values[slots], where=held[slots] == keys)
        return out


class _Words(dict):
    """Number of each word seen; new words also join ``new``."""

    def __init__(self):
        self.new: list = []

    def __missing__(self, word):
        self.new.append(word)
        self[word] = n = len(self)
        return n


class Bpe:
    """Encoder and decoder for a byte-level BPE tokenizer file (JSON).

    ``encode`` equals the tokenizers library without added special tokens; special
    strings that occur in a text get their own id, as is the library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.uint64)
        self.rank = _Ranks(pairs[:, 0] << np.uint64(32) | pairs[:, 1])
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        symbols = byte_symbols()
        self.first = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + self.word_end] for s in symbols], np.int32)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._load_bytes(vocab, symbols)
        self._forget()

    def _load_bytes(self, vocab: dict[str, int], symbols: list[str]) -> None:
        back = {s: b for b, s in enumerate(symbols)}
        table = [b""] * self.size
        for token, i in vocab.items():
            end = bool(self.word_end) and token.endswith(self.word_end)
            body = token[: -len(self.word_end)] if end else token
            table[i] = bytes(back[c] for c in body if c in back) + b" " * end
        for token, i in self.special.items():
            table[i] = token.encode()
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.n_bytes = np.array([len(t) for t in table], np.int64)
        self.byte_at = np.cumsum(self.n_bytes) - self.n_bytes

    def _forget(self) -> None:
        self.words = _Words()
        self.ids = np.empty(1 << 16, self.dtype)
        self.used = 0
        self.at, self.n_ids, self.irregular = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    # merging

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids in a row."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, done, low = np.zeros(len(pieces), np.int64), [], 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                parts, counts[rows] = self._merge_short([pieces[r] for r in rows], sizes[rows], width)
                done.append((rows, parts[np.arange(width) < counts[rows, None]]))
        for r in np.flatnonzero(sizes > low):
            ids = self._merge_long(pieces[r])
            counts[r] = len(ids)
            done.append((np.array([r]), np.array(ids, np.int32)))
        starts = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), self.dtype)
        for rows, ids in done:
            n = counts[rows]
            out[np.repeat(starts[rows] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids
        return counts, out

    def _merge_short(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)
        parts, sizes = self.first[raw], sizes.copy()
        rows = np.arange(len(parts))
        parts[rows, sizes - 1] = self.last[raw[rows, sizes - 1]]
        ranks = np.full(parts.shape, NO_MERGE)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        ranks[np.arange(width) >= sizes[:, None] - 1] = NO_MERGE
        out, columns = np.empty_like(parts), np.arange(width)
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            ended = lowest == NO_MERGE
            if ended.any():
                out[rows[ended]] = parts[ended]
                go = ~ended
                rows, parts, ranks, best, lowest = rows[go], parts[go], ranks[go], best[go], lowest[go]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            kept = np.minimum(columns + (columns > best[:, None]), width - 1)
            parts = np.take_along_axis(parts, kept, 1)
            parts[each, best] = self.merged[lowest]
            kept = np.minimum(columns + (columns >= best[:, None]), width - 1)
            ranks = np.take_along_axis(ranks, kept, 1)
            ranks[:, -1] = NO_MERGE
            sizes[rows] -= 1
            right = best < sizes[rows] - 1
            r, b = each[right], best[right]
            ranks[r, b] = self.rank(parts[r, b], parts[r, b + 1])
            ranks[each[~right], best[~right]] = NO_MERGE
            r, b = each[best > 0], best[best > 0]
            ranks[r, b - 1] = self.rank(parts[r, b - 1], parts[r, b])
        return out, sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        raw = np.frombuffer(piece, np.uint8)
        whole = self.first[raw]
        whole[-1] = self.last[raw[-1]]
        known: dict[tuple[int, int], int] = {}

        def rank(a: int, b: int) -> int:
            if (a, b) not in known:
                known[a, b] = int(self.rank(np.array([a]), np.array([b]))[0])
            return known[a, b]

        parts, n = whole.tolist(), len(whole)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(r, i) for i, r in enumerate(self.rank(whole[:-1], whole[1:]).tolist()) if r != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            low, i = heapq.heappop(heap)
            j = right[i]
            if parts[i] < 0 or j >= n or rank(parts[i], parts[j]) != low:
                continue  # a neighbour was merged since this entry was made
            parts[i], parts[j], right[i] = int(self.merged[low]), -1, right[j]
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < n:
                    left[b] = a
                    if (r := rank(parts[a], parts[b])) != NO_MERGE:
                        heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    # words

    def _pieces(self, word: str | tuple[str]) -> list[str]:
        if isinstance(word, tuple):
            text = word[0]
        elif self.word_end:
            text = word
        elif word.isalpha():
            return [" " + word]
        else:
            text = word if word[:1] == "\n" else " " + word
        return (WORD_PIECES if self.word_end else BYTE_PIECES).findall(text)

    def _learn(self) -> None:
        """Work out the ids of all new words."""
        new, self.words.new = self.words.new, []
        if not new:
            return
        pieces = [self._pieces(w) for w in new]
        counts, ids = self.merge([p.encode() for p in chain.from_iterable(pieces)])
        of = np.repeat(np.arange(len(new)), np.fromiter(map(len, pieces), np.int64, len(new)))
        n = np.bincount(of, counts, len(new)).astype(np.int64)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(self.used + 2 * len(ids), self.dtype)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.at = np.concatenate([self.at, self.used + np.cumsum(n) - n])
        self.n_ids = np.concatenate([self.n_ids, n])
        self.used += len(ids)
        odd = [not self.word_end and isinstance(w, str) and (not w.strip() or w[w[0] == "\n"].isspace()) for w in new]
        self.irregular = np.concatenate([self.irregular, np.array(odd, bool)])

    def _split(self, text: str) -> list:
        """Words without their leading space; the text's beginning, which has none, in a tuple."""
        if self.word_end:
            return text.replace("\n", " ").split(" ")
        words = text.replace("\n", " \n").split(" ")
        words[0] = (words[0],)
        return words

    def _split_irregular(self, text: str) -> list:
        """The same for a text with runs of white space, which belong together."""
        cuts = [0, *(m.start() for m in WORD_START.finditer(text)), len(text)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]
        return [(s,) if len(s) < 2 or s[0] not in " \n" or s[1].isspace() else s.removeprefix(" ") for s in parts]

    def _numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many words each text has, and their numbers."""
        if len(self.words) > REMEMBERED:
            self._forget()
        split = list(map(self._split, texts))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        self._learn()
        odd = self.irregular[numbers]
        if not odd.any():
            return sizes, numbers
        odd = np.bincount(np.repeat(np.arange(len(texts)), sizes), odd, len(texts)) > 0
        each = np.split(numbers, np.cumsum(sizes)[:-1])
        for i in np.flatnonzero(odd):
            words = self._split_irregular(texts[i])
            each[i] = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        self._learn()
        return np.fromiter(map(len, each), np.int64, len(each)), np.concatenate(each)

    def stretches(self, texts: Iterable[str]) -> Iterator[tuple[int, str | int]]:
        """Texts cut at special strings, which come as their id, and at word starts once a slab is full."""
        for i, text in enumerate(texts):
            parts = self.specials.split(text) if self.specials and "<|" in text else (text,)
            for part in parts:
                if part in self.special:
                    yield i, self.special[part]
                    continue
                if self.word_end:
                    if not part.isascii():
                        # lower-cased letter by letter: no special form of sigma at a word's end
                        part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    part = part.lower()
                while len(part) > SLAB and (cut := WORD_START.search(part, SLAB)):
                    yield i, part[: cut.start()]
                    part = part[cut.start() :]
                if part:
                    yield i, part

    def _groups(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text number and id count of stretches in order, with the numbers of their words."""

        def flush():
            held, special = [s for _, s in group], {}
            for k, s in enumerate(held):
                if isinstance(s, int):
                    special[k], held[k] = s, ""
            sizes, numbers = self._numbers(held)
            return np.array([i for i, _ in group]), sizes, numbers, special

        group, chars = [], 0
        for i, s in self.stretches(texts):
            group.append((i, s))
            chars += 1 if isinstance(s, int) else len(s)
            if chars >= SLAB:
                yield flush()
                group, chars = [], 0
        if group:
            yield flush()

    # encoding and decoding

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids in a row as ``self.dtype``."""
        counts, out = np.zeros(len(texts), np.int64), [np.empty(0, self.dtype)]
        for owner, sizes, numbers, special in self._groups(texts):
            n = self.n_ids[numbers]
            ends = np.cumsum(n)
            ids = self.ids[np.repeat(self.at[numbers] - (ends - n), n) + np.arange(n.sum())]
            ends = np.concatenate([[0], ends])[np.cumsum(sizes)]
            each = np.diff(ends, prepend=0)
            if special:
                ids = np.insert(ids, ends[list(special)], list(special.values()))
                each[list(special)] += 1
            np.add.at(counts, owner, each)
            out.append(ids)
        return counts, np.concatenate(out)

    def frequencies(self, text: str) -> tuple[Counter, int]:
        """How often each piece that is merged on its own occurs in a text, and its special strings."""
        found, special = Counter(), 0
        for _, stretch in self.stretches([text]):
            if isinstance(stretch, int):
                special += 1
            else:
                found.update((WORD_PIECES if self.word_end else BYTE_PIECES).findall(stretch))
        return found, special

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        out = []
        for k in range(0, len(ids), 1 << 18):
            part = ids[k : k + (1 << 18)]
            n = self.n_bytes[part]
            shift = np.repeat(self.byte_at[part] - (np.cumsum(n) - n), n)
            out.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


@functools.lru_cache(maxsize=4)
def load(path: str) -> Bpe:
    """The tokenizer of a file, loaded once per Python process."""
    return Bpe(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
