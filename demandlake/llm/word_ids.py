"""Token ids of whole texts, with every distinct word encoded once.

Texts are split and looked up in NumPy: a word is known by its 64-bit hash,
whose slot in an open table leads to its ids in one long array.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from string import punctuation

import numpy as np
import pyarrow as pa

from .shingles import WordHasher, text_chunks

CACHED_WORDS, SLOTS = 1_500_000, 2**20
WORDS_AT_ONCE = 2_000
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = punctuation.encode()
_SPECIAL = b"<|"


class WordEncoder:
    """Encodes texts as their white-space separated words one after another.

    Only for tokenizers that drop white space, mark word ends with ``</w>`` and
    fold case, and whose special tokens begin with ``<|``.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 2**16 else "<u4")
        self.closes = np.zeros(size, dtype=bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.hasher = WordHasher()
        self._forget()

    def _forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        self.ids, self.used, self.known = np.zeros(4 * SLOTS, self.dtype), 0, 0

    def _slots(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of each word, and whether it is there; the slot of a new word is free."""
        last = np.int64(len(self.keys) - 1)
        slots = words.view(np.int64) & last
        there = self.keys[slots]
        open_ = np.flatnonzero((there != words) & (there != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & last
            there = self.keys[slots[open_]]
            open_ = open_[(there != words[open_]) & (there != 0)]
        return slots, self.keys[slots] == words

    def _place(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        while len(words):
            slots, _ = self._slots(words)
            self.keys[slots] = words
            won = self.keys[slots] == words
            self.starts[slots[won]], self.sizes[slots[won]] = starts[won], sizes[won]
            words, starts, sizes = words[~won], starts[~won], sizes[~won]

    def _add(self, words: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Store the ids of new distinct words, which follow one another in ``ids``."""
        self.known += len(words)
        if 2 * self.known > len(self.keys):
            full = self.keys != 0
            old = self.keys[full], self.starts[full], self.sizes[full]
            room = 2 ** int(self.known * 4).bit_length()
            self.keys, self.starts, self.sizes = np.zeros(room, np.uint64), np.zeros(room, np.int64), np.zeros(room, np.int64)
            self._place(*old)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(self.used + 2 * len(ids), self.dtype)])
        self.ids[self.used:self.used + len(ids)] = ids
        self._place(words, self.used + np.cumsum(sizes) - sizes, sizes)
        self.used += len(ids)

    def _gathered(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in these slots one after another, and where each word's ids end."""
        sizes = self.sizes[slots]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[slots] - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    @staticmethod
    def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        blank = np.concatenate([[True], _BLANK[data]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        return edges[::2], edges[1::2]

    def _hashed(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words and their number per text. Case counts only in words with special tokens."""
        words, counts = self.hasher(data, ends)
        if _SPECIAL in (text := data.tobytes()):
            starts, stops = self._spans(data)
            marks = np.flatnonzero((data[:-1] == _SPECIAL[0]) & (data[1:] == _SPECIAL[1]))
            for i in np.unique(np.searchsorted(starts, marks, side="right") - 1).tolist():
                words[i] = int.from_bytes(blake2b(text[starts[i]:stops[i]], digest_size=8).digest(), "little")
        return np.maximum(words, np.uint64(1)), counts

    @staticmethod
    def _core(word: bytes) -> bytes:
        """The word without closing punctuation, where the tokenizer always cuts it off."""
        core = word.rstrip(_PUNCTUATION)
        if len(core) == len(word):
            return word
        last = core[-1:] if core[-1:].isascii() else core.decode()[-1].lower()[-1]
        return core if last.isalnum() and _SPECIAL not in word else word

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words one after another, and their number per word; runs of letters many at a time."""
        ids, sizes = [], np.zeros(len(words), dtype=np.int64)
        texts = b"\n".join(words).decode().split("\n")
        letters = np.array([t.isalpha() for t in texts])
        order = np.concatenate([np.flatnonzero(letters), np.flatnonzero(~letters)])
        for at in range(0, len(order), WORDS_AT_ONCE):
            rows = order[at:at + WORDS_AT_ONCE]
            part = [texts[i] for i in rows.tolist()]
            if letters[rows].all():
                found = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, dtype=self.dtype)
                stops = np.flatnonzero(self.closes[found]) + 1
                if len(stops) == len(part) and stops[-1] == len(found):
                    ids.append(found)
                    sizes[at:at + len(part)] = np.diff(stops, prepend=0)
                    continue
            for k, e in enumerate(self.tokenizer.encode_batch_fast(part, add_special_tokens=False), at):
                ids.append(np.array(e.ids, dtype=self.dtype))
                sizes[k] = len(e.ids)
        return np.concatenate(ids), sizes, order

    def _learn(self, words: np.ndarray, spelled: list[bytes]) -> None:
        """Encode words not seen so far: first the parts that aren't known, then the words made of them."""
        cores = [self._core(w) for w in spelled]
        tails = [w[len(core):] for w, core in zip(spelled, cores)]
        data = np.frombuffer(b" ".join(part for pair in zip(cores, tails) for part in pair if part) + b" ", dtype=np.uint8)
        hashes, _ = self._hashed(data, np.array([len(data)]))
        new, first = np.unique(hashes, return_index=True)
        missing = ~self._slots(new)[1]
        if missing.any():
            starts, stops = self._spans(data)
            text, first = data.tobytes(), first[missing]
            ids, sizes, order = self._encode_words([text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())])
            self._add(new[missing][order], ids, sizes)
        whole = np.array([not tail for tail in tails])
        if not whole.all():
            at = np.cumsum(np.where(whole, 1, 2)) - np.where(whole, 1, 2)
            pairs = np.stack([hashes[at[~whole]], hashes[at[~whole] + 1]], axis=1).ravel()
            ids, ends = self._gathered(self._slots(pairs)[0])
            self._add(words[~whole], ids, np.diff(ends[1::2], prepend=0))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of runs of texts one after another, and the end of each text in them."""
        for _, _, data, ends in text_chunks(texts):
            if self.known > CACHED_WORDS:
                self._forget()
            data = np.insert(data, ends, 32)
            words, counts = self._hashed(data, ends + np.arange(1, len(ends) + 1))
            slots, there = self._slots(words)
            if not there.all():
                new, first = np.unique(words[~there], return_index=True)
                starts, stops = self._spans(data)
                first = np.flatnonzero(~there)[first]
                text = data.tobytes()
                self._learn(new, [text[a:b] for a, b in zip(starts[first].tolist(), stops[first].tolist())])
                slots, _ = self._slots(words)
            ids, stops = self._gathered(slots)
            yield ids, np.concatenate([[0], stops])[np.cumsum(counts)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; a Python worker keeps it between tasks."""
    return WordEncoder(path)
