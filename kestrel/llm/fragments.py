"""Encoding text piecewise with a byte-pair vocabulary, without changing the result.

A pair of bytes that occurs inside no vocabulary token can never be merged, so every encoding has
a token boundary there. A text may be cut at such a place and its fragments encoded one by one,
as long as the tokenizer's split pattern sees the same words on either side; `cutting_pairs` says
when that holds. Fragments are mostly single words that come back often, so each task remembers
their ids and hands the tokenizer only what it hasn't seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\r\x0b\x0c"
# Text encoded together; bounds the fragments held at a time. Words are held once for all places.
CHUNK_BYTES = 1_000_000
WORDS_CHUNK_BYTES = 4_000_000
# Fragments handed to the tokenizer together: what it returns takes over a kilobyte for each.
LEARNT_AT_ONCE = 4096
# Small letters of Western European languages in UTF-8, which no tokenizer changes or parts.
PLAIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
# A byte that UTF-8 never uses.
SEPARATOR = 0xFF


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from U+0100 in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    """The bytes that a vocabulary entry stands for."""
    return bytes(alphabet[c] for c in token)


def _classes() -> tuple[np.ndarray, ...]:
    """Which bytes are white space, ASCII letters or digits, and other visible ASCII."""
    byte = np.arange(256)
    space = np.isin(byte, list(WHITE_SPACE))
    word = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
    mark = (byte > 0x20) & (byte < 0x7F) & ~word
    return space, word, mark


def cutting_pairs(tokens: Sequence[bytes], whole_words: bool) -> np.ndarray:
    """A 256 x 256 table: may a text be cut between these two neighbouring bytes?

    No pair qualifies that occurs inside a token, or whose second byte continues a character.
    Cutting before white space is safe after any other byte, since every match of the split
    pattern starts anew there. Elsewhere the left byte must be visible ASCII, for white space
    belongs to what follows, and an apostrophe must stay with marks before it, for it would
    otherwise start a contraction. ``whole_words``: the vocabulary marks word ends, so cuts must
    fall between a letter and a mark; white space parts words anyway.
    """
    inside = np.zeros((256, 256), dtype=bool)
    for token in tokens:
        inside[list(token[:-1]), list(token[1:])] = True
    space, word, mark = _classes()
    apostrophe = np.arange(256) == ord("'")
    starts = np.arange(256) & 0xC0 != 0x80
    if whole_words:
        letter = word & (np.arange(256) > ord("9"))
        between = (letter[:, None] & mark) | ((mark & ~apostrophe)[:, None] & letter)
        return between
    visible = (word | mark)[:, None] & ~(mark[:, None] & apostrophe)
    return ~inside & starts & ((~space[:, None] & space) | (visible & ~space))


class FragmentEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; one instance serves one task.

    About ``remembered`` fragments are kept, the first ones met, which are the common ones.
    """

    def __init__(self, path: str, remembered: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.whole_words = bool(suffix)
        alphabet = byte_alphabet()
        tokens = [
            token_bytes(t.removesuffix(suffix), alphabet)
            for t in self.tokenizer.get_vocab(with_added_tokens=False)
            if t not in {x.content for x in self.tokenizer.get_added_tokens_decoder().values()}
        ]
        self.cuts = cutting_pairs(tokens, self.whole_words).ravel()
        self.merge = self.tokenizer.model.tokenize
        self.shown = {b: c for c, b in alphabet.items()}
        self.packed = {
            i: np.array([i], "<u4").tobytes() for i in self.tokenizer.get_vocab().values() if suffix
        }
        special = {
            x.content: np.array([i], "<u4").tobytes()
            for i, x in self.tokenizer.get_added_tokens_decoder().items()
        }
        self.special = special
        self.split_special = re.compile(f"({'|'.join(map(re.escape, special))})").split
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered

    @staticmethod
    @lru_cache(maxsize=1)
    def of(path: str, remembered: int) -> FragmentEncoder:
        """The encoder that the tasks of one worker process share."""
        return FragmentEncoder(path, remembered)

    def _learn(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        if not self.whole_words:
            return self._learn_each(fragments)
        # Plain words need no normalizing or splitting, which would take half of the time.
        learnt = {
            f: b"".join([self.packed[t.id] for t in self.merge(f.decode("latin-1").translate(self.shown))])
            for f in fragments
            if PLAIN_WORD(f)
        }
        others = [f for f in fragments if f not in learnt]
        return learnt | self._learn_each(others) if others else learnt

    def _learn_each(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        encoded = self.tokenizer.encode_batch_fast(
            [f.decode() for f in fragments], add_special_tokens=False
        )
        ids = np.fromiter((i for e in encoded for i in e.ids), dtype="<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, encoded), initial=0)]
        return {f: ids[i:j] for f, i, j in zip(fragments, ends, ends[1:], strict=False)}

    def _learn_new(self, fragments: list[bytes]) -> dict[bytes, bytes]:
        """The ids of fragments not known yet, except those that are remembered from now on."""
        rare: dict[bytes, bytes] = {}
        for k in range(0, len(fragments), LEARNT_AT_ONCE):
            rare.update(self._learn(fragments[k : k + LEARNT_AT_ONCE]))
        if len(self.known) < self.remembered:
            self.known.update(rare)
            return {}
        return rare

    def _encode_plain(self, texts: list[bytes]) -> list[bytes]:
        """Texts without special tokens."""
        data = b"".join(texts)
        if not data:
            return [b""] * len(texts)
        ends = np.cumsum([len(t) for t in texts])
        raw = np.frombuffer(data, dtype=np.uint8)
        cut = np.zeros(len(raw) + 1, dtype=bool)
        cut[1:-1] = self.cuts[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
        cut[0] = True
        cut[ends] = True
        cut[-1] = False
        starts = np.flatnonzero(cut)
        parted = np.full(len(raw) + np.count_nonzero(cut), SEPARATOR, dtype=np.uint8)
        parted[np.arange(len(raw)) + np.cumsum(cut[:-1])] = raw
        fragments = list(filter(None, parted.tobytes().split(bytes([SEPARATOR]))))
        known = self.known
        if rare := self._learn_new(list(set(fragments).difference(known))):
            ids = [known[f] if f in known else rare[f] for f in fragments]
        else:
            ids = list(map(known.__getitem__, fragments))
        upto = np.searchsorted(starts, ends).tolist()
        return [b"".join(ids[i:j]) for i, j in zip([0, *upto[:-1]], upto, strict=True)]

    def _encode_words(self, texts: list[bytes]) -> list[bytes]:
        """As `_encode_plain` for a vocabulary of whole words, which white space may part.

        Each word is looked up once, however often the texts have it.
        """
        data = b"".join(texts).lower()  # ASCII only; the tokenizer lower-cases the rest
        raw = np.frombuffer(data, dtype=np.uint8)
        cuts = np.flatnonzero(self.cuts[raw[:-1].astype(np.uint16) << 8 | raw[1:]]) + 1
        ends = np.cumsum([0, *map(len, texts)])
        parted = pa.LargeStringArray.from_buffers(
            len(texts),
            pa.py_buffer((ends + np.searchsorted(cuts, ends)).astype("<i8")),
            pa.py_buffer(np.insert(raw, cuts, ord(" "))),
        )
        words = pc.ascii_split_whitespace(parted)
        met = words.flatten().dictionary_encode()
        distinct = met.dictionary.cast(pa.large_binary()).to_pylist()
        known = self.known
        found = list(map(known.get, distinct))
        new = [k for k, i in enumerate(found) if i is None]
        rare = self._learn_new([distinct[k] for k in new])
        for k in new:
            found[k] = rare[distinct[k]] if rare else known[distinct[k]]
        ids = pa.array(found, pa.large_binary())
        # Taken in the order of the words, the ids of each text lie side by side.
        _, places, joined = ids.take(met.indices).buffers()
        bounds = np.frombuffer(places, "<i8")[words.offsets.to_numpy()].tolist()
        return [joined[i:j].to_pybytes() for i, j in zip(bounds, bounds[1:], strict=False)]

    def _encode_with_special(self, text: str) -> bytes:
        parts = self.split_special(text)
        encode = self._encode_words if self.whole_words else self._encode_plain
        plain = iter(encode([p.encode() for p in parts[::2]]))
        return b"".join(self.special[p] if k % 2 else next(plain) for k, p in enumerate(parts))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The packed ids of each whole text, in order; null and empty texts have none."""
        encode = self._encode_words if self.whole_words else self._encode_plain
        chunk = WORDS_CHUNK_BYTES if self.whole_words else CHUNK_BYTES
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            text = text or ""
            if any(s in text for s in self.special):
                yield from encode(waiting)
                yield self._encode_with_special(text)
                waiting, size = [], 0
                continue
            waiting.append(text.encode())
            size += len(waiting[-1])
            if size >= chunk:
                yield from encode(waiting)
                waiting, size = [], 0
        yield from encode(waiting)
