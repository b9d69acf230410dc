"""Texts cut where a byte-level tokenizer cuts them too, so that pieces can be cached.

A byte-level BPE encodes each pre-token by itself, and no pre-token crosses
from a character that isn't a space to a following space. So a text's ids are
the ids of its pieces in order, where a piece is a run without spaces and all
spaces before it. Words repeat, so a worker encodes most pieces only once.
Special tokens cut a text before anything else, so a text that has one of their
strings in it stays one piece.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable

import numpy as np

#: White space as Unicode defines it. Python's own class also has four control characters.
_SPACES = (" \n\t\r\v\f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
           "\u2028\u2029\u202f\u205f\u3000")
#: Marks the cuts of a text.
_CUT = "\0"
#: A Latin word with the marks after it. The library cuts these two apart.
_LETTERS, _MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", "!-/:-@[-`{-~"
_WORD = re.compile(f"( ?[{_LETTERS}]+)([{_MARKS}]*)")
_IN_WORD = re.compile(f" ?[{_LETTERS}]*[{_MARKS}]*")
#: Pieces that a worker remembers; when it is full, it starts anew.
CACHE_PIECES = 1_200_000
#: New pieces encoded in one call; more would leave the processor's cache before they are read.
ENCODE_AT_ONCE = 100
#: Longer pieces are rare and large, and aren't remembered.
CACHE_CHARS = 60


def load_tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary of a byte-level tokenizer."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


#: The same letters as UTF-16, but line breaks stay, as they stand between words.
_LETTER_CODES = np.array([ord(letter) for letter in byte_letters()], dtype="<u2")
_LETTER_CODES[ord("\n")] = ord("\n")


def in_byte_letters(words: list[str]) -> list[str]:
    """The words, which have no line breaks, as the vocabulary spells them; all in one step."""
    codes = _LETTER_CODES[np.frombuffer("\n".join(words).encode(), dtype=np.uint8)]
    return codes.tobytes().decode("utf-16-le").split("\n")


def cuts_words_from_marks(tokenizer, added: list[str]) -> bool:
    """Whether the tokenizer gives a word and the marks after it to its model one by one, as they are."""
    from tokenizers.pre_tokenizers import ByteLevel

    cut = tokenizer.pre_tokenizer
    return (isinstance(cut, ByteLevel) and cut.use_regex and not cut.add_prefix_space and tokenizer.normalizer is None
            and tokenizer.truncation is None and tokenizer.padding is None
            and not any(_IN_WORD.fullmatch(token) for token in added))


class PieceCache(dict):
    """What an encoder gives for each piece; ``known`` pieces are there from the start."""

    def __init__(self, tokenizer, value: Callable, known: dict | None = None):
        super().__init__(known or {})
        self.tokenizer, self.value, self.known = tokenizer, value, known or {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.model = tokenizer.model
        self.direct = cuts_words_from_marks(tokenizer, self.special)
        self.marks: dict[str, list[int]] = {}

    def pieces(self, text: str) -> list[str]:
        if _CUT in text or any(token in text for token in self.special):
            return [text]
        spaces = [space for space in _SPACES if space in text]
        for space in spaces:
            text = text.replace(space, _CUT + space)
        for space in spaces:  # a run of spaces isn't cut
            text = text.replace(space + _CUT, space)
        return text.split(_CUT)

    def __missing__(self, piece: str):
        return self.value(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def without_words(self, new: list[str]) -> list[str]:
        """Remember those of the new pieces that are words, by the tokenizer's model alone, and return the rest."""
        rest, found = [], []
        for piece in new:
            word = _WORD.fullmatch(piece)
            if word is None:
                rest.append(piece)
            else:
                found.append(word.groups())
        tokenize, value = self.model.tokenize, self.value
        for (word, marks), letters in zip(found, in_byte_letters([word for word, _ in found])):
            ids = [token.id for token in tokenize(letters)]
            if marks:
                if marks not in self.marks:
                    self.marks[marks] = self.tokenizer.encode(marks, add_special_tokens=False).ids
                ids += self.marks[marks]
            self[word + marks] = value(ids)
        return rest

    def of_texts(self, texts: list[str]) -> list[list]:
        """The values of each text's pieces, in order."""
        cut = [self.pieces(text) for text in texts]
        values = [[*map(self.get, text)] for text in cut]
        gaps = [[i for i, value in enumerate(found) if value is None] for found in values]
        new = [*{text[i] for text, missing in zip(cut, gaps) for i in missing if len(text[i]) <= CACHE_CHARS}]
        if len(self) + len(new) > CACHE_PIECES + len(self.known):
            self.clear()
            self.update(self.known)
            self.marks = {}
        if self.direct:
            new = self.without_words(new)
        for start in range(0, len(new), ENCODE_AT_ONCE):
            part = new[start:start + ENCODE_AT_ONCE]
            for piece, got in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[piece] = self.value(got.ids)
        for text, found, missing in zip(cut, values, gaps):
            for i in missing:
                found[i] = self[text[i]]
        return values


_CACHES: dict = {}


def worker_cache(path: str, kind: str, value: Callable, known: dict | None = None) -> PieceCache:
    """The cache of this Python worker, which Spark keeps from task to task."""
    key = path, kind
    if key not in _CACHES:
        _CACHES.clear()
        _CACHES[key] = PieceCache(load_tokenizer(path), value, known)
    return _CACHES[key]


def as_uint32(ids: list[int]) -> bytes:
    """The ids as little-endian 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()
