"""Token ids of many texts, with each distinct word encoded once.

No token of the supported tokenizers joins a word to the blank after it, nor a letter to
the punctuation after it.  So a text can be cut there, and equal pieces have equal ids.  The
ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np

#: A word of letters that no normalisation joins or splits, and the punctuation after it.
SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
MOST_CACHED = 400_000


class ByteLetters(dict):
    """Maps characters to the letters that stand for their bytes in a vocabulary."""

    def __init__(self):
        from tokenizers.pre_tokenizers import ByteLevel

        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, char: int) -> str:
        value = self[char] = self.level.pre_tokenize_str(chr(char))[0][0]
        return value


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file of byte-level BPE.

    As the library does, it gives strings of special tokens inside a text their own ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.blank = " " if self._ids(" a") != self._ids("a") else ""
        self.letters = ByteLetters()
        letters = "".join(filter(SIMPLE.fullmatch, map(chr, range(256))))
        normal = self.tokenizer.normalizer
        normal = normal.normalize_str(letters) if normal else letters
        # Simple letters are normalised one by one, so most normalisers only fold their case.
        self.folds = normal == letters.lower()
        self.direct = self.folds or normal == letters
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None, end: int) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers, then ``end``; null is an empty text."""
        text = text or ""
        last = end.to_bytes(4, "little")
        if (
            " ".join(text.split()) != text.replace("\n", " ")  # blanks in a row, or rare ones
            or any(token in text for token in self.special)
        ):
            return np.frombuffer(self._ids(text) + last, "<u4")
        first, *pieces = text.replace("\n", " \n").split(" ")
        known = self.known
        parts = list(map(known.get, pieces))
        if None in parts:
            if len(known) > MOST_CACHED:
                known.clear()
            parts = [part or known.get(piece) or self._learn(piece) for part, piece in zip(parts, pieces)]
        return np.frombuffer(b"".join([self._ids(first), *parts, last]), "<u4")

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, piece: str) -> bytes:
        """Ids of a piece and the blank before it, which only a line break replaces."""
        simple = SIMPLE.fullmatch(piece)
        if not simple or not self.direct:
            ids = self._ids(piece if piece[:1] == "\n" else " " + piece)
        elif simple[2]:
            tail = self.known.get("\0" + simple[2])
            if tail is None:
                tail = self.known["\0" + simple[2]] = self._ids(simple[2])
            ids = (self.known.get(simple[1]) or self._learn(simple[1])) + tail
        else:
            word = self.blank + (piece.lower() if self.folds else piece)
            tokens = self.tokenizer.model.tokenize(word.translate(self.letters))
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        self.known[piece] = ids
        return ids
