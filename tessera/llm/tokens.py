"""Token ids of whole texts from vocabulary files, each distinct word encoded once per worker.

Both supported vocabularies split a text at blanks before they merge
anything, so a text's ids are those of its words in a row. Words repeat far
more often than texts; a worker keeps what the library gave for each.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
from tokenizers import Tokenizer

#: A blank between white space on both sides belongs to a longer run, which must stay whole.
_INNER_BLANK = re.compile(r"\s \s")
_LATIN = "".join(char for char in map(chr, range(0x100)) if char.isalpha())
#: Texts of Latin letters and ASCII signs but the apostrophe, whose suffixes are words of their own.
_SIMPLE = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ\n -&(-~]*")
_RUNS = re.compile(r"[a-zß-öø-ÿ]+|[^a-zß-öø-ÿ \n]+")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Little-endian unsigned 32-bit ids by word; emptied when ``limit`` words are kept.

    ``blanks`` tells whether a blank is part of the word that follows it
    (byte-level vocabularies) or separates words and is dropped.
    """

    def __init__(self, path: str, limit: int = 500_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        self.model = self.tokenizer.model
        self.blanks = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.units = str.maketrans({char: self.unit(char) for char in _LATIN + " " * self.blanks})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = self.word(word)
        if len(word) <= 100:
            self[word] = ids
        return ids

    def unit(self, char: str) -> str:
        """The form in which the vocabulary's merges see a character."""
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char) if normalizer else char)[0][0]

    def word(self, word: str) -> bytes:
        """Ids of one word. Letters are a unit of their own, so a mark after them is looked up apart."""
        letters = word[1:] if self.blanks and word[:1] == " " else word
        latin = bool(letters) and max(letters) <= _LATIN[-1]  # each such letter is changed by itself
        if latin and letters.isalpha():
            tokens = self.model.tokenize(word.translate(self.units))
            return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        if latin and letters[-1] in ",." and letters[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        return self.encoded(word)

    def encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens added."""
        if not self.blanks:
            # Runs of letters and of other signs are encoded apart anyway, in lower case; markers like <|endoftext|> aren't.
            simple = _SIMPLE.fullmatch(text) and "<|" not in text
            return b"".join(map(self.__getitem__, _RUNS.findall(text.lower()) if simple else text.split(" ")))
        if _INNER_BLANK.search(text):
            return self.encoded(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's ids by word for one vocabulary file."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]
