"""Fast exact encoding of texts with a vocabulary of the ``tokenizers`` library.

The supported vocabularies split a text into words before they merge letters,
so the ids of a text are the ids of its pieces in order, if it is cut where no
word can reach across. Most pieces of a corpus are seen again and again; their
ids are remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path
from unicodedata import normalize

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_CUT = re.compile(r"(?<=\S) (?=\S)")
# Latin letters with one normal form, perhaps on a new line.
_PLAIN = re.compile(r"\n?[A-Za-zÀ-ÖØ-öø-ÿ]+")

MAX_PIECES = 500_000
# Marks of which a run after a letter or digit is a word of its own.
MARKS = "!#$%&*,.:;?"
MAX_MARKS = 4


def vocabulary(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks (a few megabytes)."""
    return Path(path).read_text(encoding="utf-8")


class PieceTokenizer(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, remembering pieces that follow a space.

    Special strings inside a text are encoded as the library does by default;
    none are added. At most about ``MAX_PIECES`` pieces are remembered at a time: once half as many are
    new, those not used since the last time are forgotten.
    """

    def __init__(self, content: str):
        super().__init__()
        self._older: dict[str, bytes] = {}
        self._tokenizer = Tokenizer.from_str(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._line_end = self._encode("\n")
        special = {char for token in self._tokenizer.get_added_tokens_decoder().values() for char in token.content}
        self._mark_chars = "".join(mark for mark in MARKS if mark not in special)
        self._marks: dict[str, bytes] = {}
        self._folds_case = self._encode("A") == self._encode("a")
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._letters = {code: as_bytes(chr(code))[0][0] for code in range(0xC0, 0x100)}
        self._space = as_bytes(" ")[0][0] if self._encode(" a") != self._encode("a") else ""

    def _encode(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _mark_ids(self, marks: str) -> bytes:
        ids = self._marks.get(marks)
        if ids is None:
            ids = self._marks[marks] = self._encode(marks)
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is not None:
            self[piece] = ids
            return ids
        if len(piece) <= 64 and piece.isascii() and piece.isalpha() and (piece.islower() or not self._folds_case):
            # The merges alone, without the library's handling of whole texts around them.
            ids = self[piece] = array("I", [token.id for token in self._merge(self._space + piece)]).tobytes()
            return ids
        word = piece.rstrip(self._mark_chars)
        last = word[-1:]
        if (0 < len(piece) - len(word) <= MAX_MARKS and last.isalnum()
                and (last.isascii() or len(normalize("NFC", last).lower()) == 1)):
            # To the tokenizer, marks after a letter or digit are a word of their own. They aren't after a
            # letter whose normal form or lower case ends in an accent, which would join the marks.
            ids = self[word] + self._mark_ids(piece[len(word):])
        elif _PLAIN.fullmatch(piece) is None:
            ids = self._encode(piece if piece[0] == "\n" else " " + piece)
        elif self._folds_case and not piece.islower():
            ids = self[piece.lower()]
        else:
            word = self._space + piece if piece[0] != "\n" else piece[1:]
            tokens = self._merge(word if piece.isascii() else word.translate(self._letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
            if piece[0] == "\n":
                ids = self._line_end + ids
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """All ids of ``text``; none for null or an empty text."""
        if not text:
            return b""
        if len(self) > MAX_PIECES // 2:
            self._older = dict(self)
            self.clear()
        words = text.split()
        if len(text) - sum(map(len, words)) == len(words) - 1:
            # One white space between words and none around them: the text can be cut at every space.
            first, *rest = text.replace("\n", " \n").split(" ")
        else:
            first, *rest = _CUT.split(text)
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder(content: str) -> PieceTokenizer:
    """The encoder of a Python worker, kept with the pieces it has seen from task to task."""
    return PieceTokenizer(content)
