"""Split text into the pieces that a tokenizer never merges across, and encode each piece once."""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœ"
_MARKS = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
#: Texts of these characters are split by the short patterns below; all others go to the tokenizer in larger parts.
_PLAIN = re.compile(f"[{_LETTERS}0-9{_MARKS} \\n\\t\\r]*")
#: The split of byte-level vocabularies: a word takes the space before it along.
_WITH_SPACE = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[{_MARKS}]+|\\s+(?!\\S)|\\s+")
#: The split of lower-case vocabularies with word ends: white space is dropped.
_WITHOUT_SPACE = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[0-9]|[{_MARKS}]+")
_WORD = re.compile(r" ?(?:[A-Za-z]+|[0-9]+)")
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
_CACHED = 1 << 19


def _plain(text: str) -> bool:
    return "<|" not in text and _PLAIN.fullmatch(text) is not None


def spaced_pieces(text: str) -> list[str]:
    """Pieces of ``text`` for a byte-level vocabulary; joined they give the text again."""
    if _plain(text):
        return _WITH_SPACE.findall(text)
    if "<|" in text:
        return [text]
    first, *rest = re.split(r" (?=\S)", text)
    return [x for part in (first, *(" " + x for x in rest)) for x in (_WITH_SPACE.findall(part) if _plain(part) else [part])]


def word_pieces(text: str) -> list[str]:
    """Pieces of ``text`` for a lower-case vocabulary that drops white space."""
    if _plain(text):
        return _WITHOUT_SPACE.findall(text.lower())
    return [x for part in re.split(r"[ \n\t\r]+", text) for x in (_WITHOUT_SPACE.findall(part.lower()) if _plain(part) else [part])]


class PieceIds(dict):
    """Token ids of pieces as little-endian 32-bit values, worked out once for each piece."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.level = ByteLevel(add_prefix_space=False, use_regex=False)

    def ids(self, piece: str) -> list[int]:
        if _WORD.fullmatch(piece):
            return [t.id for t in self.model.tokenize(piece.replace(" ", SPACE))]
        if not _plain(piece):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        return [t.id for t in self.model.tokenize(self.level.pre_tokenize_str(piece)[0][0])] if piece else []

    def __missing__(self, piece: str) -> bytes:
        ids = self.ids(piece)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= _CACHED:
                self.clear()
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text for a byte-level vocabulary."""
        return b"".join(map(self.__getitem__, spaced_pieces(text)))
