"""Token ids of whole texts, encoding every distinct word once."""

from __future__ import annotations

import os
import struct
import unicodedata
from functools import lru_cache

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 2
#: Words in each of the two generations that one Python worker remembers, about 100 MB each.
REMEMBERED_WORDS = 500_000
_MARKS = ".,;:!?|()[]\"*#$%&-"


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _ByteLetters(dict):
    """The letters that stand for a character's UTF-8 bytes in the vocabulary."""

    def __init__(self, tokenizer):
        super().__init__()
        self._parts = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self._parts.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordEncoder(dict):
    """Maps a word's bytes to its ids, and encodes whole texts word by word.

    The tokenizer must not join text across white space, and must lower-case it; a text then
    has the ids of its words in a row.  Ids are 4-byte little-endian unsigned integers.  The
    most recent words are remembered; a word that returns moves to the newer generation.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = _ByteLetters(self._tokenizer)
        self._older: dict[bytes, bytes] = {}

    def _plain(self, text: str) -> bytes:
        """Ids of one run of Latin letters, or one run of ASCII marks."""
        key = text.encode()
        ids = self.get(key) or self._older.get(key)
        if ids is None:
            known = text if text.isascii() else text.translate(self._letters)
            ids = _packed([t.id for t in self._model.tokenize(known)])
        self[key] = ids
        return ids

    def _encoded(self, word: bytes) -> bytes:
        text = word.decode()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if text < "ɐ" and max(text) < "ɐ":
            text = text.lower()
            letters = text.rstrip(_MARKS)
            if letters.isalpha():
                marks = text[len(letters):]
                return self._plain(letters) + (self._plain(marks) if marks else b"")
        return _packed(self._tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self._older = dict(self)
            self.clear()
        ids = self._older.get(word)
        self[word] = ids = self._encoded(word) if ids is None else ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a text, followed by the end-of-text id; a null is an empty text."""
        return b"".join(map(self.__getitem__, (text or "").encode().split())) + END_OF_TEXT.to_bytes(4, "little")


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker; its known words serve all tasks of that worker."""
    return WordEncoder(path)
