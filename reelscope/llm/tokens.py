"""Fast whole-text encoding with a tokenizer that drops white space.

Most of an encoder's time goes into words it has seen before.  Texts are cut
where the tokenizer cuts them anyway (at white space, and between a letter and
following punctuation), each distinct piece is encoded once per Python worker,
and a document's ids are the joined bytes of its pieces.  The result equals
encoding the whole text at once.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4
TOKENIZER_FILE = "word_bpe_49k.json"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True
# Letters below this one have a fixed meaning in every Unicode version.
_BEYOND_LATIN = "ɐ"


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``max_words`` bounds the memory of the word cache; a full cache is emptied.
    """

    def __init__(self, path: str, max_words: int = 400_000, batch: int = 200):
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words, self.batch = max_words, batch
        self.known: dict[bytes, bytes] = {}
        self.special = [
            t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text as bytes; a null text has none."""
        pieces = [self._pieces(t or "") for t in texts]
        if len(self.known) > self.max_words:
            self.known.clear()
        new = set().union(*(p for p in pieces if p is not None)).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [
            self._whole(t) if p is None else b"".join(map(known, p))
            for t, p in zip(texts, pieces)
        ]

    def forget(self) -> None:
        """Free the word cache, so that an idle worker leaves its memory to others."""
        self.known.clear()

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def _pieces(self, text: str) -> list[bytes] | None:
        """The pieces of a text, or None if it spells out a special token."""
        raw = text.encode("utf-8", "replace").lower()
        if any(s in raw for s in self.special):
            return None
        codes = np.frombuffer(raw, np.uint8)
        cuts = np.flatnonzero(_LETTER[codes[:-1]] & _PUNCTUATION[codes[1:]]) + 1
        if len(cuts):
            raw = np.insert(codes, cuts, 32).tobytes()
        return raw.replace(b"\n", b" ").split(b" ")

    def _learn(self, pieces: list[bytes]) -> None:
        plain = []
        for piece in pieces:
            word = piece.decode()
            if word.isalpha() and max(word) < _BEYOND_LATIN:
                plain.append((piece, word))
            else:
                self.known[piece] = self._whole(word) if word else b""
        for i in range(0, len(plain), self.batch):
            some = plain[i : i + self.batch]
            ids = np.frombuffer(self._whole_fast(" ".join(w for _, w in some)), "<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
            if len(ends) != len(some):  # a tokenizer that cuts or joins plain words
                self.known.update((p, self._whole(w)) for p, w in some)
                continue
            raw, start = ids.tobytes(), 0
            for (piece, _), end in zip(some, ends):
                self.known[piece] = raw[start:end]
                start = end

    def _whole_fast(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return TextEncoder(path)


def slices(values: list, limit: int = 1_000_000) -> list[slice]:
    """Consecutive slices of texts with about ``limit`` characters each."""
    cuts, held = [0], 0
    for i, text in enumerate(values):
        held += len(text or "")
        if held > limit:
            cuts.append(i + 1)
            held = 0
    if cuts[-1] != len(values):
        cuts.append(len(values))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]
