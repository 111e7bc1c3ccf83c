"""Token ids of whole texts, as little-endian 32-bit bytes.

Running text repeats its words, so each worker encodes a word once and joins
the ids of known words. This gives the tokenizer's own ids because both
supported vocabularies encode the pieces below independently of each other.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np

WORD_BPE = "word_bpe_49k.json"      # drops white space, so words are independent
BYTE_BPE = "byte_bpe_50k.json"      # a single space belongs to the word after it
CACHED_PIECES = 600_000            # about 100 MB
_CLOSING = (".", ",", "!", "?", ";", ":")
TEXT_AT_ONCE = 1_000_000           # characters of texts whose new words are encoded together
# White space that the byte-level vocabulary doesn't simply put before the next word.
_UNUSUAL_SPACE = ("\0", *(a + b for a in " \n" for b in " \n"),
                  *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))


def _one_word(text: str) -> bool:
    """Whether a text is letters alone, also in the lower-case form that a tokenizer may cut."""
    return text.isalpha() and (text.isascii() or unicodedata.normalize("NFC", text).lower().isalpha())


class TextEncoder:
    """Encodes texts with a tokenizer file, remembering the ids of words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._by_word = os.path.basename(path) == WORD_BPE
        self._by_space = os.path.basename(path) == BYTE_BPE
        self._known: dict = {}
        if not (self._by_word or self._by_space):
            return
        # Stands between pieces that are encoded together and is in none of them.
        self._between = " \x1f " if self._by_word else "\n"
        self._mark = self._ids(self._between)
        if len(self._mark) != 1:
            raise ValueError(f"{path} has no single id to separate words with")
        # A word of letters alone ends with an id marked </w>, or starts with one marked by its space.
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._edge[[i for token, i in vocabulary.items()
                    if (token.endswith("</w>") if self._by_word else token.startswith("\u0120"))]] = True

    def _ids(self, text: str) -> np.ndarray:
        found = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, dtype="<u4")

    def _pieces(self, text: str) -> list | None:
        """The text's independent pieces, or None if it has to be encoded as a whole."""
        if self._by_word and "\x1f" not in text:
            data = text.encode("utf-8", "replace")
            return (data if b"<|" in data else data.lower()).split()
        if self._by_space and not any(space in text for space in _UNUSUAL_SPACE):
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return None

    def _learn(self, pieces: set) -> None:
        """Find the ids of pieces: words of letters, words with a mark behind them, and others."""
        known, words, marked, others = self._known, set(), [], []
        for piece in pieces:
            text = piece.decode() if self._by_word else piece
            letters = text if self._by_word else text[1:] if text[0] == " " else ""
            if _one_word(letters):
                words.add(piece)
            elif letters[-1:] in _CLOSING and _one_word(letters[:-1]):
                marked.append(piece)
                if piece[:-1] not in known:
                    words.add(piece[:-1])
                if piece[-1:] not in known:
                    others.append(piece[-1:])
            else:
                others.append(piece)
        self._keep(list(words), "" if self._by_space else " ")
        self._keep(list(set(others)), self._between)
        for piece in marked:
            known[piece] = known[piece[:-1]] + known[piece[-1:]]

    def _keep(self, pieces: list, between: str) -> None:
        if not pieces:
            return
        texts = [p.decode() for p in pieces] if self._by_word else pieces
        ids = self._ids(between.join(texts))
        if between == self._between:
            ends, gap = np.flatnonzero(ids == self._mark[0]), 1
        else:
            ends, gap = np.flatnonzero(self._edge[ids]), 0
            ends = ends[:-1] + 1 if self._by_word else ends[1:]
        if len(ends) != len(pieces) - 1:  # the tokenizer cuts one of the pieces itself
            self._known.update((p, self._ids(t).tobytes()) for p, t in zip(pieces, texts))
            return
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, [*(4 * ends).tolist(), len(data)], strict=True):
            self._known[piece] = data[start:end]
            start = end + 4 * gap

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null text."""
        return [ids for group in _groups(texts) for ids in self._encode(group)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        cut, known = [self._pieces(t) if t else [] for t in texts], self._known
        if len(known) > CACHED_PIECES:
            known.clear()
        if self._by_space:
            known[""], known["\n"] = b"", self._mark.tobytes()
        new = set().union(*filter(None, cut)).difference(known)
        if new:
            self._learn(new)
        return [self._ids(text).tobytes() if pieces is None else b"".join(map(known.__getitem__, pieces))
                for text, pieces in zip(texts, cut)]


def _groups(texts: list[str | None]) -> Iterator[list[str]]:
    """Consecutive texts that have about ``TEXT_AT_ONCE`` characters together; a longer one ends its group."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TEXT_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


_ENCODERS: dict[str, TextEncoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of the file ``name`` in ``folder`` (or in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(name: str, folder: str | None = None) -> TextEncoder:
    """This worker's encoder for a tokenizer file."""
    path = tokenizer_file(name, folder)
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
