"""Texts to token ids with a byte-level BPE vocabulary, inside Arrow tasks.

Words repeat far more often than they are new, so each Python worker keeps the
ids of the words it has seen. A text may be cut before a space without changing
its ids, except within runs of white space or where it spells out an added token;
such texts are encoded whole. Most
new words are made of known parts, and only new parts go to the BPE model.
"""

from __future__ import annotations

import gc
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

_UNSAFE = re.compile(r"\s (?:\s|\Z)")
#: Words remembered per worker, about 300 MB; the memory starts afresh beyond it.
_REMEMBERED = 1_200_000
#: Words in the Latin, Greek and Cyrillic alphabets; others are encoded by the whole tokenizer.
_COMMON = re.compile("[!-~\u00a1-\u052f]+")
#: The parts into which the byte-level vocabulary cuts a text without runs of white space.
_PARTS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+")
#: The vocabulary writes bytes without a visible Latin-1 character as characters from 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_WRITTEN = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
_WRITTEN_SPACE = chr(_WRITTEN[ord(" ")])


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the byte-level BPE vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes texts to little-endian ids: 16 bits wide if the vocabulary fits, else 32."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.kind = "H" if self.dtype.itemsize == 2 else "I"
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of parts without control characters; a space stands only at the start of one."""
        model, kind = self.model, self.kind
        written = [part.replace(" ", _WRITTEN_SPACE) if part.isascii() else part.encode().decode("latin-1").translate(_WRITTEN) for part in parts]
        return [array(kind, [token.id for token in model.tokenize(part)]).tobytes() for part in written]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of each word with a space before it. A word's first part is such a word too."""
        other = [word for word in words if not _COMMON.fullmatch(word)]
        self.known.update(zip(other, self._encode([f" {word}" for word in other])))
        common = words.difference(other)
        cut = {word: _PARTS.findall(f" {word}") for word in common if not word.isalpha()}
        heads = list(common.difference(cut).union(own[0][1:] for own in cut.values()).difference(self.known))
        self.known.update(zip(heads, self._encode_parts([f" {word}" for word in heads])))
        tails = list({part for own in cut.values() for part in own[1:]}.difference(self.parts))
        self.parts.update(zip(tails, self._encode_parts(tails)))
        for word, (head, *rest) in cut.items():
            self.known[word] = self.known[head[1:]] + b"".join(map(self.parts.__getitem__, rest))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``; a null text has none."""
        # The many lists made here hold no cycles, and each garbage collection would walk all of them.
        gc.disable()
        try:
            return self._encode_texts(texts)
        finally:
            gc.enable()

    def _encode_texts(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
            self.parts.clear()
        whole = [i for i, text in enumerate(texts) if text and (_UNSAFE.search(text) or any(token in text for token in self.added))]
        words = [(text or "").split(" ") for text in texts]
        for i in whole:
            words[i] = [""]
        heads = self._encode([own.pop(0) for own in words])
        self._learn(set().union(*words).difference(self.known))
        out = [head + b"".join(map(self.known.__getitem__, own)) for head, own in zip(heads, words)]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return TextEncoder(path)
