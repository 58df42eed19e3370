"""Token ids of whole texts, encoded word by word through a bounded cache.

For a vocabulary that drops white space and marks word ends, a text's ids are
its words' ids in a row, so a word seen before need not be encoded again.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence

import numpy as np

ID_BYTES = 4
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Words(dict):
    """Ids by word; those of a word that is new come from ``encode``."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.encode(word)
        return ids


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as ``bytes``.

    ``path`` must be a vocabulary of the tokenizers library whose ids do not
    depend on the white space around a word.  The cache has two generations:
    once the newer one holds ``max_cached`` words it becomes the older one, from
    which only words that are met again are taken over.  So memory stays bounded
    whatever the texts hold, and common words are never encoded again.
    """

    def __init__(self, path: str, max_cached: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.max_cached = max_cached
        self.forget()
        size = self.tokenizer.get_vocab_size()
        self.id_bytes = [number.to_bytes(ID_BYTES, "little") for number in range(size)]
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [letter for letter in map(chr, range(256)) if letter.isalpha()]
        self.byte_letters = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in letters}
        #: Letters that the vocabulary only puts in lower case, so that words of them go straight to its model.
        self.letters = {letter for letter in letters if self._word_of_letters(letter) == self._whole(letter)}
        self.ascii_letters = self.letters.issuperset(string.ascii_letters)

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        if len(self.words) > self.max_cached:
            self.words, self.older = _Words(self._learn), self.words
        ids = self.words.__getitem__
        return [b"".join(map(ids, text.replace("\n", " ").split(" "))) if text else b"" for text in texts]

    def forget(self) -> None:
        """Empty the cache, so that its memory isn't kept while other work runs in this process."""
        self.words: dict[str, bytes] = _Words(self._learn)
        self.older: dict[str, bytes] = {}

    def _learn(self, word: str) -> bytes:
        """The ids of a word that the newer cache lacks; punctuation after a word of letters encodes apart from it."""
        if word in self.older:
            return self.older[word]
        stem = word.rstrip(_PUNCTUATION)
        plain = self.ascii_letters and stem.isascii() and stem.isalpha()
        if not plain and not (stem and self.letters.issuperset(stem)):
            return self._whole(word)
        ids = self._word_of_letters(stem)
        return ids + self.words[word[len(stem) :]] if len(stem) < len(word) else ids

    def _word_of_letters(self, word: str) -> bytes:
        word = word.lower()
        pieces = self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.byte_letters))
        return b"".join([self.id_bytes[piece.id] for piece in pieces])

    def _whole(self, word: str) -> bytes:
        found = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
        return np.array(found[0].ids, "<u4").tobytes()


_encoders: dict[str, WordEncoder] = {}


def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this process for ``path``; a task that is done lets it :meth:`~WordEncoder.forget`."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
