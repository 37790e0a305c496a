"""Token ids of texts for vocabularies that mark word ends, ignore case and drop white space."""

from __future__ import annotations

import re
import struct
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

from cuvee.llm.bpe_codec import SPACE, Memo, byte_alphabet

_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
_SPACES = re.compile(f"[{SPACE}]+")
# Characters at which str.split() parts words but the vocabulary does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# The printable character that the vocabulary writes for each byte.
_LETTERS = {b: c for c, b in byte_alphabet().items()}


class RepeatMemo(Memo):
    """A memo that keeps an entry only once its key comes up again: most keys of a large corpus never do."""

    def __init__(self, make: Callable, size: int) -> None:
        super().__init__(make, size)
        self.clear()

    def clear(self) -> None:
        super().clear()
        # One mark per hash. A mark that two keys share only means that one is kept at first sight.
        self.seen = bytearray(1 << 22)

    def __missing__(self, key):
        at = hash(key) & (len(self.seen) - 1)
        if self.seen[at]:
            return super().__missing__(key)
        self.seen[at] = 1
        return self.make(key)


class WordIds:
    """Encodes whole texts with one vocabulary in the ``tokenizers`` JSON format.

    White space always ends a token, so each text is a sequence of chunks.
    Chunks that repeat are remembered, and so are words, which chunks of
    different case or punctuation share.
    """

    def __init__(self, model: str, memo: int = 400_000) -> None:
        self.model = model
        self.memo = memo
        self._start()

    def _start(self) -> None:
        vocabulary = Tokenizer.from_str(self.model)
        self.tokenize = vocabulary.model.tokenize
        self.special = {t.content: i for i, t in vocabulary.get_added_tokens_decoder().items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.words = RepeatMemo(self._encode_word, self.memo)
        self.chunks = RepeatMemo(self._encode_chunk, self.memo)

    def __getstate__(self) -> dict:
        return {"model": self.model, "memo": self.memo}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = word.encode().decode("latin-1").translate(_LETTERS)
        ids = [t.id for t in self.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_chunk(self, chunk: str) -> bytes:
        if "<" in chunk and len(parts := self.specials.split(chunk)) > 1:
            return b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self._encode_chunk(p) for i, p in enumerate(parts))
        if chunk.isascii():
            chunk = chunk.lower()
            if chunk.isalpha():
                return self.words[chunk]
        else:
            # Letter by letter: the vocabulary has no special form at word ends.
            chunk = "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        return b"".join(map(self.words.__getitem__, _WORDS.findall(chunk)))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        chunks = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))
