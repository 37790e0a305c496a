"""Byte-pair encoding as a streaming transducer, and decoding as a byte-to-text state machine.

An encoding is right exactly when every two neighbouring tokens would stay
apart if merged on their own, and each prefix of the input has one such
encoding. The encoder therefore only notes, per byte, the last token of the
prefix that ends there. No token is longer than the ``lookahead`` computed from
the merge list, so a token that all prefixes of the last ``lookahead`` bytes
agree on can't change any more: it is emitted and forgotten. Runs of any length
are encoded in the same small memory.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.tables import read, text_or_empty

# Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
# The split pattern of byte-level vocabularies: merges never cross these pieces.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# White space in which a single space does not begin a new piece.
_LONG_SPACE = regex.compile(rf"[{SPACE}] (?:[{SPACE}]|\Z)")

NEVER = 1 << 60
MEMO_LENGTH = 64


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def merge_tokens(tokens: list[int], ranks: dict[tuple[int, int], int], made: dict[int, int]) -> list[int]:
    """Merge the pair of lowest rank, the leftmost of equals, until no pair has one; for short lists."""
    get = ranks.get
    order = [get(pair, NEVER) for pair in zip(tokens, tokens[1:])]
    while order and (low := min(order)) != NEVER:
        i = order.index(low)
        tokens[i : i + 2] = [made[low]]
        del order[i]
        if i:
            order[i - 1] = get((tokens[i - 1], tokens[i]), NEVER)
        if i < len(order):
            order[i] = get((tokens[i], tokens[i + 1]), NEVER)
    return tokens


class Memo(dict):
    """A dictionary that computes missing entries, keeps those of short keys, and starts anew when full."""

    def __init__(self, make: Callable, size: int) -> None:
        self.make, self.size = make, size

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= MEMO_LENGTH:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class BpeCodec:
    """Encoder and decoder of one byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, model: str, memo: int = 1_000_000) -> None:
        spec = json.loads(model)
        alphabet = byte_alphabet()
        spelled = lambda token: bytes(alphabet[c] for c in token)
        names: dict[str, int] = spec["model"]["vocab"]
        self.ids = {spelled(t): i for t, i in names.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (names[a], names[b]), names[a + b]
            made = max(self.halves.get(t, (0, 0, -1))[2] for t in pair)
            if whole in self.halves or made >= rank:
                raise ValueError("each merge must make a new token from earlier ones")
            self.ranks[pair] = rank
            self.halves[whole] = (*pair, rank)
        self.made = {rank: whole for whole, (_, _, rank) in self.halves.items()}
        spelling = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        spelling = [spelling.get(i, b"") for i in range(max(spelling) + 1)]
        self.letters = np.frombuffer(b"".join(spelling), np.uint8)
        self.widths = np.array([len(t) for t in spelling])
        self.begins = np.cumsum(self.widths) - self.widths
        self.lookahead = max(map(len, self.ids))
        self.memo = memo
        self._start()

    def _start(self) -> None:
        self.apart = Memo(self._stay_apart, self.memo)
        self.pieces = Memo(lambda piece: self._encode_run(piece.encode()), self.memo)
        self.after_space = Memo(lambda rest: self._encode_plain(" " + rest), self.memo)
        found = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(found) + ")") if found else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("apart", "pieces", "after_space", "specials")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was built, each with the rank that used it up."""
        used = NEVER
        while True:
            yield token, used
            if token not in self.halves:
                return
            used, token = self.halves[token][2], self.halves[token][side]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether no merge crosses the boundary between two tokens; of equal ranks the left merge comes first."""
        right = list(self._edge(pair[1], 0))
        for a, a_used in self._edge(pair[0], 1):
            for b, b_used in right:
                rank = self.ranks.get((a, b), NEVER)
                if rank < a_used and rank <= b_used and rank != NEVER:
                    return False
        return True

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one piece that arrives in chunks, each as soon as it is final."""
        ids, apart, reach = self.ids, self.apart, self.lookahead
        window, last, lengths = b"", [None], [0]
        for chunk in chunks:
            for at in range(0, len(chunk), reach):
                window += chunk[at : at + reach]
                for end in range(len(last), len(window) + 1):
                    for start in range(max(0, end - reach), end):
                        token = ids.get(window[start:end])
                        if token is not None and (last[start] is None or apart[last[start], token]):
                            last.append(token)
                            lengths.append(end - start)
                            break
                    else:
                        raise ValueError("the vocabulary lacks a single byte")
                if len(window) > 2 * reach:
                    # Walk the newest prefixes back until they agree on a boundary.
                    open_ends = set(range(len(window) - reach + 1, len(window) + 1))
                    while len(open_ends) > 1:
                        end = max(open_ends)
                        open_ends.remove(end)
                        open_ends.add(end - lengths[end])
                    final = open_ends.pop()
                    yield from self._walk(last, lengths, final)
                    window, last, lengths = window[final:], last[final:], lengths[final:]
        yield from self._walk(last, lengths, len(window))

    @staticmethod
    def _walk(last: list, lengths: list[int], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(last[end])
            end -= lengths[end]
        return out[::-1]

    def _merge(self, data: bytes) -> list[int]:
        return merge_tokens([self.single[b] for b in data], self.ranks, self.made)

    def _encode_run(self, data: bytes) -> bytes:
        # A run that ends within the lookahead is final as a whole; only longer ones need the stream.
        ids = self._merge(data) if len(data) <= self.lookahead else list(self.stream([data]))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def _encode_part(self, text: str) -> bytes:
        if _LONG_SPACE.search(text):
            return self._encode_plain(text)
        # Elsewhere every space begins a piece, so what follows it is encoded on its own.
        first, *rest = text.split(" ")
        return self._encode_plain(first) + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if self.specials is None:
            return self._encode_part(text)
        parts = self.specials.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if i % 2 else self._encode_part(p) for i, p in enumerate(parts)
        )

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """Text of token ids that arrive in chunks; a character split over tokens waits for its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in ids:
            tokens = np.frombuffer(chunk, "<u4")
            widths = self.widths[tokens]
            shift = self.begins[tokens] - (np.cumsum(widths) - widths)
            yield decoder.decode(self.letters[np.arange(widths.sum()) + np.repeat(shift, widths)].tobytes())
        yield decoder.decode(b"", final=True)


def codec_digests(df: DataFrame, codec: BpeCodec, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the token count and SHA-256 digests of the token ids and of the text decoded from them.

    A null text counts as empty. Rows are handled where they are read, with no
    shuffle; the vocabulary is broadcast.
    """
    shared = df.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        own, rows, step = shared.value, [], 1 << 16
        for t in texts:
            ids = own.encode(t)
            back = hashlib.sha256()
            for part in own.decode(ids[i : i + step] for i in range(0, len(ids), step)):
                back.update(part.encode())
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), back.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return df.select(F.col(key), digest(text_or_empty(text)).alias("d")).select(key, "d.*")


def encode_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary in the folder ``tokenizers``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        codec = BpeCodec(f.read())
    return codec_digests(read(spark, root, "documents"), codec)
