"""Token counts of whole texts, for vocabularies in the ``sentencepiece`` format.

Only lengths leave the workers, never token ids. Within an Arrow batch the
texts go to the encoder in groups of about equal size in bytes, so short texts
share a call and a few long ones can't pile up in one. A long text is cut first
where no token can cross.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cuvee.llm.tables import read, text_or_empty

# UTF-8 bytes handed to the encoder at once, and characters after which a text is cut.
GROUP_BYTES = 1 << 20
LONG_TEXT = 1 << 16
MAX_TOKENS = 4096

# The encoder's sign for a space. It also puts one before every text.
_SPACE = "▁"
# A single space between two letters or digits; normalisation can't join it to either.
_GAP = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def cut(text: str, size: int = LONG_TEXT) -> list[str]:
    """Parts of over ``size`` characters that have as many tokens together as the text.

    A part ends at the next single space between two words. The space is
    dropped, because the encoder puts one before each part. A text without such
    a place stays whole.
    """
    parts, start = [], 0
    while len(text) - start > size and (gap := _GAP.search(text, start + size)):
        parts.append(text[start : gap.start()])
        start = gap.end()
    return [*parts, text[start:]]


class TokenCounter:
    """Counts the tokens of texts with one vocabulary, given as the content of its model file."""

    def __init__(self, model: bytes, group_bytes: int = GROUP_BYTES, long_text: int = LONG_TEXT) -> None:
        self.model, self.group_bytes = model, group_bytes
        self._start()
        tokens = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        # Where some token goes on past a space, texts are never cut.
        self.long_text = None if any(_SPACE in t.lstrip(_SPACE) for t in tokens) else long_text

    def _start(self) -> None:
        self.encoder = SentencePieceProcessor(model_proto=self.model)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "encoder"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def count(self, texts: Sequence[str]) -> np.ndarray:
        parts, owners = [], []
        for i, text in enumerate(texts):
            own = [text] if self.long_text is None or len(text) <= self.long_text else cut(text, self.long_text)
            parts += own
            owners += [i] * len(own)
        ends = np.cumsum([len(p.encode()) for p in parts], dtype=np.int64)
        counts = np.zeros(len(texts), np.int64)
        start = 0
        while start < len(parts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + self.group_bytes, "right")))
            lengths = [len(ids) for ids in self.encoder.encode(parts[start:stop], num_threads=1)]
            np.add.at(counts, owners[start:stop], lengths)
            start = stop
        return counts


def count_tokens(df: DataFrame, counter: TokenCounter, key: str = "doc_id", text: str = "text", limit: int = MAX_TOKENS) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row: the text's size in UTF-8 and in tokens.

    A null text counts as empty and has no tokens. Repeated rows and null keys
    are kept. Rows are handled where they are read, with no shuffle.
    """
    shared = df.sparkSession.sparkContext.broadcast(counter)

    @F.arrow_udf("bigint")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.count(batch.to_pylist()), pa.int64())

    whole = text_or_empty(text)
    counted = df.select(F.col(key), F.octet_length(whole).cast("bigint").alias("n_bytes"), tokens(whole).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_lengths(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents under the 32k vocabulary in the folder ``tokenizers``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        counter = TokenCounter(f.read())
    return count_tokens(read(spark, root, "documents"), counter)
