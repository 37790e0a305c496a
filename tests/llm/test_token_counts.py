"""Token counts against the library on whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from cuvee.llm import token_counts

TEXTS = ["", " ", "a", "  two  spaces   here ", "x" * 3000, "<s>it's</s> 12½٣ é́ 中文🎉\x1c\x85 end \n\n", "a▁ b ▁c", "�​ \t", "a\x00b c", None]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def random_texts(n: int) -> list[str]:
    rng = random.Random(8)
    parts = ["word", "the", "of", " ", "  ", "▁", "é", "中", "12", ".", "_", "\n", "Łódź", "ing"]
    return ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(n)]


def test_cut_texts_have_as_many_tokens(model):
    whole = SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in TEXTS] + random_texts(400)
    # Tiny limits, so that most texts are cut many times and most groups hold a few parts.
    counter = token_counts.TokenCounter(model, group_bytes=40, long_text=5)
    assert sum(len(token_counts.cut(t, 5)) for t in texts) > 2 * len(texts)
    assert counter.count(texts).tolist() == [len(whole.encode(t)) for t in texts]


def test_counts_of_a_table(spark, model):
    whole = SentencePieceProcessor(model_proto=model)
    long = "many words make one very long text " * 20_000
    rows = [(i, t, 1) for i, t in enumerate([*TEXTS, long])]
    rows += [rows[3], (None, "no id", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(df, token_counts.TokenCounter(model), limit=1000).collect()
    want = [(i, len((t or "").encode()), n := len(whole.encode(t or "")), n > 1000) for i, t, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(df.limit(0), token_counts.TokenCounter(model)).collect() == []
